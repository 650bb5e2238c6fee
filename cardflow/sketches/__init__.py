"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle."""
