"""Structured Streaming jobs for CSV replay, ingestion, and live reports and alerts."""
