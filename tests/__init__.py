"""Tests for the cardflow library."""
