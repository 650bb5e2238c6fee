"""Fraud analysis: per-card patterns, hot spots and the card-merchant graph."""
