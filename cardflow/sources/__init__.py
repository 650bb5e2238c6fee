"""Readers and writers for CSV files, messages, topics, Parquet, catalog tables and exports."""
