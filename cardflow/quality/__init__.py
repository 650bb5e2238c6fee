"""Data quality checks for the CSV files, the topic, the history and report coverage."""
