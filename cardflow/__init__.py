"""Card-transaction ingestion, reporting and fraud analysis on Apache Spark."""

__version__ = "0.1.0"
