"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0.0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up metrics from a finer grain."""
    return [F.sum(column).alias(column) for column in columns]
