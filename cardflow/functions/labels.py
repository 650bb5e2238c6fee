"""Classify transactions by fraud label and error list. Labels must match exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when


def is_clean() -> Column:
    """Check whether the transaction is labelled as not fraudulent."""
    return expr("is_fraud = 'No'")


def is_fraud() -> Column:
    """Check whether the transaction is labelled as fraudulent, regardless of payment outcome."""
    return expr("is_fraud = 'Yes'")


def is_labelled() -> Column:
    """Check for a valid fraud label. Rows with any other label are excluded from reports."""
    return expr("is_fraud IN ('No', 'Yes')")


def has_bad_label() -> Column:
    """Check for an invalid fraud label. Unlike `~is_labelled()`, this is true for a null label."""
    return ~coalesce(is_labelled(), lit(False))


def quarantine_reason() -> Column:
    """Return the reason a decoded message is excluded from all reports, or null if it is valid."""
    return (
        when(~col("readable"), "unreadable")
        .when(has_bad_label(), "bad_label")
        .when(~all_not_null("transaction_date"), "bad_date")
    )


def has_error() -> Column:
    """Check whether the payment failed. An empty error list still counts as a failure."""
    return expr("errors IS NOT NULL")


def is_successful() -> Column:
    """Check whether the transaction is labelled as not fraudulent and has no errors."""
    return expr("is_fraud = 'No' AND errors IS NULL")


def is_successful_or_fraud() -> Column:
    """Check whether the row counts towards the fraud rate denominator."""
    return is_successful() | is_fraud()


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def fraud_rate(
    success_col: str = "transaction_count", fraud_col: str = "fraud_count"
) -> Column:
    """Return fraud as a percentage of successful and fraudulent rows; null if both counts are 0."""
    return expr(f"try_divide(100D * {fraud_col}, {success_col} + {fraud_col})")
