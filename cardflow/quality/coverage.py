"""Report coverage: which rows the standard reports exclude, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, every, expr, when

from cardflow.functions.aggregates import total
from cardflow.functions.labels import (
    has_bad_label,
    has_error,
    is_fraud,
    is_successful_or_fraud,
    all_not_null,
)
from cardflow.reports.standard import REPORT_KEYS, explode_report_keys, with_report_keys
from cardflow.transactions import Period


def compute_report_coverage(transactions: DataFrame, period: Period) -> DataFrame:
    """Return the row count and USD total per report and outcome.

    Rows are pre-aggregated by outcome and by which report keys are non-null, so the unpivot
    repeats only a few groups per report rather than every row.
    """
    outcome = (
        when(has_bad_label(), "bad_label")
        .when(~all_not_null("transaction_date"), "bad_date")
        .when(~period.contains(), "out_of_range")
        .when(is_fraud(), "fraud")
        .when(has_error(), "error")
        .otherwise("successful")
    )
    has_key_flags = (
        all_not_null(key).alias(report) for report, key in REPORT_KEYS.items()
    )
    groups = (
        with_report_keys(transactions)
        .groupBy(outcome.alias("outcome"), *has_key_flags)
        .agg(count("*").alias("n"), total("amount").alias("usd"))
    )
    missing_key_condition = (
        "NOT has_key AND outcome IN ('fraud', 'error', 'successful')"
    )
    return (
        groups.unpivot(["outcome", "n", "usd"], list(REPORT_KEYS), "report", "has_key")
        .groupBy(
            "report", expr(f"if({missing_key_condition}, 'no_key', outcome) AS outcome")
        )
        .agg(F.sum("n").alias("row_count"), F.sum("usd").alias("sum_usd"))
    )


def find_fraud_only_keys(transactions: DataFrame) -> DataFrame:
    """Find merchants, cities and states with fraud but no successful payment, which reports omit."""
    # Null out the user on successful rows so they aggregate to one row per key before the shuffle.
    flagged = transactions.filter(is_successful_or_fraud()).withColumns(
        {"fraud": is_fraud(), "victim": when(is_fraud(), col("user"))}
    )
    return (
        explode_report_keys(
            flagged, ["merchant", "city", "state"], "fraud", "victim", "amount"
        )
        .groupBy("report", "report_key")
        .agg(
            every("fraud").alias("only_fraud"),
            count("*").alias("fraud_count"),
            count_distinct("victim").alias("user_count"),
            total("amount").alias("fraud_usd"),
        )
        .filter("only_fraud")
        .drop("only_fraud")
    )
