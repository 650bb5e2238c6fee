"""Backtesting of the reports' risk indicators as fraud detection rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline, lit, struct

from cardflow.functions.labels import has_error, is_fraud, is_labelled, all_not_null
from cardflow.operators.timeline import trailing_days_window
from cardflow.settings import BIG_AMOUNT_VND, HIGH_VOLUME_COUNT, HIGH_VOLUME_DAYS

RULES = ("big_amount", "high_volume", "has_error", "any")

_CONFUSION_MATRIX_CONDITIONS = {
    "true_positives": "`{rule}` AND fraud",
    "false_positives": "`{rule}` AND NOT fraud",
    "false_negatives": "NOT `{rule}` AND fraud",
    "true_negatives": "NOT `{rule}` AND NOT fraud",
}


def backtest(
    transactions: DataFrame,
    threshold_vnd: float = BIG_AMOUNT_VND,
    min_count: int = HIGH_VOLUME_COUNT,
) -> DataFrame:
    """Compute the confusion matrix, precision (`hit_rate`) and recall of each rule and their union.

    Transactions are pre-aggregated into at most eight groups per user and day, by label and the two
    row-level rules. The rolling weekly count runs over those groups, avoiding a join back to rows.
    """
    daily_counts = (
        transactions.filter(is_labelled() & all_not_null("user", "transaction_date"))
        .groupBy(
            "user",
            "transaction_date",
            is_fraud().alias("fraud"),
            coalesce(col("amount_vnd") > threshold_vnd, lit(False)).alias("big_amount"),
            has_error().alias("has_error"),
        )
        .agg(count("*").alias("n"), count("amount").alias("payments"))
    )
    weekly_count = F.sum("payments").over(
        trailing_days_window(["user"], HIGH_VOLUME_DAYS)
    )
    flagged = daily_counts.withColumn(
        "high_volume", weekly_count >= min_count
    ).withColumn("any", expr("big_amount OR high_volume OR has_error"))
    confusion_matrices = (
        struct(
            lit(rule).alias("rule"),
            *(
                expr(
                    f"coalesce(sum(if({condition.format(rule=rule)}, n, 0)), 0) AS {outcome}"
                )
                for outcome, condition in _CONFUSION_MATRIX_CONDITIONS.items()
            ),
        )
        for rule in RULES
    )
    return flagged.agg(inline(array(*confusion_matrices))).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS hit_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall",
    )
