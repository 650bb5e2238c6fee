"""Trends in payment volume, revenue and fraud over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, lit, when

from cardflow.functions.labels import (
    fraud_rate,
    is_fraud,
    is_successful,
    is_successful_or_fraud,
    all_not_null,
)
from cardflow.functions.times import WEEKDAYS
from cardflow.operators.timeline import forward_fill_days, trailing_days_window
from cardflow.reports.standard import aggregate_metrics, with_report_keys


def build_daily_series(transactions: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with a running total and a rolling seven-day fraud rate.

    Unpartitioned windows are safe here because the data is aggregated to one row per day.
    """
    daily_df = aggregate_metrics(
        transactions.filter(all_not_null("transaction_date")), ["transaction_date"]
    )
    metric_columns = ("transaction_count", "sum_amount", "fraud_count")
    filled_df = forward_fill_days(daily_df, [], "transaction_date").selectExpr(
        "transaction_date",
        *(f"if(observed, {metric}, 0) AS {metric}" for metric in metric_columns),
    )
    rolling_window = trailing_days_window([], 7)
    cumulative_window = rolling_window.rangeBetween(Window.unboundedPreceding, 0)
    return (
        filled_df.withColumns(
            {
                "cumulative_amount": F.sum("sum_amount").over(cumulative_window),
                "successes": F.sum("transaction_count").over(rolling_window),
                "frauds": F.sum("fraud_count").over(rolling_window),
            }
        )
        .withColumn("fraud_rate_7d", fraud_rate("successes", "frauds"))
        .drop("successes", "frauds")
    )


def weekday_hour_grid(transactions: DataFrame) -> DataFrame:
    """Report volume, mean amount and fraud rate for all 168 hours of the week, even if empty."""
    join_keys = ["day_of_week", "hour"]
    metrics_df = (
        with_report_keys(transactions.filter(is_successful_or_fraud()))
        .groupBy(join_keys)
        .agg(
            count_if(is_successful()).alias("transaction_count"),
            avg(when(is_successful(), col("amount_vnd"))).alias("mean_amount"),
            count_if(is_fraud()).alias("fraud_count"),
        )
    )
    grid_df = transactions.sparkSession.range(0, 24, numPartitions=1).select(
        explode(lit(list(WEEKDAYS))).alias("day_of_week"),
        col("id").cast("int").alias("hour"),
    )
    return (
        grid_df.join(metrics_df, join_keys, "left")
        .fillna(0, ["transaction_count", "fraud_count"])
        .withColumn("fraud_rate", fraud_rate())
    )
