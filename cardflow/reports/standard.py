"""The six standard reports: by user, hour, merchant, city, state and day of the week.

Clean and fraud rows are counted in one aggregation, which avoids a join. Partial aggregation
limits skew: even a merchant with a third of all payments shuffles one row per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from cardflow.concurrency import map_concurrently
from cardflow.functions.aggregates import sums, total
from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.labels import (
    fraud_rate,
    has_error,
    is_clean,
    is_fraud,
    is_labelled,
    is_successful,
    is_successful_or_fraud,
    all_not_null,
)
from cardflow.functions.times import day_of_week, hour_of_day
from cardflow.operators.joins import with_global_aggregates
from cardflow.operators.timeline import trailing_days_window
from cardflow.settings import BIG_AMOUNT_VND, HIGH_VOLUME_COUNT, HIGH_VOLUME_DAYS
from cardflow.workspace import materialize

# Maps each report name to its grouping column.
REPORT_KEYS = {
    "user": "user",
    "hour": "hour",
    "merchant": "merchant_name",
    "city": "merchant_city",
    "state": "merchant_state",
    "day_of_week": "day_of_week",
}

OUTLET_KEYS = ["merchant_name", "merchant_city", "merchant_state"]
TIME_KEYS = ["day_of_week", "hour"]

# `fraud_count` counts fraud rows regardless of errors; the other metrics cover successful rows.
METRIC_COLUMNS = ("transaction_count", "sum_amount", "fraud_count", "count_big_amount")

USER_FLAGS = ("is_high_volume_7d", "error_beyond_avg", "fraud_beyond_avg")


def build_all_reports(
    transactions: DataFrame, threshold: float = BIG_AMOUNT_VND
) -> dict[str, DataFrame]:
    """Build all six reports, keyed by name. Payments above `threshold` VND count as large.

    Two scans run eagerly and concurrently to materialize the per-user metrics and the output of
    `compute_shared_aggregates`. The reports are then cheap to sort, write and export.
    """
    summaries = [
        user_figures(user_days(transactions)),
        compute_shared_aggregates(transactions, threshold),
    ]
    spark = transactions.sparkSession
    user_metrics_df, aggregates_df = map_concurrently(
        spark, summaries, lambda df: materialize(df, "report-figures")
    )
    return {
        "user": user_flags(user_metrics_df),
        **build_reports_from_aggregates(aggregates_df),
    }


def compute_shared_aggregates(
    transactions: DataFrame, threshold: float = BIG_AMOUNT_VND
) -> DataFrame:
    """Aggregate `METRIC_COLUMNS` over two grouping sets: `OUTLET_KEYS` and `TIME_KEYS`."""
    return (
        with_report_keys(transactions.filter(is_successful_or_fraud()))
        .groupingSets([OUTLET_KEYS, TIME_KEYS], *OUTLET_KEYS, *TIME_KEYS)
        .agg(*_metric_aggregates(threshold))
        .dropna("all", subset=[*OUTLET_KEYS, *TIME_KEYS])
    )


def build_reports_from_aggregates(aggregates_df: DataFrame) -> dict[str, DataFrame]:
    """Build the five reports derived from the output of `compute_shared_aggregates`."""

    def build_report(key: str) -> DataFrame:
        return format_report(
            aggregates_df.filter(all_not_null(key))
            .groupBy(key)
            .agg(*sums(*METRIC_COLUMNS)),
            key,
        )

    return {
        "hour": build_report("hour").drop("sum_amount"),
        "merchant": build_report("merchant_name"),
        "city": build_report("merchant_city"),
        "state": build_report("merchant_state"),
        "day_of_week": build_report("day_of_week").drop(
            "fraud_rate", "count_big_amount"
        ),
    }


def aggregate_metrics(
    transactions: DataFrame,
    keys: Sequence[Column | str],
    threshold: float = BIG_AMOUNT_VND,
) -> DataFrame:
    """Aggregate the additive `METRIC_COLUMNS` by key for a batch or stream, keeping null keys."""
    return (
        transactions.filter(is_successful_or_fraud())
        .groupBy(*keys)
        .agg(*_metric_aggregates(threshold))
    )


def format_report(aggregates_df: DataFrame, *keys: str) -> DataFrame:
    """Format aggregates as a report, excluding keys with no successful payments."""
    return aggregates_df.filter("transaction_count > 0").select(
        *keys,
        "transaction_count",
        "sum_amount",
        fraud_rate().alias("fraud_rate"),
        "count_big_amount",
    )


def build_report_by_key(
    transactions: DataFrame, key: str, threshold: float = BIG_AMOUNT_VND
) -> DataFrame:
    """Report payment count, revenue, fraud rate and large payments per non-null `key` value."""
    return format_report(
        aggregate_metrics(transactions.filter(all_not_null(key)), [key], threshold), key
    )


def build_hour_report(
    transactions: DataFrame, threshold: float = BIG_AMOUNT_VND
) -> DataFrame:
    """Report payment count, fraud rate and large payments by hour of day."""
    with_hour_df = transactions.withColumn("hour", evaluate_once(hour_of_day()))
    return build_report_by_key(with_hour_df, "hour", threshold).drop("sum_amount")


def build_day_of_week_report(transactions: DataFrame) -> DataFrame:
    """Count and sum successful payments by day of week."""
    return (
        transactions.filter(is_successful() & all_not_null("transaction_date"))
        .groupBy(day_of_week().alias("day_of_week"))
        .agg(
            count("*").alias("transaction_count"),
            total("amount_vnd").alias("sum_amount"),
        )
    )


def build_user_report(
    transactions: DataFrame,
    days: int = HIGH_VOLUME_DAYS,
    min_count: int = HIGH_VOLUME_COUNT,
) -> DataFrame:
    """Flag users with a high-volume week or above-average error or fraud counts."""
    return user_flags(user_figures(user_days(transactions), days), min_count)


def user_flags(
    user_metrics_df: DataFrame, min_count: int = HIGH_VOLUME_COUNT
) -> DataFrame:
    """Build the user report, with the three `USER_FLAGS`, from the output of `user_figures`."""
    return with_user_means(user_metrics_df).selectExpr(
        "`user`",
        "current_transactions_7d",
        f"current_transactions_7d >= {min_count} AS is_high_volume_7d",
        "error_count > mean_errors AS error_beyond_avg",
        "fraud_count > mean_frauds AS fraud_beyond_avg",
    )


def user_days(transactions: DataFrame) -> DataFrame:
    """Count clean rows with an amount (`payment_count`), errors and fraud per user and date."""
    return (
        transactions.filter(is_labelled() & all_not_null("user", "transaction_date"))
        .groupBy("user", "transaction_date")
        .agg(
            count_if(is_clean() & all_not_null("amount")).alias("payment_count"),
            *_error_and_fraud_aggregates(),
        )
    )


def user_figures(
    daily_df: DataFrame, days: int = HIGH_VOLUME_DAYS, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate `user_days` into per-user error, fraud and peak rolling payment counts."""
    rolling_count = F.sum("payment_count").over(trailing_days_window(["user"], days))
    return (
        daily_df.withColumn("in_span", rolling_count)
        .groupBy("user")
        .agg(
            F.sum("error_count").alias("error_count"),
            F.sum("fraud_count").alias("fraud_count"),
            F.max("in_span").alias("current_transactions_7d"),
            *extra_aggregates,
        )
    )


def compute_user_counts(transactions: DataFrame) -> DataFrame:
    """Compute the per-user counts and global means underlying the user report's flags."""
    return with_user_means(
        transactions.filter(is_labelled() & all_not_null("user"))
        .groupBy("user")
        .agg(count_if(is_clean()).alias("clean_count"), *_error_and_fraud_aggregates())
    )


def with_user_means(user_metrics_df: DataFrame) -> DataFrame:
    """Add `mean_errors` and `mean_frauds` across all users, including those with zero counts."""
    return with_global_aggregates(
        user_metrics_df, mean_errors=avg("error_count"), mean_frauds=avg("fraud_count")
    )


def with_report_keys(transactions: DataFrame) -> DataFrame:
    """Add the derived report keys `hour` and `day_of_week`."""
    return transactions.withColumns(
        {"hour": hour_of_day(), "day_of_week": day_of_week()}
    )


def explode_report_keys(
    transactions: DataFrame, reports: Sequence[str], *keep_columns: str
) -> DataFrame:
    """Unpivot to one row per transaction and non-null report key, so one scan serves all reports.

    The output contains `keep_columns`, `report` and `report_key` (the key cast to a string).
    """
    keys = [col(REPORT_KEYS[report]).cast("string").alias(report) for report in reports]
    keyed_df = with_report_keys(transactions).select(*keep_columns, *keys)
    unpivoted_df = keyed_df.unpivot(
        list(keep_columns), list(reports), "report", "report_key"
    )
    return unpivoted_df.filter(all_not_null("report_key"))


def _metric_aggregates(threshold: float) -> list[Column]:
    successful_amount = when(is_successful(), col("amount_vnd"))
    return [
        count_if(is_successful()).alias("transaction_count"),
        total(successful_amount).alias("sum_amount"),
        count_if(is_fraud()).alias("fraud_count"),
        count_if(successful_amount > threshold).alias("count_big_amount"),
    ]


def _error_and_fraud_aggregates() -> list[Column]:
    return [
        count_if(is_clean() & has_error()).alias("error_count"),
        count_if(is_fraud()).alias("fraud_count"),
    ]
