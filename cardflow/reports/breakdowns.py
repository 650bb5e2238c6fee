"""Drill-down tables. Subtotals are computed from the finest-grained aggregates, not raw rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    count_distinct,
    count_if,
    create_map,
    explode_outer,
    grouping_id,
    lit,
    split,
    trim,
)

from cardflow.functions.aggregates import sums, total
from cardflow.functions.labels import (
    fraud_rate,
    has_error,
    is_clean,
    is_fraud,
    is_labelled,
    is_successful,
)
from cardflow.reports.standard import aggregate_metrics

UNSPECIFIED_REASON = "(unspecified)"

# Level names keyed by grouping ID, which has one bit set for each rolled-up column.
_GEOGRAPHY_LEVELS = {0b000: "zip", 0b001: "city", 0b011: "state", 0b111: "total"}
_CUBE_LEVELS = {0b00: "both", 0b01: "channel", 0b10: "category", 0b11: "total"}


def aggregate_by_geography(transactions: DataFrame) -> DataFrame:
    """Roll up metrics by state, city and postal code, including a grand total."""
    group_keys = ["merchant_state", "merchant_city", "zip"]
    metric_columns = ["transaction_count", "sum_amount", "fraud_count"]
    return (
        aggregate_metrics(transactions, group_keys)
        .rollup(*group_keys)
        .agg(_grouping_level(_GEOGRAPHY_LEVELS), *sums(*metric_columns))
        .select("level", *group_keys, *metric_columns, fraud_rate().alias("fraud_rate"))
    )


def aggregate_by_channel_and_category(transactions: DataFrame) -> DataFrame:
    """Build a channel-by-category cube of payment, error, fraud and distinct user counts."""
    group_keys = ["use_chip", "mcc"]
    count_conditions = {
        "transaction_count": is_successful(),
        "error_count": is_clean() & has_error(),
        "fraud_count": is_fraud(),
    }
    return (
        transactions.filter(is_labelled())
        .groupBy(*group_keys, "user")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .cube(*group_keys)
        .agg(
            _grouping_level(_CUBE_LEVELS),
            *sums(*count_conditions),
            count_distinct("user").alias("user_count")
        )
        .select(
            "level",
            *group_keys,
            *count_conditions,
            "user_count",
            fraud_rate().alias("fraud_rate")
        )
    )


def aggregate_by_error_reason(transactions: DataFrame) -> DataFrame:
    """Aggregate failed payments by reason and channel; a row counts once per distinct reason."""
    reasons = array_distinct(array_remove(split(trim("errors"), " *, *"), ""))
    return (
        transactions.filter(is_labelled() & has_error())
        .withColumn("reason", explode_outer(reasons))
        .fillna({"reason": UNSPECIFIED_REASON})
        .groupBy("reason", "use_chip")
        .agg(
            count("*").alias("row_count"),
            count_if(is_fraud()).alias("fraud_count"),
            count_distinct("user").alias("user_count"),
            total("amount").alias("sum_usd"),
        )
    )


def _grouping_level(level_names: Mapping[int, str]) -> Column:
    lookup = create_map(*(lit(part) for entry in level_names.items() for part in entry))
    return lookup[grouping_id().cast("int")].alias("level")
