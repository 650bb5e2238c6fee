"""Fraud hot spots by merchant, state and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from cardflow.functions.labels import fraud_rate, is_fraud, is_successful, all_not_null
from cardflow.functions.shares import wilson_lower_bound
from cardflow.operators.joins import lookup_join, salted_join
from cardflow.operators.ranking import compute_value_ranks
from cardflow.operators.timeline import trailing_days_window
from cardflow.reports.standard import aggregate_metrics
from cardflow.schema import CARD_KEYS
from cardflow.workspace import materialize


def rank_merchants(transactions: DataFrame) -> DataFrame:
    """Rank merchants with fraud by the Wilson lower bound of their fraud rate."""
    metrics = aggregate_metrics(
        transactions.filter(all_not_null("merchant_name")), ["merchant_name"]
    )
    fraud_count = col("fraud_count")
    lower_bound = wilson_lower_bound(
        fraud_count, fraud_count + col("transaction_count")
    )
    fraud_rates = metrics.filter(fraud_count > 0).select(
        "merchant_name",
        "transaction_count",
        "fraud_count",
        fraud_rate().alias("fraud_rate"),
        (100 * lower_bound).alias("cautious_rate"),
    )
    merchants = materialize(fraud_rates, "fraud-rates")
    ranks = compute_value_ranks(merchants, "cautious_rate").selectExpr(
        "cautious_rate", "n_total - n_before - n + 1 AS place"
    )
    return lookup_join(merchants, ranks, ["cautious_rate"]).select(
        *merchants.columns, "place"
    )


def find_compromise_points(
    transactions: DataFrame, lookback_days: int = 30, min_victims: int = 2
) -> DataFrame:
    """Find merchants that may be common points of compromise.

    A merchant qualifies if at least `min_victims` cards paid there in the `lookback_days` days
    before their first fraud.
    """
    valid_transactions = transactions.filter(
        all_not_null(*CARD_KEYS, "transaction_date")
    )
    fraud_date = when(is_fraud(), col("transaction_date"))
    card_stats = valid_transactions.groupBy(CARD_KEYS).agg(
        count("*").alias("n"), F.min(fraud_date).alias("first_fraud")
    )
    visits = valid_transactions.filter(
        is_successful() & all_not_null("merchant_name")
    ).select(*CARD_KEYS, "merchant_name", "transaction_date")
    in_lookback = datediff("first_fraud", "transaction_date").between(1, lookback_days)
    return (
        salted_join(visits, materialize(card_stats, "cards"), CARD_KEYS, "n")
        .groupBy("merchant_name", *CARD_KEYS)
        .agg(F.max(in_lookback).alias("is_victim"))
        .groupBy("merchant_name")
        .agg(
            count("*").alias("card_count"), count_if("is_victim").alias("victim_count")
        )
        .filter(col("victim_count") >= min_victims)
        .withColumn("victim_share", expr("victim_count / card_count"))
    )


def detect_spike_days(
    transactions: DataFrame,
    lookback_days: int = 28,
    factor: int = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days when a state's fraud count exceeds `factor` times its trailing daily mean.

    The mean covers the previous `lookback_days` days, excluding the current day.
    """
    lookback_window = trailing_days_window(
        ["merchant_state"], lookback_days, include_today=False
    )
    return (
        transactions.filter(is_fraud() & all_not_null("transaction_date"))
        .groupBy("merchant_state", "transaction_date")
        .agg(count("*").alias("fraud_count"))
        .withColumn(
            "prior_count", coalesce(F.sum("fraud_count").over(lookback_window), lit(0))
        )
        .filter(
            f"fraud_count >= {min_count} AND {lookback_days} * fraud_count > {factor} * prior_count"
        )
    )
