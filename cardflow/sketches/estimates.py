"""Ad hoc estimates: quantiles, distinct user counts and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from cardflow.functions.labels import is_labelled, is_successful, all_not_null

HEAVY_HITTER_COLUMNS = {
    "user": "user",
    "merchant": "merchant_name",
    "city": "merchant_city",
}

# Limits the broadcast size: the heavy-hitter candidate count per column grows with 1 / share.
MIN_SHARE = 0.0002


def estimate_state_quantiles(
    transactions: DataFrame,
    per_milles: Sequence[int] = (500, 900, 950, 990),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of successful VND amounts by state, with rank error <= 1 / `accuracy`."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    return (
        transactions.filter(is_successful() & all_not_null("amount_vnd"))
        .groupBy("merchant_state")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("amount_vnd", probabilities, accuracy).alias("threshold"),
        )
        .withColumn("per_mille", lit(list(per_milles)))
        .select(
            "merchant_state",
            "amount_count",
            inline(arrays_zip("per_mille", "threshold")),
        )
        .select("merchant_state", "per_mille", "amount_count", "threshold")
    )


def estimate_merchant_users(
    transactions: DataFrame, lg_nominal_entries: int = 12
) -> DataFrame:
    """Return the payment count and approximate distinct user count for each merchant.

    The Theta sketch is exact up to 2 ** `lg_nominal_entries` users, with a standard error of 1.6%
    beyond that by default. It uses very little memory for the many small merchants.
    """
    user_estimate = theta_sketch_estimate(
        theta_sketch_agg(xxhash64("user"), lg_nominal_entries)
    )
    return (
        transactions.filter(is_successful() & all_not_null("merchant_name", "user"))
        .groupBy("merchant_name")
        .agg(
            count("*").alias("transaction_count"), user_estimate.alias("user_estimate")
        )
    )


def find_heavy_hitters(transactions: DataFrame, share: float = 0.005) -> DataFrame:
    """Find users, merchants and cities that account for at least `share` of all labelled rows.

    The first scan finds a few hundred candidates with a frequent-items sketch, which has no false
    negatives. The second scan counts only those, so long-tail keys are never shuffled.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1")
    dimensions = list(HEAVY_HITTER_COLUMNS)
    labelled_df = transactions.filter(is_labelled())
    dimensions_df = labelled_df.select(*HEAVY_HITTER_COLUMNS.values()).toDF(*dimensions)
    candidates_df = (
        dimensions_df.freqItems(dimensions, share / 2)
        .toDF(*dimensions)
        .unpivot([], dimensions, "dimension", "items")
        .select(
            "dimension", explode("items").alias("item"), lit(True).alias("is_candidate")
        )
    )
    # Group non-candidates under null so that each dimension's counts sum to the total row count.
    return (
        dimensions_df.unpivot([], dimensions, "dimension", "item")
        .join(broadcast(candidates_df), ["dimension", "item"], "left")
        .groupBy("dimension", when(col("is_candidate"), col("item")).alias("item"))
        .agg(count("*").alias("count_estimate"))
        .withColumn(
            "total_count", F.sum("count_estimate").over(Window.partitionBy("dimension"))
        )
        .filter(
            all_not_null("item") & (col("count_estimate") / col("total_count") >= share)
        )
    )
