"""Daily, weekly and monthly active card estimates from one stored sketch per day.

A Theta sketch retains the smallest hashes it has seen, so it is unaffected by row order and
duplicates. The sketch for a date range is the union of its daily sketches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    xxhash64,
)

from cardflow.functions.labels import is_successful, all_not_null
from cardflow.operators.timeline import split_into_overlapping_blocks
from cardflow.schema import CARD_KEYS

# 8,192 hashes: at most 64 KiB per day, with a standard error of 1.1%.
LG_NOMINAL_ENTRIES = 13


def store_daily_sketches(transactions: DataFrame, folder: str) -> None:
    """Append one sketch per date of the cards with successful payments to `folder`.

    New dates and late-arriving rows can be appended at any time. Reprocessing the same rows does
    not change the estimates.
    """
    sketches_df = (
        transactions.filter(
            is_successful() & all_not_null(*CARD_KEYS, "transaction_date")
        )
        .groupBy("transaction_date")
        .agg(theta_sketch_agg(xxhash64(*CARD_KEYS), LG_NOMINAL_ENTRIES).alias("cards"))
    )
    sketches_df.write.parquet(folder, mode="append")


def estimate_active_cards(
    spark: SparkSession, folder: str, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct active cards over the trailing windows ending on each stored date."""
    daily_df = (
        spark.read.schema("transaction_date date, cards binary")
        .parquet(folder)
        .groupBy("transaction_date")
        .agg(theta_union_agg("cards", LG_NOMINAL_ENTRIES).alias("cards"))
        .withColumn("day", unix_date("transaction_date"))
    )
    block_window = Window.partitionBy("block").orderBy("day")
    sketch_union = theta_union_agg("cards", LG_NOMINAL_ENTRIES)
    estimates = {
        f"cards_{days}d": theta_sketch_estimate(
            sketch_union.over(block_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    blocks_df = split_into_overlapping_blocks(daily_df, "day", max(window_days))
    return (
        blocks_df.withColumns(estimates)
        .filter("is_own")
        .select("transaction_date", *estimates)
    )
