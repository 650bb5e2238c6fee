"""Named queries that run the approximate aggregations against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.sketches import estimates
from cardflow.sketches.active_cards import estimate_active_cards, store_daily_sketches
from cardflow.sources.tables import history
from cardflow.workspace import new_scratch_path


def approx_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles for use as per-state large-payment thresholds."""
    return estimates.estimate_state_quantiles(history(spark, data_dir))


def approx_merchant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paying users per merchant."""
    return estimates.estimate_merchant_users(history(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, merchants and cities with at least 0.5% of all labelled transactions."""
    return estimates.find_heavy_hitters(history(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active cards over 1, 7 and 30 days from stored daily sketches."""
    sketch_dir = new_scratch_path(spark, "card-sketches")
    store_daily_sketches(history(spark, data_dir), sketch_dir)
    return estimate_active_cards(spark, sketch_dir)
