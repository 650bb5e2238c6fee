"""Named queries that run the business reports against a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardflow.reports import activity, breakdowns, merchants, standard, trends
from cardflow.schema import with_history_names
from cardflow.settings import PROCESS_DATE
from cardflow.sources.tables import history, read_reported_history


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with a high-volume week or above-average error or fraud counts."""
    return standard.build_user_report(read_reported_history(spark, data_dir))


def hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, fraud rate and large payments by hour of day."""
    return standard.build_hour_report(read_reported_history(spark, data_dir))


def merchant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, revenue, fraud rate and large payments by merchant."""
    return standard.build_report_by_key(
        read_reported_history(spark, data_dir), "merchant_name"
    )


def city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, revenue, fraud rate and large payments by city name."""
    return standard.build_report_by_key(
        read_reported_history(spark, data_dir), "merchant_city"
    )


def state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, revenue, fraud rate and large payments by state or foreign country."""
    return standard.build_report_by_key(
        read_reported_history(spark, data_dir), "merchant_state"
    )


def day_of_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count and revenue by day of week."""
    return standard.build_day_of_week_report(read_reported_history(spark, data_dir))


def user_error_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user error and fraud counts with the global means used by the user report."""
    return with_history_names(
        standard.compute_user_counts(read_reported_history(spark, data_dir))
    )


def user_flag_changes(spark: SparkSession, data_dir: str, days: int = 31) -> DataFrame:
    """Return the user flags raised or cleared in the `days` days up to the process date."""
    since = PROCESS_DATE - timedelta(days)
    return activity.detect_flag_changes(read_reported_history(spark, data_dir), since)


def rolling_7d_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean transaction with its user's rolling seven-day payment count."""
    return with_history_names(activity.with_rolling_count(history(spark, data_dir)))


def high_volume_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous date ranges in which each user qualified as high-volume."""
    return with_history_names(
        activity.find_high_volume_periods(history(spark, data_dir))
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first payment."""
    return activity.compute_cohort_retention(history(spark, data_dir))


def user_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying user from 1 to 5 for recency, frequency and spend (RFM)."""
    return with_history_names(activity.compute_rfm_scores(history(spark, data_dir)))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with cumulative revenue and a seven-day fraud rate."""
    return trends.build_daily_series(history(spark, data_dir))


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment count, mean amount and fraud rate for all 168 hours of the week."""
    return trends.weekday_hour_grid(history(spark, data_dir))


def merchant_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merchant revenue month over month and year over year."""
    return merchants.compute_monthly_change(history(spark, data_dir))


def merchant_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly merchant payouts, carrying forward refunds that exceed sales."""
    return merchants.compute_weekly_settlements(history(spark, data_dir))


def top_merchants_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by revenue in each state."""
    return merchants.get_top_merchants_per_state(history(spark, data_dir))


def merchant_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by revenue, with cumulative share as a measure of concentration."""
    return merchants.compute_revenue_share(history(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics by state, city and postal code, including a grand total."""
    return breakdowns.aggregate_by_geography(history(spark, data_dir))


def channel_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments, errors, fraud and users by channel and merchant category, with subtotals."""
    return breakdowns.aggregate_by_channel_and_category(history(spark, data_dir))


def error_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments by individual error reason and channel."""
    return breakdowns.aggregate_by_error_reason(history(spark, data_dir))
