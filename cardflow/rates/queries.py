"""Named queries that run the exchange-rate jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.rates import dated, lookups
from cardflow.schema import with_history_names
from cardflow.sources.tables import history, rate_pages, rate_replies


def fx_rate_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the USD rate for each lookup and report which fallback supplied it."""
    return lookups.resolve_rates(
        rate_replies(spark, data_dir), rate_pages(spark, data_dir)
    )


def fx_page_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the selling rate of each currency from every saved bank page."""
    return lookups.parse_page_rates(rate_pages(spark, data_dir))


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rate per calendar day, with its age and that day's failed lookups."""
    return dated.build_daily_rates(rate_replies(spark, data_dir))


def convert_at_dated_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert clean transactions to VND using the rate as of each transaction's time."""
    converted_df = dated.convert_at_asof_rate(
        history(spark, data_dir), rate_replies(spark, data_dir)
    )
    return with_history_names(converted_df)


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue error caused by the reports' fixed exchange rate."""
    return dated.compute_monthly_revaluation(
        history(spark, data_dir), rate_replies(spark, data_dir)
    )


def fx_fallback_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate error from falling back to the bank page or a default rate."""
    return dated.compute_fallback_errors(
        rate_replies(spark, data_dir), rate_pages(spark, data_dir)
    )
