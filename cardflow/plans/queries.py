"""Batch jobs as named queries. Each reads a data directory and writes tables to a scratch path."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardflow.plans.backfill import backfill
from cardflow.plans.history_merge import HistoryTable
from cardflow.plans.incremental import UserMetrics
from cardflow.plans.redrive import redrive
from cardflow.plans.restatement import DailyTotals, diff_daily_totals
from cardflow.plans.star_schema import StarSchema
from cardflow.reports.standard import REPORT_KEYS, build_all_reports
from cardflow.schema import with_history_names
from cardflow.settings import DEFAULT_RATE, PROCESS_DATE
from cardflow.sources.messages import decode
from cardflow.sources.store import TransactionStore
from cardflow.sources.tables import history, messages, read_reported_history, topic
from cardflow.transactions import Period, as_transactions
from cardflow.workspace import new_scratch_path

# Two high-volume days before Christmas, then a day after the end of the history.
SINGLE_DAYS = (date(2003, 12, 19), date(2003, 12, 20), date(2005, 1, 1))

# Arrival cutoff for the messages included in the first publication of the daily totals.
FIRST_PUBLICATION = datetime(2004, 3, 1, tzinfo=UTC)

_RUN_LOG_SCHEMA = """
    process_date date, report string, published boolean, row_count bigint, transaction_total bigint
"""


def backfill_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cumulative merchant state report for every date up to `PROCESS_DATE`."""
    path = new_scratch_path(spark, "state-history")
    return backfill(
        history(spark, data_dir), "merchant_state", Period.ending(PROCESS_DATE), path
    )


def incremental_user_report(
    spark: SparkSession, data_dir: str, daily_runs: int = 3
) -> DataFrame:
    """Return per-user metrics after an initial load, daily updates and a retry of the last run."""
    transactions = history(spark, data_dir)
    metrics = UserMetrics(spark, new_scratch_path(spark, "user-figures"))
    metrics.load(transactions, PROCESS_DATE - timedelta(daily_runs))
    metrics.advance(transactions, PROCESS_DATE)
    metrics.merge_day(transactions, PROCESS_DATE)
    return with_history_names(metrics.read())


def restate_late_days(
    spark: SparkSession, data_dir: str, first_publication: datetime = FIRST_PUBLICATION
) -> DataFrame:
    """Return daily totals restated for late-arriving data, with the originally published counts."""
    feed = messages(spark, data_dir)
    is_on_time = col("arrived_at") < first_publication
    totals = DailyTotals(spark, new_scratch_path(spark, "daily-totals"))
    totals.apply(feed.filter(is_on_time))
    published = totals.read()
    totals.apply(feed.filter(~is_on_time))
    return diff_daily_totals(published, totals.read())


def merge_messages_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after upserting the feed's new transactions and label corrections."""
    table = HistoryTable(spark, new_scratch_path(spark, "history"))
    table.load(history(spark, data_dir))
    table.merge(messages(spark, data_dir))
    return with_history_names(table.read())


def bi_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and feed into a star schema; return facts with card and outlet dimensions."""
    star_schema = StarSchema(spark, new_scratch_path(spark, "star-schema"))
    star_schema.load(history(spark, data_dir), 1)
    star_schema.load(as_transactions(decode(messages(spark, data_dir))), 2)
    return star_schema.read()
