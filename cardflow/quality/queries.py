"""The data-quality jobs as named queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.quality import coverage, feed, intake, merchant_names
from cardflow.quality.history import dedupe, find_location_conflicts, profile_columns
from cardflow.schema import FIELD_NAMES
from cardflow.settings import DEFAULT_RATE, PROCESS_DATE
from cardflow.sources.messages import decode
from cardflow.sources.store import TransactionStore
from cardflow.sources.tables import (
    csv_lines,
    history,
    messages,
    read_reported_history,
    topic,
)
from cardflow.transactions import Period
from cardflow.workspace import new_scratch_path


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived messages into typed columns, keeping and flagging malformed ones."""
    return decode(messages(spark, data_dir)).select(
        "msg_offset", "readable", *FIELD_NAMES
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per CSV file, and quarantine the rejected ones."""
    return intake.validate_files(
        csv_lines(spark, data_dir), new_scratch_path(spark, "rejected-lines")
    )


def csv_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day that are in the files but not on the topic, or vice versa."""
    return intake.reconcile(csv_lines(spark, data_dir), messages(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys that producers send, including those ingestion silently ignores."""
    return feed.profile_payload_keys(messages(spark, data_dir))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of transactions received, by days of delay."""
    return feed.compute_completeness(messages(spark, data_dir))


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions sent as both clean and fraud, which the reports double-count."""
    return feed.find_label_corrections(messages(spark, data_dir))


def transaction_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for each column of the history."""
    return profile_columns(history(spark, data_dir))


def postal_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List city/state pairs that conflict with their postal code, with its most frequent pair."""
    return find_location_conflicts(history(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a new folder without the exact duplicates caused by resends."""
    return dedupe(history(spark, data_dir), new_scratch_path(spark, "deduplicated"))


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down stored rows by outcome for each report, to explain why report totals differ."""
    return coverage.compute_report_coverage(
        history(spark, data_dir), Period.ending(PROCESS_DATE)
    )


def fraud_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants, cities and states missing from the reports because they only have fraud."""
    return coverage.find_fraud_only_keys(read_reported_history(spark, data_dir))


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names that differ in case, whitespace or Unicode form to one canonical spelling."""
    return merchant_names.map_spelling_variants(history(spark, data_dir))


def merchant_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names to businesses across store numbers, cities, legal suffixes and typos."""
    return merchant_names.resolve_businesses(history(spark, data_dir))
