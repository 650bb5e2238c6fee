"""Named queries that run each streaming job to completion on a data directory's archived feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.models import scorecard
from cardflow.rates.lookups import get_current_rate
from cardflow.schema import TRANSACTION_COLUMNS
from cardflow.sources.messages import decode_with_raw_text
from cardflow.sources.store import TransactionStore
from cardflow.sources.tables import history, rate_pages, rate_replies, topic
from cardflow.sources.topics import JsonLinesFolder
from cardflow.streaming.alerts import HighVolumeAlerts, UseAfterFraud
from cardflow.streaming.job import LiveJob
from cardflow.streaming.live_reports import (
    ChannelFraudRate,
    HourReport,
    LagMonitor,
    MerchantReport,
)
from cardflow.streaming.replay import republish
from cardflow.streaming.retries import RetryMatches
from cardflow.streaming.screening import FraudScoring, HistoryCheck, store_user_profiles
from cardflow.streaming.sessions import CardSessions
from cardflow.workspace import new_scratch_path


def history_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history to a new JSON Lines directory and decode it as ingestion would."""
    destination = JsonLinesFolder(new_scratch_path(spark, "messages"))
    republish(history(spark, data_dir), destination)
    return decode_with_raw_text(destination.read(spark))


def stream_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming report by hour of day."""
    return _run_job_to_completion(spark, data_dir, HourReport)


def stream_merchant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant report, upserting only the merchants affected by each micro-batch."""
    return _run_job_to_completion(spark, data_dir, MerchantReport)


def stream_window_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's fraud rate over a sliding 1-hour event-time window."""
    return _run_job_to_completion(spark, data_dir, ChannelFraudRate)


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily feed health metrics: volume, unparseable messages and lateness."""
    return _run_job_to_completion(spark, data_dir, LagMonitor)


def stream_high_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and dates with five or more payments in the trailing week."""
    return _run_job_to_completion(spark, data_dir, HighVolumeAlerts)


def stream_use_after_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful payments within a week after a fraud report on the same card."""
    return _run_job_to_completion(spark, data_dir, UseAfterFraud)


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's activity, splitting on gaps longer than 30 minutes."""
    return _run_job_to_completion(spark, data_dir, CardSessions)


def stream_retry_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed payment with its first successful retry within ten minutes, if any."""
    return _run_job_to_completion(spark, data_dir, RetryMatches)


def stream_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each message for an amount above the user's historical maximum or a new merchant."""
    profiles_dir = new_scratch_path(spark, "habits")
    store_user_profiles(history(spark, data_dir), profiles_dir)
    return _run_job_to_completion(spark, data_dir, HistoryCheck, profiles_dir)


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the history and predict a fraud probability for each parseable message."""
    model_dir = new_scratch_path(spark, "fraud-model")
    scorecard.train(history(spark, data_dir)).save(model_dir)
    return _run_job_to_completion(spark, data_dir, FraudScoring, model_dir)


def _run_job_to_completion(
    spark: SparkSession, data_dir: str, job_cls: type[LiveJob], *args: str
) -> DataFrame:
    """Run a new `job_cls` instance over the entire archived feed and return its result."""
    return job_cls(spark, new_scratch_path(spark, job_cls.__name__), *args).catch_up(
        topic(data_dir)
    )
