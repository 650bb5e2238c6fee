"""Incremental sessionization of card activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from cardflow.functions.aggregates import sums, total
from cardflow.functions.labels import is_fraud, is_labelled, all_not_null
from cardflow.functions.times import MINUTE
from cardflow.operators.joins import lookup_join
from cardflow.operators.timeline import aggregate_into_spans, with_session
from cardflow.schema import CARD_KEYS
from cardflow.sources.batch_tables import KeyedTable
from cardflow.streaming.job import LiveJob, filter_on_time

SESSION_GAP = 30 * MINUTE

_METRIC_COLUMNS = ["message_count", "error_count", "fraud_count", "sum_usd"]
_SESSION_KEYS = ["last", "first", *CARD_KEYS]


class CardSessions(LiveJob):
    """Sessionize each card's events, splitting on gaps longer than `SESSION_GAP` seconds.

    Each micro-batch is merged with its cards' recent sessions. A late event can extend a session
    or merge two, in which case the old rows are marked as superseded. Unlike `session_window`,
    this includes open sessions in the result and never sends all of a hot card's events to one task.
    """

    @property
    def _sessions(self) -> KeyedTable:
        return self._output("sessions", _SESSION_KEYS)

    def result(self) -> DataFrame:
        return self._current().select(
            *CARD_KEYS,
            timestamp_seconds("first").alias("started_at"),
            timestamp_seconds("last").alias("ended_at"),
            *_METRIC_COLUMNS,
        )

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        events = filter_on_time(feed.filter(is_labelled() & all_not_null(*CARD_KEYS)))
        projected = events.select(*CARD_KEYS, "moment", "amount", "errors", "is_fraud")
        return projected.writeStream.foreachBatch(self._merge)

    def _merge(self, events: DataFrame, batch_id: int) -> None:
        agg_exprs = [count("*"), count("errors"), count_if(is_fraud()), total("amount")]
        metrics = (expr.alias(name) for expr, name in zip(agg_exprs, _METRIC_COLUMNS))
        spans = aggregate_into_spans(
            events, CARD_KEYS, "moment", SESSION_GAP, *metrics
        ).drop("slot")
        if not self._sessions.batches():
            self._sessions.apply(_merge_sessions(spans), batch_id)
            return

        spans = self._staged(spans)
        lookback_start = spans.agg(F.min("first") - SESSION_GAP).first()[0]
        recent_sessions = (
            self._current()
            .filter(col("last") >= lit(lookback_start))
            .select(spans.columns)
        )
        existing = lookup_join(
            recent_sessions, spans.select(CARD_KEYS).distinct(), CARD_KEYS, "left_semi"
        )
        merged = _merge_sessions(spans.unionByName(existing))
        superseded = existing.join(merged, _SESSION_KEYS, "left_anti").withColumn(
            "superseded", lit(True)
        )
        updates = merged.join(existing, [*_SESSION_KEYS, "message_count"], "left_anti")
        self._sessions.apply(updates.unionByName(superseded), batch_id)

    def _current(self) -> DataFrame:
        return self._sessions.read().filter("NOT superseded")


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return (
        with_session(spans, CARD_KEYS, SESSION_GAP)
        .groupBy(*CARD_KEYS, col("session").alias("first"))
        .agg(F.max("last").alias("last"), *sums(*_METRIC_COLUMNS))
        .withColumn("superseded", lit(False))
    )
