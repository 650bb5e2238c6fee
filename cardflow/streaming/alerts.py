"""Streaming alerts. Each alert is stored once and updated if late-arriving data changes it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from cardflow.functions.labels import (
    is_clean,
    is_fraud,
    is_successful_or_fraud,
    all_not_null,
)
from cardflow.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from cardflow.operators.joins import lookup_join
from cardflow.operators.timeline import (
    asof_join,
    build_date_pruning_filter,
    trailing_days_window,
)
from cardflow.schema import CARD_KEYS
from cardflow.settings import HIGH_VOLUME_COUNT, HIGH_VOLUME_DAYS
from cardflow.sources.batch_tables import AppendTable, KeyedTable
from cardflow.streaming.job import LiveJob

# How long after a fraud report payments on the same card trigger an alert.
ALERT_WINDOW_MICROS = 168 * HOUR * MICROS_PER_SECOND


class HighVolumeAlerts(LiveJob):
    """Flag payment dates where a user has at least `HIGH_VOLUME_COUNT` payments in the past week.

    Each micro-batch appends its counts per user and date, then recomputes the affected rolling
    windows. This only needs the stored counts for the batch's users within a week of its dates.
    """

    @property
    def _counts(self) -> AppendTable:
        return self._memory("counts", ["transaction_date"])

    @property
    def _alerts(self) -> KeyedTable:
        return self._output("alerts", ["transaction_date", "user"])

    def result(self) -> DataFrame:
        return self._alerts.read().drop("_batch")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        payments = feed.filter(
            is_clean() & all_not_null("user", "transaction_date", "amount")
        )
        return payments.select("user", "transaction_date").writeStream.foreachBatch(
            self._count
        )

    def _count(self, payments: DataFrame, batch_id: int) -> None:
        group_keys = ["user", "transaction_date"]
        self._counts.apply(
            payments.groupBy(group_keys).agg(count("*").alias("n")), batch_id
        )
        new_counts = self._counts.changes_since(batch_id)
        counts_in_range = self._counts.read().filter(
            build_date_pruning_filter(new_counts, reach=HIGH_VOLUME_DAYS - 1)
        )
        rolling_window = trailing_days_window(["user"], HIGH_VOLUME_DAYS)
        alerts = (
            lookup_join(
                counts_in_range,
                new_counts.select("user").distinct(),
                ["user"],
                "left_semi",
            )
            .groupBy(group_keys)
            .agg(F.sum("n").alias("n"), F.max("_batch").alias("_batch"))
            .select(
                *group_keys,
                F.sum("n").over(rolling_window).alias("transactions_in_7d"),
                F.max("_batch").over(rolling_window).alias("last_change"),
            )
            .filter(
                f"last_change = {batch_id} AND transactions_in_7d >= {HIGH_VOLUME_COUNT}"
            )
        )
        self._alerts.apply(alerts.drop("last_change"), batch_id)


class UseAfterFraud(LiveJob):
    """Flag successful payments arriving within `ALERT_WINDOW_MICROS` after a card's fraud report.

    Matching uses arrival time, but the topic is only roughly ordered by it. Payments are therefore
    also kept in state, so an out-of-order report still flags payments that were processed before it.
    """

    needs_offsets = True

    @property
    def _events(self) -> AppendTable:
        return self._memory("events", ["is_report", "arrival"])

    @property
    def _alerts(self) -> KeyedTable:
        return self._output("alerts", ["msg_offset"])

    def result(self) -> DataFrame:
        return self._alerts.read().drop("_batch")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        events = feed.filter(
            is_successful_or_fraud() & all_not_null(*CARD_KEYS)
        ).select(
            *CARD_KEYS,
            "msg_offset",
            "amount",
            unix_micros("arrived_at").alias("arrival"),
            is_fraud().alias("is_report"),
        )
        return events.writeStream.foreachBatch(self._check)

    def _check(self, events: DataFrame, batch_id: int) -> None:
        self._events.apply(events, batch_id)
        min_arrival = lit(
            self._events.changes_since(batch_id).agg(F.min("arrival")).first()[0]
        )
        stored_events = self._events.read()
        # A fraud report takes effect one microsecond after it arrives.
        fraud_reports = (
            stored_events.filter(
                col("is_report") & (col("arrival") >= min_arrival - ALERT_WINDOW_MICROS)
            )
            .withColumn("arrival", col("arrival") + 1)
            .select(*CARD_KEYS, "arrival", "msg_offset", "_batch")
        )
        payments = stored_events.filter(
            ~col("is_report") & (col("arrival") >= min_arrival)
        )
        candidates = lookup_join(
            payments, fraud_reports.select(CARD_KEYS).distinct(), CARD_KEYS, "left_semi"
        )
        alerts = (
            asof_join(
                candidates,
                fraud_reports,
                CARD_KEYS,
                "arrival",
                MINUTE * MICROS_PER_SECOND,
            )
            .filter(
                f"arrival - mark.arrival < {ALERT_WINDOW_MICROS} AND {batch_id} IN (_batch, mark._batch)"
            )
            .select(
                "msg_offset",
                *CARD_KEYS,
                "amount",
                col("mark.msg_offset").alias("fraud_offset"),
            )
        )
        self._alerts.apply(alerts, batch_id)
