"""Reports maintained incrementally by streaming aggregations."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds, window
from pyspark.sql.streaming import DataStreamWriter

from cardflow.functions.labels import fraud_rate
from cardflow.functions.times import DAY, HOUR, MICROS_PER_SECOND, moment, utc_date
from cardflow.reports import standard
from cardflow.sources.batch_tables import KeyedTable
from cardflow.streaming.job import LiveJob, lag_micros, filter_on_time


class StreamingReport(LiveJob):
    """A streaming aggregation that upserts each micro-batch's updated rows into a table.

    State holds one row per report row, and each batch is partially aggregated before the shuffle.
    """

    keys: tuple[str, ...]

    @property
    def _report(self) -> KeyedTable:
        return self._output("report", self.keys)

    def result(self) -> DataFrame:
        return self._report.read().drop("_batch")

    @abstractmethod
    def _aggregate(self, feed: DataFrame) -> DataFrame:
        """Build the report's streaming aggregation."""

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(feed)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        if not self._report.apply(updates, batch_id):
            # The batch is already committed, but must still be executed to advance the state store.
            updates.write.format("noop").mode("append").save()


class HourReport(StreamingReport):
    """Aggregate messages by hour of day across all dates."""

    keys = ("hour",)

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        return standard.build_hour_report(feed)


class MerchantReport(StreamingReport):
    """Aggregate by merchant. Fraud is held in state until the merchant's first payment arrives."""

    keys = ("merchant_name",)

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        return standard.build_report_by_key(feed, "merchant_name")


class ChannelFraudRate(StreamingReport):
    """Compute the fraud rate per channel over 1-hour event-time windows sliding every 15 minutes.

    State grows by only 96 rows per channel per day, so windows never need to be evicted.
    """

    keys = ("window_start", "use_chip")

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        sliding_window = window(timestamp_seconds("moment"), "1 hour", "15 minutes")
        return standard.aggregate_metrics(
            filter_on_time(feed), [sliding_window, "use_chip"]
        ).select(
            col("window.start").alias("window_start"),
            "use_chip",
            "transaction_count",
            "fraud_count",
            fraud_rate().alias("fraud_rate"),
        )


class LagMonitor(StreamingReport):
    """Track total, unparseable, early and late message counts and maximum lag per arrival date."""

    keys = ("arrival_date",)

    def _aggregate(self, feed: DataFrame) -> DataFrame:
        lag = col("lag")
        return (
            feed.withColumn("moment", moment())
            .withColumn("lag", lag_micros())
            .groupBy(utc_date("arrived_at").alias("arrival_date"))
            .agg(
                count("*").alias("message_count"),
                count_if(~col("readable")).alias("unreadable_count"),
                count(lag).alias("timed_count"),
                count_if(lag < 0).alias("early_count"),
                count_if(lag > HOUR * MICROS_PER_SECOND).alias("late_1h_count"),
                count_if(lag > DAY * MICROS_PER_SECOND).alias("late_24h_count"),
                (F.max(lag) / MICROS_PER_SECOND).alias("max_lag_seconds"),
            )
        )
