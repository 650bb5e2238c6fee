"""Match failed payments in the feed to their successful retries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cardflow.functions.labels import has_error, is_clean, all_not_null
from cardflow.functions.times import DAY, MINUTE
from cardflow.operators.joins import lookup_join
from cardflow.operators.timeline import asof_join
from cardflow.schema import CARD_KEYS
from cardflow.sources.batch_tables import AppendTable, KeyedTable
from cardflow.streaming.job import LiveJob, filter_on_time

RETRY_WINDOW_SECONDS = 10 * MINUTE

_PAYMENT_KEYS = [*CARD_KEYS, "merchant_name", "amount"]


class RetryMatches(LiveJob):
    """Match each failed payment to its first successful retry within `RETRY_WINDOW_SECONDS`, if any.

    Failures are emitted immediately and updated when a retry, or an earlier retry, arrives. A
    stream-stream join would instead produce all matching pairs and delay unmatched failures.
    """

    needs_offsets = True

    @property
    def _attempts(self) -> AppendTable:
        return self._memory("attempts", ["moment"])

    @property
    def _failures(self) -> KeyedTable:
        return self._output("failures", ["msg_offset"])

    def result(self) -> DataFrame:
        return self._failures.read().drop("_batch")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        attempts = filter_on_time(
            feed.filter(is_clean() & all_not_null(*_PAYMENT_KEYS))
        )
        projected = attempts.select(
            *_PAYMENT_KEYS, "moment", "msg_offset", has_error().alias("failed")
        )
        return projected.writeStream.foreachBatch(self._match)

    def _match(self, attempts: DataFrame, batch_id: int) -> None:
        self._attempts.apply(attempts, batch_id)
        lookback_start = (
            self._attempts.changes_since(batch_id)
            .agg(F.min("moment") - RETRY_WINDOW_SECONDS)
            .first()[0]
        )
        # Negate event times and offsets so the backward as-of join finds the next retry.
        recent_attempts = (
            self._attempts.read()
            .filter(col("moment") >= lit(lookback_start))
            .withColumn("countdown", -col("moment"))
        )
        failures = recent_attempts.filter("failed")
        retries = lookup_join(
            recent_attempts.filter("NOT failed"),
            failures.select(_PAYMENT_KEYS).distinct(),
            _PAYMENT_KEYS,
            "left_semi",
        ).selectExpr(
            *_PAYMENT_KEYS, "countdown", "-msg_offset AS negated_offset", "_batch"
        )
        retry_delay = col("countdown") - col("mark.countdown")
        updates = (
            asof_join(failures, retries, _PAYMENT_KEYS, "countdown", DAY)
            .withColumn("retry", when(retry_delay <= RETRY_WINDOW_SECONDS, col("mark")))
            .filter(f"{batch_id} IN (_batch, retry._batch)")
            .selectExpr(
                "msg_offset",
                "`user`",
                "amount",
                "-retry.negated_offset AS retry_offset",
                "countdown - retry.countdown AS wait_seconds",
            )
        )
        self._failures.apply(updates, batch_id)
