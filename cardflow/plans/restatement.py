"""Daily totals that are published early and restated when late messages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cardflow.functions.aggregates import total
from cardflow.functions.labels import is_successful, all_not_null
from cardflow.operators.timeline import build_date_pruning_filter
from cardflow.sources.batch_tables import KeyedTable
from cardflow.sources.messages import decode
from cardflow.transactions import as_transactions


class DailyTotals:
    """A persisted table of successful payment totals per transaction date.

    It is backed by a ledger with one narrow row per message offset. Totals are recomputed from the
    ledger rather than incremented, so replayed or overlapping batches are not double-counted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = KeyedTable(
            spark, f"{path}/ledger", ["transaction_date", "msg_offset"]
        )
        self._totals = KeyedTable(spark, f"{path}/totals", ["transaction_date"])

    def apply(self, messages: DataFrame) -> None:
        """Upsert new payments into the ledger and recompute totals for the affected dates only."""
        payments = as_transactions(decode(messages)).filter(
            is_successful() & all_not_null("transaction_date")
        )
        batch_id = self._ledger.next_batch()
        self._ledger.apply(
            payments.select("transaction_date", "msg_offset", "amount_vnd"), batch_id
        )

        # This also picks up a batch whose run failed between the two writes.
        affected_dates_filter = build_date_pruning_filter(
            self._ledger.changes_since(self._totals.next_batch())
        )
        totals = (
            self._ledger.read()
            .filter(affected_dates_filter)
            .groupBy("transaction_date")
            .agg(
                count("*").alias("transaction_count"),
                total("amount_vnd").alias("sum_amount"),
            )
        )
        self._totals.apply(totals, batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals, unaffected by later batches."""
        return self._totals.read().drop("_batch")


def diff_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of the totals, marking each date 'new', 'restated' or 'unchanged'."""
    previous_counts = before.selectExpr(
        "transaction_date", "transaction_count AS count_before"
    )
    return after.join(previous_counts, "transaction_date", "left").selectExpr(
        "transaction_date",
        "coalesce(count_before, 0) AS count_before",
        "transaction_count",
        "sum_amount",
        """CASE WHEN count_before IS NULL THEN 'new'
                WHEN count_before = transaction_count THEN 'unchanged'
                ELSE 'restated' END AS status""",
    )
