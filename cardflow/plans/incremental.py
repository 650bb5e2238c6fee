"""Per-user metrics updated incrementally, one day at a time, without rescanning the history.

Each day is read once, so merge it only when complete. `plans/cumulative.py` also handles late data.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, struct, when

from cardflow.reports import standard
from cardflow.settings import HIGH_VOLUME_DAYS
from cardflow.sources.batch_tables import KeyedTable
from cardflow.transactions import Period


class UserMetrics:
    """Each user's error count, fraud count and peak seven-day payment count.

    Each row also stores the user's daily payment counts for the last week. That state is enough to
    update the rolling seven-day count, so a daily run never rereads old transactions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, ["user"])

    def load(self, transactions: DataFrame, through: date) -> None:
        """Initialize the table from transactions in the cumulative period ending on `through`."""
        metrics = self._initial(Period.ending(through).select(transactions), through)
        self._table.apply(metrics, through.toordinal())

    def merge_day(self, transactions: DataFrame, day: date) -> None:
        """Merge `day`'s transactions unless already merged. New days must be in ascending order."""
        if day.toordinal() not in self._table.batches():
            updates = self._changed(
                Period(day, day).select(transactions), self._table.read()
            )
            self._table.apply(updates, day.toordinal())

    def advance(self, transactions: DataFrame, through: date) -> None:
        """Update the table to `through`: run the initial load, or else merge each missing day."""
        if not (batch_ids := self._table.batches()):
            self.load(transactions, through)
            return
        last_date = date.fromordinal(batch_ids[-1])
        if through < last_date:
            raise ValueError(
                f"{self._table.path} already reaches {last_date}, past {through}"
            )
        for day_offset in range(1, (through - last_date).days + 1):
            self.merge_day(transactions, last_date + timedelta(day_offset))

    def read(self) -> DataFrame:
        """Return each user's current metrics and the date they were last updated."""
        return self._table.read().select(
            "user",
            "error_count",
            "fraud_count",
            "current_transactions_7d",
            "updated_on",
        )

    def _initial(self, transactions: DataFrame, through: date) -> DataFrame:
        is_recent = col("transaction_date") > through - timedelta(HIGH_VOLUME_DAYS)
        last_week = collect_list(
            when(is_recent, struct("transaction_date", "payment_count"))
        )
        daily_df = standard.user_days(transactions)
        metrics = standard.user_figures(
            daily_df, HIGH_VOLUME_DAYS, last_week.alias("last_week")
        )
        return metrics.withColumn("updated_on", lit(through))

    def _changed(self, day_transactions: DataFrame, existing: DataFrame) -> DataFrame:
        last_week = expr(f"""
            filter(
                array_append(
                    coalesce(known.last_week, array()), struct(transaction_date, payment_count)
                ),
                entry -> datediff(transaction_date, entry.transaction_date) < {HIGH_VOLUME_DAYS}
            )
        """)
        return (
            standard.user_days(day_transactions)
            .join(existing.select("user", struct("*").alias("known")), "user", "left")
            .withColumn("last_week", last_week)
            .withColumn(
                "week", expr("aggregate(last_week.payment_count, 0L, (a, b) -> a + b)")
            )
            .selectExpr(
                "`user`",
                "error_count + coalesce(known.error_count, 0) AS error_count",
                "fraud_count + coalesce(known.fraud_count, 0) AS fraud_count",
                "greatest(week, known.current_transactions_7d) AS current_transactions_7d",
                "last_week",
                "transaction_date AS updated_on",
            )
        )
