"""Derived columns and common filters for the shared transactions DataFrame."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.labels import all_not_null
from cardflow.functions.times import moment, transaction_date
from cardflow.schema import MONTH_COLUMN
from cardflow.settings import DEFAULT_RATE, REPORT_START

MODES = ("cumulative", "single-day")


def as_transactions(df: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Add `transaction_date` and `amount_vnd` to a batch or stream with the 15 source columns."""
    return df.withColumns(
        {
            "transaction_date": transaction_date(),
            "amount_vnd": col("amount") * float(rate),
        }
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add event time as `moment` (epoch seconds) and drop rows without a valid date and time."""
    return transactions.withColumn("moment", evaluate_once(moment())).filter(
        all_not_null("moment")
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def ending(cls, process_date: date | str, mode: str = "cumulative") -> "Period":
        """Return the reporting period ending on `process_date` (a date or 'YYYY-MM-DD')."""
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
        end_date = (
            date.fromisoformat(process_date)
            if isinstance(process_date, str)
            else process_date
        )
        return cls(REPORT_START if mode == "cumulative" else end_date, end_date)

    def select(self, transactions: DataFrame) -> DataFrame:
        """Filter transactions to this period, pruning monthly partitions if present."""
        filtered = transactions.filter(self.contains())
        if MONTH_COLUMN not in transactions.columns:
            return filtered
        return filtered.filter(
            col(MONTH_COLUMN).between(self.first.replace(day=1), self.last)
        )

    def contains(self) -> Column:
        """Return a predicate matching transactions dated within this period.

        The bounds on year, month and day are redundant, but allow predicate pushdown to the
        Parquet scan even when the date itself is computed rather than stored.
        """
        predicates = [
            f"transaction_date BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        ]
        for part in ("year", "month", "day"):
            low = getattr(self.first, part)
            high = getattr(self.last, part)
            predicates.append(f"`{part}` BETWEEN {low} AND {high}")
            if low != high:
                break
        return expr(" AND ".join(predicates))
