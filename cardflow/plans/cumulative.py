"""Incremental updates of the six cumulative reports, reading only the store's new files.

Progress is tracked by file rather than by date, so late-arriving rows are always counted.
"""

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cardflow.concurrency import map_concurrently
from cardflow.functions.aggregates import sums
from cardflow.functions.labels import is_clean
from cardflow.operators.timeline import build_date_pruning_filter
from cardflow.reports import standard
from cardflow.schema import TRANSACTION_COLUMNS
from cardflow.settings import HIGH_VOLUME_DAYS
from cardflow.sources import files
from cardflow.sources.batch_tables import AppendTable, KeyedTable
from cardflow.sources.catalog import ReportCatalog
from cardflow.sources.store import (
    COMPACTION,
    ERASURE,
    TransactionStore,
    get_segment_kind,
)
from cardflow.transactions import Period

_AGGREGATE_KEYS = [*standard.OUTLET_KEYS, *standard.TIME_KEYS]


class _Run(NamedTuple):
    """A run log entry: the process date, the files to `read` and the files marked as `covered`."""

    through: str
    read: list[str]
    covered: list[str]


def update_cumulative_reports(
    spark: SparkSession, store: TransactionStore, folder: str, through: date
) -> dict[str, DataFrame]:
    """Update the aggregates in `folder` to a process date and return the six cumulative reports.

    The aggregates are fully recomputed in a new subdirectory after an erasure, or if a file was
    compacted and deleted before any run had read it.
    """
    current = store.current_files(spark)
    replaced = store.replaced_files(spark)
    ingested = {
        n
        for n in current | replaced
        if get_segment_kind(n) not in (COMPACTION, ERASURE)
    }
    erasures = set(store.segments(spark, ERASURE))

    version = int(max(files.list_names(spark, folder), default=0))
    tables = _AggregateTables(spark, store, f"{folder}/{version:06d}")
    runs = tables.runs()
    unprocessed = (ingested | erasures).difference(*(run.covered for run in runs))
    has_missing_files = any(
        not files.exists(spark, store.path(name)) for name in unprocessed & replaced
    )
    if runs and not has_missing_files and not unprocessed & erasures:
        if str(through) < runs[-1].through:
            raise ValueError(
                f"{folder} already reaches {runs[-1].through}, past {through}"
            )
        tables.finish()
        tables.begin(_Run(str(through), sorted(unprocessed), sorted(unprocessed)))
    else:
        tables = _AggregateTables(spark, store, f"{folder}/{version + 1:06d}")
        tables.begin(_Run(str(through), sorted(current), sorted(ingested | erasures)))
    tables.finish()
    return tables.reports()


def run_cumulative_update(
    store: TransactionStore, folder: str, catalog: ReportCatalog, through: date
) -> bool:
    """Update and publish the reports. Do nothing and return False if no clean row is in range."""
    spark = catalog.spark
    if Period.ending(through).select(store.read(spark)).filter(is_clean()).isEmpty():
        return False
    catalog.publish(update_cumulative_reports(spark, store, folder, through))
    return True


class _AggregateTables:
    """The reports' aggregate tables, with a write-ahead log so an interrupted run can resume."""

    def __init__(
        self, spark: SparkSession, store: TransactionStore, folder: str
    ) -> None:
        self._spark = spark
        self._store = store
        self._folder = folder
        self._days = AppendTable(spark, f"{folder}/user-days", ["transaction_date"])
        self._users = KeyedTable(spark, f"{folder}/users", ["user"])
        self._tallies = KeyedTable(spark, f"{folder}/tallies", _AGGREGATE_KEYS)

    def runs(self) -> list[_Run]:
        folder = f"{self._folder}/runs"
        names = (
            name for name in files.list_names(self._spark, folder) if name.isdigit()
        )
        return [
            _Run(*json.loads(files.read_text(self._spark, f"{folder}/{n}")))
            for n in names
        ]

    def begin(self, run: _Run) -> None:
        path = f"{self._folder}/runs/{len(self.runs()):06d}"
        files.write_text(self._spark, path, json.dumps(run))

    def finish(self) -> None:
        """Apply the latest run idempotently, deferring rows past its date to the next run."""
        *previous_runs, run = self.runs()
        batch_id = len(previous_runs)
        if self._users.has_applied(batch_id) and self._tallies.has_applied(batch_id):
            return
        df = self._store.read_files(self._spark, run.read).select(TRANSACTION_COLUMNS)
        if previous_runs:
            deferred_path = f"{self._folder}/waiting/{batch_id - 1}"
            df = df.union(self._spark.read.schema(df.schema).parquet(deferred_path))
        period = Period.ending(run.through)
        deferred = df.filter(col("transaction_date") > period.last)
        deferred.write.parquet(f"{self._folder}/waiting/{batch_id}", mode="overwrite")
        steps = [self._add_to_users, self._add_to_tallies]
        map_concurrently(
            self._spark, steps, lambda step: step(period.select(df), batch_id)
        )

    def reports(self) -> dict[str, DataFrame]:
        users, aggregates = (
            table.read().drop("_batch") for table in (self._users, self._tallies)
        )
        return {
            "user": standard.user_flags(users),
            **standard.build_reports_from_aggregates(aggregates),
        }

    def _add_to_users(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the per-user metrics.

        Counts only increase, so a user's seven-day peak is either the previous peak or comes from
        a window that contains a changed day.
        """
        self._days.apply(standard.user_days(df), batch_id)
        user_days = self._days.changes_since(batch_id)
        if batch_id > 0:
            in_range = self._days.read().filter(
                build_date_pruning_filter(user_days, reach=HIGH_VOLUME_DAYS - 1)
            )
            user_days = in_range.join(
                user_days.select("user").distinct(), "user", "left_semi"
            )
        is_new = (col("_batch") == batch_id).cast("int")
        incident_cols = ("error_count", "fraud_count")
        daily_df = user_days.groupBy("user", "transaction_date").agg(
            *sums("payment_count"),
            *(F.sum(is_new * col(name)).alias(name) for name in incident_cols),
        )
        metrics = standard.user_figures(daily_df)
        if batch_id > 0:
            existing = (
                self._users.read()
                .join(metrics, "user", "left_semi")
                .select(metrics.columns)
            )
            peak = F.max("current_transactions_7d").alias("current_transactions_7d")
            metrics = (
                metrics.union(existing).groupBy("user").agg(*sums(*incident_cols), peak)
            )
        self._users.apply(metrics, batch_id)

    def _add_to_tallies(self, df: DataFrame, batch_id: int) -> None:
        updates = standard.compute_shared_aggregates(df)
        if batch_id > 0:
            join_key = struct(*_AGGREGATE_KEYS).alias("key")
            existing = self._tallies.read().select("*", join_key)
            matched = existing.join(updates.select(join_key), "key", "left_semi")
            combined = updates.union(matched.select(updates.columns))
            updates = combined.groupBy(_AGGREGATE_KEYS).agg(
                *sums(*standard.METRIC_COLUMNS)
            )
        self._tallies.apply(updates, batch_id)
