"""The Parquet store written by the streaming ingest and batch loads, and read by the reports.

The ingest appends to `data`, `fraud` and `quarantine` under the store's root. Readers of a
streaming sink see only that stream's files, so each batch job writes its own set of folders, called
a segment. A segment becomes visible once its commit marker, listing the files it replaces, exists.
Nothing is modified or deleted in place. One batch job may write at a time, alongside the ingest.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    lit,
    spark_partition_id,
    substring_index,
)

from cardflow.concurrency import map_concurrently
from cardflow.functions.labels import is_clean, is_fraud
from cardflow.functions.money import finite_or_null
from cardflow.functions.times import month_start, padded_time, transaction_date
from cardflow.schema import FIELD_SCHEMA, MONTH_COLUMN, QUARANTINE_SCHEMA
from cardflow.sources import files
from cardflow.sources.topics import Writer
from cardflow.workspace import switched_on

CLEAN_FOLDER = "data"
FRAUD_FOLDER = "fraud"
QUARANTINE_FOLDER = "quarantine"
TRANSACTION_FOLDERS = (CLEAN_FOLDER, FRAUD_FOLDER)
SEGMENTS = "segments"

# Segment kinds that only rewrite existing transactions and add no new ones.
COMPACTION = "compaction"
ERASURE = "erasure"

# A load is shuffled by month only if its files would otherwise average fewer rows than this.
MIN_ROWS_PER_FILE = 25_000
# Target number of rows per file for compaction.
ROWS_PER_FILE = 500_000
# Maximum open file writers per task, one per month. Beyond this, the task falls back to sorting.
OPEN_MONTHS = 32

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MARKER = "_replaces"
_STORED_SCHEMA = (
    f"{FIELD_SCHEMA}, transaction_date date, amount_vnd double, msg_offset bigint"
)
# Matches a file name relative to the store root. Groups: folder path (1) and segment kind (2).
_FILE_NAME_PATTERN = re.compile(rf"((?:{SEGMENTS}/([^/]+)-[0-9a-f]+/)?[^/]+)/")

# Partitions and sorts transactions before a write. The input already has the month column.
Layout = Callable[[DataFrame], DataFrame]


def prepare_clean_rows(transactions_df: DataFrame) -> DataFrame:
    """Select clean rows for storage, keeping `amount_vnd` and padding times to include seconds."""
    return transactions_df.filter(is_clean()).withColumn("time", padded_time())


def prepare_fraud_rows(transactions_df: DataFrame) -> DataFrame:
    """Select fraud rows for storage, keeping the transaction date but dropping `amount_vnd`."""
    return transactions_df.filter(is_fraud()).drop("amount_vnd")


def sort_partitions_by_date(df: DataFrame) -> DataFrame:
    """Sort each partition by date. Use this layout when the data is already well partitioned."""
    return df.sortWithinPartitions(MONTH_COLUMN, "transaction_date")


def gathered_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month and sort by date, giving evenly sized files at the cost of a shuffle."""
    return sort_partitions_by_date(df.hint("rebalance", MONTH_COLUMN))


def get_segment_kind(file_name: str) -> str | None:
    """Return the kind of segment containing a file, or None if the ingest wrote it."""
    return _FILE_NAME_PATTERN.match(file_name)[2]


@dataclass(frozen=True)
class TransactionStore:
    """The clean and fraud transactions under `root`. Rows from a topic keep their `msg_offset`.

    Writes are partitioned by month, so runs over a few days can prune the other months. Disable
    `by_month` only to keep ingesting into unpartitioned folders. Readers support both layouts.
    """

    root: str
    by_month: bool = True

    def path(self, name: str) -> str:
        """Return the full path of a folder or file in the store."""
        return f"{self.root}/{name}"

    def clean(self, spark: SparkSession) -> DataFrame:
        """Read the clean transactions, failing fast if there is no clean folder."""
        return self.located(spark, [CLEAN_FOLDER]).drop("folder", "file")

    def fraud(self, spark: SparkSession) -> DataFrame:
        """Read the fraud transactions."""
        return self.located(spark, [FRAUD_FOLDER]).drop("folder", "file")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Read the messages quarantined during ingest, each with its `reason`."""
        return self.located(spark, [QUARANTINE_FOLDER]).drop("folder", "file")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored transactions, each with its source `folder`."""
        return self.located(spark).drop("file")

    def located(
        self, spark: SparkSession, folders: Sequence[str] = TRANSACTION_FOLDERS
    ) -> DataFrame:
        """Read the current rows in `folders`, each with its source `folder` and `file`."""
        replaced_files = self.replaced_files(spark)
        replaced_by_folder = _group_by_folder(replaced_files)
        dfs = []
        for folder in self._folders(spark, folders):
            if folder not in replaced_by_folder:
                dfs.append(self._scan(spark, folder, [folder]))
            elif current_files := self._files_in(spark, folder) - replaced_files:
                dfs.append(self._scan(spark, folder, current_files))
        return reduce(DataFrame.unionByName, dfs or [self._scan(spark, folders[0], [])])

    def read_files(self, spark: SparkSession, file_names: Collection[str]) -> DataFrame:
        """Read the given store files, tagging each row with its source `folder`."""
        files_by_folder = _group_by_folder(file_names) or {CLEAN_FOLDER: []}
        dfs = (
            self._scan(spark, folder, folder_files)
            for folder, folder_files in files_by_folder.items()
        )
        return reduce(DataFrame.unionByName, dfs).drop("file")

    def read_by_month(
        self, spark: SparkSession, file_names: Collection[str]
    ) -> DataFrame:
        """Like `read_files`, but colocate each month's rows in as few partitions as needed.

        Large months are already partitioned on disk, so their files are simply coalesced. Only
        small months and unpartitioned files are shuffled.
        """
        files_by_month = defaultdict(list)
        for name in file_names:
            files_by_month[tuple(name.split("/")[-3:-1])].append(name)
        subfolder = concat(lit(f"{MONTH_COLUMN}="), col(MONTH_COLUMN).cast("string"))
        counts_df = (
            self.read_files(spark, file_names).groupBy("folder", subfolder).count()
        )
        dfs = [
            self.read_files(spark, files_by_month.pop((folder, month))).coalesce(
                row_count // ROWS_PER_FILE + 1
            )
            for folder, month, row_count in counts_df.filter(
                col("count") >= ROWS_PER_FILE
            ).collect()
            if (folder, month) in files_by_month
        ]
        if (
            remaining_files := [
                name for month_files in files_by_month.values() for name in month_files
            ]
        ) or not dfs:
            dfs.append(
                self.read_files(spark, remaining_files).hint("rebalance", MONTH_COLUMN)
            )
        return reduce(DataFrame.unionByName, dfs)

    def current_files(self, spark: SparkSession) -> set[str]:
        """Return the names of the files visible to `read`."""
        folders = self._folders(spark, TRANSACTION_FOLDERS)
        all_files = set().union(*(self._files_in(spark, folder) for folder in folders))
        return all_files - self.replaced_files(spark)

    def replaced_files(self, spark: SparkSession) -> set[str]:
        """Return the names of the files replaced by committed segments."""
        markers = (
            self.path(f"{segment}/{_MARKER}") for segment in self.segments(spark)
        )
        return {
            name
            for marker in markers
            for name in files.read_text(spark, marker).splitlines()
        }

    def segments(self, spark: SparkSession, kind: str | None = None) -> list[str]:
        """Return the names of the committed segments, optionally filtered by `kind`."""
        names = files.list_names(spark, self.path(SEGMENTS))
        candidates = (
            f"{SEGMENTS}/{n}" for n in names if kind in (None, n.rpartition("-")[0])
        )
        return [
            name
            for name in candidates
            if files.exists(spark, self.path(f"{name}/{_MARKER}"))
        ]

    def obsolete_paths(self, spark: SparkSession) -> list[str]:
        """List replaced files and uncommitted segments, safe to delete while no batch job runs."""
        all_segments = {
            f"{SEGMENTS}/{name}"
            for name in files.list_names(spark, self.path(SEGMENTS))
        }
        names = self.replaced_files(spark) | all_segments - set(self.segments(spark))
        return [
            path for path in map(self.path, sorted(names)) if files.exists(spark, path)
        ]

    def load(self, transactions_df: DataFrame, name: str = "history") -> None:
        """Atomically load a batch, such as the history. Reloading the same `name` is a no-op.

        If tasks hold enough rows per month, they write directly without a shuffle or sort. The
        next compaction merges those files and sorts them by date.
        """
        spark = transactions_df.sparkSession
        kind = f"load-{name}"
        if not self.segments(spark, kind):
            parts = {
                CLEAN_FOLDER: prepare_clean_rows(transactions_df),
                FRAUD_FOLDER: prepare_fraud_rows(transactions_df),
            }
            with switched_on(
                spark, _MAX_WRITERS_CONFIG_KEY, on=str(OPEN_MONTHS), off="0"
            ):
                segment = self.write_segment(
                    spark, kind, parts, _repartition_if_fragmented
                )
            self.commit(spark, segment)

    def write_segment(
        self,
        spark: SparkSession,
        kind: str,
        parts: Mapping[str, DataFrame],
        layout: Layout = gathered_by_month,
    ) -> str:
        """Write an uncommitted segment, applying `layout` to its transactions; return its name."""
        segment = f"{SEGMENTS}/{kind}-{uuid.uuid4().hex}"
        segment_store = TransactionStore(self.path(segment))

        def write_folder(folder: str) -> None:
            df = parts[folder]
            if folder in TRANSACTION_FOLDERS:
                df = layout(_with_month(df))
            segment_store.writer(df, folder).save()

        map_concurrently(spark, list(parts), write_folder)
        return segment

    def commit(
        self, spark: SparkSession, segment: str, replaced_files: Collection[str] = ()
    ) -> None:
        """Commit a segment, making it visible to readers in place of `replaced_files`."""
        files.write_text(
            spark, self.path(f"{segment}/{_MARKER}"), "\n".join(sorted(replaced_files))
        )

    def rewrite(
        self,
        kind: str,
        file_names: Collection[str],
        retained_df: DataFrame,
        layout: Layout = gathered_by_month,
        expected: int | None = None,
    ) -> None:
        """Replace the given files with `retained_df`, verifying the row count before committing.

        Pass the `expected` row count, if known, to avoid recomputing `retained_df` to count it.
        """
        spark = retained_df.sparkSession
        parts = {
            f: retained_df.filter(col("folder") == f).drop("folder")
            for f in TRANSACTION_FOLDERS
        }
        segment = self.write_segment(spark, kind, parts, layout)
        expected = retained_df.count() if expected is None else expected
        written_count = TransactionStore(self.path(segment)).read(spark).count()
        if written_count != expected:
            raise RuntimeError(
                f"{self.path(segment)} has {written_count} rows instead of {expected}"
            )
        self.commit(spark, segment, file_names)

    def writer(self, df: DataFrame, folder: str) -> Writer:
        """Return a batch or streaming Parquet writer for `folder` under the store root."""
        partition_columns = (
            [MONTH_COLUMN] if self.by_month and folder in TRANSACTION_FOLDERS else []
        )
        df = _with_month(df) if partition_columns else df.drop(MONTH_COLUMN)
        writer = df.writeStream if df.isStreaming else df.write
        return (
            writer.format("parquet")
            .partitionBy(*partition_columns)
            .option("path", self.path(folder))
        )

    def _folders(self, spark: SparkSession, kinds: Sequence[str]) -> list[str]:
        """List the folders of each kind. If none exist, include the missing one so reads fail."""
        prefixes = ["", *(f"{segment}/" for segment in self.segments(spark))]
        resolved_folders = []
        for kind in kinds:
            candidates = (prefix + kind for prefix in prefixes)
            resolved_folders += [
                name for name in candidates if files.exists(spark, self.path(name))
            ] or [kind]
        return resolved_folders

    def _files_in(self, spark: SparkSession, folder: str) -> set[str]:
        file_uris = (
            spark.read.schema(_STORED_SCHEMA).parquet(self.path(folder)).inputFiles()
        )
        return {
            f"{folder}/{unquote(uri).rpartition(f'/{folder}/')[2]}" for uri in file_uris
        }

    def _scan(
        self, spark: SparkSession, folder: str, relative_paths: Collection[str]
    ) -> DataFrame:
        kind = folder.rpartition("/")[2]
        schema = QUARANTINE_SCHEMA if kind == QUARANTINE_FOLDER else _STORED_SCHEMA
        reader = spark.read.schema(schema)
        if relative_paths:
            reader = reader.option("basePath", self.path(folder))
        df = reader.parquet(*map(self.path, sorted(relative_paths)))
        path_in_folder = substring_index("_metadata.file_path", f"/{kind}/", -1)
        columns = {
            "folder": lit(kind),
            "file": concat(lit(f"{folder}/"), path_in_folder),
        }
        if kind == QUARANTINE_FOLDER:
            return df.withColumns(columns)
        columns |= {
            name: finite_or_null(col(name)) for name in ("amount", "amount_vnd")
        }
        if kind == FRAUD_FOLDER and MONTH_COLUMN not in df.columns:
            # Only unpartitioned folders can contain files with just the 15 base fields.
            columns["transaction_date"] = transaction_date()
        return _with_month(df.withColumns(columns))


def _repartition_if_fragmented(df: DataFrame) -> DataFrame:
    month_tasks_df = df.select(MONTH_COLUMN, spark_partition_id().alias("task"))
    rows_per_file = (
        month_tasks_df.groupBy(month_tasks_df.columns)
        .count()
        .agg(avg("count"))
        .first()[0]
        or 0
    )
    return df if rows_per_file >= MIN_ROWS_PER_FILE else gathered_by_month(df)


def _group_by_folder(file_names: Collection[str]) -> dict[str, list[str]]:
    files_by_folder = defaultdict(list)
    for name in file_names:
        files_by_folder[_FILE_NAME_PATTERN.match(name)[1]].append(name)
    return files_by_folder


def _with_month(df: DataFrame) -> DataFrame:
    month = (
        col(MONTH_COLUMN).cast("date") if MONTH_COLUMN in df.columns else month_start()
    )
    return df.withColumn(MONTH_COLUMN, month)
