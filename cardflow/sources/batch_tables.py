"""Parquet tables updated in numbered batches, since plain Parquet has no MERGE.

Each batch is written to its own subfolder and becomes visible once its marker is in `_commits`.
A failed write therefore leaves the table unchanged, and a redelivered batch is applied only once.
Nothing is modified or deleted in place. Each table supports one writer at a time.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from cardflow.sources import files

# Compact this many folders of the same level into one, to limit the folders a reader must scan.
FOLDERS_PER_MERGE = 16


class Commit(NamedTuple):
    """A committed batch folder, which includes the rows of earlier commits at a lower `level`."""

    batch: int
    level: int = 0

    @property
    def name(self) -> str:
        """The name shared by the data folder and its commit marker."""
        return f"{self.batch:012d}-{self.level}"


def _get_live_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits not compacted into a later one. Input must be in ascending order."""
    live_commits: list[Commit] = []
    for commit in commits:
        while live_commits and live_commits[-1].level < commit.level:
            live_commits.pop()
        live_commits.append(commit)
    return live_commits


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [commit.batch for commit in self._commits()]

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        return max(self.batches(), default=-1) + 1

    def has_applied(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the latest commit. Raise if older, as progress was lost."""
        last_batch_id = self.next_batch() - 1
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is already at batch {last_batch_id}, past batch {batch_id}"
            )
        return batch_id == last_batch_id

    def _commits(self) -> list[Commit]:
        names = files.list_names(self.spark, f"{self.path}/_commits")
        return [Commit(*map(int, name.split("-"))) for name in names]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _marker(self, commit: Commit) -> str:
        return f"{self.path}/_commits/{commit.name}"

    def _commit(self, writer: DataFrameWriter, commit: Commit) -> None:
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(commit), "overwrite"
        )
        files.touch(self.spark, self._marker(commit))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self.spark.read.parquet(*folders)


class AppendTable(_BatchFolders):
    """An append-only table. Files are sorted by `order` for data skipping on those columns."""

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.order = list(order)

    def apply(self, df: DataFrame, batch_id: int) -> bool:
        """Append a batch. Return False without writing if it is a replay of the latest batch."""
        if self.has_applied(batch_id):
            return False
        live_commits = _get_live_commits(self._commits())
        level, to_compact = 0, []
        while (
            len(same_level := [c for c in live_commits if c.level == level])
            >= FOLDERS_PER_MERGE - 1
        ):
            level, to_compact = level + 1, to_compact + same_level
        df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        if to_compact:
            existing_df = self._read([self._folder(commit) for commit in to_compact])
            df = self._current(existing_df.unionByName(df)).hint("rebalance")
        self._commit(df.sortWithinPartitions(self.order).write, Commit(batch_id, level))
        return True

    def read(self) -> DataFrame:
        """Read the table, with each row's source batch ID in `_batch`."""
        live_commits = _get_live_commits(self._commits())
        stored_df = self._read([self._folder(commit) for commit in live_commits])
        return self._current(stored_df) if len(live_commits) > 1 else stored_df

    def changes_since(self, batch_id: int) -> DataFrame:
        """Read the rows from `batch_id` onward without scanning earlier folders."""
        recent_commits = [
            commit
            for commit in _get_live_commits(self._commits())
            if commit.batch >= batch_id
        ]
        return self._read([self._folder(c) for c in recent_commits]).filter(
            col("_batch") >= batch_id
        )

    def obsolete_folders(self) -> dict[str, str]:
        """Map each folder superseded by compaction to its commit marker."""
        commits = self._commits()
        live_commits = set(_get_live_commits(commits))
        return {
            self._folder(c): self._marker(c) for c in commits if c not in live_commits
        }

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class KeyedTable(AppendTable):
    """A table with one current row per key, where each batch is applied as an upsert.

    The `order` columns form the key, which must be unique within a batch. Write cost depends on
    batch size rather than table size, and filters on key columns are pushed down to the files.
    """

    def _current(self, stored_df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in stored_df.columns if column not in self.order
        ]
        latest_df = stored_df.groupBy(self.order).agg(
            max_by(struct(*value_columns), "_batch").alias("_new")
        )
        return latest_df.select(*self.order, "_new.*").select(stored_df.columns)


class PartitionedTable(_BatchFolders):
    """A large table with numbered partitions. Each batch atomically overwrites a subset of them."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = f"{schema}, _batch bigint"

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in the `_partition` column of `df`."""
        batch_id = self.next_batch()
        batch_df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        # Without rebalancing, every task would write a file for every partition.
        rebalanced_df = batch_df.hint("rebalance", "_partition")
        self._commit(rebalanced_df.write.partitionBy("_partition"), Commit(batch_id))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read `partitions` (default: all), with the `_batch` that last wrote each row."""
        latest_paths = dict(self._versions())
        folders = [
            path
            for key, path in latest_paths.items()
            if partitions is None or key in partitions
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def superseded(self) -> list[str]:
        """Return the partition folders replaced by a later batch."""
        versions = self._versions()
        latest_paths = dict(versions)
        return [path for key, path in versions if path != latest_paths[key]]

    def _versions(self) -> list[tuple[int, str]]:
        return [
            (int(name.removeprefix("_partition=")), f"{self._folder(commit)}/{name}")
            for commit in self._commits()
            for name in files.list_names(self.spark, self._folder(commit))
            if name.startswith("_partition=")
        ]


def obsolete_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the obsolete paths of the table at `folder` and of any tables directly under it.

    They are safe to delete once active readers have finished.
    """
    paths = []
    for table_path in (
        folder,
        *(f"{folder}/{name}" for name in files.list_names(spark, folder)),
    ):
        for obsolete_folder, marker in (
            AppendTable(spark, table_path, []).obsolete_folders().items()
        ):
            paths += [obsolete_folder, marker]
        paths += PartitionedTable(spark, table_path, "").superseded()
    return paths
