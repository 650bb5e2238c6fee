"""Data retention: erase the transactions of long-inactive users."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from cardflow.functions.aggregates import sums, total
from cardflow.functions.labels import all_not_null
from cardflow.operators.joins import ROWS_PER_SALT, salted_join
from cardflow.reports.standard import build_all_reports
from cardflow.schema import MONTH_COLUMN
from cardflow.sources.catalog import ReportCatalog
from cardflow.sources.store import ERASURE, TransactionStore
from cardflow.transactions import Period
from cardflow.workspace import materialize

_GROUP_KEYS = ["folder", MONTH_COLUMN]
# The value Spark uses in the partition directory name for a null month.
_NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def erase_dormant_users(
    spark: SparkSession,
    store: TransactionStore,
    cutoff_date: date,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Erase all rows of users whose latest valid transaction date is before `cutoff_date`.

    Only the affected files are rewritten, and they are replaced atomically; the store then marks
    the old files for deletion. Returns the `erased_count` per folder and month.
    `summary` lets `apply_retention` pass in users already flagged with the same `cutoff_date`.
    """
    stored = store.located(spark)
    if summary is None:
        summary = _flag_dormant_users(
            stored.groupBy("user").agg(*_activity_aggregates()), cutoff_date
        )
    users = summary.filter(all_not_null("user")).select(
        "user", "dormant", col("row_count").alias("n")
    )

    # Dormant users have no rows on or after the cutoff, so later month partitions can be pruned.
    candidates = stored.filter(
        ~all_not_null(MONTH_COLUMN) | (col(MONTH_COLUMN) < cutoff_date)
    )
    counts_by_file = (
        salted_join(candidates, users, ["user"], "n", "left")
        .groupBy(*_GROUP_KEYS, "file")
        .agg(count_if("dormant").alias("erased_count"), count("*").alias("row_count"))
    )
    counts_by_file = materialize(counts_by_file.filter("erased_count > 0"), "erased")
    _rewrite_without_dormant(spark, store, users, counts_by_file)
    return counts_by_file.groupBy(_GROUP_KEYS).agg(*sums("erased_count"))


def apply_retention(
    store: TransactionStore,
    cutoff_date: date,
    catalog: ReportCatalog,
    process_date: date,
) -> DataFrame:
    """Erase dormant users, republish the reports without them, and return a monthly summary.

    Reports are replaced even if no rows remain, because the old ones identify the erased users.
    The result has the erased row count and the remaining rows, users and USD per folder and month.

    The scan that finds dormant users also computes the monthly totals. Files are immutable, so
    only months with files added or removed since that scan are read again.
    """
    spark = catalog.spark
    files_before = store.current_files(spark)
    summary = _flag_dormant_users(
        _aggregate_user_and_month_totals(store.read(spark)), cutoff_date
    )
    erased_counts = erase_dormant_users(spark, store, cutoff_date, summary)
    remaining = store.read(spark)
    catalog.publish(build_all_reports(Period.ending(process_date).select(remaining)))

    is_changed_month = _build_month_filter(files_before ^ store.current_files(spark))
    changed_months = remaining.filter(is_changed_month).groupBy(_GROUP_KEYS)
    changed_totals = changed_months.agg(
        count("*").alias("row_count"),
        count_distinct("user").alias("user_count"),
        total("amount").alias("sum_usd"),
    )
    unchanged_totals = summary.filter(
        all_not_null("folder") & ~is_changed_month
    ).select(changed_totals.columns)
    combined = erased_counts.unionByName(
        changed_totals.union(unchanged_totals), allowMissingColumns=True
    )
    agg_exprs = (
        F.sum(name).alias(name) for name in combined.columns if name not in _GROUP_KEYS
    )
    return combined.groupBy(_GROUP_KEYS).agg(*agg_exprs).fillna(0)


def _activity_aggregates() -> list[Column]:
    return [F.max("transaction_date").alias("last_date"), count("*").alias("row_count")]


def _aggregate_user_and_month_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate totals over two grouping sets: per user, and per folder and month."""
    return (
        transactions.groupBy(*_GROUP_KEYS, "user")
        .agg(*_activity_aggregates(), F.sum("amount").alias("sum_usd"))
        .groupingSets([["user"], _GROUP_KEYS], "user", *_GROUP_KEYS)
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            count("user").alias("user_count"),
            total("sum_usd").alias("sum_usd"),
        )
    )


def _flag_dormant_users(totals: DataFrame, cutoff_date: date) -> DataFrame:
    """Add a `dormant` flag and materialize the totals. Rows with a null user are kept."""
    flagged = totals.withColumn("dormant", col("last_date") < cutoff_date).drop(
        "last_date"
    )
    # Active users are only needed if they have enough rows to require salting in the joins.
    keep_condition = f"`user` IS NULL OR dormant OR row_count >= {ROWS_PER_SALT}"
    return materialize(flagged.filter(keep_condition), "summary")


def _build_month_filter(file_names: Collection[str]) -> Column:
    """Build a filter for the files' month partitions, or all months if any file is unpartitioned."""
    months = {
        name.partition(f"/{MONTH_COLUMN}=")[2].partition("/")[0] for name in file_names
    }
    if "" in months:
        return lit(True)
    return coalesce(col(MONTH_COLUMN).cast("string"), lit(_NULL_MONTH_PARTITION)).isin(
        sorted(months)
    )


def _rewrite_without_dormant(
    spark: SparkSession,
    store: TransactionStore,
    users: DataFrame,
    counts_by_file: DataFrame,
) -> None:
    """Rewrite the files in `counts_by_file` without dormant users, reading each file once."""
    retained_count = expr("sum(row_count - erased_count) AS kept_count")
    affected_files = (
        counts_by_file.groupBy("folder", "file").agg(retained_count).collect()
    )
    if not affected_files:
        return

    def read_retained_rows(folder: str) -> DataFrame:
        df = store.read_files(
            spark, [row.file for row in affected_files if row.folder == folder]
        )
        flagged = salted_join(df, users, ["user"], "n", "left").withColumn(
            "folder", lit(folder)
        )
        return flagged.filter("dormant IS NOT TRUE").drop("dormant", "n")

    # Salted joins block predicate pushdown. Join per folder so each writer skips the other folder.
    retained = reduce(
        DataFrame.unionByName,
        map(read_retained_rows, sorted({row.folder for row in affected_files})),
    )
    file_names = [row.file for row in affected_files]
    # An unpartitioned file may also contain later months, which were not counted.
    all_partitioned = all(f"/{MONTH_COLUMN}=" in name for name in file_names)
    expected_count = (
        sum(row.kept_count for row in affected_files) if all_partitioned else None
    )
    store.rewrite(ERASURE, file_names, retained, expected=expected_count)
