"""Row counts over high-cardinality keys."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

ROWS_PER_TASK = 250_000
SAMPLE_ROWS = 100_000
# A key is hot if it occurs at least this often in the sample, so there are about 2,000 at most.
HOT_KEY_MIN_HITS = 50


def count_in_chunks(
    df: DataFrame, keys: Sequence[str], **derived_cols: Column
) -> DataFrame:
    """Return the exact row `count` per `keys` and `derived_cols`, with a bounded size per task.

    A plain groupBy holds all distinct rows of an input split in memory for a partial aggregation
    that barely reduces them. Instead, rows are repartitioned by key, about `ROWS_PER_TASK` per
    task, and only then counted. `derived_cols` are evaluated after that shuffle, so one may be a
    generator such as `explode`. Hot keys, detected by sampling, would overload a task, so they skip
    the repartition and use map-side aggregation.
    """

    def count_groups(subset: DataFrame, *bucket_cols: str) -> DataFrame:
        projected = subset.select(
            *bucket_cols, *keys, *(c.alias(name) for name, c in derived_cols.items())
        )
        return projected.groupBy(projected.columns).count().drop(*bucket_cols)

    row_count = df.count()
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.sample(SAMPLE_ROWS / max(row_count, SAMPLE_ROWS), seed=0)
        .groupBy(key_hash)
        .count()
    )
    hot_key_hashes = [
        row[0]
        for row in sample_counts.filter(col("count") >= HOT_KEY_MIN_HITS).collect()
    ]
    is_hot_key = is_hash_in(keys, hot_key_hashes)

    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK + 1
    )
    # Use many hash buckets per partition to balance partition sizes.
    bucketed = df.filter(~is_hot_key).withColumn(
        "_portion", pmod(key_hash, lit(64 * num_partitions))
    )
    counts = count_groups(bucketed.repartition(num_partitions, "_portion"), "_portion")
    return counts.unionByName(count_groups(df.filter(is_hot_key)))


def is_hash_in(columns: Sequence[str], hashes: Collection[int]) -> Column:
    """Return whether the `xxhash64` of `columns` is in `hashes`; never null."""
    columns_sql = ", ".join(f"`{c}`" for c in columns)
    hashes_sql = ", ".join(f"{h}L" for h in hashes)
    return expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hashes else lit(False)
