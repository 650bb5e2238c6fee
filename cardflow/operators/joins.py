"""Skew-tolerant many-to-one joins, where a single hot key may account for most of the rows.

Use `lookup_join` for distinct rows, such as the result of an aggregation. Raw rows need
`salted_join`: Spark detects skew from compressed partition sizes, and duplicate rows compress to
almost nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardflow.functions.labels import all_not_null

ROWS_PER_SALT = 25_000
MAX_SALTS = 250_000

KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can always split a hot key across tasks.

    Spark splits a skewed partition only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Aggregating by the join keys, either in the
    lookup or after the join, silently prevents that. Adding a hash of the keys to the join
    condition forces dedicated shuffles and provides a numeric sort key. The join keys must have
    the same types on both sides.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to its materialized summary, salting each key in proportion to its row count.

    `count_col` is the summary's row count column. A key gets one salt, and one replica of its
    summary row, per `rows_per_salt` rows, so non-skewed keys add no overhead. The salt is derived
    from the input partition ID, so exact duplicates are distributed too and task retries assign
    the same salts. Rows with a null key never match, so they can take any salt.

    The rows per salt increase if the total would need more than `MAX_SALTS` salts. This bounds the
    broadcast list of hot keys while still including every key too large for one salt. `strategy`
    is a join hint for the summary; without one, Spark chooses the join strategy.
    """
    total_rows = summary_df.agg(F.sum(count_col)).first()[0] or 0
    bucket_size = max(rows_per_salt, total_rows // MAX_SALTS + 1)
    summary_df = summary_df.withColumn(
        "_salts", expr(f"int(1 + `{count_col}` div {bucket_size})")
    )
    hot_keys = summary_df.filter("_salts > 1")
    num_salts = coalesce("_salts", when(all_not_null(*keys), 1).otherwise(MAX_SALTS))
    salted = (
        df.join(broadcast(hot_keys.select(*keys, "_salts")), list(keys), "left")
        .withColumn("_salt", spark_partition_id() % num_salts)
        .drop("_salts")
    )
    replicated = summary_df.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    replicated = replicated.hint(strategy) if strategy else replicated
    # The salt already forces dedicated shuffles, so a numeric join key needs no extra hash.
    if dict(df.dtypes)[keys[0]] == "bigint":
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in the materialized `keys_df`, with about 0.5% false positives.

    `df` is not shuffled: it probes a broadcast Bloom filter in which each key sets four bits of one
    64-bit word. Once the filter reaches `MAX_FILTER_WORDS` the false positive rate rises, but there
    are still no false negatives. The keys must have the same types on both sides.
    """
    num_words = min(keys_df.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    bit_masks = (
        f"shiftleft(1L, int(shiftright(_key_hash, {6 * n}) & 63))" for n in range(4)
    )
    bloom_columns = {
        "_word": shiftrightunsigned("_key_hash", 24) % num_words,
        "_bits": expr(" | ".join(bit_masks)),
    }
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)).withColumns(bloom_columns)
        for side in (df, keys_df)
    )
    bloom = right.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    return (
        left.join(broadcast(bloom), "_word")
        .filter("_set & _bits = _bits")
        .select(df.columns)
    )


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates over all of `df` to each row, using a single scalar subquery.

    The subquery also computes a checksum of every column. Column pruning then gives it the same
    plan as `df`, so Spark reuses the shuffle exchanges and scans the source once.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    subquery = df.agg(struct(*agg_exprs, F.max(F.hash(*df.columns)))).scalar()
    enriched = df.withColumn("_overall", subquery)
    return enriched.select(*df.columns, *(f"_overall.{name}" for name in aggregates))
