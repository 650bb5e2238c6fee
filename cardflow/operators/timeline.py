"""Per-key time series operators that avoid sorting all of a key's rows in one task.

Two techniques bound every window by time range instead of row count: rows are pre-aggregated to
one per day, slot or timestamp, and long time series are partitioned into time blocks.
Timestamps are integers, such as Unix epoch seconds.
"""

from collections.abc import Sequence
from datetime import date
from heapq import nlargest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    expr,
    lead,
    lit,
    struct,
    unix_date,
)

from cardflow.functions.aggregates import sums
from cardflow.functions.labels import all_not_null
from cardflow.functions.times import explode_date_range, slot
from cardflow.operators.joins import lookup_join, salted_join
from cardflow.workspace import materialize

LOOKBACKS_PER_BLOCK = 16
DATE_RANGES = 64


def trailing_days_window(
    keys: Sequence[str],
    days: int,
    include_today: bool = True,
    day: str = "transaction_date",
) -> WindowSpec:
    """Return a window over the last `days` calendar days, for data with one row per key and day."""
    end = 0 if include_today else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(day))
        .rangeBetween(end - days + 1, end)
    )


def build_date_pruning_filter(
    df: DataFrame, reach: int = 0, day: str = "transaction_date"
) -> Column:
    """Build a predicate that matches at least the dates within `reach` days of a date in `df`.

    It uses literals, so a scan can prune all other files. It matches null dates if `df` has any.
    The distinct dates, whose count is bounded by the calendar, are split at their widest gaps into
    at most `DATE_RANGES` ranges.
    """
    distinct_days = {row[0] for row in df.select(unix_date(day)).distinct().collect()}
    days = sorted(distinct_days - {None})
    gap_indices = (
        i for i in range(1, len(days)) if days[i] - days[i - 1] > 2 * reach + 1
    )
    splits = sorted(
        nlargest(DATE_RANGES - 1, gap_indices, key=lambda i: days[i] - days[i - 1])
    )
    predicates = [
        f"`{day}` BETWEEN date_from_unix_date({days[start] - reach})"
        f" AND date_from_unix_date({days[stop - 1] + reach})"
        for start, stop in zip([0, *splits], [*splits, len(days)], strict=True)
        if start < stop
    ]
    return expr(
        " OR ".join([*predicates, f"{None in distinct_days} AND `{day}` IS NULL"])
    )


def forward_fill_days(
    daily_df: DataFrame, keys: Sequence[str], day: str, through: date | None = None
) -> DataFrame:
    """Forward-fill missing days in a DataFrame with one row per key and day.

    Adds `observed`, false on filled rows. A key's last row is filled up to `through`, if given.
    """
    next_date = lead(day).over(Window.partitionBy(*keys).orderBy(day))
    end_date = coalesce(date_sub(next_date, 1), lit(through), col(day))
    spans = daily_df.withColumn("_until", end_date).withColumnRenamed(day, "_since")
    filled = spans.withColumn(day, explode_date_range("_since", "_until"))
    return filled.withColumn("observed", col(day) == col("_since")).drop(
        "_since", "_until"
    )


def split_into_overlapping_blocks(
    df: DataFrame, time_col: str, lookback: int
) -> DataFrame:
    """Assign rows to time blocks that overlap the previous block by `lookback` time units.

    Adds `block` and `is_own`. Rows near a block's end, one in `LOOKBACKS_PER_BLOCK`, are replicated
    to the next block with `is_own` false. Partition a window by key and `block`, then filter on
    `is_own`: each remaining row's partition covers its full lookback period.
    """
    block_width = lookback * LOOKBACKS_PER_BLOCK
    in_overlap = f"pmod(`{time_col}`, {block_width}L) >= {block_width - lookback}L"
    is_own = expr(f"explode(if({in_overlap}, array(true, false), array(true)))")
    block = slot(time_col, block_width) + expr("if(is_own, 0, 1)")
    return df.withColumn("is_own", is_own).withColumn("block", block)


def trailing_sum(value: str, window: WindowSpec, duration: int) -> Column:
    """Return the rolling sum of `value` over `(t - duration, t]`, where `t` is the row's timestamp.

    Spark recomputes a sliding frame for each row. Subtracting two cumulative sums is linear time.
    """
    cumulative_sum = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_sum = F.sum(value).over(
        window.rangeBetween(Window.unboundedPreceding, -duration)
    )
    return cumulative_sum - coalesce(expired_sum, lit(0))


def aggregate_into_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows into one span, `first` to `last`, per key and `slot` of width `gap`.

    No session can end inside such a span, and rows are partially aggregated before the shuffle.
    """
    return df.groupBy(*keys, slot(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last"), *aggregates
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Sessionize spans by adding `session`, the start timestamp of each span's session.

    Spans run from `first` to `last` and may overlap. Inactivity longer than `gap` ends a session.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = expr(
        f"CASE WHEN _reach IS NULL OR `first` - _reach > {gap} THEN `first` END"
    )
    with_previous_end = spans.withColumn("_reach", max_previous_end)
    return with_previous_end.withColumn(
        "session", F.max(session_start).over(window)
    ).drop("_reach")


def asof_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_width: int,
    salted: bool = False,
) -> DataFrame:
    """Add `mark`: the key's latest `lookup_df` record at or before the row's timestamp, or null.

    `mark` is a struct of the timestamp and the other non-key columns of `lookup_df`. Timestamp ties
    resolve to the greatest record, comparing those columns in order. Keys and timestamps must not
    be null. Each distinct key and timestamp is resolved once, avoiding a many-to-many join. Set
    `salted` if `df` can contain many duplicate rows; this also materializes the matches.
    """
    join_keys = [*keys, time_col]
    value_cols = [column for column in lookup_df.columns if column not in join_keys]
    deduped = lookup_df.groupBy(join_keys).agg(
        F.max(struct(time_col, *value_cols)).alias("mark")
    )
    key_counts = df.groupBy(join_keys).agg(count("*").alias("_askers"))
    events = deduped.unionByName(key_counts, allowMissingColumns=True)
    matches = _forward_fill_marks(events, keys, time_col, block_width).filter(
        "_askers > 0"
    )
    if salted:
        return salted_join(
            df, materialize(matches, "answers"), join_keys, "_askers"
        ).drop("_askers")
    return lookup_join(
        df, matches.drop("_askers").filter(all_not_null("mark")), join_keys, "left"
    )


def _forward_fill_marks(
    events: DataFrame, keys: Sequence[str], time_col: str, block_width: int
) -> DataFrame:
    """Forward-fill `mark` for each key in timestamp order.

    One window fills within time blocks. Another, over one row per block, seeds each block with the
    latest preceding `mark` as an extra event.
    """
    events = events.withColumn("block", slot(time_col, block_width))
    blocks = events.groupBy(*keys, "block").agg(
        F.max("mark").alias("mark"), *sums("_askers")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        blocks.withColumn("mark", F.max("mark").over(preceding_window))
        .filter("_askers > 0 AND mark IS NOT NULL")
        .select(*keys, "block", "mark", col("mark")[time_col].alias(time_col))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(time_col)
    all_events = events.unionByName(seed_events, allowMissingColumns=True)
    return all_events.withColumn("mark", F.max("mark").over(block_window)).drop("block")
