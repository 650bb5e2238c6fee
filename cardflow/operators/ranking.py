"""Running totals and exact quantiles over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from cardflow.workspace import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each weight `w`, add `w_before` (its sum over the group's preceding rows) and `w_total`.

    `order_by` must be unique within a group, and group keys and weights must not be null. Rows are
    range-partitioned evenly, regardless of group size. Each partition is summed independently and
    then offset by the totals of the preceding partitions. The partitioned data is materialized
    because range boundaries are sampled, and both steps must see the same boundaries.
    """
    repartitioned = df.repartitionByRange(*group_by, *order_by)
    sliced = materialize(
        repartitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_keys = [*group_by, "_slice"]

    subtotals = sliced.groupBy(slice_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offset_columns = _totals(weights, group_by, ["_slice"])
    # Only a partition's first and last groups can span partitions: at most two offset rows each.
    offsets = subtotals.select(
        *slice_keys,
        count("*").over(Window.partitionBy(*group_by)).alias("_pieces"),
        struct(*(column.alias(name) for name, column in offset_columns.items())).alias(
            "_shift"
        ),
    ).filter("_pieces > 1")

    local_totals = sliced.withColumns(_totals(weights, slice_keys, order_by))
    return local_totals.join(broadcast(offsets), slice_keys, "left").select(
        *df.columns,
        *(
            expr(f"{w}_before + coalesce(_shift.{w}_before, 0) AS {w}_before")
            for w in weights
        ),
        *(expr(f"coalesce(_shift.{w}_total, {w}_total) AS {w}_total") for w in weights),
    )


def compute_value_ranks(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group and value: equal (`n`), smaller (`n_before`) and all (`n_total`)."""
    counts = df.groupBy(*group_by, value_col).agg(count("*").alias("n"))
    return with_running_totals(counts, [value_col], ["n"], group_by)


def compute_exact_quantiles(
    df: DataFrame, value_col: str, per_milles: Sequence[int]
) -> DataFrame:
    """Return linearly interpolated quantiles of the non-null values, or no rows if there are none.

    Columns: `per_mille`, `quantile`, `count_above` and `value_count`. Unlike the built-in
    `percentile`, this never collects the distinct values in a single task.
    """
    if not all(0 <= per_mille <= 1000 for per_mille in per_milles):
        raise ValueError(
            f"quantiles must lie between 0 and 1000 per mille, not {per_milles}"
        )
    ranks = compute_value_ranks(df.filter(col(value_col).isNotNull()), value_col)
    positions = ranks.withColumn(
        "per_mille", explode(lit(sorted(set(per_milles))))
    ).selectExpr(
        "*",
        "(n_total - 1) * per_mille div 1000 AS position",
        "(n_total - 1) * per_mille % 1000 / 1000 AS fraction",
    )
    bounds = positions.filter("n_before <= position + 1 AND position < n_before + n")
    low, high = F.min(value_col), F.max(value_col)
    return bounds.groupBy("per_mille").agg(
        (low + (high - low) * F.max("fraction")).alias("quantile"),
        expr("max(n_total - n_before - n)").alias("count_above"),
        F.max("n_total").alias("value_count"),
    )


def _totals(
    weights: Sequence[str], group_by: Sequence[str], order_by: Sequence[Column | str]
) -> dict[str, Column]:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for weight in weights:
        columns[f"{weight}_before"] = coalesce(
            F.sum(weight).over(preceding_window), lit(0)
        )
        columns[f"{weight}_total"] = F.sum(weight).over(full_window)
    return columns
