"""Backfill a cumulative report for past process dates in one scan instead of one run per date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardflow.functions.labels import all_not_null
from cardflow.functions.times import month_start
from cardflow.operators.timeline import forward_fill_days
from cardflow.reports.standard import format_report, aggregate_metrics
from cardflow.sources import files
from cardflow.transactions import Period
from cardflow.workspace import materialize


def backfill_report(
    transactions: DataFrame, key: str, process_dates: Period
) -> DataFrame:
    """Compute the cumulative report by `key` as of each date in `process_dates`."""
    in_range = (
        Period.ending(process_dates.last).select(transactions).filter(all_not_null(key))
    )
    daily_df = aggregate_metrics(
        in_range, [key, col("transaction_date").alias("process_date")]
    )
    window = Window.partitionBy(key).orderBy("process_date")
    metric_cols = [
        column for column in daily_df.columns if column not in (key, "process_date")
    ]
    cumulative = daily_df.withColumns(
        {metric: F.sum(metric).over(window) for metric in metric_cols}
    )
    filled = forward_fill_days(
        cumulative, [key], "process_date", through=process_dates.last
    )
    report_df = filled.filter(col("process_date") >= process_dates.first)
    return format_report(report_df, "process_date", key)


def backfill(
    transactions: DataFrame, key: str, process_dates: Period, path: str
) -> DataFrame:
    """Write the `backfill_report` output to the Parquet table at `path` and return the full table.

    The table is partitioned by month. Only partitions that overlap `process_dates` are overwritten,
    and their rows outside that date range are preserved.
    """
    spark = transactions.sparkSession
    report_df = backfill_report(transactions, key, process_dates)
    output_df = report_df.withColumn("month", month_start("process_date"))
    reader = spark.read.schema(output_df.schema)
    stale_partitions = []
    if files.exists(spark, path):
        start = process_dates.first
        end = process_dates.last
        existing = reader.parquet(path).filter(
            col("month").between(start.replace(day=1), end)
        )
        preserved = existing.filter(~col("process_date").between(start, end))
        output_df = materialize(output_df.unionByName(preserved), "backfill")
        stale_partitions = (
            existing.select("month").subtract(output_df.select("month")).collect()
        )

    writer = output_df.hint("rebalance", "month").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="month")
    # Dynamic partition overwrite skips partitions with no output rows, so clear them explicitly.
    for (month,) in stale_partitions:
        report_df.limit(0).write.parquet(f"{path}/month={month}", mode="overwrite")
    return reader.parquet(path).select(report_df.columns)
