"""Publish transactions to a topic from raw CSV files or the stored history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_replace, when

from cardflow.sources import csv_files, files
from cardflow.sources.messages import encode
from cardflow.sources.topics import Destination
from cardflow.streaming.job import start_query, await_queries

logger = logging.getLogger(__name__)


def run_replay(
    spark: SparkSession,
    csv_dir: str,
    destination: Destination,
    checkpoint_dir: str,
    interval: str | None = None,
    max_files: int | None = None,
) -> None:
    """Publish one message for each valid line in files not yet recorded in `checkpoint_dir`.

    Files must be complete when they appear in the directory. Large files are split across tasks.
    With an `interval`, the query runs indefinitely, rate-limited to `max_files` per micro-batch.

    Fields are mapped by position. Files with a nonstandard header and files modified after they
    were published are logged as warnings; `tail_files` handles both cases.
    """
    _warn_of_changed_files(spark, csv_dir, checkpoint_dir)
    header_metric = F.min(
        when(csv_files.is_nonstandard_header(), col("file_name"))
    ).alias("file_name")
    lines = csv_files.stream_lines(spark, csv_dir, max_files).observe(
        "other_header", header_metric
    )
    messages = encode(csv_files.accepted(lines))
    query = start_query(
        destination.sink(messages.writeStream), checkpoint_dir, interval
    )
    warned_files = set()

    def log_nonstandard_headers() -> None:
        metrics = (
            progress.observedMetrics.get("other_header")
            for progress in query.recentProgress
        )
        for file_name in (
            {row.file_name for row in metrics if row} - {None} - warned_files
        ):
            logger.warning(
                "%s has another header; its fields were read by position", file_name
            )
            warned_files.add(file_name)

    await_queries([query], meanwhile=log_nonstandard_headers)


def republish(transactions: DataFrame, destination: Destination) -> None:
    """Publish one message per stored transaction, e.g. to backfill a new topic."""
    destination.sink(encode(transactions).write.mode("append")).save()


def _warn_of_changed_files(
    spark: SparkSession, csv_dir: str, checkpoint_dir: str
) -> None:
    """Warn about files whose modification time is later than the one in the checkpoint."""
    source_log_dir = f"{checkpoint_dir}/sources/0"
    if not files.list_names(spark, source_log_dir):
        return
    processed_files = spark.read.schema("path string, timestamp bigint").json(
        source_log_dir
    )
    processed_files = processed_files.selectExpr(
        "url_decode(replace(path, '+', '%2B')) AS path", "timestamp"
    )
    current_files = spark.read.format("binaryFile").load(
        csv_dir, recursiveFileLookup=True
    )
    normalized_path = regexp_replace("path", ":/+", ":/")
    joined = processed_files.withColumn("path", normalized_path).join(
        current_files.withColumn("path", normalized_path), "path"
    )
    modified_files = joined.filter("unix_millis(modificationTime) > timestamp")
    count, example_path = modified_files.agg(
        count_distinct("path"), F.min("path")
    ).first()
    if count:
        logger.warning(
            "%d files changed after they were sent, such as %s", count, example_path
        )
