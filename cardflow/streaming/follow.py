"""Incremental replay of CSV files that are still being appended to or have differing schemas."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardflow.sources import csv_files, files, growing_files
from cardflow.sources.growing_files import CHUNK_BYTES
from cardflow.sources.messages import encode
from cardflow.sources.topics import Destination, create_file_stream_reader
from cardflow.streaming.job import start_query, await_queries
from cardflow.workspace import materialize

logger = logging.getLogger(__name__)


def tail_files(
    spark: SparkSession,
    csv_dir: str,
    destination: Destination,
    progress: str,
    by_header: bool = False,
    finished: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Publish one message for each valid line appended since the last run.

    Files must be append-only. A final line without a newline may be a partial write, so it is
    deferred unless `finished` is set. With `by_header`, columns are mapped by each file's header:
    unknown columns are ignored, and files with missing columns are skipped. Returns the `path`
    and `missing` headers of the skipped files.

    Each run commits its messages and file offsets atomically. A streaming query then delivers the
    committed messages, so an interruption at any point neither loses nor duplicates a line.
    """
    runs = files.list_names(spark, f"{progress}/runs")
    latest_offset_paths = [f"{progress}/runs/{name}/positions" for name in runs[-1:]]
    offsets = spark.read.schema("path string, start bigint").parquet(
        *latest_offset_paths
    )

    source_files = (
        growing_files.list_files(spark, csv_dir).join(offsets, "path", "left").fillna(0)
    )
    ranges = growing_files.with_header_and_end_offset(
        source_files.filter("start < length")
    )
    layout = csv_files.layout(col("header") if by_header else lit(csv_files.HEADER))
    end_offset = col("length" if finished else "end").alias("end")
    ranges = ranges.select("path", "start", end_offset, *layout).filter("start < end")
    ranges = materialize(ranges, "ranges")

    valid_ranges = ranges.filter("size(missing) = 0")
    if not runs or not valid_ranges.isEmpty():
        staging_dir = f"{progress}/staging/{uuid.uuid4().hex}"
        lines = csv_files.normalize_field_order(
            growing_files.read_line_ranges(valid_ranges, chunk_bytes)
        )
        encode(csv_files.accepted(lines)).write.text(f"{staging_dir}/messages")
        offsets_by_path = offsets.union(valid_ranges.select("path", "end")).groupBy(
            "path"
        )
        offsets_by_path.agg(F.max("start").alias("start")).write.parquet(
            f"{staging_dir}/positions"
        )
        files.publish(
            spark, staging_dir, f"{progress}/runs/{int(max(runs, default=0)) + 1:09d}"
        )

    outbox = create_file_stream_reader(spark, None).text(f"{progress}/runs/*/messages")
    await_queries(
        [
            start_query(
                destination.sink(outbox.writeStream), f"{progress}/delivery", None
            )
        ]
    )

    skipped_files = ranges.filter("size(missing) > 0").select("path", "missing")
    if count := skipped_files.count():
        logger.warning(
            "%d files were not sent; %s lacks %s", count, *skipped_files.first()
        )
    return skipped_files
