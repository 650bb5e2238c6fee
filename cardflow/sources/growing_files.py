"""Incrementally read data appended to text files, by byte range.

Spark's built-in readers only read whole files, so tasks open the files directly instead.
"""

from collections.abc import Callable, Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, split
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 << 20
_TAIL_BYTES = 1 << 16


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path` and `length` of the non-empty files under `folder`."""
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select("path", "length")


def with_header_and_end_offset(files_df: DataFrame) -> DataFrame:
    """Add each file's first line as `header` and the `end` offset of its last complete line."""

    def read_header_and_end_offset(file: BufferedReader, row: dict) -> dict:
        header = file.readline().decode("utf-8-sig", "replace").rstrip("\r\n")
        end = row["length"]
        while end > 0:
            start = file.seek(max(end - _TAIL_BYTES, 0))
            if (newline_index := file.read(end - start).rfind(b"\n")) >= 0:
                return {"header": header, "end": start + newline_index + 1}
            end = start
        return {"header": header, "end": 0}

    return _map_files(
        files_df, ["path"], read_header_and_end_offset, "header string, end bigint"
    )


def read_line_ranges(ranges_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return a row with `line_text` for each line starting in a file's [`start`, `end`) range."""

    def read_chunk(file: BufferedReader, row: dict) -> dict:
        if row["first"] > row["start"]:
            # Skip any leading partial line, which belongs to the previous chunk.
            file.seek(row["first"] - 1)
            file.readline()
        else:
            file.seek(row["first"])
        content = file.read(
            max(min(row["first"] + chunk_bytes, row["end"]) - file.tell(), 0)
        )
        if content and not content.endswith(b"\n"):
            content += file.readline(row["end"] - file.tell())
        return {
            "content": content.decode(
                "utf-8" if row["first"] else "utf-8-sig", "replace"
            )
        }

    chunk_offsets = sequence("start", col("end") - 1, lit(chunk_bytes).cast("bigint"))
    chunks_df = ranges_df.filter("start < end").withColumn(
        "first", explode(chunk_offsets)
    )
    content_df = _map_files(chunks_df, ["path", "first"], read_chunk, "content string")
    return content_df.select(
        *ranges_df.columns, explode(split("content", r"\r?\n")).alias("line_text")
    )


def _map_files(
    df: DataFrame,
    partition_columns: list[str],
    read_fn: Callable[[BufferedReader, dict], dict],
    added_schema: str,
) -> DataFrame:
    """Open the file at each row's `path` and append the columns returned by `read_fn`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                uri = quote(row["path"].replace("s3a://", "s3://", 1), safe=":/@")
                file_system, path = fs.FileSystem.from_uri(uri)
                with BufferedReader(file_system.open_input_file(path)) as file:
                    added_values = read_fn(file, row)
                result = batch.slice(row_index, 1)
                for name, value in added_values.items():
                    result = result.append_column(name, pa.array([value]))
                yield result

    # The rows are tiny but refer to large files, so the partitions must not be coalesced.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)])
    return df.repartition(num_partitions, *partition_columns).mapInArrow(
        process_batches, schema
    )
