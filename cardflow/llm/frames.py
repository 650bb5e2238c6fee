"""DataFrame helpers for safely annotating documents with arbitrary ids and extra columns."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
BATCH_ROWS = 256


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a join key that tolerates null or duplicate ids. Exact duplicates share a key."""
    return struct(col(id_column).alias("id"), xxhash64(content_column).alias("variant"))


def left_join_by_key(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join `lookup_df` on its `key` and add its other columns, with nulls for unmatched rows.

    `lookup_df` is a materialized table with one row per key, so Spark broadcasts it if it is small
    and otherwise splits skewed keys.
    """
    value_columns = [name for name in lookup_df.columns if name != "key"]
    key_col = _temp_column_name()
    struct_col = _temp_column_name()
    packed_df = lookup_df.select(
        col("key").alias(key_col), struct(*value_columns).alias(struct_col)
    )
    joined_df = df.withColumn(key_col, join_key).join(packed_df, key_col, "left")
    return _flatten_struct(joined_df.drop(key_col), struct_col, value_columns)


def with_text_metrics(
    df: DataFrame,
    column: str,
    compute_metrics: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_metrics` to Arrow arrays of texts.

    Only `column` is sent to Python. `compute_metrics` receives batches of about `BATCH_BYTES`, so
    its memory use scales with the longest text rather than the partition size. Nulls are replaced
    with empty strings, and invalid UTF-8 bytes with U+FFFD.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def compute_batch(texts: pa.Array) -> pa.Array:
        columns = zip(compute_metrics(texts), fields, strict=True)
        arrays = [pa.array(values, field.type) for values, field in columns]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(result_schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = [
            compute_batch(texts[batch_slice]) for batch_slice in slices_by_bytes(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(fields))])

    # Mark the UDF nondeterministic so that filtering on its output does not evaluate it twice.
    nondeterministic_udf = metrics_udf.asNondeterministic()
    metrics_col = _temp_column_name()
    metrics_df = df.withColumn(
        metrics_col, nondeterministic_udf(make_valid_utf8(column))
    )
    return _flatten_struct(metrics_df, metrics_col, result_schema.names)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply a generator function to each partition's row tuples, using Arrow for data transfer."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                columns = batch.slice(start, BATCH_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while output_rows := list(islice(results, BATCH_ROWS)):
            yield pa.record_batch(list(zip(*output_rows, strict=True)), schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def slices_by_bytes(values: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices of roughly equal byte size."""
    return balanced_slices(pc.binary_length(values).fill_null(0).to_numpy(), limit)


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of similar size; none exceeds `limit` by more than its last item."""
    if len(sizes) == 0:
        return
    ends = np.cumsum(sizes + 1, dtype=np.int64)
    num_slices = -(-ends[-1] // limit)
    split_points = (
        np.searchsorted(ends, np.arange(1, num_slices + 1) * ends[-1] // num_slices) + 1
    )
    for start, stop in pairwise([0, *np.unique(split_points).tolist()]):
        yield slice(start, stop)


def _flatten_struct(
    df: DataFrame, struct_col: str, field_names: Sequence[str]
) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
