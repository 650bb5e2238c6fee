"""Build small DataFrames from constants, such as the names a report must always include."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a single-partition DataFrame without the Python worker `createDataFrame` starts."""
    structs = (
        struct(
            *(
                lit(value).alias(column)
                for column, value in zip(columns, row, strict=True)
            )
        )
        for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
