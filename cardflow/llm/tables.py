"""Readers for the text tables in a data directory, each a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document corpus."""
    dtypes = {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    return _read(spark, data_dir, "documents", **dtypes, n_chars="bigint")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents; `quality` is 1 for high and 0 for low quality."""
    return _read(spark, data_dir, "labels", doc_id="bigint", quality="int")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not leak into training data."""
    return _read(spark, data_dir, "benchmark", item_id="string", text="string")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages."""
    return _read(
        spark, data_dir, "pages", page_id="bigint", url="string", html="string"
    )


def _read(spark: SparkSession, data_dir: str, table: str, **dtypes: str) -> DataFrame:
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return df.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
