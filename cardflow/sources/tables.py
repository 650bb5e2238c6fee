"""Readers for the tables in a data directory, each stored as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardflow import schema
from cardflow.functions.money import finite_or_null
from cardflow.settings import PROCESS_DATE
from cardflow.sources.topics import MessageArchive
from cardflow.transactions import Period, as_transactions


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction history, converting amounts at the default exchange rate."""
    history_df = _read(spark, data_dir, "card_transactions", schema.HISTORY_SCHEMA)
    normalized_df = schema.with_message_names(history_df).withColumn(
        "amount", finite_or_null(col("amount"))
    )
    return as_transactions(normalized_df)


def read_reported_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history covered by the cumulative reports for `PROCESS_DATE`."""
    return Period.ending(PROCESS_DATE).select(history(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages: `msg_offset`, `arrived_at` and the raw `payload`."""
    return _read(spark, data_dir, "topic_messages", schema.TOPIC_SCHEMA)


def topic(data_dir: str) -> MessageArchive:
    """Return the archived messages as a streaming source."""
    # A file stream requires a folder or a glob; the braces turn a single file name into a glob.
    return MessageArchive(f"{data_dir}/{{topic_messages.parquet}}")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV data, one row per line: `file_name`, `line_no` and `line_text`."""
    return _read(spark, data_dir, "csv_lines", schema.CSV_LINE_SCHEMA)


def rate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rate service's response to each lookup: `lookup_id`, `looked_up_at` and `body`."""
    return _read(spark, data_dir, "rate_replies", schema.RATE_REPLY_SCHEMA)


def rate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank pages saved for lookups: `lookup_id` and `html`. Duplicates are identical."""
    return _read(spark, data_dir, "rate_pages", schema.RATE_PAGE_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, columns: str
) -> DataFrame:
    return spark.read.schema(columns).parquet(f"{data_dir}/{table_name}.parquet")
