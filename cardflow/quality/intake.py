"""Ingestion checks: validate the CSV files and reconcile them with the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, struct, when

from cardflow.functions.labels import all_not_null
from cardflow.sources import csv_files
from cardflow.sources.messages import decode
from cardflow.transactions import as_transactions
from cardflow.workspace import materialize

_RECONCILIATION_KEYS = [
    "transaction_date",
    "user",
    "card",
    "time",
    "amount",
    "merchant_name",
]


def validate_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each file's lines by validation status and overwrite `quarantine_path` with rejects.

    Also counts accepted lines that reports or totals will exclude for lack of a date or amount.
    Lines are parsed once, into a narrow table that keeps the raw text of rejected lines only.
    """
    is_rejected = col("verdict").isin("bad_shape", "bad_number")
    validated = as_transactions(csv_files.parse(lines)).select(
        "file_name",
        "verdict",
        expr("verdict = 'accepted' AND transaction_date IS NULL AS bad_date"),
        expr("verdict = 'accepted' AND amount IS NULL AS no_amount"),
        when(is_rejected, struct(*lines.columns)).alias("line"),
    )
    validated = materialize(validated, "verdicts")
    rejected = validated.filter(is_rejected).select(
        "line.*", col("verdict").alias("reason")
    )
    rejected.hint("rebalance").write.parquet(quarantine_path, mode="overwrite")
    return validated.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *(
            count_if(col("verdict") == status).alias(f"{status}_count")
            for status in csv_files.VALIDATION_STATUSES
        ),
        *(count_if(flag).alias(f"{flag}_count") for flag in ("bad_date", "no_amount")),
    )


def reconcile(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Count transactions per date in the files, on the topic, in both, and on one side only.

    Both sides are counted in one aggregation, so duplicates are matched by count without a join.
    """
    file_records = csv_files.accepted(lines).withColumn("in_file", lit(True))
    topic_records = (
        decode(messages).withColumn("in_file", lit(False)).select(file_records.columns)
    )
    return (
        as_transactions(file_records.unionByName(topic_records))
        .filter(all_not_null("transaction_date"))
        .groupBy(_RECONCILIATION_KEYS)
        .agg(expr("count_if(in_file) AS filed"), expr("count_if(NOT in_file) AS sent"))
        .groupBy("transaction_date")
        .agg(
            F.sum("filed").alias("file_count"),
            F.sum("sent").alias("topic_count"),
            F.sum(least("filed", "sent")).alias("matched_count"),
        )
        .selectExpr(
            "*",
            "file_count - matched_count AS missing_count",
            "topic_count - matched_count AS surplus_count",
        )
    )
