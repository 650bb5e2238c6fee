"""Redrive quarantined messages that failed only on casing, whitespace or quoting."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.functions.labels import quarantine_reason
from cardflow.schema import TRANSACTION_COLUMNS
from cardflow.sources.messages import decode_leniently
from cardflow.sources.store import (
    CLEAN_FOLDER,
    FRAUD_FOLDER,
    QUARANTINE_FOLDER,
    TransactionStore,
    prepare_clean_rows,
    prepare_fraud_rows,
)
from cardflow.transactions import as_transactions
from cardflow.workspace import materialize


def redrive(spark: SparkSession, store: TransactionStore, rate: float) -> DataFrame:
    """Reparse quarantined messages leniently and move the repaired ones into the store.

    Repaired messages are converted at `rate`. The rest stay quarantined with their original
    payload and an up-to-date reason. The commit is atomic, so a message is never in both places.
    Returns every processed message with its `first_reason` and current `reason`.
    """
    quarantined = store.located(spark, [QUARANTINE_FOLDER]).withColumnRenamed(
        "reason", "first_reason"
    )
    reparsed = as_transactions(decode_leniently(quarantined), rate)
    validated = materialize(
        reparsed.withColumn("reason", quarantine_reason()), "repairs"
    )

    changed_files = (
        validated.filter("NOT reason <=> first_reason").select("file").distinct()
    )
    if file_names := [row.file for row in changed_files.collect()]:
        repaired = validated.filter("reason IS NULL").select(
            *TRANSACTION_COLUMNS, "msg_offset"
        )
        still_invalid = validated.filter("reason IS NOT NULL").join(
            changed_files, "file", "left_semi"
        )
        rows_by_folder = {
            CLEAN_FOLDER: prepare_clean_rows(repaired),
            FRAUD_FOLDER: prepare_fraud_rows(repaired),
            QUARANTINE_FOLDER: still_invalid.select(
                "msg_offset", "arrived_at", "payload", "reason"
            ),
        }
        store.commit(
            spark, store.write_segment(spark, "repair", rows_by_folder), file_names
        )
    return validated.select("msg_offset", "first_reason", "reason")
