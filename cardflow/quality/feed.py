"""Feed checks: payload keys, late arrivals, label corrections and reconciliation with the store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    lower,
    map_keys,
    max_by,
    unix_seconds,
    when,
)

from cardflow.functions.labels import is_clean, is_labelled, all_not_null
from cardflow.functions.times import utc_date
from cardflow.schema import FIELD_NAMES, TRANSACTION_KEYS
from cardflow.sources.messages import decode
from cardflow.sources.store import CLEAN_FOLDER, FRAUD_FOLDER
from cardflow.transactions import as_transactions


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Return the count and first and last arrival of each top-level key in readable messages.

    Ingestion ignores unknown keys, so a producer that renames one loses data silently. `status`
    is 'known', 'wrong_case' for a field dropped because of its casing, or 'unknown'.
    """
    payload_map = from_json(col("payload").cast("string"), "map<string, string>")
    status = (
        when(col("key").isin(FIELD_NAMES), "known")
        .when(lower("key").isin(FIELD_NAMES), "wrong_case")
        .otherwise("unknown")
    )
    return (
        decode(messages)
        .filter("readable")
        .withColumn("key", explode(array_distinct(map_keys(payload_map))))
        .groupBy("key")
        .agg(
            status.alias("status"),
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def compute_completeness(messages: DataFrame) -> DataFrame:
    """Return the share of labelled messages received within `days_late` days of the transaction.

    This shows how long to wait before reporting on a day. Early messages count as on time. The
    unpartitioned window is safe because its input has only one row per `days_late` value.
    """
    days_late = greatest(datediff(utc_date("arrived_at"), "transaction_date"), lit(0))
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrived_count = F.sum("message_count")
    return (
        as_transactions(decode(messages))
        .filter(is_labelled() & all_not_null("transaction_date"))
        .groupBy(days_late.alias("days_late"))
        .agg(count("*").alias("message_count"))
        .withColumn(
            "arrived_share",
            arrived_count.over(running_window) / arrived_count.over(full_window),
        )
    )


def find_label_corrections(messages: DataFrame) -> DataFrame:
    """Find transactions sent with both labels, and the delay between the two labels.

    Ingestion appends every message, so these are stored in both folders and reported as both a
    payment and a fraud. `final_label` comes from the message with the highest offset.
    """
    arrival_seconds = unix_seconds("arrived_at")
    return (
        decode(messages)
        .filter(is_labelled())
        .withColumn("clean", is_clean())
        .groupBy(TRANSACTION_KEYS)
        .agg(
            count("*").alias("message_count"),
            max_by("clean", "msg_offset").alias("ends_clean"),
            F.min(when(col("clean"), arrival_seconds)).alias("clean_since"),
            F.min(when(~col("clean"), arrival_seconds)).alias("fraud_since"),
        )
        .filter(all_not_null("clean_since", "fraud_since"))
        .select(
            *TRANSACTION_KEYS,
            "message_count",
            when(col("ends_clean"), "No").otherwise("Yes").alias("final_label"),
            F.abs(col("fraud_since") - col("clean_since")).alias("delay_seconds"),
        )
    )


def audit_store(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Check per folder that each labelled message is stored exactly once, matching on offset.

    `expected_count` messages belong in the folder and it contains `stored_count` rows. The gap is
    broken down into `missing_count`, `repeated_count` and `unexpected_count` (rows whose offset is
    null or matches no message with that label). Both sides are unioned and aggregated together.
    """
    folder = when(is_clean(), CLEAN_FOLDER).otherwise(FRAUD_FOLDER).alias("folder")
    expected = (
        decode(messages).filter(is_labelled()).select(folder, "msg_offset", lit(True))
    )
    actual = stored.select("folder", "msg_offset", lit(False))
    return (
        expected.union(actual)
        .toDF("folder", "msg_offset", "is_due")
        .groupBy("folder", "msg_offset")
        .agg(bool_or("is_due").alias("due"), count_if(~col("is_due")).alias("copies"))
        .groupBy("folder")
        .agg(
            count_if("due").alias("expected_count"),
            F.sum("copies").alias("stored_count"),
            expr("count_if(due AND copies = 0) AS missing_count"),
            expr("sum(if(due, greatest(copies - 1, 0), 0)) AS repeated_count"),
            expr("sum(if(due, 0, copies)) AS unexpected_count"),
        )
    )
