"""Upsert new transactions and corrected fraud labels from the feed into the history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, greatest, lit, max_by, struct, when

from cardflow.functions.labels import is_labelled
from cardflow.operators.joins import ROWS_PER_SALT, salted_join
from cardflow.schema import FIELD_NAMES, FIELD_SCHEMA, TRANSACTION_KEYS
from cardflow.sources.batch_tables import PartitionedTable
from cardflow.sources.messages import decode
from cardflow.workspace import materialize

# `msg_offset` is the offset of the last message that labelled the row, or null if there is none.
_SCHEMA = f"{FIELD_SCHEMA}, msg_offset bigint, action string"
_NON_KEY_COLUMNS = [
    name for name in [*FIELD_NAMES, "msg_offset"] if name not in TRANSACTION_KEYS
]


class HistoryTable:
    """The transaction history, partitioned by month. A merge rewrites only affected partitions.

    Merges are atomic: readers see the previous version of the table until the merge commits.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = PartitionedTable(spark, path, _SCHEMA)

    def load(self, transactions: DataFrame) -> None:
        """Write transactions unchanged, overwriting their month partitions."""
        default_metadata = {
            "msg_offset": lit(None).cast("bigint"),
            "action": lit("kept"),
        }
        self._replace(transactions.select(FIELD_NAMES).withColumns(default_metadata))

    def merge(self, messages: DataFrame) -> None:
        """Upsert labelled messages by offset. Replayed or older ones change no data field."""
        updates = materialize(get_latest_versions(decode(messages)), "winners")
        months = {
            row[0] for row in updates.select(_month_partition()).distinct().collect()
        }
        self._replace(upsert_transactions(self._table.read(months), updates))

    def read(self) -> DataFrame:
        """Return the 15 transaction fields and the `action` the last merge took on each row."""
        is_latest_batch = col("_batch") == self._table.next_batch() - 1
        action = when(is_latest_batch, col("action")).otherwise("kept")
        return self._table.read().select(*FIELD_NAMES, action.alias("action"))

    def _replace(self, df: DataFrame) -> None:
        self._table.replace(df.withColumn("_partition", _month_partition()))


def get_latest_versions(decoded: DataFrame) -> DataFrame:
    """Return the fields of the highest-offset labelled message for each transaction."""
    return (
        decoded.filter(is_labelled())
        .groupBy(TRANSACTION_KEYS)
        .agg(max_by(struct(*_NON_KEY_COLUMNS), "msg_offset").alias("latest"))
        .select(*TRANSACTION_KEYS, "latest.*")
    )


def upsert_transactions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every target row as 'kept' or 'relabelled', plus unmatched updates as 'inserted'.

    Updates are first joined to the target's row count per transaction key. This identifies the
    inserts, and the keys with so many duplicates that the join to the target rows needs salting.
    """
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*TRANSACTION_KEYS).alias("identity")
    source = updates.select(join_key, struct(*_NON_KEY_COLUMNS).alias("winner"))
    key_counts = (
        target.groupBy(TRANSACTION_KEYS)
        .agg(count("*").alias("n"))
        .select(join_key, "n")
    )
    matches = source.join(key_counts, "identity", "full").fillna({"n": 0})
    matches = materialize(
        matches.filter(f"winner IS NOT NULL OR n >= {ROWS_PER_SALT}"), "matches"
    )

    labels = matches.filter("n > 0").selectExpr(
        "identity",
        "n",
        "winner.is_fraud AS new_label",
        "winner.msg_offset AS new_offset",
    )
    is_newer = expr(
        "new_offset > msg_offset OR new_offset IS NOT NULL AND msg_offset IS NULL"
    )
    is_relabelled = is_newer & ~col("new_label").eqNullSafe(col("is_fraud"))
    updated_columns = {
        "is_fraud": when(is_relabelled, col("new_label")).otherwise(col("is_fraud")),
        "msg_offset": greatest("new_offset", "msg_offset"),
        "action": when(is_relabelled, "relabelled").otherwise("kept"),
    }
    existing = salted_join(
        target.select("*", join_key), labels, ["identity"], "n", "left"
    )
    inserts = matches.filter("n = 0").selectExpr(
        "identity.*", "winner.*", "'inserted' AS action"
    )
    return (
        existing.withColumns(updated_columns)
        .select(inserts.columns)
        .unionByName(inserts)
    )


def _month_partition() -> Column:
    """Return the yyyyMM partition, or 0 for implausible dates so typos add no extra partitions."""
    return expr("""
        CASE WHEN `year` BETWEEN 1980 AND 2079 AND `month` BETWEEN 1 AND 12
             THEN `year` * 100 + `month` ELSE 0 END
    """)
