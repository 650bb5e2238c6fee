"""Transaction schemas for files, topic messages and storage.

Within the library, a *transactions* DataFrame always has the 15 message fields, `transaction_date`
and `amount_vnd`, and its amounts are finite or null. Readers normalize their input to this schema,
so every analysis works the same on the stored history, the ingest output and the decoded stream.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Field(NamedTuple):
    """One transaction field: its message key, type, CSV header and history column."""

    name: str
    type: str
    header: str
    history_name: str


FIELDS = (
    Field("user", "string", "User", "user_id"),
    Field("card", "string", "Card", "card"),
    Field("year", "int", "Year", "txn_year"),
    Field("month", "int", "Month", "txn_month"),
    Field("day", "int", "Day", "txn_day"),
    Field("time", "string", "Time", "txn_time"),
    Field("amount", "double", "Amount", "amount"),
    Field("use_chip", "string", "Use Chip", "use_chip"),
    Field("merchant_name", "string", "Merchant Name", "merchant_name"),
    Field("merchant_city", "string", "Merchant City", "merchant_city"),
    Field("merchant_state", "string", "Merchant State", "merchant_state"),
    Field("zip", "string", "Zip", "zip"),
    Field("mcc", "string", "MCC", "mcc"),
    Field("errors", "string", "Errors?", "errors"),
    Field("is_fraud", "string", "Is Fraud?", "is_fraud"),
)

FIELD_NAMES = [field.name for field in FIELDS]
TRANSACTION_COLUMNS = [*FIELD_NAMES, "transaction_date", "amount_vnd"]

# Card numbers are unique only within an account.
CARD_KEYS = ["user", "card"]

# Transactions have no ID, so these fields form the natural key.
TRANSACTION_KEYS = [
    "user",
    "card",
    "year",
    "month",
    "day",
    "time",
    "amount",
    "merchant_name",
]

# Partition column for datasets partitioned by month; null for rows without a date.
MONTH_COLUMN = "month_start"

FIELD_SCHEMA = ", ".join(f"`{field.name}` {field.type}" for field in FIELDS)
HISTORY_SCHEMA = ", ".join(f"{field.history_name} {field.type}" for field in FIELDS)
TOPIC_SCHEMA = "msg_offset bigint, arrived_at timestamp, payload binary"
QUARANTINE_SCHEMA = f"{TOPIC_SCHEMA}, reason string"
CSV_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
RATE_REPLY_SCHEMA = "lookup_id bigint, looked_up_at timestamp, body string"
RATE_PAGE_SCHEMA = "lookup_id bigint, html string"


def with_history_names(df: DataFrame) -> DataFrame:
    """Rename any message fields in `df` to their history table column names."""
    return df.withColumnsRenamed({field.name: field.history_name for field in FIELDS})


def with_message_names(df: DataFrame) -> DataFrame:
    """Rename any history table columns in `df` to their message field names."""
    return df.withColumnsRenamed({field.history_name: field.name for field in FIELDS})
