"""Encode and decode messages, each a JSON object with the 15 transaction fields.

By default, Spark's JSON parser deviates from this format in two ways. It reformats numbers in
string fields, so the postal code 12345678.0 becomes 1.2345678E7, and it marks a whole message as
corrupt over a single quoted year. The few messages that may be affected are parsed a second time.
"""

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    struct,
    to_json,
    transform,
    translate,
    trim,
    try_element_at,
    try_validate_utf8,
    when,
)

from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.json import SENTINEL_FIELD, parse_strict_object
from cardflow.functions.money import finite_or_null
from cardflow.schema import FIELD_NAMES, FIELD_SCHEMA, FIELDS

_TEXT_FIELDS = [field.name for field in FIELDS if field.type == "string"]
_NUMBER_FIELDS = {field.name: field.type for field in FIELDS if field.type != "string"}

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN"
_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'

# Groups: a string field's key (1) and number (2), or a numeric field's key (3) and string (4).
_MISTYPED_FIELD_PATTERN = (
    rf'"(?:((?:{"|".join(_TEXT_FIELDS)})"\s*+:\s*+)({_NUMBER_PATTERN})'
    rf'|((?:{"|".join(_NUMBER_FIELDS)})"\s*+:\s*+)"({_STRING_CONTENT_PATTERN})")'
)


def encode(transactions_df: DataFrame) -> DataFrame:
    """Serialize each row as single-line JSON in the `value` column, including null fields."""
    message = to_json(struct(*FIELD_NAMES), {"ignoreNullFields": "false"})
    return transactions_df.select(message.alias("value"))


def decode(messages_df: DataFrame) -> DataFrame:
    """Add `readable` and the 15 typed fields to a batch or stream with a `payload` column.

    A payload is readable if it is one complete UTF-8 JSON object; otherwise all fields are null.
    A missing or invalid value, such as a quoted year or a NaN amount, nulls only that field.
    """
    text = col("_text")
    is_first_parse_valid = expr(
        " AND ".join(["_first IS NOT NULL", *map(_is_text_preserved_sql, _TEXT_FIELDS)])
    )
    parsed_fields = when(is_first_parse_valid, array("_first")).otherwise(
        _reparse_fields(text)
    )
    return (
        messages_df.withColumn(
            "_text", try_validate_utf8(col("payload").cast("string"))
        )
        .withColumn("_first", explode_outer(parse_strict_object(text, FIELD_SCHEMA)))
        .withColumn("_fields", explode_outer(parsed_fields))
        .select(
            *messages_df.columns, expr("_fields IS NOT NULL AS readable"), "_fields.*"
        )
        .withColumn("amount", finite_or_null(col("amount")))
    )


def decode_leniently(messages_df: DataFrame) -> DataFrame:
    """Like `decode`, but tolerate three kinds of producer error in a readable payload.

    Keys are matched ignoring ASCII case, and the last match is used. The two fraud labels ignore
    case and surrounding spaces. Year, month and day may be strings of one to nine digits.
    """

    def get_raw_value(name: str) -> Column:
        matches = F.filter("_entries", lambda entry: _ascii_lower(entry["key"]) == name)
        return try_element_at(matches, lit(-1))["value"]

    fields = {name: _strip_markers(get_raw_value(name)) for name in _TEXT_FIELDS}
    for name in ("year", "month", "day"):
        digits = regexp_replace(
            get_raw_value(name),
            rf"^{SENTINEL_FIELD}{SENTINEL_FIELD}([0-9]{{1,9}})\z",
            "$1",
        )
        fields[name] = digits.try_cast("int")
    fields["amount"] = finite_or_null(get_raw_value("amount").try_cast("double"))
    label = _ascii_lower(trim(fields["is_fraud"]))
    canonical_label = when(label == "no", "No").when(label == "yes", "Yes")
    fields["is_fraud"] = coalesce(canonical_label, fields["is_fraud"])

    text = _mark_mistyped_fields(
        when(col("readable"), col("payload").cast("string")), ignore_case=True
    )
    entries = evaluate_once(map_entries(from_json(text, "map<string, string>")))
    validated_df = decode(messages_df).select(
        *messages_df.columns, "readable", entries.alias("_entries")
    )
    return validated_df.withColumns({name: fields[name] for name in FIELD_NAMES}).drop(
        "_entries"
    )


def decode_with_raw_text(messages_df: DataFrame) -> DataFrame:
    """Return the raw `message` text alongside its 15 decoded fields, for inspection."""
    return decode(messages_df).select(
        col("payload").cast("string").alias("message"), *FIELD_NAMES
    )


def may_contain(word: str) -> Column:
    """Build a cheap `payload` prefilter, true whenever a decoded field has the ASCII `word`."""
    escapes = {rf"\u00{ord(char):{hex_format}}" for char in word for hex_format in "xX"}
    text = col("payload").cast("string")
    return reduce(or_, map(text.contains, [word, *sorted(escapes)]))


def _is_text_preserved_sql(field: str) -> str:
    """Build a SQL predicate checking that the first parse did not reformat a string field.

    The parser only alters decimals, negative zero, and NaN or infinity, which it wraps in quotes.
    Such values must match the raw text after their key, and the key must appear exactly once.
    """
    parsed_value = f"_first.`{field}`"
    text_after_key = f"""ltrim(substring_index(_text, '"{field}":', -1))"""
    return f"""
        CASE WHEN {parsed_value} < ':' AND contains({parsed_value}, '.')
               OR {parsed_value} = '0' AND contains(_text, '-0')
               OR startswith({parsed_value}, '"')
             THEN substring_index(_text, '"{field}"', 2) = _text
              AND (startswith({text_after_key}, {parsed_value} || ',') OR startswith({text_after_key}, '"' || {parsed_value} || '"'))
             ELSE true END
    """


def _reparse_fields(text: Column) -> Column:
    """Mark mistyped fields, parse all fields as strings, then cast them to their schema types."""
    parsed_strings = parse_strict_object(
        _mark_mistyped_fields(text),
        ", ".join(f"`{name}` string" for name in FIELD_NAMES),
    )

    def cast_fields(raw_fields: Column) -> Column:
        values = {name: _strip_markers(raw_fields[name]) for name in _TEXT_FIELDS}
        values |= {
            name: raw_fields[name].try_cast(data_type)
            for name, data_type in _NUMBER_FIELDS.items()
        }
        return struct(*(values[name].alias(name) for name in FIELD_NAMES))

    return transform(parsed_strings, cast_fields)


def _mark_mistyped_fields(text: Column, ignore_case: bool = False) -> Column:
    """Mark values of the wrong JSON type with sentinels.

    A number in a string field is wrapped in sentinels and quoted. A string in a numeric field is
    prefixed with two sentinels.
    """
    pattern = (
        f"(?i){_MISTYPED_FIELD_PATTERN}" if ignore_case else _MISTYPED_FIELD_PATTERN
    )
    return regexp_replace(text, pattern, f'"$1$3"{SENTINEL_FIELD}$2{SENTINEL_FIELD}$4"')


def _strip_markers(value: Column) -> Column:
    """Remove sentinels from a string field, restoring the original values in any nested JSON."""
    return regexp_replace(
        value,
        f'"{SENTINEL_FIELD}({_NUMBER_PATTERN}){SENTINEL_FIELD}"|{SENTINEL_FIELD}',
        "$1",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
