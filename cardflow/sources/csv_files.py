"""Read raw transaction CSV files: a header, 15 fields per line, and no multiline records.

Files are read as text and then parsed. Spark's CSV source pads short records and truncates long
ones, depending on the columns selected. Here each line's structure is validated instead, and
rejected lines are preserved verbatim.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    element_at,
    expr,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.money import parse_dollars
from cardflow.schema import FIELD_NAMES, FIELDS
from cardflow.sources.topics import create_file_stream_reader

HEADER = ",".join(field.header for field in FIELDS)
RAW_SCHEMA = ", ".join(f"`{field.header}` string" for field in FIELDS)
VALIDATION_STATUSES = ("skipped", "bad_shape", "bad_number", "accepted")

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED_LINE_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FIELDS) - 1}}}\z"
)
_ANY_WIDTH_LINE_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LINE_COLUMNS = ("_metadata.file_name AS file_name", "value AS line_text")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files under `folder` as `file_name` and `line_text`."""
    return spark.read.text(folder, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the same columns as `read_lines`, with at most `max_files` files per micro-batch."""
    lines_df = create_file_stream_reader(spark, max_files).text(
        folder, recursiveFileLookup=True
    )
    return lines_df.selectExpr(*_LINE_COLUMNS)


def parse(lines_df: DataFrame) -> DataFrame:
    """Add the 15 typed fields and a `verdict`, the first of `VALIDATION_STATUSES` that applies.

    Empty lines and headers are skipped. A line is `bad_shape` unless it has exactly 15 fields, and
    `bad_number` unless year, month and day are one to nine digits each. Empty fields are null.
    """
    line = col("line_text")
    raw_fields = when(
        line.rlike(_WELL_FORMED_LINE_PATTERN),
        from_csv(line, RAW_SCHEMA, {"escape": '"'}),
    )
    parsed_df = lines_df.withColumn("_raw", evaluate_once(raw_fields))
    validation_status = expr(rf"""
        CASE WHEN line_text IN ('', '{HEADER}') THEN 'skipped'
             WHEN _raw IS NULL THEN 'bad_shape'
             WHEN concat(_raw.Year, '-', _raw.Month, '-', _raw.Day)
                  RLIKE r'^[0-9]{{1,9}}-[0-9]{{1,9}}-[0-9]{{1,9}}\z' THEN 'accepted'
             ELSE 'bad_number' END
    """)
    fields = {f.name: expr(f"try_cast(_raw.`{f.header}` AS {f.type})") for f in FIELDS}
    fields["amount"] = parse_dollars(col("_raw.Amount"))
    return parsed_df.withColumns({"verdict": validation_status, **fields}).drop("_raw")


def accepted(lines_df: DataFrame) -> DataFrame:
    """Return the 15 typed fields of accepted lines. Invalid dates and unknown labels are kept."""
    return parse(lines_df).filter("verdict = 'accepted'").select(FIELD_NAMES)


def is_nonstandard_header() -> Column:
    """Check whether `line_text` has the date column names but differs from the standard header."""
    line = col("line_text")
    return (
        line.contains("Year")
        & line.contains("Month")
        & line.contains("Day")
        & (line != HEADER)
    )


def layout(header: Column) -> list[Column]:
    """Return a header's `width`, the 15 fields' 1-based indexes (`places`) and `missing` names."""
    names = transform(
        split_raw_fields(header), lambda name: regexp_replace(name, '^"(.*)"$', "$1")
    )
    expected_names = lit([field.header for field in FIELDS])
    return [
        size(names).alias("width"),
        transform(
            expected_names, lambda name: array_position(names, name).cast("int")
        ).alias("places"),
        array_except(expected_names, names).alias("missing"),
    ]


def normalize_field_order(lines_df: DataFrame) -> DataFrame:
    """Rebuild `line_text` with the 15 fields in standard order, dropping lines of the wrong width.

    Expects the `layout` columns of a header with no missing fields.
    """
    split_df = lines_df.withColumn(
        "_fields", evaluate_once(split_raw_fields(col("line_text")))
    )
    ordered_fields = transform(
        "places", lambda position: element_at("_fields", position)
    )
    return split_df.filter("size(_fields) = width").select(
        array_join(ordered_fields, ",").alias("line_text")
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Malformed quoting yields an empty array."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.rlike(_ANY_WIDTH_LINE_PATTERN), fields).otherwise(array())
