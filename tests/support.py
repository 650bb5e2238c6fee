"""Helpers to build test data and compare results. All users, cards and merchants are synthetic."""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from contextlib import contextmanager
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from cardflow.schema import FIELDS
from cardflow.transactions import as_transactions

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "double": pa.float64()}
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "card_transactions": pa.schema(
        {f.history_name: _ARROW_TYPES[f.type] for f in FIELDS}
    ),
    "topic_messages": pa.schema(
        {"msg_offset": pa.int64(), "arrived_at": _UTC_TIMESTAMP, "payload": pa.binary()}
    ),
    "csv_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "rate_replies": pa.schema(
        {"lookup_id": pa.int64(), "looked_up_at": _UTC_TIMESTAMP, "body": pa.string()}
    ),
    "rate_pages": pa.schema({"lookup_id": pa.int64(), "html": pa.string()}),
}


def make_payment(at="2003-03-03 12:00", **overrides):
    """Return a default successful payment dict for a date and time, with optional overrides."""
    day, _, time = at.partition(" ")
    year, month, day = map(int, day.split("-"))
    defaults = {
        "user": "1",
        "card": "0",
        "year": year,
        "month": month,
        "day": day,
        "time": time or "12:00",
        "amount": 10.0,
        "use_chip": "Chip",
        "merchant_name": "Corner Shop",
        "merchant_city": "Springfield",
        "merchant_state": "AA",
        "zip": "1000.0",
        "mcc": "5000",
        "errors": None,
        "is_fraud": "No",
    }
    return defaults | overrides


def create_transactions_df(spark, payments):
    """Create a transactions DataFrame from dicts in the `make_payment` format."""
    schema = pa.schema({field.name: _ARROW_TYPES[field.type] for field in FIELDS})
    return as_transactions(
        spark.createDataFrame(pa.Table.from_pylist(payments, schema))
    )


def create_df(spark, columns, records):
    """Create a DataFrame from tuples and space-separated column names, inferring the types."""
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*records)))))
    )


def message(offset, content, arrived="2003-03-03 12:00"):
    """Build a `topic_messages` row; `content` is a payment dict or a raw payload."""
    payload = json.dumps(content).encode() if isinstance(content, dict) else content
    arrived_at = datetime.fromisoformat(arrived).replace(tzinfo=UTC)
    return {"msg_offset": offset, "arrived_at": arrived_at, "payload": payload}


def table(spark, name, records):
    """Create a DataFrame using the named table's schema from `TABLE_SCHEMAS`."""
    return spark.createDataFrame(pa.Table.from_pylist(records, TABLE_SCHEMAS[name]))


def append_to_archive(folder, messages):
    """Write messages to a new Parquet file in the archive directory."""
    folder.mkdir(exist_ok=True)
    path = folder / f"{len(list(folder.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(messages, TABLE_SCHEMAS["topic_messages"]), path
    )


def rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in naive UTC."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(actual, expected):
    """Assert that two lists of tuples match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame's columns and rows match a DuckDB query; return the row count."""
    expected = run_sql(query, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows_equal(rows(df), rows(expected))
    return len(expected)


def compute_roc_auc(scored_df):
    """Return the probability that a fraud row outscores a non-fraud row; ties count as half."""
    pairs = rows(scored_df.select("is_fraud", "score"))
    negatives = sorted(score for label, score in pairs if label == "No")
    positives = [score for label, score in pairs if label == "Yes"]
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(negatives) / len(positives)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Call `action` and return the stage metrics for the jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_shuffle_bytes(spark, action):
    """Call `action` and return the total shuffle write bytes across its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def measure_rows_read(spark, action):
    """Call `action` and return the total input record count across its stages."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def generate_transactions(spark, num_rows, **overrides):
    """Generate distinct payments for 50 users in March 2003; `overrides` are SQL expressions on `id`."""
    default_exprs = {
        "user": "string(id % 50)",
        "day": "1 + pmod(hash(id, 1), 28)",
        "time": "printf('%02d:%02d', pmod(hash(id, 2), 24), pmod(hash(id, 3), 60))",
        "amount": "(1 + id) / 100",
    }
    columns = {name: lit(value) for name, value in make_payment().items()}
    columns |= {name: expr(sql) for name, sql in (default_exprs | overrides).items()}
    typed_columns = (
        columns[field.name].cast(field.type).alias(field.name) for field in FIELDS
    )
    return as_transactions(
        spark.range(num_rows, numPartitions=4).select(*typed_columns)
    )


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _sort_key(row):
    # Compare floats last so rounding errors cannot reorder rows that differ in other columns.
    non_float_key = [
        (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
    ]
    return non_float_key, [v if isinstance(v, float) else -math.inf for v in row]


def _is_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
