"""Tests for column expressions on valid, boundary and invalid values."""

from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from cardflow.functions import html, times
from cardflow.functions.money import parse_dollars
from cardflow.transactions import Period
from tests.support import (
    configured,
    create_df,
    make_payment,
    rows,
    create_transactions_df,
)


def apply_column_function(spark, function, texts):
    input_df = create_df(spark, "text", [(text,) for text in texts])
    return dict(rows(input_df.select("text", function(col("text")).alias("result"))))


def date_or_none(year, month, day):
    try:
        return date(year, month, day) if year >= 1000 else None
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_transaction_date_matches_python_date(spark, ansi):
    years = [None, -1, 999, 1000, 1582, 1900, 2000, 2003, 2004, 9999, 10000, 2**31 - 1]
    date_parts = list(
        product(years, [None, *range(14)], [None, -1, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    payments = [
        make_payment(year=year, month=month, day=day) for year, month, day in date_parts
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        dates_df = create_transactions_df(spark, payments).select(
            "year", "month", "day", "transaction_date"
        )
        assert {row[:3]: row[3] for row in rows(dates_df)} == {
            p: date_or_none(*p) for p in date_parts
        }


def test_hour_timestamp_and_padded_time(spark):
    midnight = int(datetime(2003, 3, 3, tzinfo=UTC).timestamp())
    expected = {
        "06:21": (6, midnight + 22860, "06:21:00"),
        "6:21": (6, midnight + 22860, "6:21"),
        "6:21:30": (6, midnight + 22890, "6:21:30"),
        "23:59:59": (23, midnight + 86399, "23:59:59"),
        "0:00": (0, midnight, "0:00"),
        "24:00": (None, None, "24:00:00"),
        "--:--": (None, None, "--:--:00"),
        "06:21\n": (None, None, "06:21\n"),
        "06:21:60": (None, None, "06:21:60"),
        "6:2": (None, None, "6:2"),
        "": (None, None, ""),
        None: (None, None, None),
    }
    result_df = create_transactions_df(
        spark, [make_payment(time=time) for time in expected]
    ).select("time", times.hour_of_day(), times.moment(), times.padded_time())
    assert {row[0]: row[1:] for row in rows(result_df)} == expected


def test_time_buckets_and_dates_before_unix_epoch(spark):
    timestamps_df = create_df(spark, "t", [(-86401,), (-86400,), (-1,), (0,)])
    result_df = timestamps_df.select(
        times.slot("t", 86400), times.utc_date(timestamp_seconds("t"))
    )
    assert rows(result_df) == [
        (-2, date(1969, 12, 30)),
        (-1, date(1969, 12, 31)),
        (-1, date(1969, 12, 31)),
        (0, date(1970, 1, 1)),
    ]


def test_parse_dollars(spark):
    valid_amounts = {
        "$1,234.50": 1234.5,
        "$-99.00": -99.0,
        " $ 5\t": 5.0,
        ".5": 0.5,
        "1e3": 1000.0,
    }
    invalid_amounts = [
        "",
        "$",
        "nan",
        "inf",
        "1e999",
        "12d",
        "0x1p3",
        "1.2.3",
        "(4.50)",
        "5 USD",
        None,
    ]
    expected = valid_amounts | dict.fromkeys(invalid_amounts)
    assert apply_column_function(spark, parse_dollars, expected) == expected


def test_inner_text(spark):
    expected = {
        '\n\t<img alt="a > b"> <span>USD</span>\n': "USD",
        "notes &amp; coins": "notes & coins",
        "&amp;lt; &lt;b&gt;": "&lt; <b>",
        "&nbsp;&#85;&#x53;D&nbsp;": "USD",
        "Pa&apos;anga &eacute;": "Pa'anga é",
        None: None,
    }
    assert apply_column_function(spark, html.inner_text, expected) == expected


def test_extract_table_rows_reads_only_tbody_of_matching_tables(spark):
    def make_html_table(attributes, text):
        content = f"<thead><tr>h</tr></thead><tbody><tr>{text}</tr></tbody>"
        return f"<table {attributes}>{content}</table>"

    page = "".join(
        [
            make_html_table('class="board"', "first"),
            make_html_table('class="board-wide"', "other class"),
            make_html_table('data-class="board"', "other attribute"),
            "<!--" + make_html_table('class="board"', "comment") + "-->",
            "<script>" + make_html_table('class="board"', "script") + "</script>",
            make_html_table('id="a>b" hidden class="x board y"', "second"),
        ]
    )
    rows_by_page = apply_column_function(
        spark, lambda markup: html.extract_table_rows(markup, "board"), [page]
    )
    assert rows_by_page[page] == ["first", "second"]


def test_period_bounds_are_inclusive(spark):
    days = [
        "2002-08-31",
        "2002-09-01",
        "2002-12-31",
        "2003-02-14",
        "2003-02-15",
        "2003-02-16",
    ]
    transactions_df = create_transactions_df(spark, [make_payment(day) for day in days])

    def get_dates_in_period(period):
        return [
            str(day)
            for (day,) in rows(
                transactions_df.filter(period.contains())[["transaction_date"]]
            )
        ]

    assert get_dates_in_period(Period.ending("2003-02-15")) == days[1:5]
    assert get_dates_in_period(Period.ending("2003-02-15", "single-day")) == [
        "2003-02-15"
    ]
    with pytest.raises(ValueError, match="mode"):
        Period.ending("2003-02-15", "weekly")
