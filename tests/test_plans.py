"""Tests for batch job output and idempotency."""

import csv
from datetime import date, timedelta

import pytest
from cardflow.plans.backfill import backfill
from cardflow.plans.history_merge import HistoryTable
from cardflow.plans.incremental import UserMetrics
from cardflow.plans.restatement import DailyTotals
from cardflow.quality.feed import audit_store
from cardflow.quality.intake import validate_files
from cardflow.reports import standard
from cardflow.schema import FIELD_NAMES
from cardflow.sources.batch_tables import KeyedTable, obsolete_paths
from cardflow.sources.store import TransactionStore
from cardflow.sources.tables import csv_lines, history, messages
from cardflow.transactions import Period
from tests.support import (
    assert_rows_equal,
    create_df,
    message,
    make_payment,
    rows,
    table,
    create_transactions_df,
)


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    transaction_store = TransactionStore(str(tmp_path_factory.mktemp("store")))
    transaction_store.load(history(spark, awkward_dir))
    return transaction_store


def test_store_reads_nan_amounts_and_fraud_rows_without_date_column(spark, tmp_path):
    create_transactions_df(spark, [make_payment(amount=float("nan"))]).write.parquet(
        str(tmp_path / "data")
    )
    fraud_df = create_transactions_df(
        spark, [make_payment("2002-09-01", is_fraud="Yes")]
    )
    fraud_df.select(FIELD_NAMES).write.parquet(str(tmp_path / "fraud"))
    period = Period.ending("2003-03-03")
    stored_df = TransactionStore(str(tmp_path)).read(spark).filter(period.contains())
    assert rows(standard.build_report_by_key(stored_df, "merchant_state")) == [
        ("AA", 1, 0.0, 50.0, 0)
    ]


def test_backfill_overwrites_only_dates_in_range(spark, tmp_path):
    def run_backfill(payments, start_date, end_date):
        period = Period(date.fromisoformat(start_date), date.fromisoformat(end_date))
        result_df = backfill(
            create_transactions_df(spark, payments),
            "merchant_state",
            period,
            table_path,
        )
        return {
            str(day): n
            for day, n in rows(result_df[["process_date", "transaction_count"]])
        }

    table_path = str(tmp_path / "history")
    earlier_payment = make_payment("2003-01-15")
    days = ["2003-02-28", "2003-03-01", "2003-03-02", "2003-03-03"]
    assert run_backfill([earlier_payment], days[0], days[3]) == dict(
        zip(days, [1, 1, 1, 1])
    )
    assert run_backfill([earlier_payment] * 2, days[2], days[2]) == dict(
        zip(days, [1, 1, 2, 1])
    )
    assert run_backfill([], days[0], days[1]) == dict(zip(days[2:], [2, 1]))


def test_incremental_merges_of_single_day_input_match_full_recompute(spark, tmp_path):
    start_date = date(2003, 3, 1)
    counts_by_offset = {0: 4, 1: 1, 6: 2, 7: 3, 8: 1, 20: 1}
    payments_by_day = {
        start_date
        + timedelta(offset): [
            make_payment(str(start_date + timedelta(offset)), errors="")
        ]
        * count
        for offset, count in counts_by_offset.items()
    }
    payments_by_day[date(2003, 3, 9)].append(
        make_payment("2003-03-09", user="new", is_fraud="Yes")
    )
    transactions_df = create_transactions_df(
        spark, [row for payments in payments_by_day.values() for row in payments]
    )

    metrics = UserMetrics(spark, str(tmp_path))
    metrics.load(transactions_df, through=date(2003, 3, 2))
    for day in [*list(payments_by_day)[2:], date(2003, 3, 8)]:
        UserMetrics(spark, str(tmp_path)).merge_day(
            create_transactions_df(spark, payments_by_day[day]), day
        )
    recomputed_df = standard.user_figures(standard.user_days(transactions_df))
    expected = [("1", 12, 0, 7), ("new", 0, 1, 0)]
    assert rows(metrics.read().drop("updated_on")) == rows(recomputed_df) == expected
    with pytest.raises(ValueError, match="already"):
        metrics.merge_day(transactions_df, date(2003, 3, 15))


def test_late_arrivals_update_only_affected_dates_without_double_counting(
    spark, tmp_path
):
    initial_batch = [
        message(0, make_payment("2003-03-01")),
        message(1, make_payment("2003-03-02")),
    ]
    late_batch = [
        message(2, make_payment("2003-03-02")),
        message(3, make_payment("2003-03-03", amount=None)),
    ]
    totals = DailyTotals(spark, str(tmp_path))
    for batch in (initial_batch, late_batch, late_batch + initial_batch[1:]):
        totals.apply(table(spark, "topic_messages", batch))
    assert [row[1:] for row in rows(totals.read())] == [
        (1, 260000.0),
        (2, 520000.0),
        (1, 0.0),
    ]
    changes_df = KeyedTable(
        spark, str(tmp_path / "totals"), ["transaction_date"]
    ).changes_since(1)
    assert {row[0].day for row in rows(changes_df)} == {2, 3}


def test_merge_is_idempotent_and_preserves_unaffected_partitions(
    spark, awkward_dir, tmp_path
):
    history_table = HistoryTable(spark, str(tmp_path))
    history_table.load(history(spark, awkward_dir))
    initial_files = set(history_table.read().inputFiles())
    history_table.merge(messages(spark, awkward_dir))
    first_merge_rows = rows(history_table.read())
    assert {row[-1] for row in first_merge_rows} == {"kept", "relabelled", "inserted"}
    history_table.merge(messages(spark, awkward_dir))
    assert_rows_equal(
        rows(history_table.read()), [(*row[:-1], "kept") for row in first_merge_rows]
    )
    assert initial_files & set(history_table.read().inputFiles())


def test_merge_limits_file_count_and_lists_superseded_partitions(spark, tmp_path):
    history_table = HistoryTable(spark, str(tmp_path))
    payments = [
        make_payment(month=month, user=str(n)) for month in (1, 2, 3) for n in range(40)
    ]
    history_table.load(create_transactions_df(spark, payments).repartition(6))
    updates = [
        message(n, payment | {"is_fraud": "Yes"})
        for n, payment in enumerate(payments[40:])
    ]
    history_table.merge(table(spark, "topic_messages", updates))
    assert len(history_table.read().inputFiles()) == 3
    superseded_paths = [
        path.removeprefix(str(tmp_path))
        for path in obsolete_paths(spark, str(tmp_path))
    ]
    assert superseded_paths == [
        f"/000000000000-0/_partition={month}" for month in (200302, 200303)
    ]


def test_stale_message_does_not_overwrite_newer_label(spark, tmp_path):
    history_table = HistoryTable(spark, str(tmp_path))
    history_table.load(
        create_transactions_df(spark, [make_payment(user="known", is_fraud=None)] * 2)
    )
    for offset, label in [(0, "No"), (10, "Yes"), (0, "No")]:
        users = enumerate(["known", "new"], start=offset)
        updates = [
            message(n, make_payment(user=user, is_fraud=label)) for n, user in users
        ]
        history_table.merge(table(spark, "topic_messages", updates))
    assert (
        rows(history_table.read().select("is_fraud", "action")) == [("Yes", "kept")] * 3
    )


def test_rejected_lines_are_quarantined_verbatim(spark, awkward_dir, tmp_path):
    counts_df = validate_files(csv_lines(spark, awkward_dir), str(tmp_path))
    rejected_rows = rows(
        spark.read.parquet(str(tmp_path)).select("file_name", "line_text", "reason")
    )
    assert ("c.csv", '1,"open', "bad_shape") in rejected_rows
    assert (
        len(rejected_rows)
        == counts_df.selectExpr("sum(bad_shape_count + bad_number_count)").first()[0]
    )


def test_audit_detects_missing_duplicate_and_unexpected_rows(spark):
    labels = ["No", "No", "No", "Yes", "no"]
    source_messages = [
        message(offset, make_payment(is_fraud=label))
        for offset, label in enumerate(labels)
    ]
    stored_df = create_df(
        spark, "folder msg_offset", [("data", n) for n in (0, 1, 1, 1, 3, 4, None)]
    )
    audit_df = audit_store(table(spark, "topic_messages", source_messages), stored_df)
    assert rows(audit_df) == [("data", 3, 7, 1, 2, 3), ("fraud", 1, 0, 1, 0, 0)]
