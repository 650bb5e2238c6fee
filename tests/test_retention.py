"""Rows scanned, deleted and retained by dormant user erasure. All users are synthetic."""

from datetime import date

import pytest

from cardflow.plans.retention import erase_dormant_users
from cardflow.sources.store import (
    TransactionStore,
    prepare_clean_rows,
    prepare_fraud_rows,
)
from tests.support import (
    make_payment,
    rows,
    measure_rows_read,
    create_transactions_df,
    generate_transactions,
)


@pytest.fixture
def store(tmp_path):
    return TransactionStore(str(tmp_path / "store"))


def test_erasure_scans_recent_months_once_and_rewrites_in_one_pass(spark, store):
    old_df = generate_transactions(
        spark,
        1000,
        year="2002",
        user="string(id % 51)",
        is_fraud="if(id % 2 = 0, 'No', 'Yes')",
    )
    store.load(old_df, "old")
    store.load(old_df.union(generate_transactions(spark, 10_000)), "both")
    rows_read = measure_rows_read(
        spark, lambda: erase_dormant_users(spark, store, date(2003, 1, 1))
    )
    # After the initial scan, old rows are read three more times: to search them, to rewrite them and to verify the new files' row counts.
    assert 12_000 < rows_read < 12_000 + 3 * 2000 + 500
    assert (
        store.read(spark).count() == 12_000 - 2 * old_df.filter("user = '50'").count()
    )


@pytest.mark.parametrize("by_month", [True, False])
def test_mid_month_cutoff_preserves_null_users_and_duplicates(
    spark, spread_out, tmp_path, by_month
):
    dormant_payments = [
        make_payment(day, user="gone")
        for day in ("2003-03-14", "2003-03-14", "2002-02-31")
    ]
    dormant_payments += [
        make_payment("2002-12-01", user="", is_fraud="Yes", amount=None)
    ]
    retained_payments = [
        make_payment(day)
        for day in ("2002-12-01", "2003-03-14", "2003-03-15", "2002-02-31")
    ]
    retained_payments += [
        make_payment("2003-03-14", user=None),
        make_payment("2002-02-31", user="undated"),
    ] * 2
    retained_payments += [
        make_payment("2003-04-01", user="new", is_fraud=label)
        for label in ("No", "Yes")
    ]
    store = TransactionStore(str(tmp_path), by_month)
    payments_df = create_transactions_df(
        spark, dormant_payments + retained_payments
    ).coalesce(1)
    store.writer(prepare_clean_rows(payments_df), "data").save()
    store.writer(prepare_fraud_rows(payments_df), "fraud").save()
    expected_df = store.read(spark).filter("user IS NULL OR user NOT IN ('gone', '')")

    assert rows(erase_dormant_users(spark, store, date(2003, 3, 15))) == [
        ("data", None, 1),
        ("data", date(2003, 3, 1), 2),
        ("fraud", date(2002, 12, 1), 1),
    ]
    assert rows(store.read(spark).select(expected_df.columns)) == rows(expected_df)
    assert expected_df.count() == len(retained_payments)


def test_erasure_can_empty_store(spark, store):
    store.load(create_transactions_df(spark, [make_payment("2002-12-31")]))
    assert rows(erase_dormant_users(spark, store, date(2003, 1, 1))) == [
        ("data", date(2002, 12, 1), 1)
    ]
    assert store.read(spark).isEmpty()


def test_erasure_replaces_no_files_on_row_count_mismatch(spark, store, monkeypatch):
    store.load(
        create_transactions_df(
            spark, [make_payment("2002-12-31", user=user) for user in ("gone", None)]
        )
    )
    original_files = store.current_files(spark)
    original_writer = TransactionStore.writer
    monkeypatch.setattr(
        TransactionStore,
        "writer",
        lambda self, df, folder: original_writer(self, df.limit(0), folder),
    )
    with pytest.raises(RuntimeError, match="has 0 rows instead of 1"):
        erase_dormant_users(spark, store, date(2003, 1, 1))
    assert store.current_files(spark) == original_files
