"""Transaction store lifecycle: loading, ingestion, compaction, repair, erasure and reporting."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from cardflow.plans import queries
from cardflow.plans.retention import erase_dormant_users
from cardflow.plans.star_schema import DIMENSIONS, FACT_COLUMNS, StarSchema
from cardflow.sources.messages import decode
from cardflow.sources.store import TransactionStore
from cardflow.sources.tables import history, messages
from cardflow.transactions import Period, as_transactions
from tests.support import (
    assert_rows_equal,
    configured,
    get_executed_plan,
    make_payment,
    rows,
    create_transactions_df,
)


@pytest.fixture
def store(tmp_path):
    return TransactionStore(str(tmp_path / "the data" / "store"))


def delete_obsolete_paths(spark, store):
    for path in map(Path, store.obsolete_paths(spark)):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)


def crash(*_):
    raise InterruptedError


def test_date_filter_is_pushed_down_to_fraud_scan(spark, store):
    store.load(create_transactions_df(spark, [make_payment(is_fraud="Yes")]))
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(Period.ending("2003-12-31").select(store.fraud(spark)))
    assert "LessThanOrEqual(transaction_date,2003-12-31)" in plan


def test_erasure_is_retryable_and_preserves_unaffected_files(spark, store, monkeypatch):
    dormant_payments = [
        make_payment("2002-12-31", user="old"),
        make_payment("2002-02-31", user="old", is_fraud="Yes"),
    ]
    retained_payments = [make_payment("2002-12-31", user=user) for user in ("1", None)]
    retained_payments += [
        make_payment("2003-01-01", is_fraud="Yes"),
        make_payment("2002-02-31", user="undated"),
    ]
    store.load(create_transactions_df(spark, dormant_payments + retained_payments))
    original_files = store.current_files(spark)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TransactionStore, "commit", crash)
        erase_dormant_users(spark, store, date(2003, 1, 1))
    assert store.current_files(spark) == original_files

    erasure_results = [
        rows(erase_dormant_users(spark, store, date(2003, 1, 1))) for _ in range(2)
    ]
    assert erasure_results == [[("data", date(2002, 12, 1), 1), ("fraud", None, 1)], []]
    assert len(original_files & store.current_files(spark)) == 2
    delete_obsolete_paths(spark, store)
    on_disk_df = spark.read.parquet(*map(str, Path(store.root).rglob("*.parquet")))
    expected_users = [(None,), ("1",), ("1",), ("undated",)]
    assert (
        rows(on_disk_df.select("user"))
        == rows(store.read(spark).select("user"))
        == expected_users
    )


def test_star_schema_has_all_facts_and_one_key_per_dimension_member(
    spark, spread_out, awkward_dir
):
    source_dfs = history(spark, awkward_dir), as_transactions(
        decode(messages(spark, awkward_dir))
    )
    columns = [*FACT_COLUMNS, *DIMENSIONS["card"], *DIMENSIONS["outlet"]]
    expected = [
        (load_no, *row)
        for load_no, df in enumerate(source_dfs, start=1)
        for row in rows(df.filter("is_fraud IN ('No', 'Yes')").select(columns))
    ]
    facts = queries.bi_star_schema(spark, awkward_dir).toArrow()
    assert_rows_equal(rows(facts.select(["load_no", *columns])), expected)
    for dimension, fields in DIMENSIONS.items():
        first_seen = {}
        for load_no, key, first_load_no, *member in rows(
            facts.select(["load_no", f"{dimension}_key", f"{dimension}_since", *fields])
        ):
            assert first_seen.setdefault(tuple(member), (key, load_no)) == (
                key,
                first_load_no,
            )
        assert sorted(key for key, _ in first_seen.values()) == list(
            range(1, len(first_seen) + 1)
        )


def test_star_schema_load_is_idempotent(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    for _ in range(2):
        star.load(create_transactions_df(spark, [make_payment(user=None)] * 2), 1)
    assert rows(star.read().select("load_no", "card_key", "user")) == [(1, 1, None)] * 2


@pytest.mark.parametrize("query", [queries.bi_star_schema])
def test_empty_tables(spark, query, empty_dir):
    assert rows(query(spark, empty_dir)) == []
