"""Test deduplication of a transaction history that is too large for a single task."""

import pyarrow.parquet as pq

from cardflow.quality.history import dedupe
from tests.support import (
    make_payment,
    rows,
    measure_shuffle_bytes,
    create_transactions_df,
    generate_transactions,
)


def test_rows_per_task_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardflow.operators.counting.ROWS_PER_TASK", 2000)
    deduped_df = dedupe(
        generate_transactions(spark, 60_000), str(tmp_path / "distinct")
    )
    assert rows(deduped_df.groupBy("copies").count()) == [(1, 60_000)]
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert max(rows_per_file) < 3000


def test_skewed_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    duplicates_df = generate_transactions(
        spark, 200_000, user="'x'", day="1", time="'6:21'", amount="1"
    )
    payments_df = duplicates_df.union(generate_transactions(spark, 100))
    output_path = str(tmp_path / "distinct")
    assert (
        measure_shuffle_bytes(spark, lambda: dedupe(payments_df, output_path)) < 100_000
    )
    assert rows(spark.read.parquet(output_path).groupBy("copies").count()) == [
        (1, 100),
        (200_000, 1),
    ]


def test_merges_signed_zeros_and_distinguishes_nulls_by_column(spark, tmp_path):
    zero_rows = [make_payment(amount=0.0)] * 60 + [make_payment(amount=-0.0)]
    zero_rows += [
        make_payment(user="2", amount=0.0),
        make_payment(user="2", amount=-0.0),
    ]
    null_rows = [make_payment(user=None, card="7")] * 70 + [
        make_payment(user="7", card=None)
    ]
    deduped_df = dedupe(
        create_transactions_df(spark, zero_rows + null_rows), str(tmp_path / "distinct")
    )
    assert rows(deduped_df.select("user_id", "copies")) == [
        (None, 70),
        ("1", 61),
        ("2", 2),
        ("7", 1),
    ]
