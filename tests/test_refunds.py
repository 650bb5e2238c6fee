"""Refund matching that avoids shuffling unrefunded purchases."""

import pytest

from cardflow.fraud.cards import match_refunds
from cardflow.operators import joins
from tests.support import rows, measure_shuffle_bytes, generate_transactions

pytestmark = pytest.mark.usefixtures("spread_out")


def test_unrefunded_purchases_are_not_shuffled(spark):
    purchases_df = generate_transactions(spark, 100_000)
    payments_df = purchases_df.union(
        generate_transactions(spark, 100, amount="-(1 + id) / 100")
    )
    matches = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: matches.extend(rows(match_refunds(payments_df)))
    )
    assert len(matches) == 100
    assert all(refund_at == purchase_at for *_, refund_at, _, purchase_at in matches)
    assert (
        shuffle_bytes
        < measure_shuffle_bytes(spark, purchases_df.repartition("user").toArrow) / 10
    )


@pytest.mark.parametrize(("words", "most"), [(1 << 21, 1500), (100, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    keys_df = spark.range(0, 50_000, 50)
    filtered_rows = rows(joins.bloom_filter_rows(spark.range(50_000), keys_df, ["id"]))
    assert set(rows(keys_df)) <= set(filtered_rows)
    assert len(set(filtered_rows)) == len(filtered_rows) < most
