"""Surrogate key lookup for star schema fact rows."""

import pytest
from pyspark.sql.functions import lit

from cardflow.plans import star_schema
from cardflow.plans.star_schema import StarSchema
from tests.support import (
    make_payment,
    rows,
    measure_shuffle_bytes,
    create_transactions_df,
    generate_transactions,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def test_facts_are_shuffled_without_dimension_attributes(spark, tmp_path):
    long_name_expr = "sha2(string(id % 1000), 512) || sha2(string(id % 1000), 384)"
    payments_df = generate_transactions(spark, 60_000, merchant_name=long_name_expr)
    star = StarSchema(spark, str(tmp_path))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, payments_df.repartition("time").toArrow
    )
    assert (
        measure_shuffle_bytes(spark, lambda: star.load(payments_df, 1))
        < full_shuffle_bytes / 2
    )
    columns = ["user", "merchant_name", "amount_vnd"]
    assert rows(star.read().select(columns)) == rows(payments_df.select(columns))


def test_surrogate_keys_stay_distinct_on_fingerprint_collision(
    spark, tmp_path, monkeypatch
):
    def collide_on_first_seed(
        name, seed, original_fingerprint=star_schema._fingerprint
    ):
        return original_fingerprint(name, seed) * lit(min(seed, 1))

    monkeypatch.setattr(star_schema, "_fingerprint", collide_on_first_seed)
    star = StarSchema(spark, str(tmp_path))
    star.load(create_transactions_df(spark, [make_payment(user=None, card="7")]), 1)
    star.load(create_transactions_df(spark, [make_payment(user="7", card=None)] * 2), 2)
    cards = rows(star.read().select("load_no", "card_key", "user", "card"))
    assert cards == [(1, 1, None, "7"), (2, 2, "7", None), (2, 2, "7", None)]
