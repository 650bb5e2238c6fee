"""Sketch estimates stay within their error bounds, even on inputs too large for exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardflow.sketches import estimates, queries
from cardflow.sketches.active_cards import estimate_active_cards, store_daily_sketches
from cardflow.sources.tables import history
from tests.support import make_payment, rows, create_transactions_df


@pytest.fixture(params=["large", "awkward"])
def data(request, spark, awkward_dir):
    """Return the edge-case history, or enough distinct users to put every sketch in estimation mode."""
    if request.param == "awkward":
        return history(spark, awkward_dir)
    base_df = create_transactions_df(spark, [make_payment()])
    exploded_df = base_df.withColumn(
        "id", F.expr("explode(sequence(1, 120000))")
    ).repartition(6)
    column_exprs = {
        "user": "if(id % 3 = 0, 'hot', string(pmod(hash(id), 60000)))",
        "merchant_name": "'Shop ' || int(log2(1 + pmod(hash(id, 1), 100000)) * 4)",
        "merchant_state": "nullif(string(id % 3), '0')",
        "transaction_date": "DATE '2003-01-01' + 5 * int(log2(1 + pmod(hash(id, 2), 999)))",
        "amount_vnd": "double(pmod(hash(id, 3), 5000) * (id % 7 - 1))",
    }
    return exploded_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def successful(df, *columns):
    return rows(df.filter("is_fraud = 'No' AND errors IS NULL").select(*columns))


def test_state_quantiles(data):
    amounts_by_state = defaultdict(list)
    non_null_df = data.dropna(subset="amount_vnd")
    for state, amount in successful(non_null_df, "merchant_state", "amount_vnd"):
        amounts_by_state[state].append(amount)
    result = rows(estimates.estimate_state_quantiles(data))
    assert len(result) == 4 * len(amounts_by_state)
    for state, per_mille, count, threshold in result:
        values = amounts_by_state[state]
        rank = count * per_mille / 1000
        tolerance = 0.002 * count + 1
        assert count == len(values) and threshold in values
        assert bisect_left(values, threshold) <= rank + tolerance
        assert bisect_right(values, threshold) >= rank - tolerance


def test_merchant_users(data):
    visits = [
        row for row in successful(data, "merchant_name", "user") if None not in row
    ]
    payment_counts, user_counts = (
        Counter(merchant for merchant, _ in pairs) for pairs in (visits, set(visits))
    )
    result = rows(estimates.estimate_merchant_users(data))
    assert {merchant: count for merchant, count, _ in result} == payment_counts
    for merchant, _, estimate in result:
        assert estimate == pytest.approx(user_counts[merchant], rel=0.05)
    result_with_duplicates = rows(
        estimates.estimate_merchant_users(data.union(data).repartition(5))
    )
    assert [row[2] for row in result_with_duplicates] == [row[2] for row in result]


def test_heavy_hitters(data):
    labelled_df = data.filter("is_fraud IN ('No', 'Yes')")
    records = rows(labelled_df.select(*estimates.HEAVY_HITTER_COLUMNS.values()))
    counts = Counter(
        pair for row in records for pair in zip(estimates.HEAVY_HITTER_COLUMNS, row)
    )
    expected = [
        (dimension, item, count, len(records))
        for (dimension, item), count in counts.items()
        if item is not None and count * 200 >= len(records)
    ]
    assert rows(estimates.find_heavy_hitters(data)) == sorted(expected)


def test_active_cards(spark, data, tmp_path):
    cards_by_day = defaultdict(set)
    for day, *card_key in successful(data, "transaction_date", "user", "card"):
        if None not in (day, *card_key):
            cards_by_day[day].add(tuple(card_key))
    store_daily_sketches(data, str(tmp_path))
    result = rows(estimate_active_cards(spark, str(tmp_path)))
    assert [row[0] for row in result] == sorted(cards_by_day)
    for day, *window_estimates in result:
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            active_cards = set().union(
                *(
                    cards_by_day.get(day - timedelta(lag), ())
                    for lag in range(window_days)
                )
            )
            assert estimate == pytest.approx(len(active_cards), rel=0.06)

    store_daily_sketches(data.filter("amount_vnd > 0"), str(tmp_path))
    assert rows(estimate_active_cards(spark, str(tmp_path))) == result


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_cards,
        queries.approx_amount_thresholds,
        queries.approx_heavy_hitters,
        queries.approx_merchant_users,
    ],
)
def test_empty_tables(spark, query, empty_dir):
    assert rows(query(spark, empty_dir)) == []
