"""Tests comparing generic operators with brute-force implementations on skewed data."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, spark_partition_id, struct

from cardflow.operators import timeline
from cardflow.operators.joins import lookup_join, salted_join
from cardflow.operators.ranking import compute_exact_quantiles, with_running_totals
from cardflow.operators.similarity import (
    generate_candidate_pairs,
    rank_elements_by_frequency,
    find_similar_sets,
)
from tests.support import (
    assert_rows_equal,
    configured,
    get_executed_plan,
    create_df,
    make_payment,
    rows,
    create_transactions_df,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 12 partitions where half of the rows have key 0."""
    return spark.range(0, 120_000, numPartitions=12).selectExpr(
        "id", "id % 2 * id % 1000 AS key"
    )


def random_skewed_key(rng):
    return rng.choice(["hot", f"key {rng.randrange(8)}"])


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, skewed):
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    counts_df = skewed.groupBy("key").count()
    weighted_sum = expr("sum(id * count)")
    with configured(spark, low_threshold_conf):
        plain_join_df = skewed.join(counts_df, "key").groupBy("key").agg(weighted_sum)
        lookup_join_df = (
            lookup_join(skewed, counts_df, ["key"]).groupBy("key").agg(weighted_sum)
        )
        assert "skew=true" not in get_executed_plan(plain_join_df)
        assert "skew=true" in get_executed_plan(lookup_join_df)
        assert rows(lookup_join_df) == rows(plain_join_df)


def test_null_keys_match_only_inside_a_struct(spark):
    left_df = create_df(spark, "a b", [("x", None), (None, "x"), ("x", "y")])
    right_df = create_df(spark, "a b found", [("x", None, 1), ("x", "y", 2)])
    assert rows(lookup_join(left_df, right_df, ["a", "b"])) == [("x", "y", 2)]
    struct_key = struct("a", "b").alias("key")
    joined_df = lookup_join(
        left_df.select(struct_key), right_df.select(struct_key, "found"), ["key"]
    )
    assert rows(joined_df.select("key.*", "found")) == rows(right_df)


@pytest.mark.parametrize("max_salts", [10, 1000])
def test_salted_join_distributes_hot_key_and_preserves_rows(
    skewed, monkeypatch, max_salts
):
    monkeypatch.setattr("cardflow.operators.joins.MAX_SALTS", max_salts)
    counts_df = skewed.groupBy("key").count()
    joined_df = salted_join(skewed, counts_df, ["key"], "count", rows_per_salt=5000)
    assert rows(joined_df) == rows(skewed.join(counts_df, "key"))
    partition_count = (
        joined_df.select("key", spark_partition_id())
        .distinct()
        .filter("key = 0")
        .count()
    )
    assert partition_count > 1


def test_salted_join_distributes_null_keys(spark):
    null_keys_df = spark.range(0, 1200, numPartitions=12).selectExpr(
        "nullif(id * 0, 0) AS key"
    )
    joined_df = salted_join(
        null_keys_df, create_df(spark, "key n", [(1, 1)]), ["key"], "n", "left"
    )
    partition_sizes = rows(
        joined_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert len(partition_sizes) > 1 and sum(n for (n,) in partition_sizes) == 1200


def test_running_totals_accumulate_across_partitions(spark, rng):
    data = [
        (random_skewed_key(rng), position, rng.randrange(9)) for position in range(500)
    ]
    result_df = with_running_totals(
        create_df(spark, "g o w", data), [desc("o")], ["w"], ["g"]
    )
    expected = [
        (
            *row,
            sum(w for g, o, w in data if g == row[0] and o > row[1]),
            sum(w for g, o, w in data if g == row[0]),
        )
        for row in data
    ]
    assert_rows_equal(rows(result_df), expected)


@pytest.mark.parametrize("count", [1, 2, 21, 400])
def test_exact_quantiles(spark, rng, count):
    values = [rng.choice([5.0, rng.uniform(-50, 50)]) for _ in range(count)]
    per_milles = [0, 1, 500, 950, 1000]
    result_df = compute_exact_quantiles(
        create_df(spark, "v", [(v,) for v in [*values, None]]), "v", per_milles
    )
    lower_values = {q: sorted(values)[(count - 1) * q // 1000] for q in per_milles}
    expected = [
        (
            q,
            float(np.quantile(values, q / 1000)),
            sum(v > lower_values[q] for v in values),
            count,
        )
        for q in per_milles
    ]
    assert_rows_equal(rows(result_df), expected)


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_asof_join_is_independent_of_block_width(spark, rng, width, salted):
    left_rows = [(random_skewed_key(rng), rng.randrange(-60, 60)) for _ in range(300)]
    right_rows = [
        (random_skewed_key(rng), rng.randrange(-50, 50), rng.randrange(99))
        for _ in range(60)
    ]
    joined_df = timeline.asof_join(
        create_df(spark, "k t", left_rows),
        create_df(spark, "k t v", right_rows),
        ["k"],
        "t",
        width,
        salted,
    )
    expected = [
        (
            k,
            t,
            *max(
                (r[1:] for r in right_rows if r[0] == k and r[1] <= t),
                default=(None, None),
            ),
        )
        for k, t in left_rows
    ]
    assert_rows_equal(
        rows(joined_df.selectExpr("k", "t", "mark.t AS found", "mark.v")), expected
    )


def test_trailing_sum_spans_block_boundaries(spark, rng):
    events = [(rng.randrange(-200, 200), rng.randrange(9)) for _ in range(400)]
    blocks_df = timeline.split_into_overlapping_blocks(
        create_df(spark, "t v", events), "t", 5
    )
    window_sum = timeline.trailing_sum("v", Window.partitionBy("block").orderBy("t"), 5)
    result_df = (
        blocks_df.withColumn("total", window_sum).filter("is_own").select("t", "total")
    )
    expected = [
        (window_end, sum(v for t, v in events if window_end - 5 < t <= window_end))
        for window_end, _ in events
    ]
    assert_rows_equal(rows(result_df), expected)


def test_nested_intervals_share_session_of_enclosing_interval(spark):
    intervals_df = create_df(
        spark, "first last", [(0, 100), (5, 6), (90, 91), (110, 111), (122, 130)]
    )
    sessions_df = timeline.with_session(intervals_df, [], gap=10).select(
        "first", "session"
    )
    assert rows(sessions_df) == [(0, 0), (5, 0), (90, 0), (110, 0), (122, 122)]


def test_date_pruning_filter_keeps_nearby_and_null_dates(spark, monkeypatch):
    february_df = create_transactions_df(
        spark, [make_payment(f"2003-02-{day}") for day in range(1, 30)]
    )
    target_df = february_df.filter("day IN (5, 20, 29)")

    def get_matching_days(condition):
        return [day for (day,) in rows(february_df.filter(condition).select("day"))]

    assert get_matching_days(
        timeline.build_date_pruning_filter(target_df, reach=1)
    ) == [4, 5, 6, 19, 20, 21, 29]
    assert (
        get_matching_days(timeline.build_date_pruning_filter(target_df.filter("false")))
        == []
    )
    monkeypatch.setattr(timeline, "DATE_RANGES", 1)
    assert get_matching_days(timeline.build_date_pruning_filter(target_df)) == [
        *range(5, 21),
        29,
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5)])
def test_find_similar_sets_matches_brute_force(spark, rng, threshold):
    sets = {}
    for group in range(25):
        base_elements = rng.sample(range(1, 150), rng.choice([1, 2, 3, 5, 12, 60]))
        for variant in range(4):
            sampled_elements = {
                element for element in base_elements if rng.random() < 0.8
            }
            sets[f"{group}-{variant}"] = sampled_elements | {
                rng.choice([0, rng.randrange(150)])
            }
    memberships_df = create_df(
        spark,
        "name element",
        [(n, e) for n, elements in sets.items() for e in elements],
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 2 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert expected
    assert_rows_equal(
        rows(find_similar_sets(memberships_df, threshold, min_size=2, sets_per_tile=3)),
        expected,
    )


def test_candidate_pairs_exclude_small_sets_sharing_one_frequent_element(spark):
    grid = [(a, b, (a + b) % 20) for a in range(20) for b in range(20)]
    memberships = [
        (str(point), f"{axis}:{coordinate}")
        for point in grid
        for axis, coordinate in enumerate(point)
    ]
    ranked_df = rank_elements_by_frequency(
        create_df(spark, "name element", memberships), 3
    )
    assert generate_candidate_pairs(ranked_df, Fraction(1, 2), 3).isEmpty()


def test_date_pruning_filter_keeps_many_sparse_dates_and_still_prunes(spark):
    calendar_df = spark.range(50_000).selectExpr(
        "id", "date_from_unix_date(int(id)) transaction_date"
    )
    sparse_dates_df = calendar_df.filter("id % 5 = 0 AND id < 15000 OR id = 49000")
    matching_days = {
        day
        for (day,) in rows(
            calendar_df.filter(timeline.build_date_pruning_filter(sparse_dates_df, 1))[
                ["id"]
            ]
        )
    }
    assert matching_days >= {
        max(day + offset, 0)
        for (day,) in rows(sparse_dates_df[["id"]])
        for offset in (-1, 0, 1)
    }
    assert len(matching_days) < 15_000
