"""Test anomaly scoring against the reference formula and check its shuffle volume."""

import math
from collections import Counter

import pytest

from cardflow.models import anomaly
from cardflow.sources.tables import history
from tests.support import rows, measure_shuffle_bytes, generate_transactions

pytestmark = pytest.mark.usefixtures("spread_out")


def test_scoring_shuffles_less_than_twice_the_input(spark):
    payments_df = generate_transactions(
        spark,
        40_000,
        mcc="pmod(hash(id, 4), 20)",
        merchant_state="pmod(hash(id, 5), 20)",
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, payments_df.repartition("user").toArrow
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: anomaly.with_anomaly_score(payments_df).toArrow()
        )
        < 2 * baseline_bytes
    )


@pytest.mark.parametrize("profile_values", [12, 2048])
def test_scores_match_formula_for_any_profile_size(
    spark, awkward_dir, monkeypatch, profile_values
):
    monkeypatch.setattr(anomaly, "PROFILE_VALUES", profile_values)
    history_df = history(spark, awkward_dir)
    scored = rows(
        anomaly.with_anomaly_score(history_df).select(
            "user", "score", *anomaly.habits()
        )
    )
    user_counts = Counter(user for user, *_ in scored)
    user_value_counts = Counter(
        (user, value) for user, _, *values in scored for value in enumerate(values)
    )
    global_counts = Counter(
        value for _, _, *values in scored for value in enumerate(values)
    )

    assert len(scored) == history_df.filter("user IS NOT NULL").count()
    prior = anomaly.PRIOR_ROWS
    for user, score, *values in scored:
        smoothed_counts = (
            user_value_counts[user, v] - 1 + prior * global_counts[v] / len(scored)
            for v in enumerate(values)
        )
        expected = -sum(
            math.log(n / (user_counts[user] - 1 + prior)) for n in smoothed_counts
        )
        assert score == pytest.approx(expected, abs=1e-10)
