"""Tests for model accuracy on held-out data and for data leakage."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import chain, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardflow.models import queries, scorecard
from cardflow.models.anomaly import with_anomaly_score
from cardflow.models.clusters import FEATURES, cluster_users
from cardflow.models.forecast import forecast_daily_volume
from cardflow.models.merchant_records import merchant_records, with_merchant_fraud_bin
from cardflow.models.monitoring import compute_feature_drift, compute_cumulative_gains
from cardflow.models.rule_mining import mine_top_rules
from cardflow.models.traits import build_transaction_features
from cardflow.sources.tables import history
from cardflow.streaming.queries import stream_fraud_scoring
from tests import awkward_data
from tests.support import (
    assert_rows_equal,
    create_df,
    make_payment,
    compute_roc_auc,
    rows,
    create_transactions_df,
)


@pytest.fixture(scope="module")
def night_fraud_model(spark):
    """Train a scorecard on synthetic data where fraud peaks at 3 a.m., especially online."""
    rng = random.Random(2)
    fraud_rates = {
        ("03:00", "Online"): 0.8,
        ("03:00", "Chip"): 0.4,
        ("12:00", "Online"): 0.02,
    }
    segments = [*fraud_rates] * 100 + [("12:00", "Chip")] * 5000
    payments = [
        make_payment(
            time=time,
            use_chip=channel,
            is_fraud=(
                "Yes"
                if rng.random() < fraud_rates.get((time, channel), 0.003)
                else "No"
            ),
        )
        for time, channel in segments
    ]
    return scorecard.train(create_transactions_df(spark, payments))


def test_classifier_meets_auc_threshold_on_holdout(spark, sample_dir):
    assert compute_roc_auc(queries.fraud_classifier(spark, sample_dir)) >= 0.85


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    tables = awkward_data.generate_tables()
    for row in tables["card_transactions"]:
        if (row["txn_year"], row["txn_month"]) >= (2003, 10):
            row["is_fraud"] = {"No": "Yes", "Yes": "No"}.get(
                row["is_fraud"], row["is_fraud"]
            )
    flipped_dir = awkward_data.write_tables(tmp_path, tables)
    scores, flipped_scores = (
        rows(queries.fraud_classifier(spark, data_dir).drop("is_fraud"))
        for data_dir in (awkward_dir, flipped_dir)
    )
    assert_rows_equal(flipped_scores, scores)
    holdout_filter = "is_fraud IN ('No', 'Yes') AND transaction_date >= '2003-10-01'"
    assert len(scores) == history(spark, awkward_dir).where(holdout_filter).count()
    assert all(0 < row[-1] < 1 for row in scores)


def test_model_save_load_round_trip(spark, night_fraud_model, tmp_path):
    night_fraud_model.save(str(tmp_path))
    loaded_model = scorecard.Scorecard.load(spark, str(tmp_path))
    assert loaded_model.weights == night_fraud_model.weights
    assert rows(loaded_model.text_points) == rows(night_fraud_model.text_points) != []
    assert rows(loaded_model.merchants) == rows(night_fraud_model.merchants) != []


def test_high_fraud_merchant_raises_score_for_new_user(spark, spread_out):
    def make_payments(merchant, label):
        return [
            make_payment(user=str(user), merchant_name=merchant, is_fraud=label)
            for user in range(40)
        ]

    legitimate_payments = [
        row for merchant in range(30) for row in make_payments(f"Shop {merchant}", "No")
    ]
    model = scorecard.train(
        create_transactions_df(
            spark, legitimate_payments + make_payments("Front", "Yes")
        )
    )
    new_user_payments = [
        make_payment(user="new", merchant_name=merchant)
        for merchant in ("Front", "Shop 1", "?", None)
    ]
    reasons_df = model.explain(create_transactions_df(spark, new_user_payments)).select(
        "merchant_name", "reason_1"
    )
    assert rows(reasons_df) == [("Front", "merchant: from 30% fraud")]


def test_rare_category_gets_own_points_at_high_cardinality(spark):
    common_payments = [
        make_payment(mcc=str(code), merchant_name=None) for code in range(5000)
    ] * 4
    rare_payments = [make_payment(mcc="rare", merchant_name=None, is_fraud="Yes")] * 3
    model = scorecard.train(
        create_transactions_df(spark, common_payments + rare_payments)
    )
    assert model.text_points.where("trait = 'category'").count() == 5001
    scores = dict(
        rows(
            model.score(
                create_transactions_df(spark, [common_payments[0], rare_payments[0]])
            )[["mcc", "score"]]
        )
    )
    assert scores["rare"] > 2 * scores["0"]


def test_merchant_fraud_bin_excludes_users_own_labels_in_training(spark):
    other_payments = [make_payment(user=str(user)) for user in range(20)]
    labelled_df = create_transactions_df(
        spark, [make_payment(user="victim", is_fraud="Yes")] * 20 + other_payments
    )
    merchant_stats_df = merchant_records(labelled_df)
    fraud_bins_df = with_merchant_fraud_bin(
        labelled_df, merchant_stats_df, training=True
    ).select("user", "merchant_record")
    assert dict(rows(fraud_bins_df))["victim"] == "no fraud seen"
    assert "from 30% fraud" in dict(rows(fraud_bins_df)).values()


def test_explain_returns_top_contributing_features(spark, night_fraud_model):
    payments = [make_payment(), make_payment(time="3:15", use_chip="Online", mcc="new")]
    (explanation,) = night_fraud_model.explain(
        create_transactions_df(spark, payments)
    ).collect()
    assert (explanation.reason_1, explanation.reason_2) == (
        "hour: 3-6",
        "channel: Online",
    )
    assert explanation.odds_factor_1 > explanation.odds_factor_2 > 1
    assert explanation.score == pytest.approx(0.8, abs=0.1)


@pytest.mark.parametrize("labels", [[], ["No"] * 8, ["Yes"] * 8])
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(spark, labels):
    model = scorecard.train(
        create_transactions_df(
            spark, [make_payment(is_fraud=label) for label in labels]
        )
    )
    scores_df = model.score(
        create_transactions_df(spark, [make_payment(), dict.fromkeys(make_payment())])
    )[["score"]]
    assert_rows_equal(
        rows(scores_df), [((labels.count("Yes") + 1) / (len(labels) + 2),)] * 2
    )


def test_cumulative_gains_match_brute_force(spark, spread_out):
    rng = random.Random(6)
    scored_rows = [
        (
            rng.randrange(40) / 40,
            rng.choice(["No", "Yes"]),
            rng.choice([5.0, 80.0, -9.0, None]),
        )
        for _ in range(400)
    ]
    fraud_rows = [
        (score, max(amount or 0, 0))
        for score, label, amount in scored_rows
        if label == "Yes"
    ]
    scores_desc = sorted((score for score, _, _ in scored_rows), reverse=True)
    expected = []
    for per_mille in (1, 100, 333, 1000):
        threshold = scores_desc[math.ceil(len(scored_rows) * per_mille / 1000) - 1]
        flagged_count = sum(score >= threshold for score in scores_desc)
        detected_amounts = [usd for score, usd in fraud_rows if score >= threshold]
        recalls = len(detected_amounts) / len(fraud_rows), sum(detected_amounts) / sum(
            usd for _, usd in fraud_rows
        )
        expected.append(
            (
                per_mille,
                threshold,
                flagged_count,
                len(detected_amounts),
                len(detected_amounts) / flagged_count,
                *recalls,
            )
        )
    with_unlabelled_df = create_df(
        spark, "score is_fraud amount", [*scored_rows, (1.0, None, 1.0)]
    )
    assert_rows_equal(
        rows(
            compute_cumulative_gains(with_unlabelled_df, [row[0] for row in expected])
        ),
        expected,
    )


def test_top_rules_match_brute_force(spark, awkward_dir):
    holdout_start = date(2003, 10, 1)
    features = build_transaction_features()
    edge_case_df = history(spark, awkward_dir)
    counts = defaultdict(lambda: np.zeros(4, dtype=int))
    coverage = defaultdict(set)
    features_df = edge_case_df.select(
        "transaction_date", "is_fraud", *features.values()
    )
    for day, label, *values in rows(features_df):
        if day and label in ("No", "Yes"):
            terms = [f"{feature}: {value}" for feature, value in zip(features, values)]
            for rule_terms in chain(
                [()], combinations(terms, 1), combinations(terms, 2)
            ):
                increment = [1, label == "Yes"]
                counts[" & ".join(rule_terms)] += (
                    increment + [0, 0] if day < holdout_start else [0, 0] + increment
                )
                coverage[" & ".join(rule_terms)] |= (
                    {tuple(values)} if day < holdout_start else set()
                )

    def compute_wilson_lower_bound(flagged_count, true_positives):
        precision = true_positives / flagged_count
        z_squared_over_n = 1.96**2 / flagged_count
        return float(
            min(
                np.roots(
                    [
                        1 + z_squared_over_n,
                        -2 * precision - z_squared_over_n,
                        precision**2,
                    ]
                )
            )
        )

    lower_bounds = {
        rule: compute_wilson_lower_bound(*n[:2]) for rule, n in counts.items() if n[1]
    }
    rule_by_coverage = {}
    for rule in sorted(
        lower_bounds, key=lambda rule: (rule.count("&"), len(rule), rule)
    ):
        if rule and all(
            lower_bounds[rule] > lower_bounds[subrule]
            for subrule in {"", *rule.split(" & ")} - {rule}
        ):
            rule_by_coverage.setdefault(frozenset(coverage[rule]), rule)
    rules = [
        (rule, lower_bounds[rule], *counts[rule].tolist())
        for rule in rule_by_coverage.values()
    ]
    expected = sorted(rules, key=lambda rule: (-rule[1], len(rule[0]), rule[0]))[:20]
    assert_rows_equal(
        rows(mine_top_rules(edge_case_df, holdout_start, max_traits=2, top=20)),
        expected,
    )


def test_equivalent_rules_are_deduplicated(spark):
    remote_payment = make_payment(use_chip="Online", merchant_state=None)
    payments = (
        [make_payment()] * 50
        + [remote_payment] * 5
        + [remote_payment | {"is_fraud": "Yes"}] * 20
    )
    rules_df = mine_top_rules(create_transactions_df(spark, payments), date(2004, 1, 1))
    assert rows(rules_df.select("rule", "flagged", "caught")) == [
        ("place: remote", 25, 20)
    ]


def test_drift_reports_shifted_feature_and_value(spark):
    baseline_df = create_transactions_df(
        spark, [make_payment(), make_payment(use_chip="Swipe")] * 50
    )
    recent_df = create_transactions_df(
        spark,
        [make_payment(use_chip=channel) for channel in ("Chip", "Swipe", "Tap")] * 30,
    )
    drifted_df = compute_feature_drift(baseline_df, recent_df).where(
        "stability_index > 0.01"
    )
    assert rows(drifted_df.drop("stability_index")) == [("channel", 3, 1, "Tap")]


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    assert (
        compute_roc_auc(queries.transaction_anomaly_scores(spark, sample_dir)) >= 0.85
    )


def test_anomaly_scores_use_per_user_baseline(spark):
    night_profile = {"time": "03:00", "amount": 900.0, "use_chip": "Online"}
    baseline_payments = [make_payment(user="day")] * 50 + [
        make_payment(user="night", **night_profile)
    ] * 50
    scored_df = with_anomaly_score(
        create_transactions_df(
            spark, [*baseline_payments, make_payment(user="day", **night_profile)]
        )
    )
    scores = {
        row[:2]: row[2] for row in rows(scored_df.select("user", "time", "score"))
    }
    assert scores["day", "03:00"] > 5 * max(
        scores["day", "12:00"], scores["night", "03:00"]
    )


def test_all_unseen_categories_score_as_anomalous(spark):
    payments = [make_payment(mcc="usual")] * 100 + [
        make_payment(mcc=str(code)) for code in range(5000)
    ]
    scored_df = with_anomaly_score(create_transactions_df(spark, payments))
    (baseline_score,), (unseen_score,) = rows(scored_df.select("score").distinct())
    assert (
        unseen_score > baseline_score + 5
        and scored_df.where(col("score") == baseline_score).count() == 100
    )


def test_anomaly_scores_are_finite_and_independent_of_labels(
    spark, spread_out, awkward_dir
):
    edge_case_df = history(spark, awkward_dir)
    scores = rows(with_anomaly_score(edge_case_df).drop("is_fraud"))
    assert scores == rows(with_anomaly_score(edge_case_df.drop("is_fraud")))
    assert len(scores) == edge_case_df.where("user IS NOT NULL").count()
    assert all(math.isfinite(row[-1]) for row in scores)
    assert len(set(scores)) == len({row[:-1] for row in scores})


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    users_pdf = queries.user_behaviour_clusters(spark, sample_dir).toPandas()
    features = users_pdf[list(FEATURES)].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            scaled_features[users_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.cluster].sum()
        <= 0.45 * (scaled_features**2).sum()
    )


def test_cluster_features_with_fewer_users_than_clusters(spark):
    included_payments = [
        make_payment(time="11:59", use_chip=None),
        make_payment(time="18:00", use_chip="Online"),
    ]
    excluded_payments = [
        make_payment(amount=-5.0),
        make_payment(time="noon"),
        make_payment(errors=""),
        make_payment(user=None),
    ]
    result = rows(
        cluster_users(
            create_transactions_df(
                spark, [*included_payments, *excluded_payments, make_payment(user="2")]
            )
        )
    )
    expected = [("1", math.log(11), 0.5, 0.5, 0.5), ("2", math.log(11), 0.0, 0.0, 0.0)]
    assert_rows_equal([row[:-1] for row in result], expected)
    assert {row[-1] for row in result} == {0, 1}


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    error_ratio_df = queries.daily_volume_forecast(spark, sample_dir).selectExpr(
        "sum(abs(forecast - actual_count)) / sum(abs(baseline_count - actual_count))"
    )
    assert error_ratio_df.first()[0] <= 0.9


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    as_of = date(2003, 6, 30)
    days = [as_of + timedelta(offset) for offset in range(-27, 15)]
    seasonal_payments = [
        make_payment(str(day)) for day in days for _ in range(day.weekday())
    ]
    new_state_payments = [make_payment(str(days[-1]), merchant_state="BB")]
    transactions_df = create_transactions_df(
        spark,
        seasonal_payments + new_state_payments + [make_payment(merchant_state=None)],
    )
    expected = [
        ("AA", d, d.weekday(), d.weekday(), float(d.weekday())) for d in days[28:]
    ]
    assert_rows_equal(rows(forecast_daily_volume(transactions_df, as_of)), expected)
    train_df = transactions_df.where(col("transaction_date") <= as_of)
    assert_rows_equal(
        rows(forecast_daily_volume(train_df, as_of)),
        [(*r[:2], 0, *r[3:]) for r in expected],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_classifier,
        queries.fraud_score_reasons,
        queries.fraud_score_gains,
        queries.transaction_anomaly_scores,
        queries.user_behaviour_clusters,
        queries.daily_volume_forecast,
        stream_fraud_scoring,
    ],
)
def test_empty_tables(spark, query, empty_dir):
    assert rows(query(spark, empty_dir)) == []
