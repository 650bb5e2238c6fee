"""Fraud model monitoring: cumulative gains and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log,
    when,
)

from cardflow.functions.aggregates import total
from cardflow.functions.labels import is_fraud, is_labelled
from cardflow.functions.money import purchase_amount
from cardflow.models.traits import build_transaction_features
from cardflow.operators.joins import with_global_aggregates
from cardflow.operators.ranking import with_running_totals

BUDGET_PER_MILLES = (1, 5, 10, 20, 50, 100)


def compute_cumulative_gains(
    scored: DataFrame, per_milles: Sequence[int] = BUDGET_PER_MILLES
) -> DataFrame:
    """Measure the fraud caught by reviewing the top-scoring `per_mille` of labelled transactions.

    `min_score` is the highest threshold that flags at least that share; rows tied with it are all
    flagged. `hit_rate` is the precision, `recall` the share of frauds flagged, and `usd_recall`
    the recall weighted by purchase amount.
    """
    totals_by_score = (
        scored.filter(is_labelled())
        .groupBy("score")
        .agg(
            count("*").alias("n"),
            count_if(is_fraud()).alias("frauds"),
            total(when(is_fraud(), purchase_amount())).alias("usd"),
        )
    )
    return (
        with_running_totals(totals_by_score, [desc("score")], ["n", "frauds", "usd"])
        .withColumn("per_mille", explode(lit(list(per_milles))))
        .filter(
            "n_total * per_mille BETWEEN 1000 * n_before + 1 AND 1000 * (n_before + n)"
        )
        .selectExpr(
            "per_mille",
            "score AS min_score",
            "n_before + n AS flagged_count",
            "frauds_before + frauds AS caught_count",
            "(frauds_before + frauds) / (n_before + n) AS hit_rate",
            "try_divide(frauds_before + frauds, frauds_total) AS recall",
            "try_divide(usd_before + usd, usd_total) AS usd_recall",
        )
    )


def compute_feature_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) and its top contributing value.

    By convention a PSI under 0.1 is stable, and one over 0.25 calls for retraining. Every count is
    smoothed by adding 0.5, so a value seen in only one dataset has a large but finite contribution.
    """
    features = build_transaction_features()
    feature_cols = [column.alias(name) for name, column in features.items()]
    combined = baseline.select(
        *feature_cols, lit(False).alias("is_recent")
    ).unionByName(recent.select(*feature_cols, lit(True).alias("is_recent")))
    counts = (
        combined.unpivot("is_recent", list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(expr("count_if(NOT is_recent) AS old"), expr("count_if(is_recent) AS new"))
    )
    # These totals count every row once per feature, hence the division below.
    with_totals = with_global_aggregates(
        counts, old_rows=F.sum("old"), new_rows=F.sum("new")
    )
    baseline_share, recent_share = (
        (col(name) + 0.5) / (col(f"{name}_rows") / len(features) + 1)
        for name in ("old", "new")
    )
    return (
        with_totals.withColumn(
            "shift",
            (recent_share - baseline_share) * log(recent_share / baseline_share),
        )
        .groupBy("trait")
        .agg(
            count("*").alias("value_count"),
            expr("count_if(old = 0) AS new_value_count"),
            F.sum("shift").alias("stability_index"),
            expr("min(struct(-shift, value)).value AS most_shifted"),
        )
    )
