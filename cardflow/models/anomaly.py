"""Unsupervised anomaly scoring of transactions against each user's typical behaviour."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    map_from_entries,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from cardflow.functions.labels import all_not_null
from cardflow.functions.times import hour_of_day
from cardflow.operators.counting import count_in_chunks, is_hash_in
from cardflow.operators.joins import lookup_join, salted_join
from cardflow.workspace import materialize

# Weight of the global prior, as a pseudo-count of rows, so that new users can be scored.
PRIOR_ROWS = 20

# A user profile is a single row, so it is capped at this many of the globally most frequent values.
PROFILE_VALUES = 2048


def habits() -> list[Column]:
    """Return the behavioural features: amount, time of day, channel, category and state."""
    return [
        expr("bigint(signum(amount) * ceil(log1p(abs(amount))))"),
        floor(hour_of_day() / 3),
        col("use_chip"),
        col("mcc"),
        upper(trim("merchant_state")),
    ]


def with_anomaly_score(transactions: DataFrame) -> DataFrame:
    """Add `score`, the surprisal in nats summed over all features. Rows with no user are dropped.

    A value's surprisal is the negative log of its frequency in the user's other rows, smoothed
    towards its global frequency. The score terms are collected into one profile per user, so the
    transactions are joined only once. Rows with a value too rare for the profiles fall back to
    one join per feature, which gives the same score.
    """
    feature_cols = {f"_habit_{i}": feature for i, feature in enumerate(habits())}
    user_transactions = transactions.filter(all_not_null("user"))
    terms, top_hashes = _compute_score_terms(
        user_transactions.withColumns(feature_cols), list(feature_cols)
    )
    values = _encode_feature_values(habits())
    if len(top_hashes) < PROFILE_VALUES:
        scored = _score_by_profile(user_transactions, values, terms)
    else:
        value_cols = {f"_value_{i}": value for i, value in enumerate(values)}
        encoded = user_transactions.withColumns(value_cols)
        in_profile = reduce(
            and_, (is_hash_in([name], top_hashes) for name in value_cols)
        )
        profile_scored = _score_by_profile(
            encoded.filter(in_profile),
            values,
            terms.filter(is_hash_in(["_value"], top_hashes)),
        )
        scored = profile_scored.unionByName(
            _score_by_feature(encoded.filter(~in_profile), values, terms)
        )
    return scored.select(
        *transactions.columns, col("_score").cast("double").alias("score")
    )


def _encode_feature_values(features: Sequence[Column | str]) -> list[Column]:
    """Prefix each value with its feature index, as in '2=Chip'; null encodes as the index alone.

    Every row also gets the sentinel value '', whose count is the user's total row count.
    """
    return [
        lit(""),
        *(concat_ws("=", lit(i), feature) for i, feature in enumerate(features)),
    ]


def _compute_score_terms(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Return count `_n` and score `_term` per user and `_value`, plus hashes of the top values."""
    user_counts = count_in_chunks(
        df, ["user"], _value=explode(array(*_encode_feature_values(columns)))
    )
    user_counts = materialize(user_counts.withColumnRenamed("count", "_n"), "habits")
    global_counts = materialize(
        user_counts.groupBy("_value").agg(F.sum("_n").alias("total")), "habit-totals"
    )
    ranked = global_counts.orderBy(desc("total")).limit(PROFILE_VALUES)
    top_values = ranked.select("total", xxhash64("_value").alias("hash")).collect()
    row_count = top_values[0].total if top_values else 1

    log_smoothed_count = ln(col("_n") - 1 + PRIOR_ROWS * (col("total") / row_count))
    contribution = (
        when(col("_value") == "", len(columns)).otherwise(-1) * log_smoothed_count
    )
    # Cast to decimal so that the sum does not depend on the order of its terms.
    term = contribution.cast("decimal(18, 12)").alias("_term")
    terms = lookup_join(user_counts, global_counts, ["_value"]).select(
        "user", "_value", "_n", term
    )
    return terms, [row.hash for row in top_values]


def _score_by_profile(
    df: DataFrame, values: Sequence[Column], terms: DataFrame
) -> DataFrame:
    profile = map_from_entries(collect_list(struct("_value", "_term")))
    profiles = terms.groupBy("user").agg(
        profile.alias("_profile"), F.max("_n").alias("_n")
    )
    # Force a sort-merge join: Spark picks broadcasts by file size, but maps are far larger in memory.
    joined = salted_join(
        df, materialize(profiles, "profiles"), ["user"], "_n", strategy="merge"
    )
    score = reduce(add, (col("_profile")[value] for value in values))
    return joined.select(*df.columns, score.alias("_score"))


def _score_by_feature(
    df: DataFrame, values: Sequence[Column], terms: DataFrame
) -> DataFrame:
    terms = materialize(terms, "terms")
    scored = df.withColumn("_score", lit(0))
    for value in values:
        joined = salted_join(
            scored.withColumn("_value", value), terms, ["user", "_value"], "_n"
        )
        scored = joined.select(*df.columns, expr("_score + _term AS _score"))
    return scored
