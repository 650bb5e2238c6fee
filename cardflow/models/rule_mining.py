"""Mining of short fraud rules, for systems that can evaluate rules but cannot run a model."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from cardflow.functions.aggregates import sums
from cardflow.functions.labels import is_fraud, is_labelled, all_not_null
from cardflow.functions.shares import wilson_lower_bound
from cardflow.models.traits import build_transaction_features
from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize


def mine_top_rules(
    transactions: DataFrame, holdout_start: date, max_traits: int = 3, top: int = 25
) -> DataFrame:
    """Return the `top` rules by the Wilson lower bound of their precision before `holdout_start`.

    A rule is a conjunction of feature values, such as 'channel: Online & hour: 0-3'.
    `later_flagged` and `later_caught` report holdout performance, which does not affect selection.
    Rows are pre-aggregated by all features, so only those counts are expanded per grouping set.

    A rule must outperform every rule that it extends, including the empty rule that flags all rows.
    Rules that cover exactly the same training rows are deduplicated, keeping the shortest.
    """
    features = build_transaction_features()
    is_holdout = col("transaction_date") >= holdout_start
    count_conditions = {
        "flagged": ~is_holdout,
        "caught": ~is_holdout & is_fraud(),
        "later_flagged": is_holdout,
        "later_caught": is_holdout & is_fraud(),
    }
    grouping_sets = [
        subset
        for size in range(max_traits + 1)
        for subset in combinations(features, size)
    ]
    terms = array_compact(
        array(*(concat(lit(f"{feature}: "), feature) for feature in features))
    )
    precision_lower_bound = wilson_lower_bound(col("caught"), col("flagged"))
    rules = (
        transactions.filter(is_labelled() & all_not_null("transaction_date"))
        .groupBy(*(column.alias(name) for name, column in features.items()))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("extent", when(col("flagged") > 0, xxhash64(*features)))
        .groupingSets(grouping_sets, *features)
        .agg(*sums(*count_conditions), bit_xor("extent").alias("extent"))
        .filter("caught > 0")
        .select(
            terms.alias("terms"),
            "extent",
            precision_lower_bound.alias("cautious_share"),
            *count_conditions,
        )
    )
    rules = materialize(rules, "rules")
    rule = array_join("terms", " & ").alias("rule")
    length_sort_key = struct(
        F.size("terms"), length(rule), rule, "cautious_share", *count_conditions
    )
    return (
        rules.filter("size(terms) > 0")
        .join(_find_dominated_rules(rules, max_traits), "terms", "left_anti")
        .groupBy("extent", "flagged", "caught")
        .agg(F.min(length_sort_key).alias("shortest"))
        .select(
            *(
                f"shortest.{name}"
                for name in ("rule", "cautious_share", *count_conditions)
            )
        )
        .orderBy(desc("cautious_share"), length("rule"), "rule")
        .limit(top)
    )


def _find_dominated_rules(rules: DataFrame, max_traits: int) -> DataFrame:
    """Return the `terms` of rules that score no better than some proper subset of their terms."""
    with_bitmasks = rules.withColumn("choice", explode(lit(list(range(2**max_traits)))))
    term_subsets = with_bitmasks.filter(
        "choice < shiftleft(1, size(terms)) - 1"
    ).selectExpr(
        "terms",
        "cautious_share",
        "filter(terms, (term, i) -> getbit(choice, i) = 1) AS fewer",
    )
    subset_scores = rules.selectExpr(
        "terms AS fewer", "cautious_share AS share_with_fewer"
    )
    joined = lookup_join(term_subsets, subset_scores, ["fewer"])
    return joined.filter("cautious_share <= share_with_fewer").select("terms")
