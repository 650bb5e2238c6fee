"""Mix sources to target weights by hierarchical budget allocation, using only DataFrame operations.

Documents are grouped into a tree of domain, language and source. The token budget is allocated
top-down in proportion to the weights. A leaf's capacity is its token count times `max_epochs`. Any
shortfall is reallocated to its siblings, and to its parent's siblings only once those are full.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
)

from cardflow.llm.frames import left_join_by_key
from cardflow.operators.joins import lookup_join
from cardflow.operators.ranking import with_running_totals
from cardflow.workspace import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    For each level, `weights` maps a suffix of a node's path to its weight relative to its siblings:
    `{"lang": {"en": 3, "books/en": 9}}` gives English weight 9 within books and 3 elsewhere. Other
    nodes, including those with null names, default to 1, and weight 0 excludes a node. The budget
    is `total_tokens` if set, otherwise `corpus_share` times the corpus token count.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(f"weights belong to {LEVELS}, not to {sorted(unknown)}")
        weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        amounts = [*weights, self.total_tokens or 0, self.corpus_share]
        if not all(0 <= amount < math.inf for amount in amounts) or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets must be finite and not negative, epochs positive"
            )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace; return 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def mix_documents(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per sampled document and zero-based `epoch`, with its leaf's `quota`.

    `docs` must have `doc_id`, `n_tokens` and the `LEVELS` columns. Each leaf is sampled epoch by
    epoch, each epoch in its own seeded order, up to and including the document that fills the
    quota. Documents with null or non-positive `n_tokens` are dropped. A null name is treated as a
    regular node. Rows in a leaf with the same id and token count tie and are sampled together.

    Only ids and counts are sorted, in evenly sized partitions. The documents themselves are
    filtered against one cutoff per leaf.
    """
    keyed_docs = docs.filter("n_tokens > 0").select(
        struct("*").alias("row"),
        array(*(col(level).cast("string") for level in LEVELS)).alias("path"),
        xxhash64("doc_id", "n_tokens").alias("ticket"),
        col("n_tokens").cast("bigint").alias("tokens"),
    )
    token_counts = materialize(keyed_docs.drop("row"), "sizes")
    plan = _compute_epoch_cutoffs(
        token_counts, allocate_quotas(token_counts, recipe), recipe.seed
    )

    in_last_epoch = coalesce(_sampling_hash(recipe.seed) <= col("cut_off"), lit(False))
    num_epochs = col("full_epochs") + in_last_epoch.cast("int")
    epochs = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1))).alias(
        "epoch"
    )
    sampled = left_join_by_key(keyed_docs, col("path"), plan).select(
        "row", "quota", epochs
    )
    row = col("row").withField("epoch", col("epoch")).withField("quota", col("quota"))
    return sampled.select(row.alias("row")).select("row.*")


def allocate_quotas(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's `path`, token `supply` and `quota` from rows of `path` and `tokens`."""
    leaf_totals = token_counts.groupBy("path").agg(F.sum("tokens").alias("supply"))
    weights = [_node_weight(recipe, depth) for depth in range(1, len(LEVELS) + 1)]
    capacity = when(least(*weights) > 0, col("supply") * recipe.max_epochs).otherwise(0)
    leaves = materialize(leaf_totals.withColumn("capacity", capacity), "leaves")

    total = coalesce(
        lit(recipe.total_tokens), F.sum("supply") * float(recipe.corpus_share)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total.alias("budget")
    )
    for depth, weight in enumerate(weights, 1):
        subtrees = leaves.filter("capacity > 0").groupBy(
            F.slice("path", 1, depth).alias("path")
        )
        nodes = subtrees.agg(F.sum("capacity").alias("capacity")).withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": weight}
        )
        budgets = _split_budget(nodes, budgets.withColumnRenamed("path", "parent"))
    quota = F.round("budget").cast("bigint").alias("quota")
    return materialize(
        leaves.join(budgets, "path").select("path", "supply", quota), "quotas"
    )


def _split_budget(nodes: DataFrame, parent_budgets: DataFrame) -> DataFrame:
    """Split each parent's `budget` among its children by weight, capped at their capacities.

    Uses water-filling: children saturate in order of capacity per unit weight. Each prefix of
    saturated children implies a rate for the rest, and the true rate is the maximum of these.
    """
    sort_keys = [col("capacity") / col("weight"), "path"]
    ranked = with_running_totals(nodes, sort_keys, ["capacity", "weight"], ["parent"])
    with_budget = materialize(lookup_join(ranked, parent_budgets, ["parent"]), "funded")
    remaining_weight = greatest(
        col("weight_total") - col("weight_before"), col("weight")
    )
    rate = F.max((col("budget") - col("capacity_before")) / remaining_weight).alias(
        "rate"
    )
    with_rate = lookup_join(
        with_budget, with_budget.groupBy("parent").agg(rate), ["parent"]
    )
    return with_rate.selectExpr(
        "path", "least(double(capacity), rate * weight) AS budget"
    )


def _compute_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's `quota`, `full_epochs` and the hash `cut_off` for its partial epoch."""
    plan = quotas.selectExpr(
        "path",
        "quota",
        "int(quota div supply) AS full_epochs",
        "quota % supply AS rest",
    )
    partial_epoch = lookup_join(token_counts, plan.filter("rest > 0"), ["path"])
    hash_groups = partial_epoch.groupBy(
        "path", "rest", _sampling_hash(seed).alias("draw")
    )
    totals = with_running_totals(
        hash_groups.agg(F.sum("tokens").alias("tokens")), ["draw"], ["tokens"], ["path"]
    )
    cutoffs = (
        totals.filter("tokens_before < rest")
        .groupBy("path")
        .agg(F.max("draw").alias("cut_off"))
    )
    with_cutoff = plan.drop("rest").join(cutoffs, "path", "left")
    return materialize(with_cutoff.withColumnRenamed("path", "key"), "plan")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "full_epochs", "ticket")


def _node_weight(recipe: Recipe, depth: int) -> Column:
    """Look up the weight of the node at `depth` on `path`, using the longest matching suffix."""
    weight = lit(1.0)
    overrides = recipe.weights.get(LEVELS[depth - 1], {})
    lookup = create_map(
        *(lit(x) for name in overrides for x in (name, float(overrides[name])))
    )
    segments = [col("path")[index] for index in range(depth)]
    for start in reversed(range(depth if overrides else 0)):
        suffix = concat(
            *(part for segment in segments[start:] for part in (lit("/"), segment))
        )
        weight = coalesce(try_element_at(lookup, substr(suffix, lit(2))), weight)
    return weight
