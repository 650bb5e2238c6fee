"""Algorithms on bipartite graphs, such as cards linked to merchants.

A graph is a DataFrame of distinct edges with one column per side. No algorithm expands a node into
neighbour pairs or collects its neighbours in one task: each step is an aggregation and a join back.
Intermediate results in loops are materialized, so losing an executor recomputes only one step.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize, new_scratch_path

STEPS_PER_PLAN = 5
STEPS_PER_CASCADE = 8


def connected_components(edges: DataFrame, node_col: str, via_col: str) -> DataFrame:
    """Return each node and its `component`: the smallest node reachable via shared `via_col` values.

    Each iteration merges every node into the node with the lowest hash within two edges. The graph
    shrinks by a constant factor even along a chain, so the iteration count is logarithmic (Lacki,
    Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    hubs = edges.groupBy(via_col).agg(F.min(node_col).alias("b"))
    node_edges = _normalize_edges(
        lookup_join(edges, hubs, [via_col]).select(col(node_col).alias("a"), "b")
    )
    merge_mappings = []
    while not node_edges.isEmpty():
        merge_mapping = materialize(
            _find_merge_targets(node_edges, seed=len(merge_mappings)), "merge"
        )
        merge_mappings.append(merge_mapping)
        # Remap one endpoint and reverse the edge; the second pass remaps the other endpoint.
        for _ in range(2):
            node_edges = lookup_join(node_edges, merge_mapping, ["a"]).selectExpr(
                "b AS a", "target AS b"
            )
        node_edges = _normalize_edges(node_edges)

    identity_mapping = edges.select(
        col(node_col).alias("a"), col(node_col).alias("target")
    ).distinct()
    # Compose the mappings from last to first to keep the large tables out of most joins.
    roots = materialize(
        reduce(_compose_mappings, reversed([identity_mapping, *merge_mappings])),
        "roots",
    )
    component_ids = roots.groupBy("target").agg(F.min("a").alias("component"))
    return lookup_join(roots, component_ids, ["target"]).select(
        col("a").alias(node_col), "component"
    )


def k_core(edges: DataFrame, left_col: str, right_col: str, k: int) -> DataFrame:
    """Return the edges that remain after repeatedly removing nodes with degree below `k`.

    Most graphs converge in a few iterations. A long chain loses only its endpoints in each one, so
    such chains are removed in full every `STEPS_PER_CASCADE` iterations.
    """
    edge_count = edges.count()
    for step in count(1):
        if step % STEPS_PER_CASCADE == 0:
            edges = lookup_join(
                edges,
                _find_cascading_removals(edges, left_col, right_col, k),
                [left_col],
                "left_anti",
            )
        for side_col in (left_col, right_col):
            low_degree_nodes = (
                edges.groupBy(side_col)
                .count()
                .filter(col("count") < k)
                .select(side_col)
            )
            edges = lookup_join(edges, low_degree_nodes, [side_col], "left_anti")
        edges = materialize(edges, "core")
        edge_count, previous_edge_count = edges.count(), edge_count
        if edge_count == previous_edge_count:
            return edges


def compute_hop_distances(
    seeds: DataFrame, edges: DataFrame, node_col: str, via_col: str
) -> DataFrame:
    """Return each node reachable from a seed, with its minimum `hops` via shared `via_col` values.

    Uses breadth-first search. The edges are materialized once, and each hop writes only the newly
    reached nodes. A neighbour of the frontier is unvisited unless it is in the last two levels.
    """
    spark = edges.sparkSession
    scratch_path = new_scratch_path(edges.sparkSession, "hops")
    edges = materialize(edges, "links")
    reader = spark.read.schema(edges.select(node_col).schema)
    frontier = seeds.select(node_col).distinct()
    levels = []
    for hops in count():
        frontier.write.parquet(f"{scratch_path}/hops={hops}")
        levels = [*levels[-1:], reader.parquet(f"{scratch_path}/hops={hops}")]
        if levels[-1].isEmpty():
            return reader.parquet(scratch_path)
        via_nodes = (
            lookup_join(edges, levels[-1], [node_col], "left_semi")
            .select(via_col)
            .distinct()
        )
        neighbours = (
            lookup_join(edges, via_nodes, [via_col], "left_semi")
            .select(node_col)
            .distinct()
        )
        frontier = neighbours.join(
            reduce(DataFrame.union, levels), node_col, "left_anti"
        )


def diffuse_seed_values(
    edges: DataFrame, node_col: str, via_col: str, num_steps: int, damping: float
) -> DataFrame:
    """Diffuse each node's `seed` (the max over its edges); return `node_col`, `seed` and `value`.

    In each step, every `via_col` node takes the mean value of its neighbours. Every `node_col` node
    then takes `damping` times the mean of its neighbours plus `1 - damping` times its own seed.
    Both sides get numeric IDs first, so the steps shuffle and sort integers instead of strings.
    """
    nodes = _assign_unique_ids(
        edges.groupBy(node_col).agg(F.max("seed").alias("seed")), "a"
    )
    via_nodes = _assign_unique_ids(edges.select(via_col).distinct(), "b")
    indexed_edges = lookup_join(
        lookup_join(edges.drop("seed"), nodes, [node_col]), via_nodes, [via_col]
    )
    indexed_edges = materialize(indexed_edges.select("a", "b", "seed"), "edges")

    damped_value = (1 - damping) * F.max("seed") + damping * avg("value")
    messages = indexed_edges.withColumn("value", col("seed"))
    node_values = nodes.select("a", col("seed").alias("value"))
    for step in range(1, num_steps + 1):
        via_means = messages.groupBy("b").agg(avg("value").alias("value"))
        node_values = (
            lookup_join(indexed_edges, via_means, ["b"])
            .groupBy("a")
            .agg(damped_value.alias("value"))
        )
        # Materialize only periodically, since steps in the same query plan reuse the edge shuffles.
        if step % STEPS_PER_PLAN == 0 and step < num_steps:
            node_values = materialize(node_values, "diffusion")
        messages = lookup_join(indexed_edges, node_values, ["a"])
    return nodes.join(node_values, "a").select(node_col, "seed", "value")


def propagate_labels(
    edges: DataFrame, node_col: str, via_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return a community `label` for the nodes on each side, given edges with an integer `weight`.

    Every `via_col` node starts as its own label. The two sides alternately adopt the label with the
    highest total weight among their neighbours, until no label changes. Ties go to the current
    label, then to the smallest. Every change therefore increases the intra-community weight, which
    guarantees convergence.
    """
    via_labels = edges.select(via_col, col(via_col).alias("label")).distinct()
    node_labels = edges.select(node_col, col(via_col).alias("label")).filter("false")
    while True:
        node_labels = _update_labels(edges, via_labels, via_col, node_labels, node_col)
        via_labels = _update_labels(edges, node_labels, node_col, via_labels, via_col)
        if via_labels.filter("changed").isEmpty():
            return node_labels.drop("changed"), via_labels.drop("changed")


def _find_cascading_removals(
    edges: DataFrame, left_col: str, right_col: str, k: int
) -> DataFrame:
    """Find `left_col` nodes connected to a node of degree < `k` through nodes of degree <= `k`."""
    for side_col, degree_col in (
        (left_col, "left_degree"),
        (right_col, "right_degree"),
    ):
        degrees = edges.groupBy(side_col).agg(F.count("*").alias(degree_col))
        edges = lookup_join(edges, degrees, [side_col])
    candidate_edges = materialize(
        edges.filter(greatest("left_degree", "right_degree") <= k), "fragile"
    )
    cascade_seeds = (
        candidate_edges.filter(least("left_degree", "right_degree") < k)
        .select(left_col)
        .distinct()
    )
    components = connected_components(
        candidate_edges.select(left_col, right_col), left_col, right_col
    )
    components_to_remove = (
        components.join(cascade_seeds, left_col, "left_semi")
        .select("component")
        .distinct()
    )
    nodes_to_remove = lookup_join(
        components, components_to_remove, ["component"], "left_semi"
    )
    return materialize(nodes_to_remove.select(left_col), "fallen")


def _assign_unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID column, materialized so that the IDs stay stable in later steps."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()), "numbered")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node `a` to its merge `target`, the node with the lowest hash within two edges."""
    target = col("target")
    min_hash_target = F.min(struct(xxhash64(target, lit(seed)), target))[
        "target"
    ].alias("target")
    # Emit both directions of each edge, plus a self-loop for every node.
    adjacency = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (a, b)")
    one_hop_targets = (
        adjacency.withColumnRenamed("b", "target").groupBy("a").agg(min_hash_target)
    )
    return (
        lookup_join(adjacency, one_hop_targets.withColumnRenamed("a", "b"), ["b"])
        .groupBy("a")
        .agg(min_hash_target)
    )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two mappings from `a` to `target`; targets missing from `later` are unchanged."""
    next_targets = later.selectExpr("a AS target", "target AS onward")
    joined = lookup_join(earlier, next_targets, ["target"], "left")
    return joined.selectExpr("a", "coalesce(onward, target) AS target")


def _update_labels(
    edges: DataFrame,
    source_labels: DataFrame,
    source_col: str,
    target_labels: DataFrame,
    target_col: str,
) -> DataFrame:
    """Compute each target node's next `label` by weighted vote, and whether it has `changed`."""
    labelled_edges = lookup_join(edges, source_labels, [source_col])
    votes = labelled_edges.selectExpr(target_col, "label", "weight", "true AS new")
    votes = votes.union(target_labels.selectExpr(target_col, "label", "0", "false"))
    best_labels = (
        votes.groupBy(target_col, "label")
        .agg((-F.sum("weight")).alias("rank"), F.min("new").alias("changed"))
        .groupBy(target_col)
        .agg(F.min(struct("rank", "changed", "label")).alias("best"))
    )
    return materialize(
        best_labels.select(target_col, "best.label", "best.changed"), "labels"
    )
