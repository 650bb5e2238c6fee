"""Fraud analysis on the bipartite graph of cards and merchants."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, row_number, struct

from cardflow.functions.labels import is_fraud, is_labelled, all_not_null
from cardflow.functions.shares import wilson_lower_bound
from cardflow.operators import graph
from cardflow.operators.joins import lookup_join
from cardflow.operators.similarity import find_similar_sets
from cardflow.schema import CARD_KEYS
from cardflow.workspace import materialize

# Edge weights are scaled to integer millionths so their sums do not depend on summation order.
_WEIGHT_UNITS = 1_000_000


def rings(transactions: DataFrame) -> DataFrame:
    """Return each defrauded card with its fraud ring and the ring's card and merchant counts.

    A ring is a connected component of the fraud graph, identified by its minimum merchant name.
    """
    edges = _build_fraud_edges(transactions)
    merchant_rings = graph.connected_components(edges, "merchant_name", "holder")
    merchant_rings = merchant_rings.withColumnRenamed("component", "ring")
    merchant_per_card = edges.groupBy("holder").agg(
        F.min("merchant_name").alias("merchant_name")
    )
    card_rings = lookup_join(merchant_per_card, merchant_rings, ["merchant_name"])
    ring_sizes = (
        card_rings.select("ring", "holder")
        .unionByName(merchant_rings, allowMissingColumns=True)
        .groupBy("ring")
        .agg(
            count("holder").alias("ring_cards"),
            count("merchant_name").alias("ring_merchants"),
        )
    )
    cards_with_sizes = lookup_join(card_rings, ring_sizes, ["ring"])
    return cards_with_sizes.select("holder.*", "ring", "ring_cards", "ring_merchants")


def dense_core(transactions: DataFrame, min_degree: int = 2) -> DataFrame:
    """Return merchants with fraud, flagging those in the k-core of the fraud graph."""
    edges = _build_fraud_edges(transactions)
    core_edges = graph.k_core(edges, "holder", "merchant_name", min_degree)
    degrees = edges.groupBy("merchant_name").agg(count("*").alias("card_count"))
    core_degrees = core_edges.groupBy("merchant_name").agg(count("*").alias("n"))
    return degrees.join(core_degrees, "merchant_name", "left").selectExpr(
        "merchant_name",
        "card_count",
        "n IS NOT NULL AS in_core",
        "coalesce(n, 0) AS core_cards",
    )


def exposure_hops(transactions: DataFrame, max_cards: int = 10) -> DataFrame:
    """Compute each card's hop distance to the nearest defrauded card, or null if unreachable.

    Cards are neighbours if they were used at the same merchant on the same day, and the merchant
    had at most `max_cards` distinct cards that day.
    """
    labelled = _labelled_card_transactions(transactions)
    cards = (
        labelled.groupBy(CARD_KEYS)
        .agg(F.max(is_fraud()).alias("fraud"))
        .select(_card_node_id(), "fraud")
    )
    cards = materialize(cards, "cards")
    merchant_day_keys = ["transaction_date", "merchant_name"]
    visits = (
        labelled.filter(all_not_null(*merchant_day_keys))
        .select(*merchant_day_keys, *CARD_KEYS)
        .distinct()
    )
    # `max_cards + 1` rows show that a group is over the limit; Spark drops the rest pre-shuffle.
    merchant_day_window = Window.partitionBy(merchant_day_keys)
    edges = (
        visits.withColumn(
            "position", row_number().over(merchant_day_window.orderBy(CARD_KEYS))
        )
        .filter(col("position") <= max_cards + 1)
        .withColumn("cards", count("*").over(merchant_day_window))
        .filter(col("cards").between(2, max_cards))
        .select(_card_node_id(), struct(*merchant_day_keys).alias("shop_day"))
    )
    distances = graph.compute_hop_distances(
        cards.filter("fraud"), edges, "holder", "shop_day"
    )
    return cards.join(distances, "holder", "left").select("holder.*", "hops")


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each card from 0 to 1 by propagating risk from defrauded cards through merchants."""
    edges = _build_edges(transactions).selectExpr(
        "holder", "merchant_name", "double(fraud) AS seed"
    )
    scores = graph.diffuse_seed_values(
        materialize(edges, "links"), "holder", "merchant_name", iterations, damping
    )
    return scores.selectExpr("holder.*", "seed = 1 AS has_fraud", "value AS risk")


def communities(transactions: DataFrame) -> DataFrame:
    """Detect communities of defrauded cards and merchants using weighted label propagation.

    Each fraud edge is weighted by the Wilson lower bound of the fraction of its merchant's cards
    that were defrauded there. This stops large chains with incidental fraud from merging
    communities, while merchants where most cards are defrauded form strong connections.

    Returns one row per member, with columns `community` (the seed merchant), `member_type` ('card'
    or 'merchant'), `user`, `card`, `merchant_name`, `link_count` (the member's fraud edges),
    `links_inside` (those within the community), `community_cards` and `community_merchants`.
    """
    edges = _build_edges(transactions)
    victim_share = wilson_lower_bound(count_if("fraud"), count("*"))
    weights = edges.groupBy("merchant_name").agg(
        ceil(victim_share * _WEIGHT_UNITS).alias("weight")
    )
    fraud_edges = materialize(
        lookup_join(edges.filter("fraud"), weights, ["merchant_name"]), "links"
    )
    card_labels, merchant_labels = graph.propagate_labels(
        fraud_edges, "holder", "merchant_name"
    )

    labelled_edges = lookup_join(
        fraud_edges, card_labels.withColumnRenamed("label", "card_label"), ["holder"]
    )
    endpoints = lookup_join(
        labelled_edges, merchant_labels, ["merchant_name"]
    ).selectExpr(
        "card_label = label AS inside",
        """stack(2, card_label, 'card', holder.user, holder.card, NULL,
                    label, 'merchant', NULL, NULL, merchant_name)
           AS (community, member_type, user, card, merchant_name)""",
    )
    members = endpoints.groupBy(
        "community", "member_type", *CARD_KEYS, "merchant_name"
    ).agg(count("*").alias("link_count"), count_if("inside").alias("links_inside"))
    community_sizes = members.groupBy("community").agg(
        count("card").alias("community_cards"),
        count("merchant_name").alias("community_merchants"),
    )
    return lookup_join(members, community_sizes, ["community"])


def similar_merchants(
    transactions: DataFrame,
    min_similarity: Fraction = Fraction(1, 2),
    min_cards: int = 3,
) -> DataFrame:
    """Find all merchant pairs whose card sets have a Jaccard similarity >= `min_similarity`."""
    memberships = _build_edges(transactions).selectExpr(
        "merchant_name AS name", "holder AS element"
    )
    pairs = find_similar_sets(
        materialize(memberships, "links"), min_similarity, min_cards
    )
    return pairs.toDF("merchant_a", "merchant_b", "shared_cards", "similarity")


def _labelled_card_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_labelled() & all_not_null(*CARD_KEYS))


def _card_node_id() -> Column:
    """Pack the card keys into a struct, since graph operators require single-column node IDs."""
    return struct(*CARD_KEYS).alias("holder")


def _build_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per card (`holder`) and merchant; `fraud` flags pairs with any fraud."""
    return (
        _labelled_card_transactions(transactions.filter(all_not_null("merchant_name")))
        .groupBy(*CARD_KEYS, "merchant_name")
        .agg(F.max(is_fraud()).alias("fraud"))
        .select(_card_node_id(), "merchant_name", "fraud")
    )


def _build_fraud_edges(transactions: DataFrame) -> DataFrame:
    return materialize(
        _build_edges(transactions.filter(is_fraud())).drop("fraud"), "links"
    )
