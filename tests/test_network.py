"""Tests comparing card-merchant graph analyses with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import pytest

from cardflow.fraud import network
from cardflow.operators import graph
from cardflow.sources.tables import history
from tests.support import (
    assert_rows_equal,
    create_df,
    make_payment,
    rows,
    create_transactions_df,
)


def make_card_payment(card, merchant, label="Yes", transaction_date="2003-03-03"):
    return make_payment(
        transaction_date, user=card, merchant_name=merchant, is_fraud=label
    )


def make_payment_chain(prefix, length, label="Yes"):
    """Build payments that form a path of alternating card and merchant nodes."""
    return [
        make_card_payment(
            f"{prefix}{step}", f"{prefix} shop {step + offset:03d}", label
        )
        for step in range(length)
        for offset in (0, 1)
    ]


@pytest.fixture(scope="module")
def payments():
    """Build a sparse random graph with a hub, a path, a tailed cycle, duplicates and null keys."""
    rng = random.Random(5)
    random_payments = [
        make_card_payment(
            str(rng.randrange(60)),
            rng.choice(
                ["Hub", f"Shop {rng.randrange(40)}", f"Shop {rng.randrange(40)}"]
            ),
            rng.choice(["No", "No", "No", "Yes", "YES"]),
            rng.choice(["2003-03-03", "2003-03-04", "2003-02-31"]),
        )
        for _ in range(220)
    ]
    biclique = [
        make_card_payment(card, merchant, "No")
        for card in "123"
        for merchant in ("😀", "￠", "")
    ]
    cycle = make_payment_chain("cycle", 6) + [
        make_card_payment("closing", "cycle shop 000"),
        make_card_payment("closing", "cycle shop 002"),
    ]
    path = make_payment_chain("path", 5, "No") + [make_card_payment("path0", None)]
    corner_cases = [
        make_card_payment(None, "Hub"),
        make_card_payment("1", "Lonely") | {"card": None},
        make_card_payment("apart", "Island", "No"),
    ]
    return (
        random_payments + random_payments[:30] + biclique + cycle + path + corner_cases
    )


def build_edges(payments, labels):
    return {
        ((row["user"], row["card"]), row["merchant_name"])
        for row in payments
        if row["is_fraud"] in labels
        if None not in (row["user"], row["card"], row["merchant_name"])
    }


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for card, merchant in edges:
        neighbours[card].add(merchant)
        neighbours[merchant].add(card)
    return neighbours


def compute_distances(source_nodes, neighbours):
    distances = dict.fromkeys(source_nodes, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_rings(spark, spread_out, payments):
    edges = build_edges(payments, ["Yes"])
    expected = []
    for card in {card for card, _ in edges}:
        component = compute_distances([card], build_adjacency(edges))
        merchants = [node for node in component if isinstance(node, str)]
        expected.append(
            (*card, min(merchants), len(component) - len(merchants), len(merchants))
        )
    assert_rows_equal(
        rows(network.rings(create_transactions_df(spark, payments))), expected
    )


def test_long_path_forms_single_ring(spark):
    rings_df = network.rings(
        create_transactions_df(spark, make_payment_chain("long", 300))
    )
    assert rows(rings_df.drop("user", "card")) == [("long shop 000", 300, 301)] * 300


def test_dense_core(spark, spread_out, payments):
    edges = core_edges = build_edges(payments, ["Yes"])
    while leaf_nodes := {
        node
        for node, neighbours in build_adjacency(core_edges).items()
        if len(neighbours) < 2
    }:
        core_edges = {edge for edge in core_edges if leaf_nodes.isdisjoint(edge)}
    core_degrees = Counter(merchant for _, merchant in core_edges)
    degrees = Counter(merchant for _, merchant in edges)
    expected = [
        (name, degree, name in core_degrees, core_degrees[name])
        for name, degree in degrees.items()
    ]
    assert "cycle shop 001" in core_degrees and "cycle shop 003" not in core_degrees
    assert_rows_equal(
        rows(network.dense_core(create_transactions_df(spark, payments))), expected
    )


def test_dense_core_prunes_long_tail_but_keeps_bridge_between_cycles(spark):
    def make_cycle(anchor):
        return [
            make_card_payment(f"{anchor} {card}", merchant)
            for card in "ab"
            for merchant in (anchor, f"beside {anchor}")
        ]

    bridge = (
        make_payment_chain("bridge", 40)
        + make_cycle("bridge shop 000")
        + make_cycle("bridge shop 040")
    )
    tail = make_payment_chain("tail", 400) + [
        make_card_payment("knot", "tail shop 000"),
        make_card_payment("knot", "bridge shop 020"),
    ]
    core_df = network.dense_core(create_transactions_df(spark, bridge + tail)).filter(
        "in_core"
    )
    assert rows(core_df.select("merchant_name")) == sorted(
        {(row["merchant_name"],) for row in bridge}
    )


def test_exposure_hops(spark, spread_out, payments):
    cards_by_merchant_day = defaultdict(set)
    has_fraud_by_card = {}
    for row in payments:
        card = (row["user"], row["card"])
        if row["is_fraud"] in ("No", "Yes") and None not in card:
            has_fraud_by_card[card] = (
                has_fraud_by_card.get(card, False) or row["is_fraud"] == "Yes"
            )
            if row["merchant_name"] is not None and row["day"] != 31:
                cards_by_merchant_day[row["merchant_name"], row["day"]].add(card)
    small_groups = [
        cards for cards in cards_by_merchant_day.values() if len(cards) <= 10
    ]
    pairs = [pair for cards in small_groups for pair in combinations(cards, 2)]
    hops = compute_distances(
        [card for card, has_fraud in has_fraud_by_card.items() if has_fraud],
        build_adjacency(pairs),
    )
    assert max(hops.values()) >= 4 and len(hops) < len(has_fraud_by_card)
    expected = [(*card, hops.get(card)) for card in has_fraud_by_card]
    assert_rows_equal(
        rows(network.exposure_hops(create_transactions_df(spark, payments))), expected
    )


def test_risk_propagation(spark, spread_out, payments):
    edges = build_edges(payments, ["No", "Yes"])
    neighbours = build_adjacency(edges)
    fraud_cards = {card for card, _ in build_edges(payments, ["Yes"])}
    card_risk = {card: float(card in fraud_cards) for card, _ in edges}
    for _ in range(10):
        merchant_risk = {
            merchant: fmean(card_risk[card] for card in neighbours[merchant])
            for _, merchant in edges
        }
        card_risk = {
            card: 0.15 * (card in fraud_cards)
            + 0.85 * fmean(merchant_risk[m] for m in neighbours[card])
            for card in card_risk
        }
    expected = [(*card, card in fraud_cards, risk) for card, risk in card_risk.items()]
    assert_rows_equal(
        rows(network.propagate_risk(create_transactions_df(spark, payments))), expected
    )


def test_similar_merchants_on_sample_data(spark, sample_dir):
    sample_df = history(spark, sample_dir)
    neighbours = build_adjacency(
        build_edges(sample_df.toArrow().to_pylist(), ["No", "Yes"])
    )
    merchant_cards = sorted(
        (n, cards) for n, cards in neighbours.items() if isinstance(n, str)
    )
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(merchant_cards, 2)
        if min(len(x), len(y)) >= 3 and 2 * len(x & y) >= len(x | y)
    ]
    assert expected
    assert_rows_equal(rows(network.similar_merchants(sample_df)), expected)


def test_hub_merchant_does_not_merge_communities(spark, spread_out):
    cards_by_group = {
        group: [f"{group}{number}" for number in range(6)] for group in "abc"
    }
    fraud_payments = [
        make_card_payment(card, merchant)
        for group, cards in cards_by_group.items()
        for card in cards
        for merchant in (f"{group} front 1", f"{group} front 2", "Chain")
    ]
    legitimate_payments = [
        make_card_payment(f"shopper {number}", "Chain", "No") for number in range(300)
    ]
    transactions_df = create_transactions_df(
        spark,
        fraud_payments
        + fraud_payments
        + legitimate_payments
        + [make_card_payment(None, "Chain")],
    )
    assert network.rings(transactions_df).select("ring").distinct().count() == 1

    members = network.communities(transactions_df).toArrow().to_pylist()
    cards = defaultdict(list)
    for member in members:
        assert member["community_cards"] == 6
        if member["member_type"] == "card":
            cards[member["community"]].append(member["user"])
            assert member["link_count"] == 3 and member["links_inside"] >= 2
    assert sorted(map(sorted, cards.values())) == list(cards_by_group.values())
    assert len(members) == 18 + 7


def test_label_propagation_converges_on_long_path_and_random_graph(spark):
    rng = random.Random(1)
    weights = {
        (f"card {n}", f"shop {n + offset:03d}"): 1
        for n in range(100)
        for offset in (0, 1)
    }
    for _ in range(400):
        weights[f"other {rng.randrange(150)}", f"store {rng.randrange(60)}"] = (
            rng.randint(1, 4)
        )
    edges_df = create_df(
        spark, "card shop weight", [(*edge, weight) for edge, weight in weights.items()]
    )
    card_labels_df, merchant_labels_df = graph.propagate_labels(
        edges_df, "card", "shop"
    )
    labels = dict(rows(card_labels_df) + rows(merchant_labels_df))
    votes = defaultdict(Counter)
    for (card, merchant), weight in weights.items():
        votes[card][labels[merchant]] += weight
        votes[merchant][labels[card]] += weight
    assert all(
        node_votes[labels[node]] == max(node_votes.values())
        for node, node_votes in votes.items()
    )


def test_each_hop_writes_only_its_frontier(spark):
    edges_df = create_df(
        spark, "card shop", [(n, n + offset) for n in range(6) for offset in (0, 1)]
    )
    distances_df = graph.compute_hop_distances(
        create_df(spark, "card", [(2,)]), edges_df, "card", "shop"
    )
    assert rows(distances_df) == [(card, abs(card - 2)) for card in range(6)]
    assert spark.read.parquet(*distances_df.inputFiles()).count() == 6


def test_communities_on_sample_data_are_small_with_mostly_internal_edges(
    spark, sample_dir
):
    sample_df = history(spark, sample_dir)
    max_ring_size = network.rings(sample_df).selectExpr("max(ring_cards)").first()[0]
    max_community_size, internal_edge_ratio = (
        network.communities(sample_df)
        .selectExpr("max(community_cards)", "sum(links_inside) / sum(link_count)")
        .first()
    )
    assert max_community_size <= max_ring_size / 3
    assert internal_edge_ratio >= 0.7


@pytest.mark.parametrize(
    "analysis",
    [
        network.rings,
        network.dense_core,
        network.exposure_hops,
        network.propagate_risk,
        network.communities,
        network.similar_merchants,
    ],
)
def test_empty_graph(spark, analysis):
    assert (
        rows(analysis(create_transactions_df(spark, [make_card_payment(None, "Shop")])))
        == []
    )
