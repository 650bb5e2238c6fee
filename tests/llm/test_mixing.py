"""Test token quotas against an iterative reference allocator, and the mixture against its quotas."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from cardflow.llm.mixing import LEVELS, Recipe, allocate_quotas, mix_documents
from tests.llm.corpus import as_multiset, create_df

SIZES_SCHEMA = pa.schema({"path": pa.list_(pa.string()), "tokens": pa.int64()})
DOCS_SCHEMA = pa.schema(
    {"doc_id": "int64", **dict.fromkeys(LEVELS, "string"), "n_tokens": "int64"}
)


def reference_quotas(tokens_by_path, recipe, budget, parent=()):
    """Recursively split the budget by weight, redistributing the excess of children at capacity."""
    if len(parent) == len(LEVELS):
        return {parent: budget}
    capacities = Counter()
    for path, token_count in tokens_by_path.items():
        if path[: len(parent)] == parent:
            capacities[path[: len(parent) + 1]] += token_count * recipe.max_epochs
    level_weights = recipe.weights.get(LEVELS[len(parent)], {})
    weights = {child: level_weights.get(child[-1], 1) for child in capacities}
    allocations = {}
    while weights:
        rate = (budget - sum(allocations.values())) / sum(weights.values())
        saturated = [
            child for child in weights if capacities[child] <= rate * weights[child]
        ]
        for child in saturated or list(weights):
            allocations[child] = min(capacities[child], rate * weights.pop(child))
    child_quotas = (
        reference_quotas(tokens_by_path, recipe, amount, child)
        for child, amount in allocations.items()
    )
    return {path: quota for quotas in child_quotas for path, quota in quotas.items()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    sizes = [
        (["web", "en", "small"], 10),
        (["web", "en", "large"], 9000),
        (["web", "de", "large"], 9000),
        (["web", "de", "banned"], 9000),
        (["books", "en", "few"], 100),
        (["news", "en", "large"], 9000),
    ]
    weights = {
        "domain": {"books": 2},
        "lang": {"en": 9, "web/en": 3},
        "source": {"banned": 0},
    }
    quotas = allocate_quotas(
        create_df(spark, sizes, SIZES_SCHEMA), Recipe(weights, total_tokens=1000)
    ).collect()
    assert {"/".join(row.path): row.quota for row in quotas} == {
        "web/en/small": 20,
        "web/en/large": 280,
        "web/de/large": 100,
        "books/en/few": 200,
        "news/en/large": 400,
    }


def test_each_leaf_selects_shortest_prefix_of_epochs_that_fills_quota(
    spark, spread_out
):
    rng = random.Random(1)
    level_values = (
        ["web", "web", "books", None],
        ["en", "en", "de", None],
        ["hot"] * 6 + ["a", "b", None],
    )
    rows = [
        (n, *map(rng.choice, level_values), rng.randint(1, 60)) for n in range(1500)
    ]
    invalid_rows = [(-1, "web", "en", "a", None), (-2, "x", "y", "z", 0)]
    recipe = Recipe(
        {"domain": {"books": 3}, "lang": {"de": 2.5}, "source": {"a": 4}}, max_epochs=3
    )
    tokens_by_path = Counter()
    for row in rows:
        tokens_by_path[row[1:4]] += row[4]
    expected_quotas = reference_quotas(tokens_by_path, recipe, tokens_by_path.total())

    docs_df = create_df(spark, rows + invalid_rows, DOCS_SCHEMA)
    mixture = mix_documents(docs_df, recipe).collect()
    epochs_df = docs_df.filter("n_tokens > 0").withColumn(
        "epoch", explode(lit([0, 1, 2]))
    )
    sort_key = xxhash64(lit(recipe.seed), "epoch", xxhash64("doc_id", "n_tokens"))
    actual_quotas = {row[1:4]: row.quota for row in mixture}
    assert actual_quotas == pytest.approx(expected_quotas, abs=0.51)
    expected, selected_tokens = [], defaultdict(int)
    for row in epochs_df.orderBy("epoch", sort_key).collect():
        if selected_tokens[row[1:4]] < actual_quotas[row[1:4]]:
            selected_tokens[row[1:4]] += row.n_tokens
            expected.append(row)
    assert as_multiset(row[:6] for row in mixture) == as_multiset(expected)
    assert {row.epoch for row in mixture} == {0, 1, 2}


def test_excess_budget_selects_all_epochs_of_edge_case_rows_without_python_udfs(spark):
    rows = [
        (None, None, None, None, 5),
        (1, "web", "en", "a", 7),
        (1, "web", "en", "a", 7),
    ]
    conflicting_cols = {name: lit(name) for name in ("path", "row", "tokens", "epoch")}
    mixture_df = mix_documents(
        create_df(spark, rows, DOCS_SCHEMA).withColumns(conflicting_cols),
        Recipe(total_tokens=10**15),
    )
    expected = [
        (*row, "path", "row", "tokens", epoch) for row in rows for epoch in (0, 1)
    ]
    assert as_multiset(mixture_df.drop("quota").collect()) == as_multiset(expected)
    assert not re.search(
        "Python|InArrow", mixture_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    "settings", [{"weights": {"lang": {"en": -1}}}, {"weights": {"site": {}}}]
)
def test_rejects_invalid_recipe(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)
