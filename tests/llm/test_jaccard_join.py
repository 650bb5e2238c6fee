"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardflow.llm import jaccard_join, queries
from cardflow.llm.shard_search import ShardSearch
from cardflow.llm.shingles import Similarity, part_hashes
from cardflow.llm.t_occurrence import InvertedIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    apply_random_edits,
    create_df,
    random_words,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def reference_similar_pairs(sets, threshold_pct):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b), 1)
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def reference_components(rows, similarity):
    sets = [shingles(text, similarity.words) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in reference_similar_pairs(sets, similarity.percent):
        merged = components[i] | components[j]
        for member in merged:
            components[member] = merged
    min_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def make_near_duplicate_rows():
    """Build a near-duplicate cluster, an edit chain, boilerplate texts and two-word-vocabulary texts."""
    base_words = random_words(1, 150)
    boilerplate = random_words(2, 60)
    chain_words = random_words(3, 120)
    texts = [apply_random_edits(seed, base_words, seed % 6) for seed in range(90)]
    for seed in range(25):
        chain_words = apply_random_edits(seed, chain_words, 2)
        texts.append(chain_words)
    texts += [boilerplate + random_words(100 + seed, seed) for seed in range(30)]
    texts += [
        random_words(200 + seed, 1 + seed % 40, vocabulary=2) for seed in range(80)
    ]
    random.Random(4).shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    return [*rows, (None, rows[0][1].upper()), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("seed", range(8))
def test_divide_skip_matches_brute_force_counts(seed):
    rng = random.Random(seed)
    sets = [set(rng.sample(range(40), rng.randint(1, 35))) for _ in range(120)]
    index = InvertedIndex([np.array(sorted(members)) for members in sets])
    candidates = sorted(rng.sample(range(120), 120 if seed % 2 else 40))

    def next_candidate(min_id):
        return next(
            (candidate for candidate in candidates if candidate >= min_id), None
        )

    for threshold in range(1, 30):
        query = set(rng.sample(range(45), 32))
        counts = [(set_id, len(query & sets[set_id])) for set_id in candidates]
        matches = index.divide_skip(np.array(list(query)), threshold, next_candidate)
        assert list(matches) == [pair for pair in counts if pair[1] >= threshold]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_prefilter_keeps_both_sets_at_similarity_threshold(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent)
    for union_size in range(1, 600):
        members = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-percent * union_size // 100)
        split = rng.choice([overlap, (overlap + union_size) // 2])
        pair = members[:split], np.delete(members, slice(overlap, split))
        signatures = [
            list(part_hashes(np.sort(shingle_set), similarity)) for shingle_set in pair
        ]
        for left, right in (signatures, signatures[::-1]):
            right_hashes = np.concatenate([hashes for hashes, _ in right])
            assert any(
                np.isin(hashes, right_hashes).sum() >= min_matches > 0
                for hashes, min_matches in left
            )


def test_near_duplicate_cluster_needs_one_match_per_duplicate(monkeypatch):
    matches = []
    original_divide_skip = InvertedIndex.divide_skip

    def divide_skip_spy(*args):
        for match in original_divide_skip(*args):
            matches.append(match)
            yield match

    monkeypatch.setattr(InvertedIndex, "divide_skip", divide_skip_spy)
    rows = [
        dict(label=f"{n:03}", size=100, shingles=list(set(range(100)) - {n % 100}))
        | dict(indexed=True, query=True)
        for n in range(300)
    ]
    merges = ShardSearch(pa.Table.from_pylist(rows), Similarity()).merges()
    assert merges["other"].to_pylist() == ["299"] * 299
    assert len(matches) == 299


def test_components_match_reference_across_many_small_shards(spark, spread_out):
    rows = make_near_duplicate_rows()
    similarity = Similarity(4, 85)
    result_df = jaccard_join.components(
        create_df(spark, rows), similarity, shard_shingles=4500
    )
    assert as_multiset(result_df.collect()) == as_multiset(
        reference_components(rows, similarity)
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = [
        row
        for row in make_near_duplicate_rows()
        if row[0] is not None and 0 <= row[0] < 9000
    ]
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        create_df(spark, rows), shard_shingles=9000
    )
    sets_by_id = {
        set_id: shingles(dict(rows)[doc_id], 5)
        for doc_id, set_id in members_df.collect()
    }
    set_ids = list(sets_by_id)
    sets = list(sets_by_id.values())
    expected = [
        (
            *sorted([set_ids[i], set_ids[j]]),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        )
        for i, j in reference_similar_pairs(sets, 80)
    ]
    assert len(expected) > 500
    assert as_multiset(
        (*sorted(row[:2]), row.jaccard) for row in pairs_df.collect()
    ) == as_multiset(expected)


def test_similar_documents_matches_reference_on_sample_data(
    spark, sample_rows, folder_of
):
    long_doc = random_words(5, 150_000)
    words = random_words(6, 23, vocabulary=10**9)
    # The last three share 17 of 20 shingles, which meets the threshold, and 14 of 17, which does not.
    extra_docs = [
        long_doc,
        apply_random_edits(1, long_doc, 200),
        words,
        words[:20],
        words[:17],
    ]
    rows = sample_rows("documents", "doc_id", "text")
    rows += [
        (-1 - index, " ".join(doc_words)) for index, doc_words in enumerate(extra_docs)
    ]
    actual = queries.similar_documents(spark, folder_of(documents=rows)).collect()
    assert as_multiset(actual) == as_multiset(
        reference_components(rows, Similarity(4, 85))
    )
    assert sorted(row.component_id for row in actual if row.doc_id < 0) == [
        -5,
        -4,
        -4,
        -2,
        -2,
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base_words = random_words(1, 200)
    near_duplicates = [
        (7, " ".join(base_words)),
        (3, " ".join(base_words[1:])),
        (None, " ".join(base_words[2:])),
    ]
    conflicting_cols = {name: lit(name) for name in ("key", "row", "count", "size")}
    deduped_df = jaccard_join.drop_near_duplicates(
        create_df(spark, near_duplicates + EDGE_CASE_ROWS).withColumns(conflicting_cols)
    )
    assert as_multiset(deduped_df.collect()) == as_multiset(
        (*row, *conflicting_cols) for row in {near_duplicates[1], *EDGE_CASE_ROWS}
    )
