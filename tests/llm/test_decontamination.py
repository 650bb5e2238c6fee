"""Test benchmark overlap against a brute-force n-gram lookup."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardflow.llm import decontamination, queries
from cardflow.llm.suffix_automaton import SuffixAutomaton
from cardflow.llm.window_screen import WindowScreen
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, create_df, random_words

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlap(rows, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), sorted_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0 or any(text[end - n : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text.encode())] == expected


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 400])
def test_overlap_matches_reference_with_single_or_sharded_automaton(
    spark, automaton_text_bytes
):
    items = [
        (n, " ".join(random_words(n, 4 + n % 14, vocabulary=3))) for n in range(30)
    ]
    items += [
        (None, "漢字"),
        (31, None),
        (32, "?!"),
        (5, "Two, TEXTS"),
        items[0],
        (33, items[1][1]),
    ]
    rows = [
        (n, "-".join(random_words(100 + n, 3 * n, vocabulary=3 + n % 4)))
        for n in range(60)
    ]
    result_df = decontamination.with_overlap(
        create_df(spark, rows + EDGE_CASE_ROWS),
        create_df(spark, items, ITEMS_SCHEMA),
        window=6,
        automaton_text_bytes=automaton_text_bytes,
    ).select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert as_multiset(result_df.collect()) == as_multiset(
        reference_overlap(rows + EDGE_CASE_ROWS, items, 6)
    )


@pytest.mark.parametrize("window", [1, 6, 13])
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, window):
    items = [random_words(n, 1 + n, vocabulary=10**9) for n in range(40)]
    texts = [None, "?!", *map(" ".join, items)]
    prefilter = WindowScreen.of(
        create_df(spark, list(enumerate(texts)), ITEMS_SCHEMA), window
    )
    contaminated_texts = [
        ", ".join(["before", *item[start : start + window], "after"]).upper()
        for item in items
        for start in range(max(len(item) - window + 1, 1))
    ]
    assert prefilter.passes(pa.array(contaminated_texts)).all()
    clean_texts = ["", *(" ".join(random_words(100 + n, 300)) for n in range(200))]
    assert prefilter.passes(pa.array(clean_texts)).mean() < 0.05


def test_sharding_automaton_preserves_schema_and_rows(spark):
    items_df = create_df(
        spark, [(n, " ".join(random_words(n, 20))) for n in range(4)], ITEMS_SCHEMA
    )
    rows = [
        (1, " ".join(["é", *random_words(0, 15), "and", *random_words(3, 20)])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = create_df(spark, rows).withColumns({"suspect": lit("own"), "key": lit(0)})
    unsharded_df = decontamination.with_overlap(docs_df, items_df)
    sharded_df = decontamination.with_overlap(
        docs_df, items_df, automaton_text_bytes=200
    )
    assert sharded_df.dtypes == unsharded_df.dtypes
    assert as_multiset(sharded_df.collect()) == as_multiset(unsharded_df.collect())


def test_benchmark_overlap_matches_reference_on_sample_data(
    spark, sample_rows, folder_of
):
    items = sample_rows("benchmark", "item_id", "text")
    rows = sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows.append((-1, " ".join([*random_words(1, 300_000), items[0][1]])))
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in reference_overlap(rows, items)
    ]
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(
        spark, folder_of(documents=rows, benchmark=items)
    )
    assert as_multiset(result_df.collect()) == as_multiset(expected)


def test_drops_contaminated_documents_and_removes_matches_below_threshold(spark):
    filler = "\ufeffé🙂 " * 19
    rows = [
        (1, f"{filler}SECRET"),
        (2, f"{filler}(secret) {filler}rest"),
        (3, None),
        (4, "clean"),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"contaminated": lit("own"), "row": lit(0)}
    )
    clean_df = decontamination.decontaminate(
        docs_df, create_df(spark, [(1, "Secret.")], ITEMS_SCHEMA)
    )
    expected = [(2, f"{filler}() {filler}rest"), *rows[2:]]
    assert as_multiset(clean_df.collect()) == as_multiset(
        (*row, "own", 0) for row in expected
    )
