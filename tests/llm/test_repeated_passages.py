"""Test suffix arrays and passage deduplication against brute-force implementations."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardflow.llm import anchors, queries
from cardflow.llm.passage_shards import merge_shards
from cardflow.llm.repeated_passages import deduplicate_passages
from cardflow.llm.suffix_arrays import build_lcp_array, build_suffix_array
from cardflow.llm.words import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_multiset,
    apply_random_edits,
    create_df,
    random_words,
)

passages = st.lists(
    st.builds(
        lambda text, repeats: (text * repeats).encode(),
        st.text("ab\0"),
        st.integers(1, 40),
    ),
    min_size=1,
    max_size=5,
)


def reference_passage_removal(rows, window):
    """Return (doc_id, removed ranges, remaining bytes) for each row by checking every window."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        )
        results[doc_id, text] = (
            doc_id,
            [run.span() for run in re.finditer(b"\1+", mask)],
            kept_bytes,
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None, max_examples=60)
@given(passages)
def test_suffix_and_lcp_arrays_match_brute_force(contents):
    texts = Texts.of(pa.array(contents + contents[:1]))
    suffix_lengths = anchors.room(texts)
    suffixes = [
        texts.data[pos : pos + length] for pos, length in enumerate(suffix_lengths)
    ]
    suffix_array = build_suffix_array(texts.data, suffix_lengths)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    adjacent_pairs = zip(suffix_array, np.roll(suffix_array, 1), strict=True)
    expected = [
        len(os.path.commonprefix([suffixes[a], suffixes[b]])) for a, b in adjacent_pairs
    ]
    assert (
        build_lcp_array(texts.data, suffix_lengths, suffix_array).tolist() == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(passages, st.sampled_from([1, 4, 5, 8, 16, 31, 100]))
def test_depth_limited_arrays_are_exact_up_to_max_depth(contents, depth):
    texts = Texts.of(pa.array(contents + contents[:1]))
    suffix_lengths = anchors.room(texts)
    windows = [
        texts.data[pos : pos + min(length, depth)]
        for pos, length in enumerate(suffix_lengths)
    ]
    suffix_array = build_suffix_array(texts.data, suffix_lengths, depth)
    assert sorted(suffix_array) == list(range(len(windows)))
    assert [windows[pos] for pos in suffix_array] == sorted(windows)
    adjacent_pairs = zip(suffix_array, np.roll(suffix_array, 1), strict=True)
    expected = [
        len(os.path.commonprefix([windows[a], windows[b]])) for a, b in adjacent_pairs
    ]
    assert (
        build_lcp_array(texts.data, suffix_lengths, suffix_array, depth).tolist()
        == expected
    )


def test_route_spanning_batches_keeps_only_earliest_window():
    doc_ids = [5, 9, 2, 7, 1, 3]
    base_row = dict(variant=0, start=0, route=0, content=b"12345678", ranks=[0])
    batches = [
        pa.RecordBatch.from_pylist([dict(base_row, doc_id=n, shard=n)]) for n in doc_ids
    ]
    removed = pa.Table.from_batches(merge_shards(iter(batches), 8))
    assert sorted(removed["doc_id"].to_pylist()) == [2, 3, 5, 7, 9]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "crowded"), [(100, 3000, 8), (12, 1500, 4)]
)
def test_deduplication_is_exact_across_small_shards(
    spark, spread_out, window, shard_bytes, crowded
):
    base = random_words(1, 120)
    boilerplate = random_words(2, 25)
    texts = [apply_random_edits(seed, base, seed % 4) for seed in range(15)]
    texts += [
        random_words(10 + seed, seed) + boilerplate + random_words(50 + seed, 30)
        for seed in range(30)
    ]
    texts += [random_words(90 + seed, 80, vocabulary=2) for seed in range(6)]
    texts += [
        ["é"] * 150,
        ["a" * 101],
        ["b" * 100],
        ["c" * 99],
        ["c" * 99],
        ["\0" * 130],
    ]
    random.Random(3).shuffle(texts)
    rows = [(doc_id - 20, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [rows[0], (None, rows[1][1]), *EDGE_CASE_ROWS]

    docs_df = create_df(spark, rows).withColumns({"removed": lit(1), "key": lit(2)})
    result_rows = deduplicate_passages(docs_df, window, shard_bytes, crowded).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert as_multiset(actual) == as_multiset(reference_passage_removal(rows, window))
    assert all(
        row.kept_text == row.kept_bytes.decode(errors="replace") for row in result_rows
    )
    assert {row.key for row in result_rows} == {2}


def test_passage_removals_query_matches_reference(spark, sample_rows, folder_of):
    long_doc = random_words(4, 60_000)
    rows = [
        *sample_rows("documents", "doc_id", "text"),
        (-1, " ".join(long_doc + apply_random_edits(1, long_doc, 30))),
    ]
    expected = [
        (
            doc_id,
            len(kept_bytes) + (num_removed := sum(b - a for a, b in ranges)),
            num_removed,
            len(ranges),
        )
        + (hashlib.sha256(kept_bytes).hexdigest(),)
        for doc_id, ranges, kept_bytes in reference_passage_removal(rows, 100)
    ]
    result_df = queries.passage_removals(spark, folder_of(documents=rows))
    assert as_multiset(result_df.collect()) == as_multiset(expected)
