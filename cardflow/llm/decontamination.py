"""Detect and remove document passages that overlap with benchmark test items.

Texts are tokenized into words: runs of letters and digits, with A to Z lowercased. A window is
`window` consecutive words of an item, or the whole item if it is shorter. Every document word
covered by a matching window counts as a hit.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cardflow.llm import spans
from cardflow.llm.frames import left_join_by_key, row_key, with_text_metrics
from cardflow.llm.suffix_automaton import SuffixAutomaton
from cardflow.llm.window_screen import WindowScreen
from cardflow.llm.words import LETTER_OR_DIGIT, Spans, Texts, byte_class
from cardflow.workspace import materialize

WINDOW_WORDS = 13
MAX_COVERAGE_PERCENT = 5
# An automaton uses about 100 times as much memory as the text it indexes.
AUTOMATON_TEXT_BYTES = 2 << 20

_UTF8_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_ARRAY_COLUMNS = ("item_ids", "hit_words", "hit_spans")
_MATCH_SCHEMA = (
    "n_words bigint, longest_match bigint, item_ids array<string>, "
    "hit_words array<struct<start: bigint, end: bigint>>, "
    "hit_spans array<struct<start: bigint, end: bigint>>"
)


class ItemMatcher:
    """Match documents against test items using a word-level suffix automaton."""

    def __init__(
        self, item_ids: list[str | None], item_texts: pa.Array, window: int
    ) -> None:
        words, word_spans = _words(Texts.of(item_texts))
        encoded = words.dictionary_encode()
        items = np.split(encoded.indices.to_numpy(), word_spans.bounds[1:])[:-1]
        items = [item.tolist() for item in items]
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(items)
        self._shortest = min([window, *(len(item) for item in items if item)])

        # A (state, size) pair uniquely identifies a window.
        self._items: dict[tuple[int, int], set[str | None]] = {}
        for item_id, item in zip(item_ids, items, strict=True):
            size = min(window, len(item))
            for state in self._automaton.windows(item, size):
                self._items.setdefault((state, size), set()).add(item_id)
        self._endings = self._windows_by_state()

    def match(self, values: pa.Array) -> list:
        """Compute the `_MATCH_SCHEMA` columns for a batch of texts."""
        texts = Texts.of(values)
        words, word_spans = _words(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        longest = [0] * len(texts)
        windows = [set() for _ in range(len(texts))]
        hits = [[] for _ in range(len(texts))]
        for row, start, stop in self._known_runs(word_ids, word_spans):
            stream = self._automaton.stream(word_ids[start:stop].tolist())
            for end, (state, length) in enumerate(stream, start + 1):
                for window_state, size in self._endings[state]:
                    if size <= length:
                        longest[row] = max(longest[row], length)
                        windows[row].add((window_state, size))
                        _merge_interval(hits[row], end - size, end)
        item_ids = [
            sorted(set().union(*map(self._items.get, doc_windows)) - {None})
            for doc_windows in windows
        ]
        return [
            word_spans.counts(),
            longest,
            item_ids,
            *_to_document_ranges(hits, texts, word_spans),
        ]

    def _known_runs(
        self, word_ids: np.ndarray, word_spans: Spans
    ) -> Iterator[tuple[int, int, int]]:
        """Find in-vocabulary runs long enough for a window. Unknown words reset the automaton."""
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.concatenate([word_spans.bounds[:-1], oov_positions + 1]))
        stops = np.sort(np.concatenate([word_spans.bounds[1:], oov_positions]))
        fits_window = stops - starts >= self._shortest
        rows = np.searchsorted(word_spans.bounds, starts[fits_window], side="right") - 1
        return zip(
            rows.tolist(),
            starts[fits_window].tolist(),
            stops[fits_window].tolist(),
            strict=True,
        )

    def _windows_by_state(self) -> list[tuple[tuple[int, int], ...]]:
        """Return, for each state, the windows that are suffixes of its longest word sequence."""
        lengths = self._automaton.lengths
        links = self._automaton.links
        suffix_windows = [()] * len(lengths)
        for state, size in self._items:
            suffix_windows[state] += ((state, size),)
        for state in sorted(range(1, len(lengths)), key=lengths.__getitem__):
            suffix_windows[state] += suffix_windows[links[state]]
        return suffix_windows


def with_overlap(
    docs_df: DataFrame,
    items_df: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage_percent: int = MAX_COVERAGE_PERCENT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add overlap metrics between each document's full text and `items_df` (`item_id`, `text`).

    Adds `n_words`; `n_hit`; `hit_words` and `hit_spans`, the matched ranges in word and code point
    offsets; `longest_match`, the word count of the longest match with a single item; `item_ids`, as
    sorted strings; and `contaminated`, true if hits cover at least `max_coverage_percent` of words.

    Null texts have no words. Items with null ids are matched but omitted from `item_ids`, and ids
    are deduplicated. Items are sharded into automata of about `automaton_text_bytes` of text each.
    A single shard needs one corpus scan. Multiple shards need two: a prefilter selects candidate
    texts that may contain a window, and only those are matched against the automata.
    """
    shards = _shard_items(items_df, automaton_text_bytes)
    if len(shards) == 1:
        matched_df = _with_matches(docs_df, shards[0], window)
    else:
        matched_df = _with_screened_matches(
            docs_df, WindowScreen.of(items_df, window), shards, window
        )
    n_hit = spans.total_length(col("hit_words"))
    is_contaminated = (n_hit > 0) & (
        100 * n_hit >= max_coverage_percent * col("n_words")
    )
    return matched_df.withColumns({"n_hit": n_hit, "contaminated": is_contaminated})


def decontaminate(
    docs_df: DataFrame, items_df: DataFrame, **overlap_options: int
) -> DataFrame:
    """Drop contaminated documents and remove matched passages from the rest.

    The output has the same columns as `docs_df`, and texts without hits are unchanged.
    `overlap_options` are passed to `with_overlap`.
    """
    matched_df = with_overlap(
        docs_df.select(struct("*").alias("row"), "text"), items_df, **overlap_options
    )
    cleaned_text = spans.replace(col("text"), col("hit_spans"), lambda span: lit(""))
    uncontaminated_df = matched_df.filter(~col("contaminated"))
    return uncontaminated_df.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _shard_items(items_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    texts_df = (
        items_df.select(col("item_id").cast("string"), "text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_shards = -(-total_bytes // shard_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards))
    return [texts_df.filter(shard_id == i) for i in range(num_shards)]


def _with_matches(docs_df: DataFrame, shard_df: DataFrame, window: int) -> DataFrame:
    ids, texts = shard_df.toArrow().columns
    matcher = ItemMatcher(ids.to_pylist(), texts.combine_chunks(), window)
    return with_text_metrics(docs_df, "text", matcher.match, _MATCH_SCHEMA)


def _with_screened_matches(
    docs_df: DataFrame, prefilter: WindowScreen, shards: list[DataFrame], window: int
) -> DataFrame:
    def count_words(texts: pa.Array) -> list[np.ndarray]:
        return [Texts.of(texts).runs(LETTER_OR_DIGIT).counts()]

    def match_shard(shard_df: DataFrame) -> DataFrame:
        shard_matches_df = _with_matches(candidates_df, shard_df, window).filter(
            "longest_match > 0"
        )
        return materialize(shard_matches_df.drop("text", "n_words"), "matches")

    keyed_df = docs_df.select(row_key().alias("key"), "text")
    flagged_df = with_text_metrics(
        keyed_df, "text", lambda texts: [prefilter.passes(texts)], "suspect boolean"
    )
    candidates_df = materialize(
        flagged_df.filter("suspect").drop("suspect"), "suspects"
    )
    matches_df = _merge_matches(reduce(DataFrame.union, map(match_shard, shards)))
    word_counts_df = with_text_metrics(docs_df, "text", count_words, "n_words bigint")
    defaults = {"longest_match": lit(0), **dict.fromkeys(_ARRAY_COLUMNS, array())}
    return left_join_by_key(word_counts_df, row_key(), matches_df).withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    def collect_sorted_distinct(name: str) -> Column:
        return array_sort(array_distinct(flatten(collect_set(name))))

    aggregated_df = matches_df.groupBy("key").agg(
        F.max("longest_match").alias("longest_match"),
        *(collect_sorted_distinct(name).alias(name) for name in _ARRAY_COLUMNS),
    )
    merged_spans = {
        name: spans.merged(col(name)) for name in ("hit_words", "hit_spans")
    }
    return materialize(aggregated_df.withColumns(merged_spans), "matches")


def _words(texts: Texts) -> tuple[pa.Array, Spans]:
    word_spans = texts.runs(LETTER_OR_DIGIT)
    separators = bytes(value for value in range(256) if not LETTER_OR_DIGIT[value])
    word_bytes = texts.data.lower().translate(None, separators)
    offsets = np.concatenate([[0], np.cumsum(word_spans.ends - word_spans.starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    return (
        pa.Array.from_buffers(pa.large_binary(), len(word_spans.starts), buffers),
        word_spans,
    )


def _merge_interval(intervals: list[tuple[int, int]], start: int, end: int) -> None:
    """Append an interval, merging overlapping or adjacent ones. None may end after `end`."""
    while intervals and intervals[-1][1] >= start:
        start = min(start, intervals.pop()[0])
    intervals.append((start, end))


def _to_document_ranges(
    hits: list[list[tuple[int, int]]], texts: Texts, word_spans: Spans
) -> tuple[list, list]:
    """Convert batch-relative word intervals to document-relative word and code point ranges."""
    continuations = np.flatnonzero(texts.mask(_UTF8_CONTINUATION))
    word_ranges = [[] for _ in hits]
    char_ranges = [[] for _ in hits]
    for row, intervals in enumerate(hits):
        for start, end in intervals:
            word_ranges[row].append(
                (start - word_spans.bounds[row], end - word_spans.bounds[row])
            )
            offsets = np.array(
                [texts.offsets[row], word_spans.starts[start], word_spans.ends[end - 1]]
            )
            doc_start, char_start, char_end = offsets - np.searchsorted(
                continuations, offsets
            )
            char_ranges[row].append((char_start - doc_start, char_end - doc_start))
    return word_ranges, char_ranges
