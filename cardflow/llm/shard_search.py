"""Per-task step of the Jaccard join: match a shard's queries against its inverted index."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cardflow.llm.shingles import Similarity
from cardflow.llm.t_occurrence import InvertedIndex


class ShardSearch:
    """Similarity search over (`label`, `size`, `shingles`) rows flagged `indexed`, `query` or both.

    A query is compared only with rows that have a greater label, so no pair is checked twice.
    """

    def __init__(self, rows: pa.Table, similarity: Similarity) -> None:
        rows = rows.sort_by([("indexed", "descending"), ("label", "descending")])
        self._similarity = similarity
        self._names, self._labels = np.unique(
            rows["label"].to_pylist(), return_inverse=True
        )
        self._groups = self._labels.copy()
        self._sizes = rows["size"].to_numpy()
        self._sets = list(rows["shingles"].to_numpy())
        self._shared = np.array([len(shingles) for shingles in self._sets])
        self._queries = np.flatnonzero(rows["query"].to_numpy()).tolist()
        self._indexed = slice(np.count_nonzero(rows["indexed"].to_numpy()))
        self._index = InvertedIndex(self._sets[self._indexed])

    def links(self) -> pa.Table:
        """Return all matching pairs: the query's `label`, the `other` label and their `overlap`."""
        matches = [
            (query, *match) for query in self._queries for match in self._matches(query)
        ]
        query, other, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        table = self._named(self._labels[query], self._labels[other])
        return table.append_column("overlap", pa.array(overlap))

    def merges(self) -> pa.Table:
        """Map each non-root `label` to `other`, the greatest label in its connected component.

        Rows already in the same component are not compared, so a cluster of near duplicates costs
        one comparison per row.
        """
        for query in self._queries:
            for other, _ in self._matches(query):
                low, high = sorted(self._groups[[query, other]])
                self._groups[self._groups == low] = high
        labels, rows = np.unique(self._labels, return_index=True)
        is_merged = labels != self._groups[rows]
        return self._named(labels[is_merged], self._groups[rows[is_merged]])

    def _matches(self, query: int) -> Iterator[tuple[int, int]]:
        indexed = self._indexed
        min_overlap = self._similarity.required_overlap(
            self._sizes[query], self._sizes[indexed]
        )
        is_candidate = (
            np.minimum(self._shared[query], self._shared[indexed]) >= min_overlap
        )
        is_candidate &= self._labels[indexed] > self._labels[query]

        def find_unconnected_candidates() -> list[int]:
            in_other_component = self._groups[indexed] != self._groups[query]
            return np.flatnonzero(is_candidate & in_other_component).tolist()

        def next_candidate(row: int) -> int | None:
            position = bisect_left(candidates, row)
            return candidates[position] if position < len(candidates) else None

        candidates = find_unconnected_candidates()
        if not candidates:
            return
        threshold = int(min_overlap[candidates].min())
        for other, overlap in self._index.divide_skip(
            self._sets[query], threshold, next_candidate
        ):
            if overlap >= min_overlap[other]:
                yield other, overlap
                candidates = find_unconnected_candidates()

    def _named(self, labels: np.ndarray, other_labels: np.ndarray) -> pa.Table:
        names = pa.array(self._names, pa.string())
        return pa.table(
            {"label": names.take(labels), "other": names.take(other_labels)}
        )
