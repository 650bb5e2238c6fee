"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

Implements MergeSkip and DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches", 2008).
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from cardflow.llm.words import run_start_mask

# The paper's coefficient for the cost of binary searches relative to heap operations.
PROBE_COST = 0.0085

# Returns the first candidate set ID at or after the given ID, or None if there is none.
NextCandidateFn = Callable[[int], int | None]


class InvertedIndex:
    """Maps each element of a bounded collection of sets to a sorted posting list of set IDs."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
            order
        ]
        is_list_start = run_start_mask(elements[order])
        self._count = len(sets)
        self._elements = elements[order[is_list_start]]
        self._bounds = np.append(np.flatnonzero(is_list_start), len(set_ids))
        self._members = set_ids.tolist()
        # Flatten the posting lists into one sorted array so a single call can probe many of them.
        self._postings = (np.cumsum(is_list_start) - 1) * self._count + set_ids

    def divide_skip(
        self, query: np.ndarray, threshold: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for candidates with at least `threshold` elements of `query`.

        The longest posting lists are excluded from the merge. Sets that appear in enough short
        lists to still reach the threshold are then looked up in the long lists by binary search.
        """
        list_ids = np.searchsorted(self._elements, query)
        list_ids = list_ids[self._elements.take(list_ids, mode="clip") == query]
        if len(list_ids) < threshold:
            return
        lengths = self._bounds[list_ids + 1] - self._bounds[list_ids]
        num_long = min(
            int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short_ids, long_ids = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - num_long]
        )
        base_keys = np.sort(long_ids) * self._count
        for set_id, overlap in self._merge_skip(
            short_ids, threshold - num_long, next_candidate
        ):
            probe_keys = base_keys + set_id
            found = self._postings.take(
                np.searchsorted(self._postings, probe_keys), mode="clip"
            )
            overlap += np.count_nonzero(found == probe_keys)
            if overlap >= threshold:
                yield set_id, overlap

    def _merge_skip(
        self, lists: np.ndarray, threshold: int, next_candidate: NextCandidateFn
    ) -> Iterator[tuple[int, int]]:
        """Heap-merge posting lists, skipping sets that cannot appear in `threshold` of them."""
        set_ids = self._members
        ranges = zip(
            self._bounds[lists].tolist(), self._bounds[lists + 1].tolist(), strict=True
        )
        heap = [(set_ids[start], start, stop) for start, stop in ranges]
        heapify(heap)
        while len(heap) >= threshold:
            set_id, popped = heap[0][0], []
            while heap and heap[0][0] == set_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if next_candidate(set_id) == set_id:
                    yield set_id, len(popped)
                target = next_candidate(set_id + 1)
            else:
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target = next_candidate(heap[0][0])
            if target is None:
                return
            while heap and heap[0][0] < target:
                popped.append(heappop(heap))
            for _, position, stop in popped:
                position = bisect_left(set_ids, target, position, stop)
                if position < stop:
                    heappush(heap, (set_ids[position], position, stop))
