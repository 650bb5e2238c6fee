"""NumPy routines to build suffix arrays and LCP arrays, and to merge sorted suffixes.

The input text is a concatenation of passages, each followed by one separator byte. `remaining`
holds the number of bytes left in the passage at each position, so it is 0 at separators.
Separators never match any byte, including other separators.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cardflow.llm.words import run_start_mask

# Two ranks and a position are packed into one 63-bit sort key.
_BITS = 21
MAX_LENGTH = (1 << _BITS) - 1
_INITIAL_DEPTH = 4
# Avoid a power of two, which would cause cache conflict misses between lanes.
_LANE_LENGTH = 251
_COMPARISON_WIDTHS = (8, 64, 512)


def build_suffix_array(
    data: bytes, remaining: np.ndarray, max_lcp: int = MAX_LENGTH
) -> np.ndarray:
    """Return positions sorted by suffix. Suffixes that share `max_lcp` leading bytes may tie.

    Uses prefix doubling (Larsson and Sadakane, "Faster Suffix Sorting", 2007): suffixes with the
    same first `depth` bytes form a group, which is sorted by the ranks at offset `depth`. Each pass
    doubles the depth. Singleton groups are already sorted and are skipped in later passes.
    """
    if len(data) > MAX_LENGTH:
        raise ValueError(f"a shard holds at most {MAX_LENGTH} bytes, not {len(data)}")
    slots = np.arange(len(data))
    symbols = np.frombuffer(data + bytes(_INITIAL_DEPTH), np.uint8) + np.int16(1)
    keys = np.zeros(len(data), np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys <<= 9
        keys |= symbols[shift : shift + len(data)] * (remaining > shift)

    suffix_array = np.empty(len(data), np.int64)
    ranks = np.empty(len(data), np.int32)
    unsorted, depth = slots, _INITIAL_DEPTH
    while len(unsorted):
        keys <<= _BITS
        keys |= unsorted
        keys.sort()
        suffix_array[slots] = unsorted = keys & MAX_LENGTH
        if depth >= max_lcp:
            break
        keys >>= _BITS
        is_group_start = run_start_mask(keys)
        if depth == _INITIAL_DEPTH:
            # Suffixes that match up to their separators are ordered by position.
            is_group_start |= remaining[unsorted] < _INITIAL_DEPTH
        np.maximum.accumulate(np.multiply(slots, is_group_start, out=keys), out=keys)
        ranks[unsorted] = keys.astype(np.int32)

        tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[tied]
        unsorted = unsorted[tied]
        keys = keys[tied]
        keys <<= _BITS
        keys |= ranks[depth:].take(unsorted)
        depth *= 2
    return suffix_array


def build_lcp_array(
    data: bytes,
    remaining: np.ndarray,
    suffix_array: np.ndarray,
    max_lcp: int = MAX_LENGTH,
) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with its predecessor, up to `max_lcp`.

    Uses the algorithm of Kasai et al. (2001): in text order the LCP drops by at most one per
    position, so each comparison resumes from there. The text is split into lanes that advance in
    lockstep to vectorise the loop.
    """
    predecessors = np.empty(len(suffix_array), np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    remaining = np.minimum(remaining, max_lcp).astype(np.int32)
    limits = np.minimum(remaining, remaining.take(predecessors))
    new_neighbour = predecessors != np.roll(predecessors, 1) + 1
    padded = np.frombuffer(data + bytes(_COMPARISON_WIDTHS[-1]), np.uint8)
    views = [sliding_window_view(padded, width) for width in _COMPARISON_WIDTHS]
    lcp_by_position = np.empty(len(data), np.int32)
    lcp = np.zeros(len(data) // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, len(data))):
        pos = np.arange(step, len(data), _LANE_LENGTH)
        prev_pos = predecessors[pos]
        limit = limits[pos]
        lcp = lcp[: len(pos)]
        # Tied suffixes may be out of order, so their LCP carries over only to the same neighbour.
        lcp = np.where((lcp == max_lcp) & new_neighbour[pos], 0, np.maximum(lcp - 1, 0))
        matches = (lcp < limit) & (padded[pos + lcp] == padded[prev_pos + lcp])
        lcp += matches
        lanes = np.flatnonzero(matches & (lcp < limit))
        attempt = 0
        while len(lanes):
            view = views[min(attempt, len(views) - 1)]
            offset = lcp[lanes]
            mismatches = view[pos[lanes] + offset] != view[prev_pos[lanes] + offset]
            has_mismatch = mismatches.any(axis=1)
            advance = np.where(has_mismatch, mismatches.argmax(axis=1), view.shape[1])
            lcp[lanes] = np.minimum(offset + advance, limit[lanes])
            lanes = lanes[~has_mismatch & (offset + advance < limit[lanes])]
            attempt = attempt + 1
        lcp_by_position[pos] = lcp
    return lcp_by_position[suffix_array]


def merge_runs(
    windows: np.ndarray, ranks: np.ndarray, runs: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge and deduplicate runs of indexes into `windows`, two at a time.

    The windows of each run must be sorted and distinct. Insertion points are found by binary
    search. Of two equal windows, the one with the lower rank is kept. Returns the merged run and a
    mask of the windows that duplicate one with a lower rank.
    """
    is_duplicate = np.zeros(len(windows), np.bool_)

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_windows = windows[left]
        right_windows = windows[right]
        positions = np.searchsorted(left_windows, right_windows)
        is_match = left_windows.take(positions, mode="clip") == right_windows
        left_matches = left[positions[is_match]]
        right_matches = right[is_match]
        is_duplicate[right_matches[ranks[left_matches] < ranks[right_matches]]] = True
        keep_right = ranks[right_matches] < ranks[left_matches]
        is_duplicate[left_matches[keep_right]] = True
        left[positions[is_match][keep_right]] = right_matches[keep_right]
        return np.insert(left, positions[~is_match], right[~is_match])

    while len(runs) > 1:
        runs = [*map(merge, runs[0::2], runs[1::2]), *runs[len(runs) // 2 * 2 :]]
    return runs[0], is_duplicate
