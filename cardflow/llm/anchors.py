"""Content-defined fingerprints for efficiently matching identical byte windows.

A window's anchor is its minimizer: the short substring with the lowest hash (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Its core covers three quarters of the window, at an offset derived
from the anchor. Both depend only on the window's bytes, and adjacent windows usually share them.
"""

from dataclasses import dataclass

import numpy as np

from cardflow.llm.words import Texts, hash_ranges, mix64, sliding_uint64, run_start_mask

MIN_WINDOW = 8
MAX_WINDOW = 1 << 15
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(_BLOCK_SIZE + MAX_WINDOW - 1)
# The 64-bit FNV prime, used to mix each chunk of an anchor into its hash.
_PRIME = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class WindowRuns:
    """Runs of consecutive window starts, from `firsts` through `lasts`, with one hash per run."""

    firsts: np.ndarray
    lasts: np.ndarray
    hashes: np.ndarray


def room(texts: Texts) -> np.ndarray:
    """Return the number of bytes remaining from each position to the end of its text."""
    return np.repeat(texts.offsets[1:] - 1, np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )


def group_by_anchor(texts: Texts, window: int) -> tuple[WindowRuns, np.ndarray]:
    """Group all windows into runs by anchor, and flag the runs in which the anchor repeats."""
    starts = np.flatnonzero(room(texts) >= window)
    anchor_positions = _find_anchor_positions(texts.data, window)
    firsts, lasts = find_run_bounds(starts, anchor_positions[starts])
    hashes = hash_ranges(
        texts.data,
        anchor_positions[firsts],
        np.full(len(firsts), _anchor_bytes(window)),
    )
    # Merge adjacent runs with equal hashes: periodic text repeats its anchor every few bytes.
    is_run_start = run_start_mask(hashes)
    is_run_start[1:] |= firsts[1:] != lasts[:-1] + 1
    is_run_end = np.roll(is_run_start, -1)
    return (
        WindowRuns(firsts[is_run_start], lasts[is_run_end], hashes[is_run_start]),
        ~is_run_end[is_run_start],
    )


def group_by_core(texts: Texts, window: int, starts: np.ndarray) -> WindowRuns:
    """Group the windows at `starts` into runs by core. `starts` must be in ascending order."""
    slack = window // 4
    core_starts = (
        starts + (_find_anchor_positions(texts.data, window)[starts] - starts) % slack
    )
    firsts, lasts = find_run_bounds(starts, core_starts)
    run_core_starts = core_starts[np.searchsorted(starts, firsts)]
    lengths = np.full(len(run_core_starts), window - slack + 1)
    return WindowRuns(firsts, lasts, hash_ranges(texts.data, run_core_starts, lengths))


def find_run_bounds(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of each run of consecutive positions with equal keys."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)), *keys)
    return positions[is_run_start], positions[np.roll(is_run_start, -1)]


def _anchor_bytes(window: int) -> int:
    return 8 * min(max(window // 24, 1), 4)


def _find_anchor_positions(data: bytes, window: int) -> np.ndarray:
    """Return the start position of each window's anchor, choosing the leftmost on ties."""
    anchor_size = _anchor_bytes(window)
    chunks = sliding_uint64(data)
    num_candidates = window - anchor_size + 1
    offsets = np.arange(_BLOCK_SIZE + num_candidates, dtype=np.uint64)
    positions = np.empty(max(len(data) - window + 1, 0), np.int64)
    for start in range(0, len(positions), _BLOCK_SIZE):
        count = min(_BLOCK_SIZE, len(positions) - start) + num_candidates - 1
        chunk_hashes = mix64(chunks[start : start + count + anchor_size - 8])
        minima = chunk_hashes[:count]
        for shift in range(8, anchor_size, 8):
            minima = minima * _PRIME + chunk_hashes[shift : shift + count]
        minima = minima & ~_POSITION_MASK | offsets[:count]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        positions[start : start + len(minima)] = (minima & _POSITION_MASK).view(
            np.int64
        ) + start
    return positions
