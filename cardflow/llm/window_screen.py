"""Single-scan prefilter for texts that may share a word window with any number of benchmark items.

Items are split into tiles (non-overlapping n-grams) of half a window, so every window contains a
full tile. The tiles are added to a Bloom filter of bounded size. A saturated filter produces more
false positives, but never false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, bit_or, col, collect_set, count, inline

from cardflow.llm.frames import with_text_metrics
from cardflow.llm.words import LETTER_OR_DIGIT, Spans, Texts, mix64, ngrams
from cardflow.workspace import materialize

# Each cell is 64 bits, which caps the filter at 32 MB.
MAX_CELLS = 1 << 22
CELLS_PER_TILE = 4
BITS_PER_TILE = 6

_TILE_SCHEMA = "size bigint, hashes array<bigint>, bits array<bigint>"


@dataclass(frozen=True)
class WindowScreen:
    """A blocked Bloom filter over tiles, with tile `sizes` in words and a bit array of `cells`."""

    sizes: list[int]
    cells: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, window: int) -> "WindowScreen":
        """Build the filter from each item's `text`. An item shorter than a tile forms one tile."""
        build_tiles = partial(_build_tiles, size=(window + 1) // 2)
        tiled = with_text_metrics(
            items.select("text"), "text", build_tiles, _TILE_SCHEMA
        )
        tiles = materialize(
            tiled.select("size", inline(arrays_zip("hashes", "bits"))), "tiles"
        )
        num_tiles, sizes = tiles.agg(count("*"), collect_set("size")).first()
        cells = np.zeros(
            min(1 << (CELLS_PER_TILE * num_tiles).bit_length(), MAX_CELLS), np.int64
        )
        cell_masks = tiles.groupBy(col("hashes").bitwiseAND(len(cells) - 1)).agg(
            bit_or("bits")
        )
        cell_indexes, masks = cell_masks.toArrow().columns
        cells[cell_indexes.to_numpy()] = masks.to_numpy()
        return cls(sizes, cells)

    def passes(self, values: pa.Array) -> np.ndarray:
        """Return a mask of the texts that may contain a tile."""
        hashes, words = _hash_words(values)
        rows = words.rows()
        is_candidate = np.zeros(len(values), np.bool_)
        for size in self.sizes:
            keys, starts = ngrams(hashes, rows, size)
            cells = self.cells[keys.view(np.int64) & (len(self.cells) - 1)]
            masks = _bits(keys)
            is_candidate[rows[starts[(cells & masks) == masks]]] = True
        return is_candidate


def _build_tiles(values: pa.Array, size: int) -> list:
    """Compute the `_TILE_SCHEMA` columns for a batch of items."""
    hashes, words = _hash_words(values)
    rows = words.rows()
    sizes = np.clip(words.counts(), 1, size)
    tiles = [
        ngrams(hashes[start:stop], rows[start:stop], tile_size)[0][::tile_size]
        for (start, stop), tile_size in zip(pairwise(words.bounds), sizes, strict=True)
    ]
    return [
        sizes,
        [keys.astype(np.int64) for keys in tiles],
        [_bits(keys) for keys in tiles],
    ]


def _hash_words(values: pa.Array) -> tuple[np.ndarray, Spans]:
    texts = Texts.of(values).lower()
    words = texts.runs(LETTER_OR_DIGIT)
    return texts.hashes(words), words


def _bits(hashes: np.ndarray) -> np.ndarray:
    mixed_hashes = mix64(hashes)
    masks = np.zeros(len(hashes), np.uint64)
    for _ in range(BITS_PER_TILE):
        masks |= np.uint64(1) << (mixed_hashes & np.uint64(63))
        mixed_hashes >>= np.uint64(6)
    return masks.view(np.int64)
