"""Vectorised word splitting and hashing for batches of texts, in NumPy."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps bytes matching a character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a batch. The spans of text `i` are at `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


@dataclass(frozen=True)
class Texts:
    """A batch of newline-terminated UTF-8 texts in one buffer. Text `i` starts at `offsets[i]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Pack a string or binary array, treating nulls as empty."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        _, offsets, data = terminated.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        return cls(data[: offsets[-1]].to_pybytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def mask(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.data.translate(table), np.bool_)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a byte class, which must exclude newline."""
        return np.add.reduceat(self.mask(table), self.offsets[:-1], dtype=np.int64)

    def runs(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes that match a byte class, which must exclude newline."""
        edges = np.flatnonzero(np.diff(self.mask(table), prepend=False))
        return self.spans(edges[0::2].copy(), edges[1::2].copy())

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Assign sorted byte ranges to their texts."""
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        return hash_ranges(self.data, spans.starts, spans.ends - spans.starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + _STEP
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, eight bytes at a time."""
    view = sliding_uint64(data)
    hashes = mix64(
        view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        counts = (lengths[long] - 1) // 8
        idx = np.repeat(long, counts)
        offsets = 8 * (concat_aranges(counts) + 1)
        chunks = (
            view[starts[idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[idx] - offsets, 8)]
        )
        hashes[long] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), np.cumsum(counts) - counts
        )
    return hashes


def ngrams(
    hashes: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first word index of each `size`-word n-gram within a single text."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = mix64(hashes[:count])
    for shift in range(1, size):
        ngram_hashes = mix64(ngram_hashes + hashes[shift : shift + count])
    starts = np.flatnonzero(rows[:count] == rows[size - 1 : size - 1 + count])
    return ngram_hashes[starts], starts


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), np.bool_)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    is_redundant = np.empty(len(keys), np.bool_)
    equals_previous = ~run_start_mask(keys[order])
    is_redundant[order] = equals_previous
    is_duplicated = is_redundant.copy()
    is_duplicated[order[:-1][equals_previous[1:]]] = True
    return is_duplicated, is_redundant
