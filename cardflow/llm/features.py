"""Extract hashed n-gram features from text as sparse rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardflow.llm.words import (
    LETTER_OR_DIGIT,
    Spans,
    Texts,
    byte_class,
    mix64,
    ngrams,
    run_start_mask,
)

_PUNCTUATION = byte_class(rb"[^0-9A-Za-z\x80-\xFF\x20\x09-\x0D]")
_UPPER = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
# An odd number close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. Rows start with feature 0, the intercept (always 1)."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.add.reduceat(weights[self.features] * self.values, self.bounds[:-1])


@dataclass(frozen=True)
class HashedNgrams:
    """Hashing vectorizer that maps a text's n-grams to `2 ** bits` features.

    A token is a lowercased run of letters and digits, or a run of punctuation. Word n-grams are
    built from both tokens and word shapes (capitalization, digits, punctuation, repetition of the
    previous token), which generalize to words unseen in training. Each feature value is the square
    root of its relative frequency in the text, which normalizes for text length.
    """

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = ()
    bits: int = 18

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 24:
            raise ValueError(f"bits must lie between 1 and 24, not {self.bits}")

    def rows(self, values: pa.Array) -> SparseRows:
        """Vectorize each full text into one sparse row."""
        texts = Texts.of(values)
        key_type = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.bits)
        )
        intercept_keys = np.arange(len(texts), dtype=key_type) << self.bits
        keys = [intercept_keys, *self._word_keys(texts, intercept_keys)]
        if self.character_sizes:
            keys += self._character_keys(values, intercept_keys)
        keys = np.concatenate(keys)
        keys.sort()

        run_starts = np.flatnonzero(run_start_mask(keys))
        counts = np.diff(run_starts, append=len(keys))
        keys = keys[run_starts]
        bounds = np.append(np.searchsorted(keys, intercept_keys), len(keys))
        totals = np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
        feature_values = np.sqrt(counts / totals)
        feature_values[bounds[:-1]] = 1.0
        return SparseRows(
            bounds, (keys & ((1 << self.bits) - 1)).astype(np.intp), feature_values
        )

    def _word_keys(self, texts: Texts, intercept_keys: np.ndarray) -> list[np.ndarray]:
        tokens = _tokenize(texts)
        hashes = texts.lower().hashes(tokens)
        rows = tokens.rows()
        keys = []
        for sequence in (
            hashes,
            _hash_word_shapes(texts, tokens, ~run_start_mask(hashes, rows)),
        ):
            for size in self.word_sizes:
                ngram_hashes, starts = ngrams(sequence, rows, size)
                keys.append(
                    intercept_keys[rows[starts]]
                    | self._feature(ngram_hashes.astype(np.uint32))
                )
        return keys

    def _character_keys(
        self, values: pa.Array, intercept_keys: np.ndarray
    ) -> list[np.ndarray]:
        strings = values.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        row_keys = np.repeat(intercept_keys, [len(string) for string in strings])
        keys = []
        ngram_hashes = code_points * _HASH_MULTIPLIER
        for size in range(1, max(self.character_sizes) + 1):
            if size in self.character_sizes:
                start_keys = row_keys[: len(ngram_hashes)]
                keys.append(
                    (start_keys | self._feature(ngram_hashes))[
                        start_keys == row_keys[size - 1 :]
                    ]
                )
            ngram_hashes = (ngram_hashes[:-1] + code_points[size:]) * _HASH_MULTIPLIER
        return keys

    def _feature(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum(hashes >> (32 - self.bits), 1)


def _tokenize(texts: Texts) -> Spans:
    words = texts.runs(LETTER_OR_DIGIT)
    punctuation = texts.runs(_PUNCTUATION)
    starts = np.sort(np.concatenate([words.starts, punctuation.starts]), kind="stable")
    return texts.spans(
        starts, np.sort(np.concatenate([words.ends, punctuation.ends]), kind="stable")
    )


def _hash_word_shapes(
    texts: Texts, tokens: Spans, repeats_previous: np.ndarray
) -> np.ndarray:
    is_upper = texts.mask(_UPPER)
    shape_flags = (
        is_upper[tokens.starts],
        is_upper[tokens.ends - 1],
        texts.mask(_DIGIT)[tokens.starts],
        texts.mask(_PUNCTUATION)[tokens.starts],
        repeats_previous,
    )
    return mix64(
        sum(flag.view(np.uint8) << bit for bit, flag in enumerate(shape_flags))
    )
