"""Word shingling and candidate filtering for near-duplicate detection."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when, xxhash64

from cardflow.llm import screening
from cardflow.llm.frames import row_key, slices_by_bytes
from cardflow.llm.words import NOT_SPACE, Texts, mix64, ngrams, run_start_mask
from cardflow.workspace import materialize

# Number of buckets to split a set into for each shingle in which two matching sets may differ.
PARTS_PER_DIFFERENCE = 1.3
# Broadcast up to this many candidates (about 100 MB). Above that, the join shuffles the texts.
MAX_BROADCAST_CANDIDATES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least `percent` over `words`-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def most_differences(self, total_size: int) -> int:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        return (100 - self.percent) * total_size // (100 + self.percent)

    def required_overlap(self, size: int, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def build_shingle_sets(values: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `size`
    words yields a single shingle, and a text with no words yields the empty set.
    """
    texts = Texts.of(values).lower()
    words = texts.runs(NOT_SPACE)
    hashes = texts.hashes(words)
    rows = words.rows()
    counts = words.counts()
    ngram_hashes, ngram_starts = ngrams(hashes, rows, size)
    bounds = np.searchsorted(ngram_starts, words.bounds).tolist()
    sets = [np.sort(ngram_hashes[start:stop]) for start, stop in pairwise(bounds)]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        word_slice = slice(*words.bounds[row : row + 2])
        sets[row], _ = ngrams(hashes[word_slice], rows[word_slice], counts[row])
    return [shingles[run_start_mask(shingles)] for shingles in sets]


def part_hashes(
    shingles: np.ndarray, similarity: Similarity
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield, per size class, the set's bucket hashes and how many a matching set must share.

    Buckets are equal-width hash ranges, so a shingle present in only one set changes only one
    bucket. Two sets are bucketed identically for the size class of the larger. Nearly all single
    shingles recur in a large corpus, but a bucket of unrelated shingles rarely matches by chance.
    """
    size = len(shingles)
    max_match_size = 100 * size // similarity.percent
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles))
    size_bound = 0
    while size_bound < max_match_size:
        size_bound += size_bound // 2 + 1
        if size_bound >= size:
            n_buckets = (
                int(PARTS_PER_DIFFERENCE * similarity.most_differences(2 * size_bound))
                + 1
            )
            edges = np.arange(n_buckets, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_buckets
            )
            bucket_sums = np.diff(
                prefix_sums[np.searchsorted(shingles, edges)], append=prefix_sums[-1:]
            )
            max_mismatches = similarity.most_differences(
                size + min(size_bound, max_match_size)
            )
            yield bucket_sums + mix64(
                edges + np.uint64(n_buckets)
            ), n_buckets - max_mismatches


def build_shingle_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize each document's `key` with its shingle set's `size`, `digest` and `shingles`.

    `digest` is null for an empty set. `shingles` is null unless the prefilter marks the document as
    a near-duplicate candidate.
    """

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, similarity):
            digests = [
                hashlib.blake2b(shingles, digest_size=16).hexdigest()
                for shingles in sets
            ]
            flagged = zip(sets, batch["suspect"].to_pylist(), strict=True)
            candidate_sets = [
                shingles.view(np.int64) if is_candidate else None
                for shingles, is_candidate in flagged
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": digests,
                    "shingles": pa.array(candidate_sets, pa.list_(pa.int64())),
                }
            )

    keyed = docs.select(row_key().alias("key"), "text").withColumn(
        "owner", xxhash64("key")
    )
    key_type = keyed.schema["key"].dataType.simpleString()
    profiles = keyed.join(
        _find_candidates(keyed, similarity), "owner", "left"
    ).mapInArrow(
        compute_profiles,
        f"key {key_type}, size bigint, digest string, shingles array<bigint>",
    )
    digest = when(col("size") > 0, col("digest"))
    return materialize(profiles.withColumn("digest", digest), "profiles")


def _find_candidates(keyed: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the `owner` keys of documents with enough repeated `part_hashes` to possibly match."""

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, similarity):
            keyed_sets = zip(batch["owner"].to_pylist(), sets, strict=True)
            signatures = [
                (key, *sig)
                for key, shingles in keyed_sets
                for sig in part_hashes(shingles, similarity)
            ]
            if signatures:
                doc_keys, hashes, min_matches = zip(*signatures, strict=True)
                counts = [len(bucket_hashes) for bucket_hashes in hashes]
                payload = {
                    "owner": np.repeat(doc_keys, counts),
                    "needed": np.repeat(min_matches, counts),
                }
                yield screening.build_probes(np.concatenate(hashes), **payload)

    probes = keyed.select("owner", "text").mapInArrow(
        emit_probes, f"{screening.PROBE_COLUMNS}, owner bigint, needed bigint"
    )
    qualifying = (
        screening.filter_duplicate_probes(probes)
        .groupBy("owner", "needed")
        .count()
        .filter("count >= needed")
    )
    candidates = materialize(
        qualifying.selectExpr("owner", "true AS suspect").distinct(), "suspects"
    )
    return (
        broadcast(candidates)
        if candidates.count() <= MAX_BROADCAST_CANDIDATES
        else candidates
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"]):
            yield batch[row_slice], build_shingle_sets(
                batch["text"][row_slice], similarity.words
            )
