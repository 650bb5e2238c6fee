"""Corpus-wide duplicate hash detection in a single shuffle.

Most text in a corpus has no duplicates. This prefilter rules it out using a few hashes per
document, so downstream exact matching shuffles and indexes only the remaining candidates. It may
produce false positives, but never false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count

from cardflow.llm.words import mix64, duplicate_masks

PROBE_COLUMNS = "route bigint, seen_again boolean"


def build_probes(hashes: np.ndarray, **payload: np.ndarray) -> pa.RecordBatch:
    """Build a record batch with `PROBE_COLUMNS` and the payload columns, one row per hash.

    Hashes repeated within the batch are flagged immediately. One row keeps the original key so that
    other batches can match it, and the rest are salted to avoid skew. Even a hash that occurs in
    every document therefore sends only one row per batch to the same key.
    """
    is_repeated, is_extra_copy = duplicate_masks(hashes)
    shuffle_keys = hashes.copy()
    shuffle_keys[is_extra_copy] = mix64(
        hashes[is_extra_copy] ^ mix64(np.flatnonzero(is_extra_copy))
    )
    return pa.record_batch(
        {"route": shuffle_keys.view(np.int64), "seen_again": is_repeated, **payload}
    )


def filter_duplicate_probes(probes: DataFrame) -> DataFrame:
    """Return the payload of `build_probes` rows whose hash occurs more than once in the corpus."""
    has_match = count("*").over(Window.partitionBy("route")) > 1
    flagged = probes.withColumn("seen_again", col("seen_again") | has_match)
    return flagged.filter("seen_again").drop("route", "seen_again")
