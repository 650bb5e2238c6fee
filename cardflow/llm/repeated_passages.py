"""Exact substring deduplication with suffix arrays.

A byte is removed if it lies in a byte window that also occurs earlier in the corpus: in a document
with a smaller ID, or earlier in the same document. Windows are matched against the original input,
including overlapping occurrences.

1. Prefilter on anchor hashes to discard text that cannot be part of a duplicate.
2. Partition the candidate passages into size-bounded shards, co-locating similar passages.
3. Find duplicates within each shard using its suffix array and longest common prefixes.
4. Merge suffixes that may also occur in other shards using binary search.

Hashes only select and route candidates. Every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from cardflow.llm import anchors, passage_shards, screening, spans
from cardflow.llm.frames import left_join_by_key, row_key, slices_by_bytes
from cardflow.llm.words import Texts, run_start_mask
from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize

WINDOW_BYTES = 100
SHARD_BYTES = 1 << 20
PASSAGE_WINDOWS = 1 << 15
# A core more frequent than this would overload one task, so its windows are routed individually.
CORE_SKEW_THRESHOLD = 1_000

_PASSAGE_COLUMNS = "doc_id bigint, variant bigint, start bigint, content binary"


def deduplicate_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    skew_threshold: int = CORE_SKEW_THRESHOLD,
) -> DataFrame:
    """Add `removed` (maximal duplicate UTF-8 byte ranges), `kept_bytes` and `kept_text`.

    A removal may split a character, whose remaining bytes become U+FFFD in `kept_text`. Null text
    is treated as empty. Null IDs sort last, and different texts with the same ID are ordered by
    hash. Rows with the same ID and text count as one document and get the same result. The input is
    scanned three times, so it should be a materialized table.
    """
    if (
        not anchors.MIN_WINDOW <= window <= anchors.MAX_WINDOW
        or not 0 < shard_bytes <= SHARD_BYTES
    ):
        raise ValueError(
            f"cannot index windows of {window} bytes in shards of {shard_bytes}"
        )
    key = row_key().cast("struct<id: bigint, variant: bigint>")
    texts = docs.select(
        key["id"].alias("doc_id"), key["variant"].alias("variant"), "text"
    )
    shards = _shard_passages(_find_candidate_passages(texts, window), shard_bytes)
    removals = _find_removal_ranges(
        shards, _find_cross_shard_cores(shards, window, skew_threshold), window
    )

    grouped = removals.groupBy(expr("struct(doc_id AS id, variant) AS key")).agg(
        sort_array(collect_set(struct("start", "end"))).alias("removed")
    )
    merged = grouped.withColumn("removed", spans.let(col("removed"), spans.merged))
    removals_by_doc = materialize(merged, "removals")
    return (
        left_join_by_key(docs, key, removals_by_doc)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn(
            "kept_bytes", _remove_byte_ranges(coalesce("text", lit("")), col("removed"))
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find passages of windows with repeated anchors; `likeness` is the minimum anchor hash."""
    keyed = texts.withColumn("owner", xxhash64("doc_id", "variant"))
    probes = keyed.select("owner", "text").mapInArrow(
        partial(_probe_anchors, window=window),
        f"{screening.PROBE_COLUMNS}, owner bigint, stretch bigint",
    )
    duplicates_by_doc = screening.filter_duplicate_probes(probes).groupBy("owner")
    ranges = materialize(
        duplicates_by_doc.agg(collect_set("stretch").alias("stretches")), "stretches"
    )
    passages = keyed.join(ranges, "owner").mapInArrow(
        partial(_extract_passages, window=window),
        f"{_PASSAGE_COLUMNS}, likeness bigint",
    )
    return materialize(passages, "passages")


def _shard_passages(passages: DataFrame, shard_bytes: int) -> DataFrame:
    def assign_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[row_slice]
            for b in batches
            for row_slice in slices_by_bytes(b["content"], shard_bytes)
        )
        for shard_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            yield chunk.append_column("shard", pa.array(np.full(len(chunk), shard_id)))

    sort_keys = ["likeness", "variant", "doc_id"]
    ordered = (
        passages.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("likeness")
    )
    return materialize(
        ordered.mapInArrow(assign_shard_ids, f"{_PASSAGE_COLUMNS}, shard bigint"),
        "shards",
    )


def _find_cross_shard_cores(
    shards: DataFrame, window: int, skew_threshold: int
) -> DataFrame:
    """Return each shard's cores that also occur in other shards, flagging hot keys as `crowded`."""
    core_counts = shards.select("shard", "content").mapInArrow(
        partial(_count_cores, window=window), "core bigint, shard bigint, count bigint"
    )
    cores = materialize(core_counts, "cores")
    core_stats = cores.groupBy("core").agg(
        (F.min("shard") < F.max("shard")).alias("contested"),
        (F.sum("count") > skew_threshold).alias("crowded"),
    )
    cross_shard_cores = lookup_join(
        cores.drop("count"), core_stats.filter("contested"), ["core"]
    )
    return materialize(
        cross_shard_cores.select("shard", "core", "crowded"), "contested"
    )


def _find_removal_ranges(
    shards: DataFrame, cross_shard_cores: DataFrame, window: int
) -> DataFrame:
    def index_shard(passages: pa.Table, cores: pa.Table) -> pa.Table:
        return passage_shards.index_shard(passages, cores, window)

    cogrouped = shards.groupBy("shard").cogroup(cross_shard_cores.groupBy("shard"))
    shard_results = materialize(
        cogrouped.applyInArrow(index_shard, passage_shards.FINDING_COLUMNS), "suffixes"
    )
    routed = (
        shard_results.filter("route IS NOT NULL")
        .repartition("route")
        .sortWithinPartitions("route")
    )
    cross_shard_removals = routed.mapInArrow(
        partial(passage_shards.merge_shards, window=window),
        passage_shards.REMOVAL_COLUMNS,
    )
    return (
        shard_results.filter("route IS NULL")
        .select(cross_shard_removals.columns)
        .union(cross_shard_removals)
    )


def _probe_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit a probe per run of windows, packing its first and last start offsets into an int64."""
    for batch, texts in _iter_text_batches(batches, "text"):
        runs, is_periodic = anchors.group_by_anchor(texts, window)
        # A run that contains its anchor twice may match itself, so emit its probe twice.
        run_indices = np.append(
            np.arange(len(is_periodic)), np.flatnonzero(is_periodic)
        )
        rows = np.searchsorted(texts.offsets, runs.firsts, side="right") - 1
        packed = (runs.firsts - texts.offsets[rows]) << 32 | runs.lasts - texts.offsets[
            rows
        ]
        doc_keys = batch["owner"].to_numpy()[rows]
        yield screening.build_probes(
            runs.hashes[run_indices],
            owner=doc_keys[run_indices],
            stretch=packed[run_indices],
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_text_batches(batches, "text"):
        packed = batch["stretches"].flatten().to_numpy()
        doc_offsets = np.repeat(
            texts.offsets[:-1], batch["stretches"].value_lengths().to_numpy()
        )
        size = len(texts.data)
        start_counts = np.bincount(doc_offsets + (packed >> 32), minlength=size)[:size]
        end_counts = np.bincount(
            doc_offsets + (packed & 0xFFFFFFFF) + 1, minlength=size
        )[:size]
        remaining_bytes = anchors.room(texts)
        starts = np.flatnonzero(
            (np.cumsum(start_counts - end_counts) > 0) & (remaining_bytes >= window)
        )
        first_starts, last_starts = anchors.find_run_bounds(
            starts, remaining_bytes[starts] // PASSAGE_WINDOWS
        )
        if len(first_starts) == 0:
            continue

        ranges = zip(first_starts.tolist(), last_starts.tolist(), strict=True)
        contents = pa.array(
            [texts.data[first : last + window] for first, last in ranges]
        )
        passages = Texts.of(contents)
        runs, _ = anchors.group_by_anchor(passages, window)
        bounds = np.searchsorted(runs.firsts, passages.offsets[:-1])
        min_hashes = np.minimum.reduceat(runs.hashes, bounds)
        rows = np.searchsorted(texts.offsets, first_starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "variant": batch["variant"].take(rows),
                "start": first_starts - texts.offsets[rows],
                "content": contents,
                "likeness": min_hashes.view(np.int64),
            }
        )


def _count_cores(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in _iter_text_batches(batches, "content"):
        runs = anchors.group_by_core(
            texts, window, np.flatnonzero(anchors.room(texts) >= window)
        )
        rows = np.searchsorted(texts.offsets, runs.firsts, side="right") - 1
        order = np.argsort(runs.hashes, kind="stable")
        cores = runs.hashes[order].view(np.int64)
        shards = batch["shard"].to_numpy()[rows[order]]
        group_starts = np.flatnonzero(run_start_mask(cores, shards))
        counts = np.diff(group_starts, append=len(cores))
        yield pa.record_batch(
            {
                "core": cores[group_starts],
                "shard": shards[group_starts],
                "count": counts,
            }
        )


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch[column]):
            yield batch[row_slice], Texts.of(batch[column][row_slice])


def _remove_byte_ranges(text: Column, ranges: Column) -> Column:
    """Return the bytes of `text` with the sorted, disjoint `ranges` removed."""

    def concat_segments(content: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            segment = substring(
                content, (start + 1).cast("int"), (end - start).cast("int")
            )
            return segment.cast("string")

        starts = array_prepend(ranges["end"], lit(0).cast("bigint"))
        ends = array_append(ranges["start"], length(content).cast("bigint"))
        return array_join(zip_with(starts, ends, slice_segment), "").cast("binary")

    return spans.let(text.cast("binary"), concat_segments)
