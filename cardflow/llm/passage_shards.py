"""Executor-side passage deduplication: index each shard, then merge suffixes across shards.

Both steps read document passages as rows of `doc_id`, `variant`, `start` and `content`. Both emit
the windows that duplicate an earlier occurrence as byte ranges from `start` to `end`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardflow.llm import anchors
from cardflow.llm.anchors import WindowRuns
from cardflow.llm.frames import slices_by_bytes
from cardflow.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from cardflow.llm.words import Texts, concat_aranges, hash_ranges, run_start_mask

REMOVAL_COLUMNS = "doc_id bigint, variant bigint, start bigint, end bigint"
FINDING_COLUMNS = (
    f"{REMOVAL_COLUMNS}, shard bigint, route bigint, content binary, ranks array<int>"
)


class _PassageBuffer:
    """Concatenated passages, with a mapping from buffer positions to document offsets."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.rows, self.window = rows, window
        self.texts = Texts.of(rows["content"].combine_chunks())
        self.room = anchors.room(self.texts)
        self.row_at = np.repeat(
            np.arange(len(rows), dtype=np.int32), np.diff(self.texts.offsets)
        )
        self._shifts = rows["start"].to_numpy() - self.texts.offsets[:-1]

    def turns(self, positions: np.ndarray) -> np.ndarray:
        """Return sort keys that put positions in corpus order: id (nulls last), variant, offset."""
        ids = self.rows["doc_id"]
        keys = np.array(
            [self.rows["variant"], ids.fill_null(0), ids.is_null()], np.int64
        )
        order = np.lexsort(keys)
        doc_ranks = np.empty(len(order), np.int64)
        doc_ranks[order] = np.cumsum(run_start_mask(*keys[:, order]))
        return ((doc_ranks << 32) + self._shifts)[self.row_at[positions]] + positions

    def ranges(
        self, first_positions: np.ndarray, last_positions: np.ndarray
    ) -> pa.Table:
        """Convert runs of windows to the document byte ranges they cover."""
        rows = self.row_at[first_positions]
        doc_keys = self.rows.select(["doc_id", "variant"]).take(rows)
        with_start = doc_keys.append_column(
            "start", pa.array(self._shifts[rows] + first_positions)
        )
        return with_start.append_column(
            "end", pa.array(self._shifts[rows] + last_positions + self.window)
        )


def index_shard(passages: pa.Table, shared_cores: pa.Table, window: int) -> pa.Table:
    """Return a shard's local removals and the suffix array entries needed to merge across shards.

    Those entries are the first occurrences of windows whose `core` is in `shared_cores`. They are
    emitted as runs with their windows' `ranks`, routed by core, or individually if the core is a
    hot key (`crowded`). Suffixes that share a full window are duplicates regardless of their order,
    so the suffix sort does not need to break ties between them.
    """
    buffer = _PassageBuffer(passages, window)
    suffixes = build_suffix_array(buffer.texts.data, buffer.room, window)
    group_starts = (
        build_lcp_array(buffer.texts.data, buffer.room, suffixes, window) < window
    )
    has_full_window = buffer.room[suffixes] >= window
    suffixes = suffixes[has_full_window]
    group_starts = group_starts[has_full_window]

    sort_keys = buffer.turns(suffixes)
    groups = np.cumsum(group_starts) - 1
    is_duplicate = (
        sort_keys > np.minimum.reduceat(sort_keys, np.flatnonzero(group_starts))[groups]
    )
    removals = buffer.ranges(*anchors.find_run_bounds(np.sort(suffixes[is_duplicate])))
    first_occurrences = suffixes[~is_duplicate][run_start_mask(groups[~is_duplicate])]
    cross_shard_rows = _build_cross_shard_rows(buffer, first_occurrences, shared_cores)
    return pa.concat_tables([removals, cross_shard_rows], promote_options="default")


def merge_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield cross-shard removals from the shards' window runs, which must be sorted by `route`."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in slices_by_bytes(batch["content"]):
            rows = pa.Table.from_batches([*carryover, batch[chunk]])
            buffer = _PassageBuffer(rows, window)
            starts = np.flatnonzero(buffer.room >= window)
            _, shards = np.unique(rows["shard"].to_numpy(), return_inverse=True)
            shards = shards[buffer.row_at[starts]]
            order = np.argsort(shards << 32 | pc.list_flatten(rows["ranks"]).to_numpy())
            runs = np.split(order, np.cumsum(np.bincount(shards))[:-1])

            windows = np.ndarray(
                starts[-1] + 1, f"S{window}", buffer.texts.data, strides=(1,)
            )
            originals, duplicates = merge_runs(
                windows[starts], buffer.turns(starts), runs
            )
            yield from buffer.ranges(
                *anchors.find_run_bounds(starts[duplicates])
            ).to_batches()

            # Carry over the last route's retained rows, as it may continue in the next batch.
            routes = rows["route"].to_numpy()
            retained = np.unique(buffer.row_at[starts[originals]])
            carryover = rows.take(retained[routes[retained] == routes[-1]]).to_batches()


def _build_cross_shard_rows(
    buffer: _PassageBuffer, suffixes: np.ndarray, shared_cores: pa.Table
) -> pa.Table:
    data, window = buffer.texts.data, buffer.window
    ranks = np.zeros(len(data), np.int32)
    ranks[suffixes] = np.arange(len(suffixes))
    runs = _assign_routes(
        buffer,
        anchors.group_by_core(buffer.texts, window, np.sort(suffixes)),
        shared_cores,
    )
    counts = runs.lasts - runs.firsts + 1
    starts = np.repeat(runs.firsts, counts) + concat_aranges(counts)
    bounds = zip(runs.firsts.tolist(), runs.lasts.tolist(), strict=True)
    columns = {
        "shard": buffer.rows["shard"].take(buffer.row_at[runs.firsts]),
        "route": pa.array(runs.hashes.view(np.int64)),
        "content": pa.array(
            [data[first : last + window] for first, last in bounds], pa.binary()
        ),
        "ranks": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), ranks[starts]
        ),
    }
    table = buffer.ranges(runs.firsts, runs.lasts)
    return pa.table(
        [*table.columns, *columns.values()], [*table.column_names, *columns]
    )


def _assign_routes(
    buffer: _PassageBuffer, runs: WindowRuns, shared_cores: pa.Table
) -> WindowRuns:
    cores = shared_cores["core"].to_numpy().view(np.uint64)
    is_hot = shared_cores["crowded"].to_numpy()
    intact = np.isin(runs.hashes, cores[~is_hot])
    split = np.isin(runs.hashes, cores[is_hot])
    counts = (runs.lasts - runs.firsts + 1)[split]
    split_starts = np.repeat(runs.firsts[split], counts) + concat_aranges(counts)
    routes = hash_ranges(
        buffer.texts.data, split_starts, np.full(len(split_starts), buffer.window)
    )
    return WindowRuns(
        np.append(runs.firsts[intact], split_starts),
        np.append(runs.lasts[intact], split_starts),
        np.append(runs.hashes[intact], routes),
    )
