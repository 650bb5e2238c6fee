"""A two-level index of captures by URL.

Each line holds a URL key and an entry. Lines are sorted and stored in compressed blocks. Each part
file ends with a sparse index with one row per block, and a small manifest table lists the parts.
A lookup binary-searches parts and then blocks, and reads only the matching byte ranges. Lookups
use a line prefix, which can select one URL, a whole site or, if empty, all captures.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

from cardflow.llm.frames import map_rows
from cardflow.llm.storage import BYTE_RANGE, Folder

LINES_PER_BLOCK = 1_000

# The parts manifest and each part's block index both map key ranges to byte ranges.
_KEY_RANGE_SCHEMA = pa.schema(
    {"first_key": pa.string(), "last_key": pa.string(), **BYTE_RANGE}
)
_BLOCK_READ_SCHEMA = pa.schema({"prefix": pa.string(), **BYTE_RANGE})
_ENTRY_SCHEMA = pa.schema({"key": pa.string(), "entry": pa.string()})
# Characters that can follow a host in a key, introducing a path, subdomain or port.
_HOST_DELIMITERS = "),:"
# Capture groups: host, port, and path with query string.
_URL_PARTS = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www[0-9]*\.)?([^/?#:]*)([^/?#]*)([^#]*)"


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: `org,example,blog)/path?a=1&b=2`.

    Ignores case, scheme, user info, a leading `www`, standard ports, the fragment and query
    parameter order. Accepts any string and treats null as an empty string.
    """
    normalized = regexp_replace(lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20")
    host, port, path_and_query = (
        regexp_extract(normalized, _URL_PARTS, group) for group in (1, 2, 3)
    )
    query_params = sort_array(split(get(split(path_and_query, r"\?", 2), 1), "&"))
    return concat_ws(
        "",
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_extract(path_and_query, r"^/?([^?]*)", 1),
        concat(lit("?"), array_join(query_params, "&")),
    )


def url_prefix(url: Column) -> Column:
    """Return the lookup prefix for a single URL."""
    return concat(url_key(url), lit(" "))


def site_prefixes(host: Column) -> Column:
    """Return the lookup prefixes for a host and its subdomains."""
    reversed_host = regexp_extract(url_key(host), "^[^):]*", 0)
    return array(
        *(concat(reversed_host, lit(delimiter)) for delimiter in _HOST_DELIMITERS)
    )


def write_index(
    entries_df: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index rows of `key` and single-line `entry`. A hot key can span multiple blocks and parts."""
    lines_df = entries_df.select(concat_ws(" ", "key", "entry").alias("line"))
    sorted_df = lines_df.repartitionByRange("line").sortWithinPartitions("line")
    write_partition = partial(
        _write_part, folder=folder, lines_per_block=lines_per_block
    )
    map_rows(sorted_df, write_partition, _KEY_RANGE_SCHEMA).write.parquet(
        f"{folder}/parts"
    )


def look_up(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """Return the `key` and `entry` of every matching line for each distinct `prefix`.

    Only the parts manifest, with one row per sorted partition, is sent to every task. Block reads
    for a single prefix are distributed across tasks.
    """
    manifest_df = prefixes_df.sparkSession.read.parquet(f"{folder}/parts")
    parts = sorted(tuple(part) for part in manifest_df.collect())
    distinct_df = prefixes_df.select("prefix").distinct()
    sorted_df = distinct_df.repartitionByRange("prefix").sortWithinPartitions("prefix")
    reads_df = map_rows(
        sorted_df, partial(_find_blocks, folder=folder, parts=parts), _BLOCK_READ_SCHEMA
    )
    rebalanced_df = reads_df.hint("rebalance", "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_rows(rebalanced_df, partial(_find_entries, folder=folder), _ENTRY_SCHEMA)


def _write_part(
    rows: Iterator[tuple], folder: str, lines_per_block: int
) -> Iterator[tuple]:
    blocks = iter(lambda: [line for (line,) in islice(rows, lines_per_block)], [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    block_index = []
    with Folder(folder).create(".cdx.gz") as (filename, output):
        for block in chain([first_block], blocks):
            key_range = [line.partition(" ")[0] for line in (block[0], block[-1])]
            block_index.append(
                [*key_range, filename, *_append_gzip_member(output, "\n".join(block))]
            )
        footer_range = _append_gzip_member(output, json.dumps(block_index))
    yield block_index[0][0], block_index[-1][1], filename, *footer_range


def _find_blocks(
    prefixes: Iterator[tuple], folder: str, parts: list[tuple]
) -> Iterator[tuple]:
    cached_part, block_index = None, []
    with Folder(folder) as files:
        for (prefix,) in prefixes:
            for part in _find_ranges_for_prefix(parts, prefix):
                if part != cached_part:
                    cached_part, block_index = part, json.loads(
                        gzip.decompress(files.read(*part))
                    )
                yield from (
                    (prefix, *block)
                    for block in _find_ranges_for_prefix(block_index, prefix)
                )


def _find_entries(reads: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with Folder(folder) as files:
        for block, block_reads in groupby(reads, itemgetter(1, 2, 3)):
            lines = gzip.decompress(files.read(*block)).decode().split("\n")[:-1]
            for prefix, *_ in block_reads:
                stop = bisect_right(lines, prefix, key=itemgetter(slice(len(prefix))))
                matching_lines = lines[bisect_left(lines, prefix) : stop]
                yield from (tuple(line.split(" ", 1)) for line in matching_lines)


def _find_ranges_for_prefix(ranges: Sequence[Sequence], prefix: str) -> list[Sequence]:
    """Return the file, offset and length of each of the sorted `ranges` that may match `prefix`."""
    start = bisect_left(ranges, prefix, key=lambda key_range: f"{key_range[1]} ")
    stop = bisect_right(
        ranges, prefix, key=lambda key_range: f"{key_range[0]} "[: len(prefix)]
    )
    return [key_range[2:] for key_range in ranges[start:stop]]


def _append_gzip_member(output: pa.NativeFile, text: str) -> tuple[int, int]:
    """Write `text` as one gzip member and return its offset and length."""
    offset = output.tell()
    return offset, output.write(gzip.compress(f"{text}\n".encode(), 6, mtime=0))
