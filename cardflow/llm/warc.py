"""Write pages to WARC files and read them back by URL or site through a capture index.

Tasks read and write the files directly on shared storage. A file is part of the archive only if
the task attempt that wrote it was committed, which adds it to the index and the `manifest`. Files
from other crawlers are indexed in place and then read in the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)

from cardflow.llm import capture_index, warc_records
from cardflow.llm.capture_index import LINES_PER_BLOCK, url_key
from cardflow.llm.frames import left_join_by_key, map_rows, row_key
from cardflow.llm.storage import BYTE_RANGE, Folder
from cardflow.llm.warc_records import Record
from cardflow.operators.joins import lookup_join
from cardflow.sources import files
from cardflow.workspace import materialize

FILE_BYTES = 1 << 30
# All requested records in one stripe of a file are read by the same task, in offset order.
STRIPE_BYTES = 1 << 20
# Size of the per-task LRU cache of original records, since many pages may revisit the same one.
CACHED_ORIGINALS = 16

_LOCATION_SCHEMA = "struct<file: string, offset: bigint, length: bigint>"
_ENTRY_SCHEMA = f"url string, place {_LOCATION_SCHEMA}, original {_LOCATION_SCHEMA}"
# A revisit's `refers_to` matches one of the `names` of a response.
_STORED_RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "names": pa.list_(pa.string()),
        "refers_to": pa.string(),
        **BYTE_RANGE,
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WebArchive:
    """A web archive stored in a folder with the subfolders `warc`, `manifest` and `index`."""

    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write a new archive with one record for each row of `page_id`, `url` and `html`.

        The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at
        least `min_revisit_bytes` are deduplicated: rows with the highest ID become responses and
        the rest become revisits of one of them. Null IDs sort lowest. Duplicate rows produce
        duplicate records.
        """
        spark = pages.sparkSession
        if files.list_names(spark, self.folder):
            raise FileExistsError(f"{self.folder} is not empty")
        folder = files.qualify_path(spark, self.folder)
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        write = partial(
            _write_files, folder=f"{folder}/warc", date=date, file_bytes=file_bytes
        )
        captures = _with_originals(pages, min_revisit_bytes)
        _write_catalog(
            map_rows(captures, write, _STORED_RECORD_SCHEMA), folder, lines_per_block
        )

    def index(
        self, spark: SparkSession, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Index the `*.warc.gz` files that a crawler wrote to `warc`, without modifying them.

        Tasks stream whole files, holding one record in memory at a time. Responses and revisits are
        indexed. A revisit is matched to its original by record ID, or by payload digest if it
        references no ID. A corrupt or truncated file fails the job with an error naming the file.
        """
        if "index" in files.list_names(spark, self.folder):
            raise FileExistsError(f"{self.folder} has an index already")
        folder = files.qualify_path(spark, self.folder)
        warc_files = spark.read.load(
            f"{folder}/warc", "binaryFile", pathGlobFilter="*.warc.gz"
        )
        file_names = warc_files.select(substring_index("path", "/", -1))
        scan = partial(_scan_files, folder=f"{folder}/warc")
        _write_catalog(
            map_rows(file_names, scan, _STORED_RECORD_SCHEMA), folder, lines_per_block
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch each capture matching the `url_key` of an input `url` once, using range reads.

        Returns the columns `page_id`, `url`, `record_type`, `refers_to` (a revisit's original page
        ID), `payload_digest` and `payload`. A revisit gets its original's payload, or null if the
        original is not in the archive. A payload that does not match its digest fails the job.
        """
        prefixes = urls.select(capture_index.url_prefix(col("url")).alias("prefix"))
        return self._read(self._look_up(prefixes))

    def fetch_sites(self, hosts: DataFrame) -> DataFrame:
        """Fetch all captures for each non-null `host` and its subdomains. See `fetch`."""
        prefix = explode(capture_index.site_prefixes(col("host"))).alias("prefix")
        return self._read(
            self._look_up(hosts.filter("host <> ''").select(prefix)).distinct()
        )

    def fetch_all(self, spark: SparkSession) -> DataFrame:
        """Fetch all captures in the archive. See `fetch`."""
        return self._read(self._look_up(spark.sql("SELECT '' AS prefix")))

    def _look_up(self, prefixes: DataFrame) -> DataFrame:
        folder = files.qualify_path(prefixes.sparkSession, self.folder)
        return capture_index.look_up(prefixes, f"{folder}/index")

    def _read(self, hits: DataFrame) -> DataFrame:
        folder = files.qualify_path(hits.sparkSession, self.folder)
        entries = hits.select(from_json("entry", _ENTRY_SCHEMA).alias("entry")).select(
            "entry.*"
        )
        # Index entries are small but point to large records, so partitions must not be coalesced.
        n_tasks = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        stripe = expr(f"place.offset div {STRIPE_BYTES}")
        ordered = entries.repartition(
            n_tasks, "place.file", stripe
        ).sortWithinPartitions("place")
        return map_rows(
            ordered, partial(_read_records, folder=f"{folder}/warc"), _CAPTURE_SCHEMA
        )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and the `original` that it revisits, if any."""
    page = expr(
        "struct(bigint(page_id) AS page_id, make_valid_utf8(url) AS url) AS page"
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads = pages.select(page, payload)
    join_key = row_key("page.page_id", "payload")
    candidates = payloads.filter(F.length("payload") >= min_bytes)
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = materialize(
        candidates.select(join_key.alias("key"), "page", digest), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.max("page").alias("original"), count("*").alias("n")
    )
    dupes = lookup_join(digests.drop("page"), groups.filter("n > 1"), ["digest"])
    revisits = (
        dupes.filter("NOT key.id <=> original.page_id")
        .select("key", "original")
        .distinct()
    )
    return left_join_by_key(payloads, join_key, materialize(revisits, "revisits"))


def _write_catalog(records: DataFrame, folder: str, lines_per_block: int) -> None:
    captures = materialize(records, "captures")
    captures.groupBy("file").count().write.parquet(f"{folder}/manifest")
    capture_index.write_index(_entries(captures), f"{folder}/index", lines_per_block)


def _entries(captures: DataFrame) -> DataFrame:
    """Build the index entries. A revisit's entry also includes the location of its original."""
    records = captures.withColumn("place", struct(*BYTE_RANGE))
    responses = records.filter("refers_to IS NULL")
    revisits = records.filter("refers_to IS NOT NULL")
    response_keys = responses.select(explode("names").alias("refers_to"), "place")
    originals = response_keys.groupBy("refers_to").agg(F.min("place").alias("original"))
    resolved = lookup_join(revisits, originals, ["refers_to"], "left")
    entries = responses.unionByName(resolved, allowMissingColumns=True).select(
        url_key(col("url")).alias("key"),
        to_json(struct("url", "place", "original")).alias("entry"),
    )
    return materialize(entries, "entries")


def _write_files(
    rows: Iterator[tuple], folder: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    for first_row in rows:
        with Folder(folder).create(".warc.gz") as (name, output):
            offset = output.write(warc_records.build_warcinfo_record(name, date).pack())
            for page, payload, original in chain([first_row], rows):
                record = warc_records.build_capture_record(
                    page, payload, original, date
                )
                length = output.write(record.pack())
                ids = [record.fields["WARC-Record-ID"]], record.fields.get(
                    "WARC-Refers-To"
                )
                yield page["url"], *ids, name, offset, length
                offset += length
                if offset >= file_bytes:
                    break


def _scan_files(names: Iterator[tuple], folder: str) -> Iterator[tuple]:
    for (name,) in names:
        try:
            for record, *byte_range in warc_records.scan(Folder(folder).chunks(name)):
                # WARC 1.0 allowed angle brackets around the URI.
                url = (record.field("WARC-Target-URI") or "").strip("<>")
                warc_type, digest = record.field("WARC-Type"), record.field(
                    "WARC-Payload-Digest"
                )
                if warc_type == "response":
                    yield url, [
                        record.field("WARC-Record-ID"),
                        digest,
                    ], None, name, *byte_range
                elif warc_type == "revisit":
                    yield url, [], record.field(
                        "WARC-Refers-To"
                    ) or digest, name, *byte_range
        except ValueError as error:
            raise ValueError(f"cannot index {name}: {error}") from error


def _read_records(entries: Iterator[tuple], folder: str) -> Iterator[tuple]:
    with Folder(folder) as storage:

        def read_record(file: str, offset: int, length: int) -> Record:
            return Record.unpack(storage.read(file, offset, length))

        read_original = lru_cache(CACHED_ORIGINALS)(read_record)
        for url, location, original_location in entries:
            record = read_record(**location)
            warc_type, expected = record.field("WARC-Type"), record.field(
                "WARC-Payload-Digest"
            )
            payload = digest = None
            if original_location or warc_type == "response":
                response = (
                    read_original(**original_location) if original_location else record
                )
                payload = response.payload()
                digest = warc_records.digest(payload)
                if expected != f"sha1:{digest}" and response.contradicts(expected):
                    raise ValueError(
                        f"the payload at {location} does not match its digest"
                    )
            page_id = record.number(warc_records.PAGE_ID)
            refers_to = record.number(warc_records.REFERS_TO_PAGE_ID)
            yield page_id, url, warc_type, refers_to, digest, payload
