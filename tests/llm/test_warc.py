"""Test WARC round trips and file format compatibility with other tools."""

import base64
import gzip
import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from cardflow.llm import queries, warc_records
from cardflow.llm.capture_index import url_key
from cardflow.llm.warc import WebArchive
from tests.llm.corpus import as_multiset, create_df

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
URLS_SCHEMA = pa.schema({"url": pa.string()})

EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (None, "http://a.test/", "twin"),
    (-3, "http://a.test/x y\r\nWARC-Type: forged", "twin"),
    (None, "no url at all  é", "only null ids"),
    (-4, "http://a.test/", "\r\n\r\nWARC/1.1\r\n\r\n\0é🙂"),
    (-5, "http://a.test/twice", "repeated row"),
    (-5, "http://a.test/twice", "repeated row"),
    (-6, "http://a.test/again", "repeated row"),
    (-6, "http://a.test/again", "repeated row"),
    (-6, "http://a.test/again", "one id, two pages"),
    (-7, "http://a.test/long", "<p>long</p>" * 300_000),
]


def make_third_party_record(record_type, url, body=b"", headers=b"", fields=""):
    """Build a synthetic third-party crawler record: WARC 1.0 with lowercase header names."""
    block = b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n" + body
    warc_header = f"WARC/1.0\r\nwarc-type:{record_type}\r\nwarc-target-uri:\r\n <{url}>\r\n{fields}"
    warc_header += f"content-length: {len(block)}"
    return gzip.compress(b"\r\n\r\n".join([warc_header.encode(), block, b""]))


def test_archived_pages_query_round_trips_all_pages(spark, sample_rows, folder_of):
    rows = sample_rows("pages", "page_id", "url", "html") + EDGE_CASE_PAGES
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = {other[0] for other in rows if (other[2] or "") == (html or "")}
        canonical_id = max(matching_ids - {None}, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert as_multiset(
        queries.archived_pages(spark, folder_of(pages=rows)).collect()
    ) == as_multiset(expected)


def test_fetch_spans_index_blocks_and_partitions_and_reads_only_required_records(
    spark, spread_out, tmp_path
):
    rows = [
        (n, f"http://site{n % 7}.test/{n}", f"page {n % 50}" * 3) for n in range(100)
    ]
    rows += [(n, "https://www.site3.test/busy", "ok") for n in range(100, 200)]
    archive_dir = tmp_path / "an archive"
    archive = WebArchive(str(archive_dir))
    pages_df = create_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "key": lit(2)}
    )
    archive.write(pages_df, min_revisit_bytes=3, file_bytes=2000, lines_per_block=4)
    with pytest.raises(FileExistsError):
        archive.write(pages_df)

    warc_files = {
        path: gzip.decompress(path.read_bytes())
        for path in (archive_dir / "warc").iterdir()
    }
    record_types = re.findall(
        rb"WARC/1.1\r\nWARC-Type: (\w+)", b"".join(warc_files.values())
    )
    counts = [
        record_types.count(record_type)
        for record_type in (b"warcinfo", b"response", b"revisit")
    ]
    assert counts == [len(warc_files), 150, 50]
    manifest_rows = spark.read.parquet(str(archive_dir / "manifest")).collect()
    assert {row.file for row in manifest_rows} == {path.name for path in warc_files}

    unrelated_file = next(
        path
        for path, content in warc_files.items()
        if b"/30\r\nWARC-Payload" in content
    )
    unrelated_file.write_bytes(b"damaged on purpose")
    urls = [
        ("http://SITE3.test:80/busy#top",),
        ("http://site5.test/5",),
        ("http://site4.test/no",),
    ]
    result_df = archive.fetch(create_df(spark, urls * 2, URLS_SCHEMA)).select(
        "page_id", "url", "payload"
    )
    actual = [
        (page_id, url, payload.decode())
        for page_id, url, payload in result_df.collect()
    ]
    assert as_multiset(actual) == as_multiset([rows[5], *rows[100:]])
    with pytest.raises(PythonException):
        archive.fetch(create_df(spark, [(rows[30][1],)], URLS_SCHEMA)).collect()


def test_fetch_sites_includes_subdomains_and_excludes_similar_hosts(
    spark, spread_out, tmp_path
):
    site_hosts = ["a.test", "www.a.test", "a.test:8080", "blog.a.test", "x.blog.a.test"]
    other_hosts = ["a-b.test", "ab.test", "a0.test", "test", "a.test.other"]
    rows = [
        (n, f"http://{(site_hosts + other_hosts)[n % 10]}/{n}", f"page {n % 7}")
        for n in range(120)
    ]
    archive = WebArchive(str(tmp_path / "archive"))
    archive.write(
        create_df(spark, [*rows, (-1, None, "no url")], PAGES_SCHEMA), lines_per_block=5
    )
    requested_hosts = [("A.test",), ("blog.a.test",), ("absent.test",), ("",), (None,)]
    result_df = archive.fetch_sites(
        create_df(spark, requested_hosts, pa.schema({"host": pa.string()}))
    )
    actual = [
        (row.page_id, row.url, row.payload.decode()) for row in result_df.collect()
    ]
    assert as_multiset(actual) == as_multiset(
        row for row in rows if row[0] % 10 < len(site_hosts)
    )


def test_indexes_third_party_warc_files_in_place(spark, spread_out, tmp_path):
    large_body = random.Random(1).randbytes(200_000)
    chunked_body = b"3;note\r\none\r\n4\r\n two\r\n0\r\n\r\n"
    chunked_header = b"Transfer-Encoding: chunked\r\n"
    large_digest_field = (
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(large_body).hexdigest()}\r\n"
    )
    chunked_digest_field = (
        f"WARC-Payload-Digest: sha1:{warc_records.digest(chunked_body)}\r\n"
    )
    originals = [
        make_third_party_record("request", "http://a.test/large"),
        make_third_party_record(
            "response", "http://a.test/large", large_body, fields=large_digest_field
        ),
        make_third_party_record(
            "response",
            "http://a.test/chunks",
            chunked_body,
            chunked_header,
            chunked_digest_field,
        ),
        make_third_party_record(
            "response",
            "http://a.test/joined",
            b"face",
            chunked_header,
            "WARC-Record-ID: <x:1>\r\n",
        ),
    ]
    revisits = [
        make_third_party_record(
            "revisit", "http://b.test/by-digest", fields=large_digest_field
        ),
        make_third_party_record(
            "revisit", "http://b.test/by-id", fields="WARC-Refers-To: <x:1>\r\n"
        ),
        make_third_party_record(
            "revisit", "http://b.test/elsewhere", fields="WARC-Refers-To: <x:2>\r\n"
        ),
    ]
    (warc_dir := tmp_path / "a crawl" / "warc").mkdir(parents=True)
    for name, members in {
        "first 100%": originals,
        "second": revisits,
        "empty": [],
    }.items():
        (warc_dir / f"{name}.warc.gz").write_bytes(b"".join(members))
    (warc_dir / "third.warc.gz.open").write_bytes(originals[1][:50])

    archive = WebArchive(str(warc_dir.parent))
    archive.index(spark, lines_per_block=2)
    assert as_multiset(
        archive.fetch_all(spark).select("url", "record_type", "payload").collect()
    ) == [
        ("http://a.test/chunks", "response", b"one two"),
        ("http://a.test/joined", "response", b"face"),
        ("http://a.test/large", "response", large_body),
        ("http://b.test/by-digest", "revisit", large_body),
        ("http://b.test/by-id", "revisit", b"face"),
        ("http://b.test/elsewhere", "revisit", None),
    ]
    with pytest.raises(FileExistsError):
        archive.index(spark)


def test_truncated_file_raises_with_file_name_and_writes_no_index(spark, tmp_path):
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "cut.warc.gz").write_bytes(
        make_third_party_record("response", "http://a.test/")[:-5]
    )
    with pytest.raises(
        PythonException, match="cut.warc.gz: the record at byte 0 is cut off"
    ):
        WebArchive(str(tmp_path)).index(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["warc"]


@pytest.mark.parametrize("size", [1, 7, 10_000])
def test_scan_finds_all_gzip_members_for_any_chunk_size(size):
    members = [
        make_third_party_record("response", f"http://a.test/{n}", b"x" * n)
        for n in range(20)
    ]
    data = b"".join(members)
    records = warc_records.scan(
        data[start : start + size] for start in range(0, len(data), size)
    )
    assert [data[offset : offset + length] for _, offset, length in records] == members


def test_digest_check_fails_only_on_mismatch_with_known_algorithm():
    record = warc_records.Record.unpack(
        make_third_party_record("response", "http://a.test/", b"page")
    )
    assert record.contradicts(f"SHA-1:{warc_records.digest(b'other page')}")
    for declared_digest in (
        None,
        "unknown:00",
        f"md5:{hashlib.md5(b'page').hexdigest()}",
    ):
        assert not record.contradicts(declared_digest)


def test_url_key_reverses_host(spark):
    expected = {
        "https://me@WWW.Blog.Example.org:443/A/b?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "http://example.org:8080": "org,example:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    result_df = create_df(spark, [(url,) for url in expected], URLS_SCHEMA).select(
        "url", url_key(col("url"))
    )
    assert dict(result_df.collect()) == expected
