"""File layout and compression of topics stored as JSON Lines."""

import gzip
import json

from cardflow.schema import FIELD_NAMES
from cardflow.sources.messages import decode
from cardflow.sources.topics import JsonLinesFolder
from cardflow.streaming.replay import republish
from tests.support import (
    make_payment,
    rows,
    create_transactions_df,
    generate_transactions,
)


def test_message_files_are_compressed_and_capped_by_record_count(spark, tmp_path):
    republish(
        generate_transactions(spark, 60_000).coalesce(1), JsonLinesFolder(str(tmp_path))
    )
    compressed = [path.read_bytes() for path in tmp_path.glob("part-*")]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert sorted(content.count(b"\n") for content in decompressed) == [10_000, 50_000]
    assert sum(map(len, compressed)) < sum(map(len, decompressed)) / 5


def test_plain_and_compressed_files_are_read_together(spark, tmp_path):
    (tmp_path / "earlier.txt").write_text(
        json.dumps(make_payment(user="earlier")) + "\n"
    )
    topic = JsonLinesFolder(str(tmp_path))
    republish(create_transactions_df(spark, [make_payment(user="later")]), topic)
    expected = [
        tuple(make_payment(user=user).values()) for user in ("earlier", "later")
    ]
    assert rows(decode(topic.read(spark)).select(FIELD_NAMES)) == expected
