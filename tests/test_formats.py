"""Test message, raw CSV and CSV export formats. All malformed input is synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, datetime

import pytest

from cardflow.quality.feed import profile_payload_keys
from cardflow.rates.lookups import reply_rates
from cardflow.schema import FIELD_NAMES
from cardflow.sources import csv_files
from cardflow.sources.messages import decode, decode_leniently, encode, may_contain
from cardflow.sources.topics import KafkaTopic
from tests.support import (
    assert_rows_equal,
    create_df,
    message,
    make_payment,
    rows,
    table,
    create_transactions_df,
)

CSV_LINE = "1,0,2003,3,3,12:00,$10.00,Chip,Corner Shop,Springfield,AA,1000.0,5000,,No"


def make_edge_case_payments(alphabet, count=400):
    """Build payments with short random strings from `alphabet`, plus one with null fields."""
    rng = random.Random(1)
    fields = ["user", "merchant_name", "zip", "errors", "is_fraud"]
    return [make_payment(user=None, amount=None, is_fraud=None)] + [
        make_payment(
            **{
                name: "".join(rng.choices(alphabet, k=rng.randrange(5)))
                for name in fields
            }
        )
        for _ in range(count)
    ]


def decode_payloads(spark, payloads, *columns):
    messages_df = table(
        spark, "topic_messages", [message(i, p) for i, p in enumerate(payloads)]
    )
    return [row[1:] for row in rows(decode(messages_df).select("msg_offset", *columns))]


def create_csv_lines_df(spark, lines):
    records = [
        {"file_name": "f", "line_no": i, "line_text": line}
        for i, line in enumerate(lines)
    ]
    return table(spark, "csv_lines", records)


def test_decode_requires_single_complete_utf8_json_object(spark):
    unreadable = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"42",
            b'""',
            b'"text"',
            b"[]",
            b'[{"user": 1}]',
            b"garbage",
        ),
        *(
            b'{"user": 1',
            b'{"user": 1,}',
            b'{"user": 1} x',
            b'{"user": 1}}',
            b'{"user": 1}]}',
        ),
        *(
            b'{"user": 1}{"user": 2}',
            b'{"user": 1},{"user": 2}',
            b"{'user': 1}",
            b'{"user": 01}',
        ),
        *(
            b'{"user": "\xff"}',
            b'{"user": "a\nb"}',
            b'{"user": 1, "year": "\\x"}',
            b'{"user": 1.}',
        ),
        *(
            b'{"is_fraud":"No"}],"x":[{"b":2}',
            b'{"is_fraud":"No"}],"_closed":true} junk',
        ),
        *(
            b'{"amount":+INF,"is_fraud":"No"}',
            b'{"amount": -Infinity}',
            b'{"x": [-INF]}',
        ),
    ]
    assert decode_payloads(spark, unreadable, "readable", "user") == [
        (False, None)
    ] * len(unreadable)
    readable = [
        b"{}",
        b' {\n"USER": 1} ',
        b'{"amount": NaN}',
        b'{"other": {"user": 1}}',
    ]
    readable.append(b'{"note": "\\" +INF, Infinity"}')
    assert decode_payloads(spark, readable, "readable", "user") == [(True, None)] * len(
        readable
    )


@pytest.mark.parametrize(
    "layout",
    [
        '{"zip" : %s}',
        '{"zip": %s, "mcc": 1}',
        '{"zip":0,"zip":%s,"mcc":1}',
        '{"zip": 4703.0, "zip" : %s, "mcc": 1}',
        '{"zip": %s, "nested": {"zip": 4703.0, "mcc": 1}}',
    ],
)
def test_string_fields_preserve_raw_json_literals(spark, layout):
    literals = [
        "417",
        "4703.0",
        "4703.50",
        "12345678.0",
        "1e3",
        "-0",
        "true",
        "NaN",
        "[1,2]",
    ]
    literals += ["0", "4703.00", "0.0001", "1e999", "0.1234567890123456789", "9" * 30]
    payloads = [(layout % literal).encode() for literal in literals]
    assert decode_payloads(spark, payloads, "zip") == [
        (literal,) for literal in literals
    ]


def test_nested_fields_preserve_their_types(spark):
    nested = ['{"user":417}', '{"year":"2004","zip":1.50,"day":""}']
    payloads = [
        f'{{"merchant_name":{value},"year":"2004"}}'.encode() for value in nested
    ]
    assert decode_payloads(spark, payloads, "merchant_name", "year") == [
        (value, None) for value in nested
    ]


def test_rate_response_requires_single_complete_json_object(spark):
    valid = '{"rates":{"VND":25000}}'
    bodies = [
        valid,
        valid + '],"x":[{}',
        valid + '],"_closed":true} junk',
        valid[:-1] + ',"x":+INF}',
    ]
    lookups = [{"lookup_id": i, "body": body} for i, body in enumerate(bodies)]
    responses_df = table(spark, "rate_replies", lookups)
    assert [row[-1] for row in rows(reply_rates(responses_df))] == [
        25000.0,
        None,
        None,
        None,
    ]


def test_lenient_decode_normalizes_only_case_spaces_and_quoted_dates(spark):
    expected = {
        '{"USER": 4.50, "Year": "0007", "IS_FRAUD": " yES ", "amount": 2}': (
            "4.50",
            7,
            2.0,
            "Yes",
        ),
        '{"user":"a","User":"b","year":1,"YEAR":" 2","amount":"2"}': (
            "b",
            None,
            None,
            None,
        ),
        '{"year": "1234567890", "is_fraud": "no\\t", "x": {"USER": 1}}': (
            None,
            None,
            None,
            "no\t",
        ),
        '{"user":{"YEAR":"1"},"year":-3,"\u0130S_FRAUD": "No"}': (
            '{"YEAR":"1"}',
            -3,
            None,
            None,
        ),
        '{"user": "cut", "is_fraud": "no"': (None, None, None, None),
    }
    messages_df = table(
        spark,
        "topic_messages",
        [message(n, t.encode()) for n, t in enumerate(expected)],
    )
    result_df = decode_leniently(messages_df).select(
        "msg_offset", "user", "year", "amount", "is_fraud"
    )
    assert [row[1:] for row in rows(result_df)] == list(expected.values())


def test_invalid_number_becomes_null_without_affecting_other_fields(spark):
    expected = {
        '"year": 2004, "amount": 3': (2004, 3.0),
        '"year": "2004", "amount": "3.5"': (None, None),
        '"year": "\\u0032004", "amount": NaN': (None, None),
        '"year": 2004.0, "amount": 1e999': (None, None),
        '"year": 2147483648, "amount": true': (None, None),
        '"year": [2004], "amount": {"amount": 1}': (None, None),
        '"year": 1, "year": 2, "amount": 1, "amount": "1"': (2, None),
        '"year": "x", "year": -7, "amount": 1, "amount": null': (-7, None),
        '"\\u0079ear": 2004, "amount": 0.1234567890123456789': (
            2004,
            0.1234567890123456789,
        ),
    }
    payloads = [f'{{{fields}, "user": "u"}}'.encode() for fields in expected]
    result = decode_payloads(spark, payloads, "year", "amount", "user")
    assert result == [(*numbers, "u") for numbers in expected.values()]


def test_decode_matches_stdlib_json_on_fuzzed_payloads(spark):
    class Number(str):
        """A JSON number stored as its original literal text."""

    def reference_decode(text):
        try:
            parsed = json.loads(
                text, parse_int=Number, parse_float=Number, parse_constant=Number
            )
        except ValueError:
            return False, None, None, None, None
        year, amount = (
            v if isinstance(v, Number) else "" for v in map(parsed.get, keys[2:4])
        )
        year = (
            int(year) if year.lstrip("-").isdigit() and abs(int(year)) < 2**31 else None
        )
        amount = float(amount) if math.isfinite(float(amount or "nan")) else None
        return True, parsed.get("user"), parsed.get("zip"), year, amount

    rng = random.Random(8)
    keys = ["user", "zip", "year", "amount", "ZIP", "note"]
    values = ["7", "-0", "4703.0", "4703.10", "2e3", "3000000000", "NaN", "null"]
    values += ['""', '"7"', '"4703.0"', '"NaN"', '"a\\"zip\\": 1.50,"', '"\\u0037"']
    texts = []
    for _ in range(3000):
        colon, comma = rng.choice([": ", ":", " :\t"]), rng.choice([", ", ",", " ,"])
        pairs = (
            f'"{key}"{colon}{rng.choice(values)}' for key in rng.choices(keys, k=3)
        )
        text = "{" + comma.join(pairs) + "}"
        drop_index = rng.randrange(4 * len(text))
        texts.append(text[:drop_index] + text[drop_index + 1 :])
    result = decode_payloads(
        spark, [text.encode() for text in texts], "readable", *keys[:4]
    )
    assert dict(zip(texts, result)) == {text: reference_decode(text) for text in texts}


def test_encode_decode_round_trip(spark):
    alphabet = ['"', "\\", "\n", "\r", " ", "é", "😀", "\0", '"zip": 1', '"year": "']
    payments = make_edge_case_payments(alphabet)
    encoded_df = encode(create_transactions_df(spark, payments))
    expected = [tuple(payment.values()) for payment in payments]
    texts = [text for (text,) in rows(encoded_df)]
    assert all(
        list(json.loads(text)) == FIELD_NAMES and "\n" not in text for text in texts
    )
    assert_rows_equal([tuple(json.loads(text).values()) for text in texts], expected)
    assert_rows_equal(
        rows(decode(encoded_df.toDF("payload")).select(FIELD_NAMES)), expected
    )


def test_payload_prefilter_handles_unicode_escapes(spark):
    labels = ['"Yes"', '"\\u0059es"', '"Y\\u0065\\u0073"', '"No"']
    messages = [
        message(i, f'{{"is_fraud": {label}}}'.encode())
        for i, label in enumerate(labels)
    ]
    filtered_df = decode(
        table(spark, "topic_messages", messages).filter(may_contain("Yes"))
    )
    assert rows(filtered_df.select("is_fraud")) == [("Yes",)] * 3


def test_key_profile_distinguishes_wrong_case_from_unknown_keys(spark):
    payloads = [
        b'{"user": 1, "user": 2, "Amount": NaN}',
        b'{"trace": {"zip": 1}}',
        b'{"mcc": 1} x',
    ]
    messages_df = table(
        spark, "topic_messages", [message(i, p) for i, p in enumerate(payloads)]
    )
    assert rows(
        profile_payload_keys(messages_df).select("key", "status", "message_count")
    ) == [
        ("Amount", "wrong_case", 1),
        ("trace", "unknown", 1),
        ("user", "known", 1),
    ]


def test_csv_parser_classifies_lines(spark):
    expected = {
        CSV_LINE: "accepted",
        CSV_LINE.replace("2003,3,3", '"2003",02,31'): "accepted",
        CSV_LINE.replace("Corner Shop", '"Corner, ""The"" Shop"'): "accepted",
        CSV_LINE.replace("Corner Shop", '12" Pizza'): "accepted",
        "#" + CSV_LINE: "accepted",
        ",,1,1,999999999,,,,,,,,,,": "accepted",
        "": "skipped",
        csv_files.HEADER: "skipped",
        " ": "bad_shape",
        CSV_LINE + ",": "bad_shape",
        CSV_LINE.removesuffix(",No"): "bad_shape",
        CSV_LINE.replace("No", '"No'): "bad_shape",
        CSV_LINE.replace(
            "Corner Shop,Springfield", '"Corner Shop,Springfield"'
        ): "bad_shape",
        csv_files.HEADER.lower(): "bad_number",
        "," * 14: "bad_number",
        **{
            CSV_LINE.replace("2003", year): "bad_number"
            for year in (" 2003", "-1", "2O03", "1" * 10)
        },
    }
    result_df = csv_files.parse(create_csv_lines_df(spark, expected)).select(
        "line_text", "verdict"
    )
    assert dict(rows(result_df)) == expected


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parses_stdlib_csv_writer_output(spark, quoting):
    payments = make_edge_case_payments(['"', ",", " ", "\t", "\\", "é", "#", "a"])
    buffer = io.StringIO()
    csv.DictWriter(buffer, FIELD_NAMES, quoting=quoting, lineterminator="\n").writerows(
        payments
    )
    expected = [
        tuple(None if v == "" else v for v in payment.values()) for payment in payments
    ]
    assert_rows_equal(
        rows(
            csv_files.accepted(
                create_csv_lines_df(spark, buffer.getvalue().splitlines())
            )
        ),
        expected,
    )


def test_read_lines_handles_crlf_and_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{csv_files.HEADER}\r\n{CSV_LINE}\r\n".encode("utf-8-sig")
    )
    parsed_df = csv_files.parse(csv_files.read_lines(spark, str(tmp_path)))
    actual = rows(parsed_df.select("file_name", "verdict"))
    assert actual == [("a.csv", "accepted"), ("a.csv", "skipped")]


def test_kafka_options_and_offsets(spark):
    topic = KafkaTopic("broker.example:9092", "payments", max_messages=500)
    assert topic.source_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    sent_at = datetime(2004, 1, 1, tzinfo=UTC)
    same_offset_rows = [(partition, 7, sent_at, b"{}") for partition in (0, 1)]
    records_df = create_df(spark, "partition offset timestamp value", same_offset_rows)
    assert rows(topic.as_messages(records_df).select("msg_offset")) == [
        (7,),
        (2**48 + 7,),
    ]
