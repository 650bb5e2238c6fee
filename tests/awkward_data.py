"""Generate small random tables with a high density of edge cases.

All data is synthetic, including the deliberately malformed CSV lines and payloads. Keys have low
cardinality and are skewed, with a third of the rows on one card. The intervals between events
fall on or just either side of the thresholds that the jobs use.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from cardflow.schema import FIELDS
from cardflow.sources.csv_files import HEADER
from tests.support import TABLE_SCHEMAS, make_payment

HOUR, DAY = 3600, 86400
BOUNDARY_SECONDS = [
    300,
    600,
    1800,
    HOUR,
    2 * HOUR,
    DAY,
    3 * DAY,
    6 * DAY,
    7 * DAY,
    30 * DAY,
    60 * DAY,
]
AMOUNTS = [20.0, 20.0, 20.0, -20.0, 5.25, 0.0, 192.3, 192.31, 900.0, None, float("nan")]
MERCHANTS = [
    "Café",
    "Café",
    " CAFÉ ",
    'Joe\'s, "Best"',
    "商店 #1",
    "😀",
    "￠",
    "",
    None,
]
STATES = ["AA", "AA", "aa ", "BB", "Far Away", None]


def generate_tables(seed=7):
    """Return rows for each of the five tables, keyed by table name."""
    rng = random.Random(seed)
    history = [
        fields
        for start in (
            datetime(2002, 8, 25),
            datetime(2003, 9, 1),
            datetime(2003, 12, 19),
        )
        for _, fields in _events(rng, start, 30)
    ]
    history += _generate_compromised_cards()
    feed = _events(rng, datetime(2004, 1, 17), 25) + _events(
        rng, datetime(2004, 2, 27), 25
    )
    replayed = [
        fields | {"is_fraud": rng.choice(["No", "Yes"])} for fields in history[::40]
    ]
    history += _generate_card_testing_charges()
    return {
        "card_transactions": [
            {f.history_name: row[f.name] for f in FIELDS} for row in history
        ],
        "topic_messages": _generate_messages(
            rng, feed + [(datetime(2004, 1, 15), f) for f in replayed]
        ),
        "csv_lines": _generate_csv_lines(rng, [fields for _, fields in feed]),
        "rate_replies": _generate_lookup_responses(rng),
        "rate_pages": _generate_pages(rng),
    }


def write_tables(folder, rows_by_table):
    """Write each table to `folder` as Parquet and return the path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _events(rng, start, num_sequences):
    """Return (event time, fields) pairs for sequences of similar transactions."""
    events = []
    for _ in range(num_sequences):
        event_time = start + timedelta(seconds=rng.randrange(2 * DAY))
        base_fields = _fields(rng)
        for _ in range(12):
            boundary = rng.choice(
                BOUNDARY_SECONDS[: rng.choice([2, 5, len(BOUNDARY_SECONDS)])]
            )
            event_time += timedelta(
                seconds=rng.choice(
                    [0, 1, boundary - 1, boundary, boundary, boundary + 1]
                )
            )
            overrides = {
                key: value for key, value in _fields(rng).items() if rng.random() < 0.15
            }
            outcome = {
                "errors": rng.choice([None] * 8 + ["", " ", "Low", "PIN, Low,,PIN"])
            }
            event = (
                event_time,
                base_fields
                | overrides
                | outcome
                | _random_time_string(rng, event_time),
            )
            events += [event] * rng.choice([1] * 9 + [3])
    return events


def _generate_compromised_cards():
    """Generate cards used at one merchant from 31 days before to one day after their only fraud."""
    fraud_day = datetime(2003, 5, 31)
    return [
        row
        for days in (-1, 0, 1, 2, 30, 31)
        for row in (
            make_payment(
                f"{fraud_day - timedelta(days):%Y-%m-%d}", user="victim", card=str(days)
            ),
            make_payment(
                f"{fraud_day:%Y-%m-%d}", user="victim", card=str(days), is_fraud="Yes"
            ),
        )
    ]


def _generate_card_testing_charges():
    """Generate small charges per card, plus a large one from just before to just over a day later."""
    start = datetime(2003, 6, 10, 23, 59, 59)
    small_charges = [
        {"amount": 1.0},
        {"amount": 1.5},
        {"amount": 2.0, "errors": ""},
        {"amount": 2.01},
    ]
    return [
        make_payment(
            str(start + timedelta(seconds=delay)),
            user="tried",
            card=str(large_charge_delay),
            **overrides,
        )
        for large_charge_delay in (-1, 0, 1, DAY, DAY + 1)
        for delay, overrides in [
            *((0, charge) for charge in small_charges),
            (large_charge_delay, {"amount": 900.0}),
        ]
    ]


def _fields(rng):
    cards = [("417", "0")] * 3 + [("417", "1"), ("41", "70"), ("", ""), ("2", None)]
    user, card = rng.choice(cards)
    return {
        "user": rng.choice([user] * 8 + [None, str(rng.randrange(20))]),
        "card": card,
        "amount": rng.choice(AMOUNTS),
        "use_chip": rng.choice(["Chip", "Chip", "Swipe", "Online", None]),
        "merchant_name": rng.choice(MERCHANTS + [f"Shop {rng.randrange(40)}"] * 3),
        "merchant_city": rng.choice(["Twin", "twin", "ONLINE", None]),
        "merchant_state": rng.choice(STATES),
        "zip": rng.choice(["4703.0", None]),
        "mcc": rng.choice(["5000", "7000", None]),
        "is_fraud": rng.choice(["No"] * 12 + ["Yes"] * 4 + ["no", "No ", None]),
    }


def _random_time_string(rng, event_time):
    time = (
        f"{event_time.hour}:{event_time:%M}"
        if event_time.second == 0
        else f"{event_time:%H:%M:%S}"
    )
    time_fields = {
        "year": event_time.year,
        "month": event_time.month,
        "day": event_time.day,
        "time": time,
    }
    edge_cases = [{"month": 2, "day": 31}, {"month": 13}, {"year": 999}, {"day": None}]
    edge_cases += [
        {"time": time} for time in ("24:00", "6:21", "06:21", "noon", "", None)
    ]
    return time_fields | rng.choice(edge_cases) if rng.random() < 0.08 else time_fields


def _generate_messages(rng, events):
    malformed_payloads = [
        None,
        b"",
        b"[]",
        b"42",
        b'{"user": 1, "is_fraud": "No"',
        b'{"user": "\xff"}',
    ]
    lags = [
        0,
        0,
        0,
        0.5,
        -30,
        -40 * DAY,
        HOUR,
        HOUR + 0.001,
        DAY,
        DAY + 0.001,
        20 * DAY,
    ]
    messages = [
        (event_time, json.dumps(row, ensure_ascii=rng.random() < 0.5).encode())
        for event_time, row in events
    ]
    messages += [
        (event_time, payload)
        for (event_time, _), payload in zip(events, malformed_payloads)
    ]
    rng.shuffle(messages)
    return [
        {
            "msg_offset": 3 * position,
            "arrived_at": event_time.replace(tzinfo=UTC)
            + timedelta(seconds=rng.choice(lags + [0] * 20)),
            "payload": payload,
        }
        for position, (event_time, payload) in enumerate(messages)
    ]


def _generate_csv_lines(rng, transactions):
    files = {
        "a.csv": [],
        "b b.csv": ["", HEADER],
        "c.csv": ["1,2,3", '1,"open'],
        "header.csv": [],
    }
    for fields in transactions:
        amount = rng.choice(["${:,.2f}", " $ {}\t", "{}", "{} USD"]).format(
            fields["amount"] or 0
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            amount if field.name == "amount" else fields[field.name] for field in FIELDS
        )
        file_name = rng.choice(["a.csv", "a.csv", "b b.csv", "c.csv"])
        files[file_name].append(buffer.getvalue() + rng.choice([""] * 30 + [","]))
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate([HEADER, *lines])
    ]


def _generate_lookup_responses(rng):
    bodies = [
        '{"rates": {"VND": %d.5}}',
        '{"rates": {"VND": "%d"}}',
        '{"rates": {"vnd": %d}}',
    ]
    bodies += ['{"rates": {"VND": "2,%d"}}', '{"rates": {"VND": %d}', "<html>%d</html>"]
    start = datetime(2002, 8, 27, tzinfo=UTC)
    return [
        {
            "lookup_id": lookup_id,
            "looked_up_at": start
            + timedelta(25 * rng.randrange(20), seconds=rng.randrange(2)),
            "body": rng.choice(bodies) % (25000 + lookup_id) if lookup_id % 9 else None,
        }
        for lookup_id in range(60)
    ]


def _generate_pages(rng):
    html_rows = [
        "<tr><td>USD</td><td>Dollars &amp; cents</td><td>1</td><td>2</td><td>25,100.50</td></tr>",
        "<tr><td> usd </td><td>Dollar</td><td>1</td><td>2</td><td>\n<b>24,900</b></td></tr>",
        "<tr><td>USD</td><td>Dollar</td><td>-</td><td>-</td><td>-</td></tr>",
        "<tr><td>EUR</td><td>Euro</td><td>1</td><td>2</td><td>27,000</td><td>extra</td></tr>",
        "<tr><td>USD</td><td>short</td></tr>",
    ]
    pages = [{"lookup_id": 0, "html": None}]
    for lookup_id in range(5, 65):
        css_class = rng.choice(
            ["table-responsive", "a table-responsive b", "table-responsive-sm"]
        )
        body = "".join(rng.choices(html_rows, k=rng.randrange(4)))
        html = f'<table class="{css_class}"><thead>{html_rows[0]}</thead><tbody>{body}</tbody></table>'
        pages += [{"lookup_id": lookup_id, "html": html}] * rng.choice([1, 2])
    return pages
