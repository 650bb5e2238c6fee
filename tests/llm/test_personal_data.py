"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit, size

from cardflow.llm import personal_data, queries
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, create_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + position % 2), 10))
        for position, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_result(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PII_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_rule_based_pii_matches_reference_regexes(spark, sample_rows, folder_of):
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
        "é🙂",
        "(",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "\n",
        "x",
        "+378282246310005",
    ]
    rng = random.Random(1)
    rows = [(-n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1, 600)]
    rows += sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    actual = queries.personal_data_spans(spark, folder_of(documents=rows)).collect()
    assert as_multiset(row[:6] for row in actual) == as_multiset(
        reference_pii_result(*row) for row in rows
    )
    for row in actual:
        rule_spans = [
            span for span in row.spans.split(",") if not span.startswith("identifier")
        ]
        assert (
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest() == row.base_sha256
        )


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 400_000,
        "7" * 400_000,
        "1 " * 200_000,
        "a." * 200_000,
        "é 10.0.0.1 " * 20_000,
    ]
    docs_df = create_df(
        spark, [(n, f"{text} or x@y.org") for n, text in enumerate(texts)]
    )
    counts_df = personal_data.with_identifiers(docs_df).select(
        "doc_id", size("identifiers")
    )
    assert as_multiset(counts_df.collect()) == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 20_001),
    ]


def test_bootstraps_new_identifiers_and_contexts_from_seeds(spark):
    texts = [f"Please call +1 555 010 {1000 + n} today" for n in range(60)]
    texts += [f"Please call 555-{2000 + n} now" for n in range(12)]
    texts += [f"Pager: 555-{2000 + n}" for n in range(12)]
    texts += [f"Badge EMP-{n:05} issued" for n in range(9)]
    texts += [
        f"see {value}" for n in range(8) for value in (f"u{n}@x.org", f"10.0.0.{n}")
    ]
    texts += ["echo 10.9.9.9"] * 50
    eval_texts = [
        "Pager: 555/9999",
        "Badge EMP-77777",
        "see 1.2.3.999",
        "echo 1.2.3.888",
    ]
    eval_texts += ["order 123456789", "Please call abc1def"]
    rows = [*enumerate(texts), *((-1 - n, text) for n, text in enumerate(eval_texts))]
    badges = [(f"EMP-{n:05}", "badge") for n in range(9)] + [
        (None, "badge"),
        ("123456789", None),
    ]
    seeds_df = create_df(
        spark, badges, pa.schema({"value": pa.string(), "kind": pa.string()})
    )

    redacted_df = personal_data.redact(create_df(spark, rows), seeds_df).filter(
        "doc_id < 0"
    )
    redacted_texts = [row.text for row in sorted(redacted_df.collect(), reverse=True)]
    assert redacted_texts == ["Pager: <PHONE>", "Badge <BADGE>", *eval_texts[2:]]


def test_redaction_changes_only_pii_and_uses_no_python_udfs(spark):
    text = "🙂 a@b.org, 10.0.0.1@c.org\nand 4111-1111-1111-1111."
    conflicting_cols = {name: lit(name) for name in ("identifiers", "key", "row")}
    redacted_df = personal_data.redact(
        create_df(spark, [(None, text), *EDGE_CASE_ROWS]).withColumns(conflicting_cols)
    )
    expected = [(None, "🙂 <EMAIL>, <EMAIL>\nand <CARD>."), *EDGE_CASE_ROWS]
    assert as_multiset(redacted_df.collect()) == as_multiset(
        (*row, *conflicting_cols) for row in expected
    )
    assert not re.search(
        "Python|InArrow", redacted_df._jdf.queryExecution().executedPlan().toString()
    )
