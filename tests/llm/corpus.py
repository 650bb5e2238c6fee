"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Null and empty values, a duplicate row, an ID with two texts, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (None, "a text without an id"),
    (None, None),
    (9004, "The same row twice"),
    (9004, "The same row twice"),
    (9005, "one id"),
    (9005, "two texts"),
    (-9006, "\ufeffÜnï cödé 漢字 🙂 \x00 \xa0 İẞ"),
]


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from row tuples and an Arrow schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def random_words(seed, count, vocabulary=5000):
    """Return `count` words sampled from a vocabulary of the given size."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeiourstln")
    return [
        "w" + str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(count)
    ]


def apply_random_edits(seed, words, num_edits):
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng.random(), rng.randrange(2)
        )
    return words


def as_multiset(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
