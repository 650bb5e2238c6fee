"""Strict parsing of JSON objects."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    from_json,
    get,
    lit,
    transform,
    when,
)

# Randomly generated so that producers cannot predict it or include it in a payload.
SENTINEL_FIELD = f"_{uuid.uuid4().hex[-15:]}"

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_malformed"}
# Allowing NaN also allows several infinity literals. Detect them by a capital I outside a string.
_BARE_INFINITY = r'^(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'


def parse_strict_object(text: Column, schema: str) -> Column:
    """Parse `text` with `schema` into a single-element array.

    Returns null unless `text` is exactly one complete JSON object; unquoted NaN values are allowed.
    `from_json` alone ignores trailing content, so the text is wrapped in an envelope where it must
    be followed immediately by a sentinel that the input cannot forge.

    Unpack the result with `inline` or `explode`. Catalyst cannot push filters through those, so
    each text is parsed once instead of being reparsed for every predicate on its fields.
    """
    has_infinity = (text.contains("INF") | text.contains("Infinity")) & text.rlike(
        _BARE_INFINITY
    )
    payload = when(~has_infinity, text)
    envelope = from_json(
        concat(
            lit(f'{{"{SENTINEL_FIELD}":['),
            payload,
            lit(f',{{"{SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{SENTINEL_FIELD} array<struct<{schema}, {SENTINEL_FIELD} boolean>>, _malformed string",
        _OPTIONS,
    )
    return flatten(transform(array(envelope), _unwrap_envelope))


def _unwrap_envelope(envelope: Column) -> Column:
    elements = envelope[SENTINEL_FIELD]
    is_valid = envelope["_malformed"].isNull() & get(elements, 1)[SENTINEL_FIELD]
    payload = get(elements, 0)
    return when(
        is_valid & payload.isNotNull(), array(payload.dropFields(SENTINEL_FIELD))
    )
