"""Column expressions for arrays of spans: structs with a zero-based `start` and exclusive `end`.

A long text can contain many spans, so all operations avoid time quadratic in the span count.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, doubling the stride on each pass."""
    passes = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    strides = transform(passes, lambda exponent: F.pow(lit(2), exponent).cast("int"))

    def apply_pass(acc: Column, stride: Column) -> Column:
        def update_element(x: Column, i: Column) -> Column:
            return when(i < stride, x).otherwise(combine(get(acc, i - stride), x))

        return transform(acc, update_element)

    return aggregate(strides, values, apply_pass)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, sorted by start. Other fields come from the first."""

    def merge_spans(max_ends: Column) -> Column:
        indexes = transform(spans, lambda _, i: i)
        group_starts = F.filter(
            indexes,
            lambda i: (i == 0) | (get(spans, i)["start"] > get(max_ends, i - 1)),
        )

        def merge_groups(group_starts: Column) -> Column:
            def build_span(first: Column, group_index: Column) -> Column:
                last = coalesce(get(group_starts, group_index + 1), size(spans)) - 1
                return get(spans, first).withField("end", get(max_ends, last))

            return transform(group_starts, build_span)

        return let(group_starts, merge_groups)

    return let(
        prefix_scan(transform(spans, lambda span: span["end"]), greatest), merge_spans
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so `slice_fixed_width` can index code points without scanning."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points [`start`, `end`) from the output of `encode_fixed_width`."""
    segment = substring(
        encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
    return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted, disjoint code point spans in `text` with `replacement(span)`."""

    def rewrite(encoded: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            return concat(
                slice_fixed_width(encoded, start, span["start"]), replacement(span)
            )

        suffix = slice_fixed_width(encoded, element_at(spans, -1)["end"], length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return when(size(spans) > 0, let(encode_fixed_width(text), rewrite)).otherwise(text)
