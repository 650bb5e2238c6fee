"""Column expressions that detect known identifier formats and candidates to classify by context.

All patterns run in linear time without recursion, even on very long digit sequences.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cardflow.llm.spans import let, prefix_scan

MIN_CANDIDATE_LENGTH = 6
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Patterns for possible identifiers of unknown kind.
_CANDIDATE_PATTERNS = (
    # Obfuscated email address: name [at] host [dot] org
    r"[A-Za-z0-9._-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    # Colon-separated hexadecimal groups.
    r"[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){2,7}+",
    # Groups of digits.
    r"[+(]{0,2}[0-9]++(?![A-Za-z_@])(?:[ ()./-]{1,2}[0-9]++(?![A-Za-z_@]))*+",
    # Any other token with a digit or an at sign.
    r"[A-Za-z._%+-]*+[0-9@](?:[._%+@-]*+[A-Za-z0-9]++)*+",
)
_CANDIDATE = rf"(?<![A-Za-z0-9._%+@-])(?:{'|'.join(_CANDIDATE_PATTERNS)})"
# Identifiers are expected to contain at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@\[(]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card_number(digits: Column) -> Column:
        total = aggregate(
            transform(split(reverse(digits), ""), luhn_term), lit(0), _sum
        )
        return when(length(digits).between(14, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _sum(total: Column, term: Column) -> Column:
    return total + term


# Regex and validator for each identifier kind that can be detected by format alone.
KNOWN_KIND_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda value: lit(True)),
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, _is_phone),
}


def may_contain_identifier(text: Column) -> Column:
    """Check whether `text` could contain an identifier, as a cheap prefilter for `mentions`."""
    return text.rlike(_PREFILTER_PATTERN)


def mentions(text: Column) -> Column:
    """Extract identifiers as (`start`, `end`, `kind`, `value`) structs, sorted by `start`.

    Offsets are in code points. Each known kind uses leftmost, non-overlapping matching, and matches
    that fail validation are dropped. Candidates have a null kind and never overlap another mention.
    """
    known_matches = [
        _matches(text, kind, *detector)
        for kind, detector in KNOWN_KIND_DETECTORS.items()
    ]
    candidates = _matches(
        text, None, _CANDIDATE, lambda v: length(v) >= MIN_CANDIDATE_LENGTH
    )

    def drop_overlapping_candidates(matches: Column) -> Column:
        def filter_matches(running_max_end: Column) -> Column:
            def should_keep(mention: Column, i: Column) -> Column:
                overlaps_previous = get(running_max_end, i - 1) > mention["start"]
                overlaps_next = get(matches, i + 1)["start"] < mention["end"]
                return mention["kind"].isNotNull() | ~(
                    overlaps_previous | overlaps_next
                ).eqNullSafe(True)

            return F.filter(matches, should_keep)

        return let(prefix_scan(matches["end"], greatest), filter_matches)

    return let(
        sort_array(concat(*known_matches, candidates)), drop_overlapping_candidates
    )


def is_plausible_candidate(kind: Column, value: Column) -> Column:
    """Check a candidate against the minimum format rules for `kind`. Kinds without rules pass."""
    return (
        when(kind == "email", value.rlike(r"@|[\[(]at[\])]"))
        .when(kind == "ip", value.rlike("[.:]"))
        .when(
            kind.isin("card", "phone"),
            length(_extract_digits(value)) >= MIN_CANDIDATE_LENGTH,
        )
        .otherwise(True)
    )


def _matches(
    text: Column, kind: str | None, pattern: str, validator: Callable[[Column], Column]
) -> Column:
    """Return validated regex matches, with offsets from prefix sums of gap and match lengths."""

    def build_mention(value: Column, end: Column) -> Column:
        return struct(end - length(value), end, lit(kind).cast("string"), value)

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        matches = zip_with(
            values,
            let(segment_lengths, lambda lengths: prefix_scan(lengths, add)),
            build_mention,
        )
        return when(size(values) > 0, matches.cast(_MENTIONS_SCHEMA)).otherwise(array())

    matches = let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
    return F.filter(matches, lambda mention: validator(mention["value"]))
