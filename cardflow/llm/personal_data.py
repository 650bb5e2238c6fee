"""PII detection and redaction by bootstrapping context patterns, using only DataFrame operations.

Identifiers detectable by format serve as seeds. The surrounding words form context patterns, and a
bipartite graph links each pattern to the distinct values it occurs with. A pattern is accepted when
most of its values are of one kind, and its unlabeled values are then assigned that kind. These in
turn provide evidence for more patterns (based on Agichtein and Gravano, "Snowball", 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline_outer,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    upper,
    when,
)

from cardflow.llm import identifiers, spans
from cardflow.llm.frames import left_join_by_key, row_key
from cardflow.llm.identifiers import KNOWN_KIND_DETECTORS
from cardflow.operators.joins import lookup_join
from cardflow.workspace import materialize

CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class ConfidenceConfig:
    """Settings for scoring and accepting context patterns.

    A pattern's confidence is the total confidence of its values of one kind, divided by the sum of
    `prior` and its value count. An unlabeled value is not necessarily a negative example, so it
    counts only as `unknown_weight`. Confidence decays with each hop from the seeds, which limits
    semantic drift.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    prior: float = 1.0


def with_identifiers(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: ConfidenceConfig = ConfidenceConfig(),
) -> DataFrame:
    """Add `identifiers`, an array of (`start`, `end`, `kind`, `learned`, `confidence`) structs.

    Offsets are code points into the full text. Spans are sorted by start, then by
    `KNOWN_KIND_DETECTORS` order. Optional `seeds` (`value`, `kind`) supply examples of kinds with
    no fixed format. Null and empty texts have no identifiers. Duplicate texts add no evidence and
    get the same result.
    """
    mentions = _extract_mentions(docs)
    format_matches = mentions.filter("kind IS NOT NULL")
    all_seeds = format_matches.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    occurrences = mentions.select(explode("patterns").alias("pattern"), "value")
    labeled_values = bootstrap(occurrences, all_seeds, config)

    learned_matches = lookup_join(
        mentions.filter("kind IS NULL").drop("kind"), labeled_values, ["value"]
    )
    matches = format_matches.withColumns(
        {"confidence": lit(1.0), "learned": lit(False)}
    ).unionByName(learned_matches.withColumn("learned", lit(True)))
    precedence = array_position(lit(list(KNOWN_KIND_DETECTORS)), col("kind")).alias(
        "precedence"
    )
    span = struct("start", precedence, "end", "kind", "learned", "confidence")
    sorted_spans = transform(
        sort_array(collect_set(span)), lambda s: s.dropFields("precedence")
    )
    spans_by_doc = materialize(
        matches.groupBy("key").agg(sorted_spans.alias("identifiers")), "identifiers"
    )
    joined = left_join_by_key(docs, row_key(), spans_by_doc)
    return joined.withColumn("identifiers", coalesce("identifiers", array()))


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    config: ConfidenceConfig = ConfidenceConfig(),
) -> DataFrame:
    """Replace each identifier in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping identifiers share one placeholder. All rows, other columns and remaining text are
    preserved, including nulls.
    """
    packed = docs.select(struct("*").alias("row"), "doc_id", "text")
    redacted_text = spans.let(
        spans.merged(col("identifiers")),
        lambda merged_spans: spans.replace(col("text"), merged_spans, _placeholder),
    )
    annotated = with_identifiers(packed, seeds, config)
    return annotated.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def bootstrap(
    occurrences: DataFrame,
    seeds: DataFrame,
    config: ConfidenceConfig = ConfidenceConfig(),
) -> DataFrame:
    """Propagate seed labels over (`pattern`, `value`) rows; return `value`, `kind`, `confidence`.

    Alternates between scoring patterns and values until no new value is labeled. Each step is an
    aggregation or a many-to-one join, so frequent patterns and values do not cause task skew.
    """
    graph = materialize(occurrences.distinct(), "graph")
    unique_seeds = seeds.groupBy("value").agg(F.min("kind").alias("kind"))
    labeled_values = materialize(
        unique_seeds.withColumn("confidence", lit(1.0)), "known"
    )
    while True:
        edges = graph.join(labeled_values, "value", "left")
        unlabeled = edges.filter("kind IS NULL").select("pattern", "value")
        candidates = lookup_join(
            unlabeled, _select_confident_patterns(edges, config), ["pattern"]
        )
        plausible = candidates.filter(
            identifiers.is_plausible_candidate(col("kind"), col("value"))
        )
        best = plausible.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        new_values = materialize(
            best.select("value", "best.kind", "best.confidence"), "found"
        )
        if new_values.isEmpty():
            return labeled_values
        labeled_values = labeled_values.union(new_values)


def _select_confident_patterns(edges: DataFrame, config: ConfidenceConfig) -> DataFrame:
    weight = when(isnull("kind"), config.unknown_weight).otherwise(1.0)
    by_kind = edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), F.sum(weight).alias("weight")
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind"))["kind"].alias("kind"),
        F.round(F.max("support") / (F.sum("weight") + config.prior), 9).alias(
            "confidence"
        ),
    )
    return scored.filter(col("confidence") >= config.min_confidence)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Materialize one row per seed or candidate mention, with its context `patterns`."""
    text = col("text")

    def extract_with_context(encoded: Column) -> Column:
        def add_context(mention: Column) -> Column:
            context_start = greatest(mention["start"] - CONTEXT_CHARACTERS, lit(0))
            before = spans.slice_fixed_width(encoded, context_start, mention["start"])
            after = spans.slice_fixed_width(
                encoded, mention["end"], mention["end"] + CONTEXT_CHARACTERS
            )
            return mention.withField("before", before).withField("after", after)

        return transform(identifiers.mentions(text), add_context)

    mentions = spans.let(spans.encode_fixed_width(text), extract_with_context).alias(
        "found"
    )
    by_doc = docs.filter(identifiers.may_contain_identifier(text)).select(
        row_key().alias("key"), mentions
    )
    # inline_outer stops the optimizer from inferring a filter that would recompute the mentions.
    exploded = by_doc.select("key", inline_outer("found")).filter("start IS NOT NULL")
    with_patterns = exploded.withColumn(
        "patterns", _context_patterns(col("before"), col("after"))
    )
    return materialize(with_patterns.drop("before", "after"), "mentions")


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, previous two, and both neighbors; normalize digits."""

    def word_at(context: Column, position: int) -> Column:
        normalized = regexp_replace(lower(context), "[0-9]+", "0")
        return try_element_at(
            regexp_extract_all(normalized, lit(r"\S+"), 0), lit(position)
        )

    left_unigram = concat(word_at(before, -1), lit(" _"))
    left_bigram = concat(word_at(before, -2), lit(" "), left_unigram)
    return array_compact(
        array(
            left_unigram, left_bigram, concat(left_unigram, lit(" "), word_at(after, 1))
        )
    )


def _placeholder(span: Column) -> Column:
    return concat(lit("<"), upper(span["kind"]), lit(">"))
