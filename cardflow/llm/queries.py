"""Named queries on the text tables: each applies one operator with its production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from cardflow.llm import (
    decontamination,
    jaccard_join,
    personal_data,
    quality_classifier,
    quality_rules,
    recipes,
    spans,
    tables,
)
from cardflow.llm.identifiers import KNOWN_KIND_DETECTORS
from cardflow.llm.main_text import with_main_text
from cardflow.llm.repeated_passages import deduplicate_passages
from cardflow.llm.shingles import Similarity
from cardflow.llm.token_counts import with_token_counts
from cardflow.llm.warc import WebArchive
from cardflow.workspace import new_scratch_path

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NEAR_DUPLICATE_SIMILARITY = Similarity(words=4, percent=85)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    mixture = recipes.build_training_mixture(tables.documents(spark, data_dir))
    return mixture.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "quota"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out for evaluation."""
    docs = tables.documents(spark, data_dir)
    model = quality_classifier.train(docs, tables.labels(spark, data_dir))
    return quality_classifier.with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id",
        quality_classifier.is_held_out().alias("held_out"),
        "score",
        "predicted",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window.

    The tokenizer is loaded from `tokenizer_dir`, or else the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return with_token_counts(docs, path).select(
        "doc_id", _text_bytes(), "n_tokens", over_limit
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, formatted as `kind:start:end`.

    The counts and digest cover only identifiers detected by format. `spans` also includes those
    learned from context, reported with the kind `identifier`.
    """

    def format_spans(matches: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = when(span["learned"], "identifier").otherwise(span["kind"])
            return concat_ws(":", kind, span["start"], span["end"])

        return array_join(transform(matches, format_span), ",")

    def count_matches(kind: str) -> Column:
        kind_matches = F.filter(format_matches, lambda span: span["kind"] == kind)
        return size(kind_matches).cast("bigint").alias(f"n_{kind}")

    format_matches = F.filter("identifiers", lambda span: ~span["learned"])
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return personal_data.with_identifiers(docs).select(
        "doc_id",
        *map(count_matches, KNOWN_KIND_DETECTORS),
        sha2(format_spans(format_matches), 256).alias("base_sha256"),
        format_spans(col("identifiers")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and whether it is contaminated."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return decontamination.with_overlap(docs, tables.benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled pages to a WARC archive and read them back using its index."""
    pages = tables.pages(spark, data_dir)
    archive = WebArchive(new_scratch_path(spark, "archive"))
    archive.write(pages)
    return archive.fetch(pages.select("url")).select(
        "page_id",
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each crawled page as plain text."""
    return with_main_text(tables.pages(spark, data_dir)).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document ID."""
    return jaccard_join.components(
        tables.documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and calibrated model."""
    docs = tables.documents(spark, data_dir)
    model = quality_rules.train(docs, tables.labels(spark, data_dir))
    checked = quality_rules.with_quality_checks(docs.select("doc_id", "text"), model)
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return checked.select("doc_id", *stat_columns, "base_failed", "kept", "probability")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passage deduplication counts and a digest of the remaining bytes."""
    return deduplicate_passages(
        tables.documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _text_bytes(),
        spans.total_length(col("removed")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
