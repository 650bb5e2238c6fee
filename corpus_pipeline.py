"""Five-stage pipeline that builds a training mixture from crawled documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stages process
the full text and ignore columns outside `DOCUMENT_COLUMNS`. Null text is treated as empty, and
other nulls pass through. Repeated rows are handled like any other duplicate, so the second stage
deduplicates them. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from cardflow.llm import (
    decontamination,
    jaccard_join,
    personal_data,
    quality_classifier,
    recipes,
    tables,
)
from cardflow.session import job_session
from cardflow.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled data in `sf_dir` and drop documents it rejects."""
    model = quality_classifier.train(
        tables.documents(spark, sf_dir), tables.labels(spark, sf_dir)
    )
    scored = quality_classifier.with_scores(docs.select(*DOCUMENT_COLUMNS), model)
    return scored.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by benchmark items and remove matching passages from the rest."""
    benchmark = tables.benchmark(spark, sf_dir)
    return _update_char_counts(
        decontamination.decontaminate(docs.select(*DOCUMENT_COLUMNS), benchmark)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (identifying addresses and numbers) with placeholders, keeping all documents."""
    return _update_char_counts(personal_data.redact(docs.select(*DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mixture: one row per sampled document and `epoch`, skipping blank texts."""
    return recipes.build_training_mixture(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder and write the mixture as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args()
    with job_session("corpus pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, keeping the existing value where `text` is null."""
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


if __name__ == "__main__":
    main()
