"""Test both quality models on held-out rows, and text statistics against a Python reference."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardflow.llm import logistic, quality_classifier, quality_rules, queries, tables
from cardflow.llm.logistic import sigmoid
from tests.llm.corpus import EDGE_CASE_ROWS, as_multiset, create_df, random_words
from tests.support import get_executed_plan

EDGE_CASE_LABELS = [
    (None, 1),
    (9001, 0),
    (9004, 1),
    (9004, 0),
    (9005, None),
    (9003, 7),
    (123456, 1),
]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def reference_statistics(doc_id, text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    sizes = len(words), sum(map(len, words))
    return (
        doc_id,
        *sizes,
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_classifier_is_accurate_on_held_out_rows(spark, sample_rows, folder_of):
    labels = sample_rows("labels", "doc_id", "quality")
    rows = sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    predictions = queries.quality_scores(
        spark, folder_of(documents=rows, labels=labels + EDGE_CASE_LABELS)
    )
    predictions, true_labels = predictions.collect(), dict(labels)
    assert as_multiset(row[:2] for row in predictions) == as_multiset(
        (doc_id, held_out(doc_id)) for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label, min_recall in ((1, 0.98), (0, 0.8)):
        class_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_held_out_labels_do_not_leak_into_sharded_training(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(logistic, "EXAMPLES_PER_SHARD", 150)
    docs_df = tables.documents(spark, sample_dir)
    labels_df = tables.labels(spark, sample_dir)
    flipped_quality = F.abs(
        col("quality") - quality_classifier.is_held_out().cast("int")
    )
    model = quality_classifier.train(docs_df, labels_df)
    retrained_model = quality_classifier.train(
        docs_df.repartition(5), labels_df.withColumn("quality", flipped_quality)
    )
    assert np.count_nonzero(model.weights) > 100
    assert retrained_model.weights == pytest.approx(model.weights)


def test_training_sample_size_is_capped(spark, sample_dir):
    docs_df = tables.documents(spark, sample_dir)
    labels_df = tables.labels(spark, sample_dir)
    assert (
        logistic.sample_labelled_examples(docs_df.union(docs_df), labels_df, 25).count()
        == 25
    )


def test_features_are_batch_independent_and_not_truncated():
    long_text = " ".join(random_words(1, 100_000))
    texts = ["", "a a", "a", "é🙂 b!", long_text, f"{long_text} more"]
    weights = np.random.default_rng(1).normal(size=1 << 18)
    featurize = quality_rules.WORDS_AND_CHARACTERS.rows
    unbatched_scores = [featurize(pa.array([text])).dot(weights)[0] for text in texts]
    assert featurize(pa.array(texts)).dot(weights) == pytest.approx(unbatched_scores)
    assert featurize(pa.array(["a"] * 20_000)).dot(weights) == pytest.approx(
        unbatched_scores[2]
    )
    assert len(set(unbatched_scores)) == len(texts)


def test_quality_verdicts_use_exact_statistics_and_accurate_model(
    spark, sample_rows, folder_of
):
    labels = sample_rows("labels", "doc_id", "quality")
    rows = sample_rows("documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows += [(-1, "a b\n \na b\n \na b\r\n\n"), (-2, "x x x x")]
    rows.append((-3, " ".join(random_words(1, 300_000, 90))))
    train_labels = [
        label for label in labels if not held_out(label[0])
    ] + EDGE_CASE_LABELS
    actual = queries.quality_verdicts(
        spark, folder_of(documents=rows, labels=train_labels)
    ).collect()
    assert as_multiset(row[:7] for row in actual) == as_multiset(
        reference_statistics(*row) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in actual
    )

    held_out_labels = {
        doc_id: quality for doc_id, quality in labels if held_out(doc_id)
    }
    errors = np.array(
        [
            row.probability - held_out_labels[row.doc_id]
            for row in actual
            if row.doc_id in held_out_labels
        ]
    )
    assert np.mean(np.abs(errors) < 0.5) >= 0.95
    assert np.mean(errors**2) <= 0.03


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(20_000) < sigmoid(0.3 * margins - 1)).astype(float)
    assert quality_rules.fit_platt_scaling(margins, labels) == pytest.approx(
        (0.3, -1), abs=0.05
    )
    assert quality_rules.fit_platt_scaling(margins, np.ones(20_000)) == (1, 0)
    assert (
        0
        < quality_rules.fit_platt_scaling(margins[:4000], 1.0 * (margins[:4000] > 0))[0]
        < 100
    )


def test_overwrites_only_output_columns_and_filter_evaluates_udf_once(spark):
    model = logistic.TextModel(quality_rules.WORDS_AND_CHARACTERS, np.zeros(1 << 18))
    conflicting_cols = {
        name: lit("own") for name in ("score", "predicted", "kept", "n_words")
    }
    docs_df = create_df(spark, [(None, None)]).withColumns(conflicting_cols)
    scored_df = quality_classifier.with_scores(docs_df, model).filter("predicted = 1")
    assert scored_df.select(*conflicting_cols).first() == (0.5, 1, "own", "own")
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    checked_df = quality_rules.with_quality_checks(docs_df, model)
    assert checked_df.select(*conflicting_cols).first() == ("own", "own", False, 0)
