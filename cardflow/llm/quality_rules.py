"""Quality filtering with fixed thresholds on text statistics and a calibrated probability."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cardflow.llm import logistic
from cardflow.llm.features import HashedNgrams
from cardflow.llm.frames import with_text_metrics
from cardflow.llm.logistic import MAX_EXAMPLES, Ftrl, TextModel, sigmoid
from cardflow.llm.words import (
    NOT_SPACE,
    Spans,
    Texts,
    byte_class,
    mix64,
    ngrams,
    duplicate_masks,
)

WORDS_AND_CHARACTERS = HashedNgrams(word_sizes=(1, 2), character_sizes=(2, 4))
CALIBRATION_ONE_IN = 5
REPEAT_WINDOW = 3

_SYMBOL = byte_class(rb"[#*$%&|<>]")
_IN_LINE = byte_class(rb"[^\n]")
_STARTS_WORD_CHARACTER = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    features: HashedNgrams = WORDS_AND_CHARACTERS,
    ftrl_config: Ftrl = Ftrl(),
) -> TextModel:
    """Fit a model to `labels.quality` on up to `max_examples` rows, using 20% for calibration."""
    examples = logistic.sample_labelled_examples(docs, labels, max_examples)
    is_calibration = pmod(F.hash("doc_id"), lit(CALIBRATION_ONE_IN)) == 0
    model = logistic.fit(examples.filter(~is_calibration), features, ftrl_config)
    calibration_set = with_text_metrics(
        examples.filter(is_calibration),
        "text",
        lambda texts: [model.margins(texts)],
        "margin double",
    )
    margins, true_labels = calibration_set.select("margin", "label").toArrow().columns
    return model.rescaled(
        *fit_platt_scaling(margins.to_numpy(), true_labels.to_numpy())
    )


def with_quality_checks(
    docs: DataFrame,
    model: TextModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text statistics, the model's `probability` and the filter flags in a single pass.

    Words are split on ASCII whitespace. The statistics and flags are:

    - `n_words`: number of words.
    - `word_chars`: number of code points in those words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated trigram.
    - `base_failed`: whether the text is too short or too repetitive.
    - `kept`: whether it passes the base checks and meets the probability threshold.

    Null text is treated as empty and therefore fails. Duplicate rows get the same result.
    """

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        return [*compute_text_statistics(texts), model.probabilities(texts)]

    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )
    passes_checks = ~base_failed & (col("probability") >= thresholds.min_probability)
    with_metrics = with_text_metrics(docs, "text", compute_metrics, _METRICS_SCHEMA)
    return with_metrics.withColumns({"base_failed": base_failed, "kept": passes_checks})


def compute_text_statistics(values: pa.Array) -> list[np.ndarray]:
    """Count words, word characters, symbols, duplicate lines and repeated words in each text."""
    texts = Texts.of(values)
    words = texts.runs(NOT_SPACE)
    return [
        words.counts(),
        texts.count(_STARTS_WORD_CHARACTER),
        texts.count(_SYMBOL),
        _count_repeated_lines(texts, words),
        _count_repeated_words(texts, words),
    ]


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map margins to calibrated log odds (Platt, 1999).

    Targets are smoothed so the slope stays finite on separable data. Calibration requires both
    classes; if either is missing, the identity transform is returned.
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    if n_pos == 0 or n_neg == 0:
        return 1.0, 0.0
    targets = labels * (n_pos + 1) / (n_pos + 2) + (1 - labels) / (n_neg + 2)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian so that updates never overshoot, unlike Newton steps.
    inv_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    coefficients, delta = np.zeros(2), np.ones(2)
    while np.abs(delta).max() > 1e-8:
        delta = inv_hessian_bound @ (
            inputs.T @ (targets - sigmoid(inputs @ coefficients))
        )
        coefficients += delta
    return float(coefficients[0]), float(coefficients[1])


def _count_repeated_lines(texts: Texts, words: Spans) -> np.ndarray:
    lines = texts.runs(_IN_LINE)
    rows = lines.rows()
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    _, is_extra_copy = duplicate_masks(texts.hashes(lines) ^ mix64(mix64(rows)))
    return np.bincount(rows[is_extra_copy & has_words], minlength=len(texts))


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    rows = words.rows()
    ngram_hashes, ngram_starts = ngrams(texts.hashes(words), rows, REPEAT_WINDOW)
    is_repeated, _ = duplicate_masks(
        ngram_hashes + rows[ngram_starts].astype(np.uint64)
    )
    covered = np.zeros(len(rows), np.bool_)
    for offset in range(REPEAT_WINDOW):
        covered[ngram_starts[is_repeated] + offset] = True
    return np.bincount(rows[covered], minlength=len(texts))
