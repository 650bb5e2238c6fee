"""Logistic regression on hashed n-grams, trained by follow-the-regularised-leader updates.

The update is FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Each epoch trains on shards of the examples in parallel and averages their optimiser states.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, lit, pmod, xxhash64

from cardflow.llm.features import HashedNgrams, SparseRows
from cardflow.llm.frames import slices_by_bytes
from cardflow.workspace import materialize

MAX_EXAMPLES = 20_000
EXAMPLES_PER_SHARD = 1_250


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-feature learning rate `alpha / (beta + sqrt(sum(gradient ** 2)))`."""

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.01
    epochs: int = 3

    def weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        """Return weights minimising the regularised loss so far; L1 zeroes out weak features."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0.0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(
        self,
        grad_sums: np.ndarray,
        sq_grad_sums: np.ndarray,
        rows: SparseRows,
        labels: np.ndarray,
    ) -> None:
        """Update the adjusted gradient sums and the squared gradient sums in place, row by row."""
        for (start, stop), label in zip(pairwise(rows.bounds), labels, strict=True):
            features = rows.features[start:stop]
            values = rows.values[start:stop]
            old_sq = sq_grad_sums[features]
            weights = self.weights(grad_sums[features], old_sq)
            grad = (sigmoid((weights * values).sum()) - label) * values
            new_sq = old_sq + grad * grad
            grad_sums[features] += (
                grad - (np.sqrt(new_sq) - np.sqrt(old_sq)) / self.alpha * weights
            )
            sq_grad_sums[features] = new_sq


@dataclass(frozen=True)
class TextModel:
    """Linear classifier with one weight per hashed feature, so its size is corpus-independent."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        return self.ngrams.rows(texts).dot(self.weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return sigmoid(self.margins(texts))

    def rescaled(self, slope: float, intercept: float) -> "TextModel":
        """Return a model whose margins are `slope * margin + intercept`."""
        weights = self.weights * slope
        weights[0] += intercept
        return TextModel(self.ngrams, weights)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a sample of at most `max_examples` rows of `doc_id`, full `text` and `label`.

    Rows are sampled by a hash of the id. Labels with a null id, or whose `quality` is neither 0
    nor 1, are ignored. Multiple labels for an id are averaged; of multiple texts, the first in sort
    order is used. Null texts become empty strings.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    sample = mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "label")
    return materialize(examples.agg(F.min("text").alias("text")), "examples")


def fit(
    examples: DataFrame, ngrams: HashedNgrams, settings: Ftrl = Ftrl()
) -> TextModel:
    """Train a model on the output of `sample_labelled_examples`.

    With no examples, all weights are 0 and every text scores 0.5.
    """
    state = np.zeros((2, 1 << ngrams.bits))
    num_shards = -(-examples.count() // EXAMPLES_PER_SHARD)
    for epoch in range(settings.epochs if num_shards else 0):
        shuffled = examples.withColumn("turn", xxhash64("doc_id", lit(epoch)))
        sharded = shuffled.withColumn("shard", pmod("turn", lit(num_shards)))
        state = (
            state + _sum_shard_updates(sharded, state, ngrams, settings) / num_shards
        )
    return TextModel(ngrams, settings.weights(*state))


def _sum_shard_updates(
    sharded: DataFrame, state: np.ndarray, ngrams: HashedNgrams, settings: Ftrl
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        local_state = state.copy()
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        for chunk in slices_by_bytes(texts):
            settings.learn(*local_state, ngrams.rows(texts[chunk]), labels[chunk])
        updated_features = np.flatnonzero((local_state != state).any(axis=0))
        grad_delta, sq_grad_delta = (local_state - state)[:, updated_features]
        return pa.table(
            {"feature": updated_features, "pull": grad_delta, "square": sq_grad_delta}
        )

    deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, pull double, square double"
    )
    feature_ids, *sums = (
        deltas.groupBy("feature").sum("pull", "square").toArrow().columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, feature_ids.to_numpy()] = [column.to_numpy() for column in sums]
    return total_delta
