"""Document quality scoring with a linear model over word unigrams and bigrams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit

from cardflow.llm import logistic
from cardflow.llm.features import HashedNgrams
from cardflow.llm.frames import with_text_metrics
from cardflow.llm.logistic import MAX_EXAMPLES, Ftrl, TextModel

FOLDS = 5
# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% holdout split. Null IDs are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    features: HashedNgrams = HashedNgrams(),
    ftrl_config: Ftrl = Ftrl(),
) -> TextModel:
    """Fit a model to `labels.quality` on up to `max_examples` texts, excluding the holdout."""
    examples = logistic.sample_labelled_examples(
        docs, labels.filter(~is_held_out()), max_examples
    )
    return logistic.fit(examples, features, ftrl_config)


def with_scores(
    docs: DataFrame, model: TextModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= min_score`).

    The score depends only on the full text, so duplicate texts get the same score. Null and empty
    texts get the intercept-only score. No shuffle is required.
    """
    scored = with_text_metrics(
        docs, "text", lambda texts: [model.probabilities(texts)], "score double"
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))
