"""A fraud scorecard: logistic regression on transaction features and the merchant's fraud rate.

Scoring is stateless, so the same model serves batch and streaming input. Each feature contributes
additive points to the log-odds, which makes the score explainable.
"""

import json
import math
from collections import defaultdict
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    exp,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    try_element_at,
)
from pyspark.sql.types import StructType

from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.labels import is_fraud, is_labelled
from cardflow.models.merchant_records import (
    MERCHANT_STATS_SCHEMA,
    merchant_records,
    with_merchant_fraud_bin,
)
from cardflow.models.traits import FREE_TEXT_FEATURES, build_transaction_features
from cardflow.operators.joins import lookup_join
from cardflow.operators.ranking import with_running_totals
from cardflow.sources.literals import create_literal_df
from cardflow.workspace import materialize

# L2 regularisation strength, expressed as an equivalent number of rows.
PRIOR_STRENGTH = 2.0

_POINTS_SCHEMA = "trait string, value string, points double"


@dataclass(frozen=True)
class Weights:
    """Log-odds `points`, mean-centred per feature, for the features with a fixed set of values."""

    base_rate: float
    intercept: float
    points: dict[str, dict[str, float]]

    def points_for(self, feature: str, value: Column) -> Column:
        """Look up the points for a feature value, defaulting to 0 if it was unseen in training."""
        points_map = from_json(
            lit(json.dumps(self.points.get(feature, {}))), "map<string, double>"
        )
        return coalesce(try_element_at(points_map, value), lit(0.0))


@dataclass(frozen=True)
class Scorecard:
    """A trained model: in-memory `weights`, plus the `text_points` and `merchants` lookup tables.

    Free-text features have unbounded cardinality, so their points are looked up with a join.
    """

    weights: Weights
    text_points: DataFrame
    merchants: DataFrame

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add `score`, the probability of fraud, to a batch or a stream."""
        return self._assess(transactions).select(*transactions.columns, "score")

    def explain(
        self, transactions: DataFrame, min_lift: float = 10.0, num_reasons: int = 3
    ) -> DataFrame:
        """Return transactions with fraud odds at least `min_lift` times the base odds, with reasons.

        Adds `score`, plus `reason_<i>` and its odds multiplier `odds_factor_<i>` for the top
        `num_reasons` features. Trailing pairs are null when fewer features raise the score.
        """
        min_odds = min_lift * self.weights.base_rate / (1 - self.weights.base_rate)
        risk_factors = F.filter("reasons", lambda entry: entry["odds_factor"] > 1)
        reason_cols = (
            get("reasons", index)[field].alias(f"{field}_{index + 1}")
            for index in range(num_reasons)
            for field in ("reason", "odds_factor")
        )
        return (
            self._assess(transactions)
            .filter(col("score") >= min_odds / (1 + min_odds))
            .withColumn("reasons", sort_array(risk_factors, asc=False))
            .select(*transactions.columns, "score", *reason_cols)
        )

    def save(self, folder: str) -> None:
        """Write the tables as Parquet and the weights as JSON, overwriting any existing model."""
        self.text_points.write.parquet(f"{folder}/points", mode="overwrite")
        self.merchants.write.parquet(f"{folder}/merchants", mode="overwrite")
        json_rows = [(json.dumps(asdict(self.weights)),)]
        weights_df = create_literal_df(
            self.merchants.sparkSession, ["value"], json_rows
        )
        weights_df.write.mode("overwrite").text(f"{folder}/weights")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorecard":
        """Load the model saved in `folder`."""
        weights = Weights(
            **json.loads(spark.read.text(f"{folder}/weights").first().value)
        )
        text_points = spark.read.schema(_POINTS_SCHEMA).parquet(f"{folder}/points")
        return cls(
            weights,
            text_points,
            spark.read.schema(MERCHANT_STATS_SCHEMA).parquet(f"{folder}/merchants"),
        )

    def _assess(self, transactions: DataFrame) -> DataFrame:
        """Add `score` and a `reasons` array with each feature's `odds_factor` and `reason`."""
        features_df = _with_features(
            with_merchant_fraud_bin(transactions, self.merchants)
        )
        log_odds = lit(self.weights.intercept)
        reasons = []
        for feature in _get_feature_names(features_df):
            value = col("traits")[feature]
            if feature in FREE_TEXT_FEATURES:
                points_lookup = self.text_points.filter(col("trait") == feature)
                points_lookup = points_lookup.selectExpr(
                    f"value AS _{feature}", f"points AS _{feature}_points"
                )
                features_df = features_df.join(
                    points_lookup, value == col(f"_{feature}"), "left"
                )
                points = coalesce(f"_{feature}_points", lit(0.0))
            else:
                points = self.weights.points_for(feature, value)
            reason = concat(lit(f"{feature}: "), value)
            reasons.append(
                struct(exp(points).alias("odds_factor"), reason.alias("reason"))
            )
            log_odds += points
        score = 1 / (1 + exp(-log_odds))
        return features_df.withColumns({"score": score, "reasons": array(*reasons)})


def train(transactions: DataFrame) -> Scorecard:
    """Fit a scorecard to all labelled transactions.

    Rows with identical features and label are aggregated into one weighted example. The fit is the
    same, but the solver iterates over a table whose size does not grow with the input row count.
    """
    labelled = transactions.filter(is_labelled())
    merchant_stats = materialize(merchant_records(labelled), "merchant-records")
    features_df = _with_features(
        with_merchant_fraud_bin(labelled, merchant_stats, training=True)
    )
    feature_names = _get_feature_names(features_df)
    examples = (
        features_df.select("traits.*", is_fraud().cast("double").alias("label"))
        .groupBy(*feature_names, "label")
        .agg(count("*").alias("n"))
        .withColumn("example", monotonically_increasing_id())
    )
    return Scorecard(
        *_fit_weights(materialize(examples, "examples"), feature_names),
        merchant_stats.drop("folds"),
    )


def _fit_weights(
    examples: DataFrame, feature_names: list[str]
) -> tuple[Weights, DataFrame]:
    """Fit weights and free-text points to examples with an ID, features, `label` and count `n`."""
    spark = examples.sparkSession
    row_count, fraud_count = examples.selectExpr("sum(n)", "sum(n * label)").first()
    base_rate = ((fraud_count or 0) + 1) / ((row_count or 0) + 2)
    if not fraud_count or fraud_count == row_count:
        empty_points = spark.read.schema(_POINTS_SCHEMA).parquet()
        return (
            Weights(base_rate, math.log(base_rate / (1 - base_rate)), {}),
            empty_points,
        )

    unpivoted = examples.unpivot(
        ["example", "label", "n"], feature_names, "trait", "value"
    )
    frequencies = unpivoted.groupBy("trait", "value").agg(
        (F.sum("n") / row_count).alias("share")
    )
    indexed = with_running_totals(
        frequencies.withColumn("one", lit(1)), ["trait", "value"], ["one"]
    )
    vocabulary = materialize(
        indexed.selectExpr(*frequencies.columns, "one_before AS index"), "values"
    )
    encoded = (
        lookup_join(unpivoted, vocabulary, ["trait", "value"])
        .groupBy("example", "label", "n")
        .agg(
            _one_hot_encode(
                sort_array(collect_list("index")), vocabulary.count()
            ).alias("features")
        )
    )
    model = LogisticRegression(
        weightCol="n",
        regParam=PRIOR_STRENGTH / row_count,
        standardization=False,
        tol=1e-4,
    ).fit(materialize(encoded, "encoded"))

    coefficients = model.coefficients.toArray()
    coefficients_df = spark.createDataFrame(
        pa.table({"index": range(len(coefficients)), "raw": coefficients})
    )
    value_coefficients = materialize(
        vocabulary.join(coefficients_df, "index"), "coefficients"
    )
    mean_by_feature = dict(
        value_coefficients.groupBy("trait").agg(expr("sum(raw * share)")).collect()
    )
    mean_map = create_map(
        *(lit(item) for pair in mean_by_feature.items() for item in pair)
    )
    centred = col("raw") - mean_map[col("trait")]
    points = value_coefficients.select("trait", "value", centred.alias("points"))

    is_free_text = col("trait").isin(*FREE_TEXT_FEATURES)
    fixed_value_points = defaultdict(dict)
    for feature, value, value_points in points.filter(~is_free_text).collect():
        fixed_value_points[feature][value] = value_points
    weights = Weights(
        base_rate,
        model.intercept + sum(mean_by_feature.values()),
        dict(fixed_value_points),
    )
    return weights, points.filter(is_free_text)


def _one_hot_encode(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at the sorted `indices`, parsing it from VectorUDT JSON."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _with_features(df: DataFrame) -> DataFrame:
    features = build_transaction_features() | {"merchant": col("merchant_record")}
    feature_struct = struct(*(column.alias(name) for name, column in features.items()))
    return df.withColumn("traits", evaluate_once(feature_struct))


def _get_feature_names(features_df: DataFrame) -> list[str]:
    return features_df.schema["traits"].dataType.names
