"""Named queries that run the models over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardflow.functions.labels import is_labelled
from cardflow.models import monitoring, scorecard
from cardflow.models.anomaly import with_anomaly_score
from cardflow.models.clusters import cluster_users
from cardflow.models.forecast import forecast_daily_volume
from cardflow.models.rule_mining import mine_top_rules
from cardflow.schema import TRANSACTION_COLUMNS, with_history_names
from cardflow.settings import PROCESS_DATE
from cardflow.sources.messages import decode
from cardflow.sources.tables import history, messages
from cardflow.workspace import new_scratch_path

# The fraud model is trained on rows before this date; the rest form the holdout set.
SCORING_START = date(2003, 10, 1)

_DISPLAY_COLUMNS = [
    "user",
    "card",
    "transaction_date",
    "time",
    "amount",
    "merchant_name",
    "is_fraud",
]


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fraud model, then return fraud probabilities for the holdout set."""
    model, holdout = _train_with_time_split(spark, data_dir)
    model.save(new_scratch_path(spark, "fraud-model"))
    return _select_display_columns(model.score(holdout))


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-scoring holdout transactions, each with its top three contributing features."""
    model, holdout = _train_with_time_split(spark, data_dir)
    return _select_display_columns(model.explain(holdout))


def fraud_score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much holdout fraud the model catches at each review budget."""
    model, holdout = _train_with_time_split(spark, data_dir)
    return monitoring.compute_cumulative_gains(model.score(holdout))


def fraud_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most precise rules of up to three features, with their holdout performance."""
    return mine_top_rules(history(spark, data_dir), SCORING_START)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature between the history and the feed."""
    feed = decode(messages(spark, data_dir)).filter("readable")
    return monitoring.compute_feature_drift(history(spark, data_dir), feed)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction deviates from its user's behaviour, without using labels."""
    return _select_display_columns(with_anomaly_score(history(spark, data_dir)))


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into five clusters by purchase amount, online share and time of day."""
    return with_history_names(cluster_users(history(spark, data_dir)))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual payments per state for the two weeks after the process date."""
    return forecast_daily_volume(history(spark, data_dir), PROCESS_DATE)


def _train_with_time_split(
    spark: SparkSession, data_dir: str
) -> tuple[scorecard.Scorecard, DataFrame]:
    labelled = history(spark, data_dir).filter(is_labelled())
    is_holdout = col("transaction_date") >= SCORING_START
    return scorecard.train(labelled.filter(~is_holdout)), labelled.filter(is_holdout)


def _select_display_columns(scored: DataFrame) -> DataFrame:
    """Select the columns that identify a transaction, followed by the model's output columns."""
    model_cols = [
        column for column in scored.columns if column not in TRANSACTION_COLUMNS
    ]
    return with_history_names(scored.select(*_DISPLAY_COLUMNS, *model_cols))
