"""Fraud analyses exposed as named queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.fraud import cards, hot_spots, network, profiles, rules
from cardflow.schema import with_history_names
from cardflow.sources.tables import history


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's peak 1-hour transaction count and peak 24-hour spend."""
    return with_history_names(cards.compute_velocity(history(spark, data_dir)))


def card_state_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in person in two states within two hours, a sign of card cloning."""
    return with_history_names(cards.detect_state_hops(history(spark, data_dir)))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equal charges minutes apart for the same card and merchant, with the excess amount."""
    return with_history_names(cards.detect_double_charges(history(spark, data_dir)))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase in the previous 60 days, if any."""
    return with_history_names(cards.match_refunds(history(spark, data_dir)))


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large payments that follow a small test charge on the same card within a day."""
    return with_history_names(cards.detect_card_testing(history(spark, data_dir)))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's fraud sessions with their time range, merchant count and loss."""
    return with_history_names(cards.sessionize_fraud(history(spark, data_dir)))


def card_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features per card and active day, using only earlier days."""
    return with_history_names(profiles.build_daily_profiles(history(spark, data_dir)))


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by their fraud rate's Wilson lower bound, which discounts small samples."""
    return hot_spots.rank_merchants(history(spark, data_dir))


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly compromised merchants, used by several cards just before their first fraud."""
    return hot_spots.find_compromise_points(history(spark, data_dir))


def fraud_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a state's fraud count exceeds three times its trailing daily mean."""
    return hot_spots.detect_spike_days(history(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the large-amount, high-volume and error rules against the fraud labels."""
    return rules.backtest(history(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group defrauded cards into rings connected by shared merchants."""
    return with_history_names(network.rings(history(spark, data_dir)))


def fraud_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag merchants in the 2-core of the fraud graph, which excludes one-off fraud."""
    return network.dense_core(history(spark, data_dir))


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each card to a defrauded card via same-day use at small merchants."""
    return with_history_names(network.exposure_hops(history(spark, data_dir)))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card by propagating risk from defrauded cards through shared merchants."""
    return with_history_names(network.propagate_risk(history(spark, data_dir)))


def fraud_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of defrauded cards and merchants, down-weighting large chains."""
    return with_history_names(network.communities(history(spark, data_dir)))


def approx_similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant pairs with similar card sets (possible fronts), with no false negatives."""
    return network.similar_merchants(history(spark, data_dir))
