"""Fraud patterns in the transaction history of individual cards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    size,
    struct,
    timestamp_seconds,
    trim,
    upper,
    when,
)

from cardflow.functions.aggregates import total
from cardflow.functions.labels import (
    has_error,
    is_fraud,
    is_labelled,
    is_successful,
    all_not_null,
)
from cardflow.functions.money import purchase_amount
from cardflow.functions.times import DAY, HOUR, MINUTE
from cardflow.operators.joins import lookup_join, bloom_filter_rows
from cardflow.operators.timeline import (
    asof_join,
    aggregate_into_spans,
    split_into_overlapping_blocks,
    trailing_sum,
    with_session,
)
from cardflow.schema import CARD_KEYS
from cardflow.settings import BIG_AMOUNT_VND
from cardflow.transactions import with_event_time
from cardflow.workspace import materialize

IN_PERSON_CHANNELS = ("Chip", "Swipe")


def compute_velocity(transactions: DataFrame) -> DataFrame:
    """Compute each card's peak 1h transaction count, when it first occurred, and peak 24h spend."""
    per_second = (
        _card_events(transactions, is_labelled())
        .groupBy(*CARD_KEYS, "moment")
        .agg(count("*").alias("n"), total(purchase_amount()).alias("usd"))
    )
    block_window = Window.partitionBy(*CARD_KEYS, "block").orderBy("moment")
    rolling_metrics = {
        "count_1h": trailing_sum("n", block_window, HOUR),
        "usd_24h": trailing_sum("usd", block_window, DAY),
    }
    return (
        split_into_overlapping_blocks(per_second, "moment", DAY)
        .withColumns(rolling_metrics)
        .filter("is_own")
        .groupBy(CARD_KEYS)
        .agg(
            F.max("count_1h").alias("peak_count_1h"),
            expr("timestamp_seconds(min(struct(-count_1h, moment)).moment) AS peak_at"),
            F.max("usd_24h").alias("peak_usd_24h"),
        )
    )


def detect_state_hops(transactions: DataFrame, max_gap: int = 2 * HOUR) -> DataFrame:
    """Find consecutive in-person uses of a card in different states within `max_gap` seconds."""
    is_in_person = is_labelled() & col("use_chip").isin(*IN_PERSON_CHANNELS)
    visits = (
        _card_events(transactions, is_in_person & all_not_null("merchant_state"))
        .select(*CARD_KEYS, "moment", upper(trim("merchant_state")).alias("state"))
        .distinct()
    )
    block_window = Window.partitionBy(*CARD_KEYS, "block").orderBy("moment", "state")
    return (
        split_into_overlapping_blocks(visits, "moment", max_gap)
        .withColumn("previous", lag(struct("moment", "state")).over(block_window))
        .filter(
            f"is_own AND previous.state <> state AND moment - previous.moment <= {max_gap}"
        )
        .selectExpr(
            *CARD_KEYS,
            "timestamp_seconds(previous.moment) AS from_at",
            "previous.state AS from_state",
            "timestamp_seconds(moment) AS to_at",
            "state AS to_state",
            "moment - previous.moment AS gap_seconds",
        )
    )


def detect_double_charges(
    transactions: DataFrame, max_gap: int = 5 * MINUTE
) -> DataFrame:
    """Find runs of equal charges per card and merchant, with gaps of at most `max_gap` seconds.

    Rows with the same timestamp are duplicate records and count as one charge. Most charges have
    no repeat in their time block and are filtered out after the first shuffle. Each timestamp set
    is bounded by the number of seconds in a block, regardless of the card's row count.
    """
    charge_keys = [*CARD_KEYS, "merchant_name", "amount"]
    purchases = _merchant_payments(transactions.filter("amount > 0"))
    repeated = (
        split_into_overlapping_blocks(purchases, "moment", max_gap)
        .groupBy("block", *charge_keys)
        .agg(collect_set("moment").alias("moments"))
        .filter(size("moments") > 1)
        .select(*charge_keys, explode("moments").alias("moment"))
    )
    spans = aggregate_into_spans(
        repeated, charge_keys, "moment", max_gap, size(collect_set("moment")).alias("n")
    )
    return (
        with_session(spans, charge_keys, max_gap)
        .groupBy(*charge_keys, "session")
        .agg(
            *_time_range_columns("first_at", "last_at"),
            F.sum("n").alias("charge_count"),
        )
        .filter("charge_count > 1")
        .withColumn("excess_usd", expr("amount * (charge_count - 1)"))
        .drop("session")
    )


def match_refunds(transactions: DataFrame, lookback: int = 60 * DAY) -> DataFrame:
    """Match each refund to the latest prior purchase with the same card, merchant and amount.

    `purchase_at` is null if there is no match within `lookback` seconds. The refunds and the few
    candidate purchases are materialized first, so only those rows are shuffled and sorted.
    """
    join_keys = [*CARD_KEYS, "merchant_name", "price"]
    payments = _merchant_payments(transactions).withColumn("price", F.abs("amount"))
    refunds = materialize(
        payments.filter("amount < 0").select(*join_keys, "moment"), "refunds"
    )
    purchases = payments.filter("amount > 0").select(*join_keys, "moment")
    prefiltered = bloom_filter_rows(purchases, refunds, join_keys).distinct()
    candidates = lookup_join(
        prefiltered, refunds.select(join_keys).distinct(), join_keys, "left_semi"
    )
    candidates = materialize(candidates, "purchases")
    matched = asof_join(refunds, candidates, join_keys, "moment", DAY, salted=True)
    purchase_time = when(
        col("moment") - col("mark.moment") <= lookback, col("mark.moment")
    )
    return matched.select(
        *CARD_KEYS,
        "merchant_name",
        timestamp_seconds("moment").alias("refund_at"),
        (-col("price")).alias("amount"),
        timestamp_seconds(purchase_time).alias("purchase_at"),
    )


def detect_card_testing(
    transactions: DataFrame,
    max_probe_usd: float = 2.0,
    threshold_vnd: float = BIG_AMOUNT_VND,
    lookback: int = DAY,
) -> DataFrame:
    """Find large payments made up to `lookback` seconds after a small approved charge on the card.

    Fraudsters test a stolen card with a small charge (a probe) first. Each large payment is matched
    to the latest probe strictly before it. Fraud labels are only passed through to the output, so
    this can run before they are available.
    """
    is_probe = (col("amount") > 0) & (col("amount") <= max_probe_usd) & ~has_error()
    is_large = col("amount_vnd") > threshold_vnd
    columns = [
        *CARD_KEYS,
        "moment",
        "merchant_name",
        "amount",
        "amount_vnd",
        "errors",
        "is_fraud",
    ]
    events = materialize(
        _card_events(transactions, is_probe | is_large).select(columns), "events"
    )
    # Shift probes forward one second so the as-of join only matches strictly earlier ones.
    probes = events.filter(is_probe).selectExpr(
        *CARD_KEYS, "moment + 1 AS moment", "amount"
    )
    return (
        asof_join(
            events.filter(is_large), probes, CARD_KEYS, "moment", DAY, salted=True
        )
        .filter(col("moment") - col("mark.moment") < lookback)
        .select(
            *CARD_KEYS,
            timestamp_seconds(col("mark.moment") - 1).alias("probe_at"),
            col("mark.amount").alias("probe_usd"),
            timestamp_seconds("moment").alias("paid_at"),
            "amount",
            "merchant_name",
            "is_fraud",
        )
    )


def sessionize_fraud(transactions: DataFrame, max_gap: int = 72 * HOUR) -> DataFrame:
    """Group each card's fraud transactions into sessions, splitting at gaps over `max_gap` seconds.

    Only purchases without errors count towards the loss.
    """
    fraud_events = _card_events(transactions, is_fraud())
    metrics = [
        count("*").alias("n"),
        total(when(~has_error(), purchase_amount())).alias("loss"),
    ]
    merchant_spans = aggregate_into_spans(
        fraud_events, [*CARD_KEYS, "merchant_name"], "moment", max_gap, *metrics
    )
    merchant_spans = materialize(merchant_spans, "fraud-visits")
    card_spans = merchant_spans.groupBy(*CARD_KEYS, "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    sessions = with_session(card_spans, CARD_KEYS, max_gap).select(
        *CARD_KEYS, "slot", "session"
    )
    return (
        lookup_join(merchant_spans, sessions, [*CARD_KEYS, "slot"])
        .groupBy(*CARD_KEYS, "session")
        .agg(
            *_time_range_columns("started_at", "ended_at"),
            F.sum("n").alias("fraud_count"),
            count_distinct("merchant_name").alias("merchant_count"),
            F.sum("loss").alias("loss_usd"),
        )
        .drop("session")
    )


def _card_events(transactions: DataFrame, condition: Column) -> DataFrame:
    return with_event_time(transactions.filter(condition & all_not_null(*CARD_KEYS)))


def _merchant_payments(transactions: DataFrame) -> DataFrame:
    return _card_events(transactions, is_successful() & all_not_null("merchant_name"))


def _time_range_columns(start_alias: str, end_alias: str) -> list[Column]:
    return [
        timestamp_seconds(F.min("first")).alias(start_alias),
        timestamp_seconds(F.max("last")).alias(end_alias),
    ]
