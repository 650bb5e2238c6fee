"""Point-in-time card features, computed only from transactions before each active day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    lag,
    lead,
    lit,
    try_divide,
    unix_date,
    when,
)

from cardflow.functions.aggregates import sums, total
from cardflow.functions.labels import is_labelled, all_not_null
from cardflow.functions.money import purchase_amount
from cardflow.operators.joins import MAX_SALTS, ROWS_PER_SALT, with_global_aggregates
from cardflow.schema import CARD_KEYS
from cardflow.workspace import materialize

WEEK_DAYS = 7
MONTH_DAYS = 30

_DAILY_METRICS = ("n", "errors", "purchases", "usd", "enters", "leaves")


def build_daily_profiles(transactions: DataFrame) -> DataFrame:
    """Build features over the preceding 7 and 30 days for each card and active day.

    Rows for a non-skewed card are shuffled once and processed by a single task. Skewed cards are
    pre-aggregated so each window partition has at most one row per calendar day. Rows per card
    are counted eagerly to detect skew.
    """
    skewed_cards = broadcast(_find_skewed_cards(transactions))
    events = transactions.filter(
        is_labelled() & all_not_null(*CARD_KEYS, "transaction_date")
    ).select(
        *CARD_KEYS,
        "merchant_name",
        unix_date("transaction_date").alias("day"),
        "errors",
        "amount",
    )
    non_skewed_daily = _aggregate_daily_by_window(
        events.join(skewed_cards, CARD_KEYS, "left_anti")
    )
    skewed_daily = _aggregate_daily_by_group(
        events.join(skewed_cards, CARD_KEYS, "left_semi")
    )
    return _compute_rolling_profiles(non_skewed_daily).unionByName(
        _compute_rolling_profiles(skewed_daily)
    )


def _find_skewed_cards(transactions: DataFrame) -> DataFrame:
    """Find cards with too many rows for one task. There are always fewer than `MAX_SALTS`."""
    card_counts = (
        transactions.filter(all_not_null(*CARD_KEYS))
        .groupBy(CARD_KEYS)
        .agg(count("*").alias("n"))
    )
    is_skewed = f"n > greatest({ROWS_PER_SALT}, all_rows div {MAX_SALTS})"
    skewed_cards = with_global_aggregates(card_counts, all_rows=F.sum("n")).filter(
        is_skewed
    )
    return materialize(skewed_cards.select(CARD_KEYS), "busy-cards")


def _aggregate_daily_by_window(events: DataFrame) -> DataFrame:
    """Aggregate like `_aggregate_daily_by_group`, but with one shuffle and each card in one task.

    The task already sorts the rows, so window sums avoid the hash tables a groupBy would need.
    """
    merchant_window = Window.partitionBy(*CARD_KEYS, "merchant_name").orderBy("day")
    card_window = Window.partitionBy(*CARD_KEYS).orderBy("day")
    # Sum USD per merchant and day, then per day, so rounding matches the skewed-card path.
    merchant_day_usd = F.sum(purchase_amount()).over(merchant_window.rangeBetween(0, 0))
    metrics = {
        "n": lit(1),
        "errors": all_not_null("errors").cast("int"),
        "purchases": purchase_amount().isNotNull().cast("int"),
        "usd": when(_is_first_row_of_day(merchant_window), merchant_day_usd),
    }
    daily_totals = {
        metric: F.sum(metric).over(card_window.rangeBetween(0, 0))
        for metric in _DAILY_METRICS
    }
    return (
        events.repartition(*CARD_KEYS)
        .withColumns(metrics | _merchant_window_flags())
        .withColumns(daily_totals | {"opens_day": _is_first_row_of_day(card_window)})
        .filter("opens_day")
        .select(*CARD_KEYS, "day", *_DAILY_METRICS)
    )


def _is_first_row_of_day(window: WindowSpec) -> Column:
    return ~lag("day").over(window).eqNullSafe(col("day"))


def _aggregate_daily_by_group(events: DataFrame) -> DataFrame:
    """Aggregate `_DAILY_METRICS` per card and `day`, spreading each card's rows across tasks."""
    visits = events.groupBy(*CARD_KEYS, "merchant_name", "day").agg(
        count("*").alias("n"),
        count("errors").alias("errors"),
        count(purchase_amount()).alias("purchases"),
        total(purchase_amount()).alias("usd"),
    )
    return (
        visits.withColumns(_merchant_window_flags())
        .groupBy(*CARD_KEYS, "day")
        .agg(*sums(*_DAILY_METRICS))
    )


def _merchant_window_flags() -> dict[str, Column]:
    """Build 0/1 `enters` and `leaves` flags for a rolling distinct merchant count without sets.

    A merchant enters the window on a visit with no other in the previous `MONTH_DAYS` days. It
    leaves `MONTH_DAYS` days after a visit unless the card is used there again in that period.
    """
    merchant_window = Window.partitionBy(*CARD_KEYS, "merchant_name").orderBy("day")
    day = col("day")
    gaps = {
        "enters": day - lag(day).over(merchant_window),
        "leaves": lead(day).over(merchant_window) - day,
    }
    return {
        name: (
            all_not_null("merchant_name") & coalesce(gap > MONTH_DAYS, lit(True))
        ).cast("int")
        for name, gap in gaps.items()
    }


def _compute_rolling_profiles(daily_metrics: DataFrame) -> DataFrame:
    """Compute rolling features from one row of `_DAILY_METRICS` per card and `day`."""
    card_window = Window.partitionBy(*CARD_KEYS).orderBy("day")

    def prior_total(metric: str, offset_days: int = 0) -> Column:
        prior_window = card_window.rangeBetween(
            Window.unboundedPreceding, -offset_days - 1
        )
        return coalesce(F.sum(metric).over(prior_window), lit(0))

    def rolling_sum(metric: str, days: int) -> Column:
        return prior_total(metric) - prior_total(metric, days)

    # Sum USD directly over each window, since subtracting running totals would lose precision.
    rolling_usd = F.sum("usd").over(card_window.rangeBetween(-MONTH_DAYS, -1))
    return daily_metrics.select(
        *CARD_KEYS,
        date_from_unix_date("day").alias("transaction_date"),
        rolling_sum("n", WEEK_DAYS).alias("count_7d"),
        rolling_sum("n", MONTH_DAYS).alias("count_30d"),
        rolling_sum("errors", MONTH_DAYS).alias("error_count_30d"),
        (prior_total("enters") - prior_total("leaves", MONTH_DAYS)).alias(
            "merchant_count_30d"
        ),
        try_divide(rolling_usd, rolling_sum("purchases", MONTH_DAYS)).alias(
            "mean_usd_30d"
        ),
        (col("day") - lag("day").over(card_window)).alias("idle_days"),
    )
