"""Historical exchange rates: a daily rate table and point-in-time currency conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from cardflow.functions.aggregates import sums, total
from cardflow.functions.labels import is_clean, is_successful, all_not_null
from cardflow.functions.times import DAY, MICROS_PER_SECOND, month_start, slot, utc_date
from cardflow.operators.timeline import asof_join, forward_fill_days
from cardflow.rates.lookups import reply_rates, resolve_rates
from cardflow.settings import DEFAULT_RATE
from cardflow.transactions import with_event_time
from cardflow.workspace import materialize


def build_daily_rates(replies: DataFrame) -> DataFrame:
    """Return the forward-filled rate and its age for every day from the first lookup to the last.

    The unpartitioned window is safe because its input has only one row per calendar day.
    """
    quote = when(all_not_null("rate"), struct("looked_up_at", "lookup_id", "rate"))
    daily = (
        reply_rates(replies)
        .groupBy(utc_date("looked_up_at").alias("rate_date"))
        .agg(
            count("*").alias("lookups"),
            count("rate").alias("usable"),
            F.max(quote).alias("quote"),
        )
    )
    forward_filled = daily.withColumn(
        "quote", F.max("quote").over(Window.orderBy("rate_date"))
    )
    return forward_fill_days(forward_filled, [], "rate_date").select(
        "rate_date",
        expr("if(observed, lookups, 0) AS lookup_count"),
        expr("if(observed, lookups - usable, 0) AS failed_count"),
        coalesce("quote.rate", lit(DEFAULT_RATE)).alias("rate"),
        datediff("rate_date", utc_date("quote.looked_up_at")).alias("age_days"),
    )


def convert_at_asof_rate(transactions: DataFrame, replies: DataFrame) -> DataFrame:
    """Convert each clean transaction at the latest valid API rate at or before its event time."""
    payments = with_event_time(transactions.filter(is_clean())).select(
        "user", "card", "moment", "amount"
    )
    return _with_asof_rate(payments, replies, salted=True).select(
        "user",
        "card",
        timestamp_seconds("moment").alias("occurred_at"),
        "amount",
        "lookup_id",
        "rate",
        (col("amount") * col("rate")).alias("amount_vnd"),
    )


def compute_monthly_revaluation(
    transactions: DataFrame, replies: DataFrame, fixed_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Total each month's successful payments in VND, at a fixed rate and at their as-of rates.

    Payments are pre-aggregated by second, so rates are looked up per second rather than per row.
    """
    totals_by_second = (
        with_event_time(transactions.filter(is_successful()))
        .groupBy("moment")
        .agg(count("*").alias("transaction_count"), total("amount").alias("sum_usd"))
    )
    return (
        _with_asof_rate(materialize(totals_by_second, "seconds"), replies)
        .withColumn("transaction_date", utc_date(timestamp_seconds("moment")))
        .groupBy(month_start().alias("month_start"))
        .agg(
            *sums("transaction_count", "sum_usd"),
            F.sum(col("sum_usd") * fixed_rate).alias("fixed_vnd"),
            F.sum(col("sum_usd") * col("rate")).alias("dated_vnd"),
            F.sum(col("sum_usd") * (fixed_rate - col("rate"))).alias("overstated_vnd"),
        )
    )


def compute_fallback_errors(replies: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute each fallback source's percentage error against the last known API rate.

    `compared_count` excludes lookups made before the first valid API reply.
    """
    fallbacks = resolve_rates(replies, pages).filter("source <> 'api'")
    timestamped = fallbacks.select(
        "source", "rate", unix_seconds("looked_up_at").alias("moment")
    )
    joined = asof_join(
        materialize(timestamped, "fallbacks"),
        _extract_valid_quotes(replies),
        [],
        "moment",
        DAY,
    )
    error_pct = 100 * (try_divide("rate", "mark.rate") - 1)
    return joined.groupBy("source").agg(
        count("*").alias("lookup_count"),
        count(error_pct).alias("compared_count"),
        avg(error_pct).alias("mean_error"),
        F.max(F.abs(error_pct)).alias("worst_error"),
    )


def _with_asof_rate(
    df: DataFrame, replies: DataFrame, salted: bool = False
) -> DataFrame:
    """Add the `lookup_id` and `rate` as of each row's `moment`, falling back to the default rate."""
    rate = coalesce("mark.rate", lit(DEFAULT_RATE)).alias("rate")
    joined = asof_join(df, _extract_valid_quotes(replies), [], "moment", DAY, salted)
    return joined.select(*df.columns, "mark.lookup_id", rate)


def _extract_valid_quotes(replies: DataFrame) -> DataFrame:
    """Return the valid API rates, with the lookup time rounded up to a whole second as `moment`.

    This leaves at most one candidate rate per second, however many lookups there are.
    """
    return (
        reply_rates(replies)
        .filter(all_not_null("rate"))
        .withColumn("micros", unix_micros("looked_up_at") + (MICROS_PER_SECOND - 1))
        .withColumn("moment", slot("micros", MICROS_PER_SECOND))
        .select("moment", "looked_up_at", "lookup_id", "rate")
    )
