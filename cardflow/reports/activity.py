"""User activity reports: rolling volume, flag changes, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    lag,
    lit,
    months_between,
    unix_date,
    when,
)

from cardflow.functions.aggregates import total
from cardflow.functions.labels import is_clean, is_successful, all_not_null
from cardflow.functions.times import month_start
from cardflow.operators.joins import salted_join
from cardflow.operators.ranking import compute_value_ranks
from cardflow.operators.timeline import trailing_days_window
from cardflow.reports.standard import USER_FLAGS, user_days, user_figures, user_flags
from cardflow.settings import HIGH_VOLUME_COUNT, HIGH_VOLUME_DAYS
from cardflow.workspace import materialize

NUM_SCORE_BINS = 5

# Maps each RFM score to the per-user metric it ranks; higher is better for all three.
_RFM_SCORE_COLUMNS = {
    "recency_score": "last_day",
    "frequency_score": "transaction_count",
    "spend_score": "sum_usd",
}


def with_rolling_count(
    transactions: DataFrame, days: int = HIGH_VOLUME_DAYS
) -> DataFrame:
    """Add the user's payment count over the trailing `days` days to each clean transaction.

    The window runs over daily per-user aggregates, which are then joined back to the transactions.
    """
    join_keys = ["user", "transaction_date"]
    columns = ["user", "card", "transaction_date", "time", "amount_vnd"]
    clean_df = transactions.filter(is_clean() & all_not_null(*join_keys)).select(
        columns
    )
    daily_df = clean_df.groupBy(join_keys).agg(
        count("*").alias("row_count"), count("amount_vnd").alias("payment_count")
    )
    rolling_count = F.sum("payment_count").over(trailing_days_window(["user"], days))
    counts_df = daily_df.select(
        *join_keys, "row_count", rolling_count.alias("transactions_in_7d")
    )
    joined_df = salted_join(
        clean_df, materialize(counts_df, "weekly-counts"), join_keys, "row_count"
    )
    return joined_df.select(*columns, "transactions_in_7d")


def find_high_volume_periods(
    transactions: DataFrame,
    days: int = HIGH_VOLUME_DAYS,
    min_count: int = HIGH_VOLUME_COUNT,
) -> DataFrame:
    """Find contiguous date ranges where a user's rolling payment count is at least `min_count`.

    The count covers the trailing `days` days. It changes only when payments enter or leave the
    window, so only those dates are evaluated.
    """
    daily_df = (
        transactions.filter(
            is_clean() & all_not_null("user", "transaction_date", "amount")
        )
        .groupBy("user", "transaction_date")
        .agg(count("*").alias("n"))
    )
    deltas_df = daily_df.repartition("user").selectExpr(
        "`user`",
        f"stack(2, transaction_date, n, date_add(transaction_date, {days}), -n) AS (day, change)",
    )
    user_window = Window.partitionBy("user").orderBy("day")
    rolling_counts_df = deltas_df.withColumn("level", F.sum("change").over(user_window))
    is_high = col("level") >= min_count
    was_high = lag(is_high, default=False).over(user_window)
    period_start = when(is_high & ~col("was_high"), col("day"))
    # Each period consists of its high-volume rows plus the first row back below the threshold.
    return (
        rolling_counts_df.withColumn("was_high", was_high)
        .filter(is_high | col("was_high"))
        .withColumn("start_date", F.max(period_start).over(user_window))
        .groupBy("user", "start_date")
        .agg(
            date_sub(F.max("day"), 1).alias("end_date"),
            F.max("level").alias("peak_count"),
        )
    )


def detect_flag_changes(transactions: DataFrame, since: date) -> DataFrame:
    """Return the user report flags that were 'raised' or 'cleared' by activity after `since`.

    Each daily run overwrites the report, so the report alone cannot show changes. Flags based on
    the average can also change for inactive users. Both snapshots are computed from one scan.
    """
    daily_df = materialize(user_days(transactions), "user-days")

    def get_active_flags(user_days_df: DataFrame, weight: int) -> DataFrame:
        flags_df = user_flags(user_figures(user_days_df)).unpivot(
            "user", list(USER_FLAGS), "flag", "is_set"
        )
        return flags_df.filter("is_set").select(
            "user", "flag", lit(weight).alias("weight")
        )

    return (
        get_active_flags(daily_df, 1)
        .unionByName(
            get_active_flags(daily_df.filter(col("transaction_date") <= since), -1)
        )
        .groupBy("user", "flag")
        .agg(F.sum("weight").alias("balance"))
        .filter("balance <> 0")
        .selectExpr("`user`", "flag", "if(balance > 0, 'raised', 'cleared') AS change")
    )


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first payment."""
    user_months_df = (
        _filter_dated_payments(transactions)
        .select("user", month_start().alias("month"))
        .distinct()
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts_df = (
        user_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    cohorts_df = counts_df.withColumn("cohort_users", cohort_size)
    return cohorts_df.withColumn("retention", expr("active_users / cohort_users"))


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score users from 1 to 5 for recency, frequency and spend, based on percentile rank.

    Scores are monotonic in their metrics, so the ranking reduces to the lower bound of each bin.
    These bounds (at most 15) are collected and compared with each user's metrics.
    """
    grouped_by_user = _filter_dated_payments(transactions).groupBy("user")
    user_metrics_df = materialize(
        grouped_by_user.agg(
            F.max(unix_date("transaction_date")).alias("last_day"),
            count("*").alias("transaction_count"),
            F.round(total("amount"), 2).alias("sum_usd"),
        ),
        "users",
    )
    unpivoted_df = user_metrics_df.unpivot(
        [], list(_RFM_SCORE_COLUMNS.values()), "figure", "value"
    )
    score_bins = (
        compute_value_ranks(unpivoted_df, "value", ["figure"])
        .groupBy(
            "figure", expr(f"1 + {NUM_SCORE_BINS} * n_before div n_total AS score")
        )
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .collect()
    )
    last_day = max(
        (int(row.highest) for row in score_bins if row.figure == "last_day"), default=0
    )
    return user_metrics_df.select(
        "user",
        (last_day - col("last_day")).alias("recency_days"),
        "transaction_count",
        "sum_usd",
        *(
            _score(metric, score_bins).alias(name)
            for name, metric in _RFM_SCORE_COLUMNS.items()
        ),
    )


def _score(metric: str, score_bins: list[Row]) -> Column:
    score = lit(1)
    for score_bin in sorted(row for row in score_bins if row.figure == metric):
        score = when(col(metric) >= score_bin.lowest, score_bin.score).otherwise(score)
    return score


def _filter_dated_payments(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        is_successful() & all_not_null("user", "transaction_date")
    )
