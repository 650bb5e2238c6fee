"""Forecasting of daily successful payment volume by state."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    lit,
    median,
)

from cardflow.functions.labels import is_successful, all_not_null
from cardflow.workspace import materialize

# The overall level is the median over this many weeks, which is robust to holiday peaks.
LEVEL_WEEKS = 13

# Half-life of the exponential decay used to weight state shares and weekday seasonality.
HALF_LIFE_WEEKS = 13

# Pseudo-count of payments that shrinks a state's weekday seasonality towards that of all states.
PRIOR_PAYMENT_COUNT = 2000


def forecast_daily_volume(
    transactions: DataFrame, as_of: date, horizon: int = 14
) -> DataFrame:
    """Forecast the `horizon` days after `as_of`, using only rows up to that date.

    forecast = overall weekly volume x the state's share x the weekday's share in that state.
    Small states have too few payments to estimate a level or seasonality, so both are pooled.
    Also returns `actual_count` and `baseline_count`, a seasonal naive forecast taken from the same
    weekday of the last observed week.
    """
    state_col = "merchant_state"
    daily_counts = materialize(
        transactions.filter(
            is_successful() & all_not_null(state_col, "transaction_date")
        )
        .groupBy(state_col, datediff("transaction_date", lit(as_of)).alias("ahead"))
        .agg(count("*").alias("n")),
        "daily-volume",
    )
    history = daily_counts.filter("ahead <= 0").selectExpr(
        state_col, "n", "pmod(ahead, 7) AS phase", "-ahead div 7 AS weeks_ago"
    )
    weekday_stats = history.groupBy(state_col, "phase").agg(
        expr(f"sum(n * pow(0.5, weeks_ago / {HALF_LIFE_WEEKS})) AS weight"),
        expr("sum(if(weeks_ago = 0, n, 0)) AS baseline_count"),
    )
    # The unpartitioned window covers only seven rows, one per weekday.
    pooled_weights = (
        weekday_stats.groupBy("phase")
        .agg(F.sum("weight").alias("phase_weight"))
        .withColumn("all_weight", F.sum("phase_weight").over(Window.partitionBy()))
    )
    forecast_grid = (
        weekday_stats.groupBy(state_col)
        .agg(F.sum("weight").alias("state_weight"))
        .withColumn("ahead", expr(f"explode(sequence(1, {horizon}))"))
        .withColumn("phase", expr("pmod(ahead, 7)"))
        .join(weekday_stats, [state_col, "phase"], "left")
        .join(broadcast(pooled_weights), "phase", "left")
        .join(
            daily_counts.withColumnRenamed("n", "actual_count"),
            [state_col, "ahead"],
            "left",
        )
        .fillna(0)
    )
    share = expr(f"""
        try_divide(state_weight, all_weight)
        * (weight + {PRIOR_PAYMENT_COUNT} * try_divide(phase_weight, all_weight))
        / (state_weight + {PRIOR_PAYMENT_COUNT})
    """)
    return forecast_grid.select(
        state_col,
        date_add(lit(as_of), "ahead").alias("forecast_date"),
        "actual_count",
        "baseline_count",
        coalesce(_estimate_weekly_level(history).scalar() * share, lit(0.0)).alias(
            "forecast"
        ),
    )


def _estimate_weekly_level(history: DataFrame) -> DataFrame:
    by_week = history.filter(col("weeks_ago") < LEVEL_WEEKS).groupBy("weeks_ago")
    return by_week.agg(F.sum("n").alias("n")).agg(median("n"))
