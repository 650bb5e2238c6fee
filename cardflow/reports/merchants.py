"""Merchant revenue reports: monthly growth, weekly settlements, state rankings and share."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lit,
    row_number,
    trunc,
)

from cardflow.functions.aggregates import total
from cardflow.functions.labels import is_successful, all_not_null
from cardflow.functions.times import month_start
from cardflow.operators.joins import lookup_join
from cardflow.operators.ranking import with_running_totals
from cardflow.workspace import materialize


def takings(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count and sum successful payments by merchant and any additional `keys`.

    Totals are rounded to whole VND so that ties do not depend on floating-point summation order.
    """
    return (
        transactions.filter(is_successful() & all_not_null("merchant_name"))
        .groupBy("merchant_name", *keys)
        .agg(
            count("*").alias("transaction_count"),
            F.round(total("amount_vnd")).alias("sum_amount"),
        )
    )


def compute_monthly_change(transactions: DataFrame) -> DataFrame:
    """Compare each merchant's monthly revenue with one and twelve calendar months earlier."""
    dated_df = transactions.filter(all_not_null("transaction_date"))
    month_index = expr("year(month_start) * 12 + month(month_start)")
    merchant_window = Window.partitionBy("merchant_name").orderBy(month_index)
    prior_amounts = {
        "previous_amount": F.max("sum_amount").over(
            merchant_window.rangeBetween(-1, -1)
        ),
        "year_ago_amount": F.max("sum_amount").over(
            merchant_window.rangeBetween(-12, -12)
        ),
    }
    growth = expr("CASE WHEN previous_amount > 0 THEN sum_amount / previous_amount END")
    monthly_df = takings(dated_df, month_start().alias("month_start"))
    return monthly_df.withColumns(prior_amounts).withColumn("growth", growth)


def compute_weekly_settlements(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's payout for every week (starting Monday) with successful payments.

    When refunds exceed sales, the payout is zero and `owed_usd` is deducted from later weeks.
    The cumulative payout is therefore the running maximum of the balance, so no recursion is
    needed. Sums use exact decimal arithmetic at cent precision. Amounts that overflow the decimal
    type are excluded from settlement and counted in `oversized_count`.
    """
    amount_usd = col("amount").try_cast("decimal(28, 2)")
    weekly_df = (
        transactions.filter(
            is_successful() & all_not_null("merchant_name", "transaction_date")
        )
        .groupBy("merchant_name", trunc("transaction_date", "week").alias("week_start"))
        .agg(
            F.sum(greatest(amount_usd, lit(0))).alias("sales_usd"),
            F.sum(greatest(-amount_usd, lit(0))).alias("refunds_usd"),
            count_if(all_not_null("amount") & amount_usd.isNull()).alias(
                "oversized_count"
            ),
        )
    )
    merchant_window = Window.partitionBy("merchant_name").orderBy("week_start")
    settlements_df = (
        weekly_df.withColumn(
            "balance", F.sum(expr("sales_usd - refunds_usd")).over(merchant_window)
        )
        .withColumn("paid", greatest(F.max("balance").over(merchant_window), lit(0)))
        .withColumn(
            "payout_usd", col("paid") - lag("paid", default=0).over(merchant_window)
        )
        .withColumn("owed_usd", col("paid") - col("balance"))
    )
    metric_columns = ("sales_usd", "refunds_usd", "payout_usd", "owed_usd")
    double_columns = (col(metric).cast("double") for metric in metric_columns)
    return settlements_df.select(
        "merchant_name", "week_start", *double_columns, "oversized_count"
    )


def get_top_merchants_per_state(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` merchants by revenue in each state, breaking ties by ascending name.

    Spark applies the limit within each input partition before the shuffle, so at most `top_n`
    rows per state and partition are shuffled, regardless of the number of merchants.
    """
    rank_window = Window.partitionBy("merchant_state").orderBy(
        desc("sum_amount"), "merchant_name"
    )
    return (
        takings(transactions.filter(all_not_null("merchant_state")), "merchant_state")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "merchant_state",
            "place",
            "merchant_name",
            "transaction_count",
            "sum_amount",
        )
    )


def compute_revenue_share(transactions: DataFrame) -> DataFrame:
    """Rank merchants with positive revenue and compute their individual and cumulative shares."""
    positive_revenue_df = (
        takings(transactions).filter("sum_amount > 0").drop("transaction_count")
    )
    merchants_df = materialize(positive_revenue_df, "takings")
    revenue_groups_df = merchants_df.groupBy("sum_amount").agg(
        count("*").alias("n"), F.sum("sum_amount").alias("vnd")
    )
    ranks_df = with_running_totals(
        revenue_groups_df, [desc("sum_amount")], ["n", "vnd"]
    ).selectExpr(
        "sum_amount",
        "n_before + 1 AS place",
        "sum_amount / vnd_total AS share",
        "(vnd_before + vnd) / vnd_total AS cumulative_share",
    )
    return lookup_join(merchants_df, ranks_df, ["sum_amount"]).select(
        "merchant_name", *ranks_df.columns
    )
