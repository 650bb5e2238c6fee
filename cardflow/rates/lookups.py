"""Resolve each lookup's rate from the API reply, falling back to the bank page, then a default."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    translate,
    upper,
    when,
)

from cardflow.functions import html
from cardflow.functions.evaluation import evaluate_once
from cardflow.functions.json import parse_strict_object
from cardflow.functions.money import parse_decimal
from cardflow.settings import DEFAULT_RATE, PAGE_DEFAULT_RATE

# CSS class and column order of the bank's HTML rate table.
RATE_TABLE_CLASS = "table-responsive"
RATE_TABLE_COLUMNS = ("code", "name", "cash", "transfer", "selling")


def reply_rates(replies: DataFrame) -> DataFrame:
    """Return `lookup_id`, `looked_up_at` and the `rate` parsed from `rates.VND` (null if invalid)."""
    parsed_reply = explode_outer(
        parse_strict_object(col("body"), "rates struct<VND string>")
    )
    rate = parse_decimal(col("reply.rates.VND")).alias("rate")
    return replies.withColumn("reply", parsed_reply).select(
        "lookup_id", "looked_up_at", rate
    )


def board_rows(pages: DataFrame) -> DataFrame:
    """Parse the rows of each page's rate table, with their `position` in the page.

    `currency` is null if the row has too few cells or no code. `rate` is null if it is not numeric.
    """
    exploded_rows = posexplode(
        html.extract_table_rows(col("html"), RATE_TABLE_CLASS)
    ).alias("position", "row")
    table_rows = pages.select("lookup_id", exploded_rows)
    with_cells = table_rows.withColumn("cells", evaluate_once(html.cells(col("row"))))
    cell_texts = with_cells.withColumns(
        {
            name: html.inner_text(get("cells", RATE_TABLE_COLUMNS.index(name)))
            for name in ("code", "name", "selling")
        }
    )
    is_complete = expr(f"size(cells) >= {len(RATE_TABLE_COLUMNS)} AND code <> ''")
    return cell_texts.select(
        "lookup_id",
        "position",
        when(is_complete, upper("code")).alias("currency"),
        col("name").alias("currency_name"),
        parse_decimal(translate("selling", ",", "")).alias("rate"),
    )


def parse_page_rates(pages: DataFrame) -> DataFrame:
    """Return the selling rate per lookup and currency, from that currency's first table row.

    The aggregation also deduplicates repeated pages, so raw HTML is never shuffled.
    """
    return (
        board_rows(pages)
        .filter("currency IS NOT NULL")
        .groupBy("lookup_id", "currency")
        .agg(min_by(struct("currency_name", "rate"), "position").alias("first"))
        .select("lookup_id", "currency", "first.*")
    )


def resolve_rates(replies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each lookup's `rate` and its `source`: 'api', 'page', 'page_default' or 'default'.

    The page default applies when the rate table has rows but none for USD.
    """
    usd_position = expr("CASE WHEN currency = 'USD' THEN position END")
    page_rates = (
        board_rows(pages)
        .groupBy("lookup_id")
        .agg(
            min_by("rate", usd_position).alias("page_rate"),
            F.min(usd_position).isNull().alias("lacks_dollar"),
        )
    )
    rates_by_source = {
        "api": col("rate"),
        "page": col("page_rate"),
        "page_default": when(col("lacks_dollar"), PAGE_DEFAULT_RATE),
        "default": lit(DEFAULT_RATE),
    }
    candidates = (
        when(rate.isNotNull(), struct(rate.alias("rate"), lit(source).alias("source")))
        for source, rate in rates_by_source.items()
    )
    return (
        reply_rates(replies)
        .join(page_rates, "lookup_id", "left")
        .withColumn("chosen", coalesce(*candidates))
        .select("lookup_id", "looked_up_at", "chosen.*")
    )


def get_current_rate(replies: DataFrame, pages: DataFrame) -> float:
    """Return the latest lookup's rate, or the default if there is none. Parses only that lookup."""
    latest_id = replies.agg(
        F.max(struct("looked_up_at", "lookup_id"))["lookup_id"]
    ).first()[0]
    if latest_id is None:
        return DEFAULT_RATE
    is_latest = col("lookup_id") == latest_id
    return (
        resolve_rates(replies.filter(is_latest), pages.filter(is_latest))
        .select("rate")
        .first()
        .rate
    )
