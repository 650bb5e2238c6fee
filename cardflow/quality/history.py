"""Transaction history checks: column profiling, location conflicts and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from cardflow.functions.labels import all_not_null
from cardflow.operators.counting import count_in_chunks
from cardflow.operators.joins import lookup_join
from cardflow.schema import FIELD_NAMES, FIELDS, with_history_names
from cardflow.sources.literals import create_literal_df
from cardflow.workspace import materialize


def profile_columns(transactions: DataFrame) -> DataFrame:
    """Compute the null, blank, distinct and top-value counts of each column in one scan."""
    stack_args = (
        (
            f"{position}, `{field.name}`, double(NULL)"
            if field.type == "string"
            else f"{position}, string(NULL), double(`{field.name}`)"
        )
        for position, field in enumerate(FIELDS)
    )
    frequencies = (
        transactions.selectExpr(
            f"stack({len(FIELDS)}, {', '.join(stack_args)}) AS (pos, text, number)"
        )
        .groupBy("pos", "text", "number")
        .agg(count("*").alias("n"))
        .withColumn("missing", expr("text IS NULL AND number IS NULL"))
    )
    column_stats = frequencies.groupBy("pos").agg(
        expr("sum(n) FILTER (WHERE missing) AS null_count"),
        expr("sum(n) FILTER (WHERE trim(text) = '') AS blank_count"),
        expr("count_if(NOT missing) AS distinct_count"),
        expr("max(n) FILTER (WHERE NOT missing) AS top_count"),
    )
    indexed_names = enumerate(field.history_name for field in FIELDS)
    columns = create_literal_df(
        transactions.sparkSession, ["pos", "column_name"], indexed_names
    )
    return columns.join(column_stats, "pos", "left").drop("pos").fillna(0)


def find_location_conflicts(transactions: DataFrame) -> DataFrame:
    """Find state/city pairs that differ from the most frequent complete pair for their postal code.

    The city and state reports misattribute or omit these rows. `conflict` is 'missing', 'spelling'
    if only case or surrounding spaces differ, or otherwise 'different'.
    """
    location_cols = ["merchant_state", "merchant_city"]
    counts = (
        transactions.filter(all_not_null("zip")).groupBy("zip", *location_cols).count()
    )
    counts = materialize(counts.withColumnRenamed("count", "row_count"), "places")
    most_frequent = F.min(struct(-col("row_count"), *location_cols)).alias("usual")
    top_locations = (
        counts.filter(all_not_null(*location_cols)).groupBy("zip").agg(most_frequent)
    )
    normalized_match = " AND ".join(
        f"lower(trim({column})) = lower(trim(usual.{column}))"
        for column in location_cols
    )
    conflict = when(~all_not_null(*location_cols), "missing").when(
        expr(normalized_match), "spelling"
    )
    return (
        lookup_join(counts, top_locations, ["zip"])
        .filter(
            " OR ".join(
                f"{column} IS DISTINCT FROM usual.{column}" for column in location_cols
            )
        )
        .select(
            *counts.columns,
            col("usual.merchant_state").alias("usual_state"),
            col("usual.merchant_city").alias("usual_city"),
            conflict.otherwise("different").alias("conflict"),
        )
    )


def dedupe(transactions: DataFrame, output_path: str) -> DataFrame:
    """Write each distinct transaction once, with its number of `copies`, to a new folder.

    Returns the written rows, using the history column names. Fails if `output_path` exists.
    """
    deduplicated = count_in_chunks(transactions, FIELD_NAMES).withColumnRenamed(
        "count", "copies"
    )
    output = with_history_names(deduplicated)
    output.write.parquet(output_path)
    return transactions.sparkSession.read.schema(output.schema).parquet(output_path)
