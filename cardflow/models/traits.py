"""Categorical features for the fraud model. Every value is a short, human-readable string."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from cardflow.functions.times import hour_of_day

AMOUNT_BIN_EDGES = [2**power for power in range(13)]
HOUR_BINS = [f"{hour - hour % 3}-{hour - hour % 3 + 3}" for hour in range(24)]

# Features that hold arbitrary strings from upstream. All others have a fixed set of values.
FREE_TEXT_FEATURES = ("category", "channel")


def build_transaction_features() -> dict[str, Column]:
    """Build the row-level feature expressions. They are never null and do not use the label."""
    location_type = expr("""
        CASE WHEN merchant_state IS NULL THEN 'remote'
             WHEN zip IS NULL THEN 'abroad' ELSE 'domestic' END
    """)
    amount_bin = when(col("amount") < 0, "refund").otherwise(
        bucketize("amount", AMOUNT_BIN_EDGES, "${}")
    )
    features = {
        "amount": amount_bin,
        "category": col("mcc"),
        "cents": expr("if(amount = rint(amount), 'none', 'some')"),
        "channel": col("use_chip"),
        "hour": get(lit(HOUR_BINS), hour_of_day()),
        "outcome": expr("if(errors IS NULL, 'approved', 'declined')"),
        "place": location_type,
    }
    return {name: coalesce(column, lit("unknown")) for name, column in features.items()}


def bucketize(column: str, edges: Sequence[float], label_format: str) -> Column:
    """Bin a numeric column into labels such as 'under $1', '$1-2' or 'from $2' for format '${}'."""
    when_clauses = [
        f"WHEN {column} < {edges[0]} THEN 'under {label_format.format(edges[0])}'"
    ]
    for low, high in pairwise(edges):
        when_clauses.append(
            f"WHEN {column} < {high} THEN '{label_format.format(f'{low}-{high}')}'"
        )
    when_clauses.append(
        f"WHEN {column} >= {edges[-1]} THEN 'from {label_format.format(edges[-1])}'"
    )
    return expr(f"CASE {' '.join(when_clauses)} END")
