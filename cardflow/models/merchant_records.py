"""Out-of-fold target encoding of merchants by historical fraud rate.

The fraud rate is derived from labels. To avoid target leakage, a training row's encoding must
exclude its own label and those of other frauds on the same account. Users are therefore split into
folds, and during training each fold is encoded with statistics from the other folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    pmod,
    struct,
    when,
)

from cardflow.functions.labels import is_fraud, all_not_null
from cardflow.models.traits import bucketize
from cardflow.operators.joins import ROWS_PER_SALT, salted_join

NUM_FOLDS = 5

# Pseudo-count of non-fraud rows per merchant, so that a single fraud does not dominate its rate.
PRIOR_ROWS = 20

FRAUD_PERCENT_BIN_EDGES = (0.3, 1, 3, 10, 30)

MERCHANT_STATS_SCHEMA = "merchant_name string, n bigint, frauds bigint"


def merchant_records(labelled: DataFrame) -> DataFrame:
    """Count each merchant's rows (`n`) and `frauds`, both overall and per fold (`folds`).

    Merchants with no fraud are dropped, unless they are large enough to need salting in a join.
    """

    def build_count_aggs(condition: Column) -> list[Column]:
        return [
            count_if(condition).alias("n"),
            count_if(condition & is_fraud()).alias("frauds"),
        ]

    fold_counts = (
        struct(*build_count_aggs(col("fold") == fold)) for fold in range(NUM_FOLDS)
    )
    return (
        labelled.filter(all_not_null("merchant_name"))
        .withColumn("fold", _assign_fold())
        .groupBy("merchant_name")
        .agg(*build_count_aggs(lit(True)), array(*fold_counts).alias("folds"))
        .filter(f"frauds > 0 OR n >= {ROWS_PER_SALT}")
    )


def with_merchant_fraud_bin(
    df: DataFrame, merchant_stats: DataFrame, training: bool = False
) -> DataFrame:
    """Add `merchant_record`, a fraud rate bin such as '3-10% fraud', to a batch or a stream.

    Set `training` when `merchant_stats` was computed from `df`, to exclude each row's own fold.
    """
    joined = salted_join(df, merchant_stats, ["merchant_name"], "n", "left")
    row_count = col("n")
    fraud_count = col("frauds")
    if training:
        in_fold = get("folds", _assign_fold())
        row_count = row_count - in_fold["n"]
        fraud_count = fraud_count - in_fold["frauds"]
    with_rate = joined.withColumn(
        "percent", when(fraud_count > 0, 100 * fraud_count / (row_count + PRIOR_ROWS))
    )
    fraud_bin = coalesce(
        bucketize("percent", FRAUD_PERCENT_BIN_EDGES, "{}% fraud"), lit("no fraud seen")
    )
    return with_rate.select(*df.columns, fraud_bin.alias("merchant_record"))


def _assign_fold() -> Column:
    return pmod(F.hash("user"), lit(NUM_FOLDS))
