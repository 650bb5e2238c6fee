"""A fact table of transactions with card and outlet dimensions, for BI tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from cardflow.concurrency import map_concurrently
from cardflow.functions.labels import is_labelled
from cardflow.operators.joins import lookup_join, salted_join
from cardflow.operators.ranking import with_running_totals
from cardflow.schema import CARD_KEYS
from cardflow.sources.batch_tables import AppendTable
from cardflow.workspace import materialize

# Natural key columns of each dimension. Null is treated as a regular key value.
DIMENSIONS = {
    "card": CARD_KEYS,
    "outlet": ["merchant_name", "merchant_city", "merchant_state", "zip", "mcc"],
}
FACT_COLUMNS = ["transaction_date", "amount_vnd", "use_chip", "errors", "is_fraud"]
FINGERPRINT_SEEDS = 16


class StarSchema:
    """The append-only `facts`, `card` and `outlet` tables under one folder.

    Each dimension member gets the next surrogate key when first loaded, and that key never changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._facts = AppendTable(spark, f"{folder}/facts", ["transaction_date"])
        self._dimensions = {
            name: AppendTable(spark, f"{folder}/{name}", [f"{name}_key"])
            for name in DIMENSIONS
        }

    def load(self, transactions: DataFrame, load_no: int) -> None:
        """Append labelled rows as facts. Completed loads are skipped; new load numbers must increase.

        Dimensions are written before the facts that reference them, so a failed load can be retried.
        For the surrogate key lookup, facts carry a fingerprint instead of each full natural key.
        """
        if load_no in self._facts.batches():
            return
        natural_keys = (
            struct(*fields).alias(name) for name, fields in DIMENSIONS.items()
        )
        facts = transactions.filter(is_labelled()).select(*FACT_COLUMNS, *natural_keys)
        dimension_names = list(DIMENSIONS)
        key_lookups = map_concurrently(
            facts.sparkSession,
            dimension_names,
            lambda name: self._keys(facts, name, load_no),
        )
        facts = facts.select(
            *FACT_COLUMNS, *(fingerprint for fingerprint, _ in key_lookups)
        )
        for name, (_, key_lookup) in zip(dimension_names, key_lookups, strict=True):
            # Each lookup partition is small, and a shuffle hash join avoids sorting the facts.
            joined = salted_join(
                facts, key_lookup, [name], "count", strategy="shuffle_hash"
            )
            facts = joined.drop(name, "count")
        self._facts.apply(facts, load_no)

    def read(self) -> DataFrame:
        """Return all facts with `load_no` and each dimension member's key, fields and first load."""
        joined = self._facts.read().withColumn("load_no", col("_batch").cast("int"))
        columns = ["load_no", *FACT_COLUMNS]
        for name, fields in DIMENSIONS.items():
            first_load = col("_batch").cast("int").alias(f"{name}_since")
            dimension = (
                self._dimensions[name].read().select(f"{name}_key", *fields, first_load)
            )
            joined = lookup_join(joined, dimension, [f"{name}_key"])
            columns += dimension.columns
        return joined.select(columns)

    def _keys(
        self, facts: DataFrame, name: str, load_no: int
    ) -> tuple[Column, DataFrame]:
        """Append new dimension members and return a fingerprint expression and a key lookup.

        The lookup maps each fingerprint in this load to its surrogate key and `count`. If one
        collides with any other member's, the next seed is tried, so no fact gets the wrong key.
        """
        table = self._dimensions[name]
        key_col = f"{name}_key"

        def read_dimension() -> DataFrame:
            return table.read().select(struct(*DIMENSIONS[name]).alias(name), key_col)

        member_counts = new_members = materialize(
            facts.groupBy(name).count(), "members"
        )
        max_key = 0
        if table.batches():
            new_members = member_counts.join(read_dimension(), name, "left_anti")
            max_key = read_dimension().agg(F.max(key_col)).first()[0] or 0
        numbered = with_running_totals(
            new_members.select(name, lit(1).alias("n")), [name], ["n"]
        )
        new_rows = numbered.selectExpr(
            f"n_before + {max_key + 1} AS {key_col}", f"{name}.*"
        )
        table.apply(new_rows, load_no)

        combined = read_dimension().unionByName(member_counts, allowMissingColumns=True)
        agg_exprs = [
            F.max(key_col).alias(key_col),
            F.sum("count").alias("count"),
            count(key_col).alias("n"),
        ]
        for seed in range(FINGERPRINT_SEEDS):
            fingerprint = _fingerprint(name, seed).alias(name)
            key_lookup = materialize(
                combined.groupBy(fingerprint).agg(*agg_exprs).filter("count > 0"),
                "keys",
            )
            if key_lookup.filter("n > 1").isEmpty():
                return fingerprint, key_lookup.filter("n = 1").drop("n")
        raise RuntimeError(f"{table.path} holds a member more than once")


def _fingerprint(name: str, seed: int) -> Column:
    """Hash the natural key in column `name` to 64 bits, adding null flags as xxhash64 skips nulls."""
    fields = [col(name)[field] for field in DIMENSIONS[name]]
    return xxhash64(lit(seed), *fields, *(field.isNull() for field in fields))
