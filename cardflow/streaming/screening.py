"""Screen streaming messages using user profiles and a fraud model built from historical data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from cardflow.functions.labels import is_labelled, is_successful, all_not_null
from cardflow.models.scorecard import Scorecard
from cardflow.operators.joins import lookup_join
from cardflow.sources import files
from cardflow.sources.batch_tables import AppendTable
from cardflow.streaming.job import LiveJob
from cardflow.workspace import materialize

VISITS_PER_BUCKET = 1_000_000

_PROFILE_SCHEMAS = {
    "users": "`user` string, payments bigint, history_max double, bucket int",
    "visits": "`user` string, merchant_name string, bucket int",
}


def store_user_profiles(
    history: DataFrame, folder: str, visits_per_bucket: int = VISITS_PER_BUCKET
) -> None:
    """Write the lookup tables for `HistoryCheck`: per-user statistics and user-merchant pairs.

    Both tables are partitioned by user hash bucket. The number of buckets scales with data size.
    """
    visits = (
        history.filter(is_successful() & all_not_null("user"))
        .groupBy("user", "merchant_name")
        .agg(count("*").alias("payments"), F.max("amount").alias("largest"))
    )
    visits = materialize(visits, "visits")
    user_stats = visits.groupBy("user").agg(
        F.sum("payments").alias("payments"), F.max("largest").alias("history_max")
    )
    num_buckets = visits.count() // visits_per_bucket + 1
    tables = {"users": user_stats, "visits": visits.select("user", "merchant_name")}
    for name, df in tables.items():
        bucketed = df.withColumn("bucket", _user_bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        writer = bucketed.write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{folder}/{name}", mode="overwrite", partitionBy="bucket")
    files.write_text(
        history.sparkSession, f"{folder}/visits/_buckets", str(num_buckets)
    )


def _user_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("user"), lit(num_buckets)).cast("int")


@dataclass
class HistoryCheck(LiveJob):
    """Check labelled messages for an amount above the user's historical maximum or a new merchant.

    A stream-static join would shuffle all profiles in every micro-batch. Instead, each batch reads
    only the partitions containing its users and filters to those users before any shuffle.
    """

    habits_folder: str

    @property
    def _checks(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/checks", ["msg_offset"])

    def result(self) -> DataFrame:
        return self._checks.read().drop("_batch")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        labelled = feed.filter(is_labelled() & all_not_null("user"))
        projected = labelled.select("msg_offset", "user", "merchant_name", "amount")
        return projected.writeStream.foreachBatch(self._check)

    def _check(self, messages: DataFrame, batch_id: int) -> None:
        messages = self._staged(messages)
        batch_users = messages.select("user").distinct()
        user_stats, visits = self._habits_of(batch_users)
        known_merchants = visits.withColumn("visited", lit(True))
        enriched = lookup_join(messages, user_stats, ["user"], "left")
        checks = lookup_join(
            enriched, known_merchants, ["user", "merchant_name"], "left"
        ).selectExpr(
            "msg_offset",
            "`user`",
            "coalesce(payments, 0) AS history_count",
            "history_max",
            "amount > history_max AS above_max",
            "CASE WHEN merchant_name IS NOT NULL THEN visited IS NULL END AS new_merchant",
        )
        self._checks.apply(checks, batch_id)

    def _habits_of(self, users: DataFrame) -> list[DataFrame]:
        num_buckets = int(
            files.read_text(self.spark, f"{self.habits_folder}/visits/_buckets")
        )
        bucket_ids = [
            row[0]
            for row in users.select(_user_bucket(num_buckets)).distinct().collect()
        ]
        partition_filter = expr(
            f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        )
        tables = (
            self.spark.read.schema(schema)
            .parquet(f"{self.habits_folder}/{name}")
            .filter(partition_filter)
            for name, schema in _PROFILE_SCHEMAS.items()
        )
        return [
            lookup_join(df.drop("bucket"), users, ["user"], "left_semi")
            for df in tables
        ]


@dataclass
class FraudScoring(LiveJob):
    """Append a fraud score for each parseable message to `scores`. The model loads at startup."""

    model_folder: str

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(
            "msg_offset bigint, is_fraud string, score double"
        )
        return reader.parquet(f"{self.folder}/scores")

    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        model = Scorecard.load(self.spark, self.model_folder)
        scores = model.score(feed.filter("readable")).select(
            "msg_offset", "is_fraud", "score"
        )
        return scores.writeStream.format("parquet").option(
            "path", f"{self.folder}/scores"
        )
