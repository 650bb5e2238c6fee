"""Scratch tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardflow.sources import files

_RUN_FOLDER = f"cardflow-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Scratch directories used by this process, one per shared root.
_scratch_folders: set[str] = set()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    run_dir = f"{_get_shared_root(spark)}/{_RUN_FOLDER}"
    _scratch_folders.add(run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing a join strategy. The upstream shuffle files are no longer needed,
    so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    with switched_on(spark, _SHUFFLE_CLEANUP_CONFIG_KEY):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories, invalidating DataFrames that read from them."""
    while _scratch_folders:
        file_system, path = files.resolve_path(spark, _scratch_folders.pop())
        file_system.delete(path, True)


@contextmanager
def switched_on(
    spark: SparkSession, config_key: str, on: str = "true", off: str = "false"
) -> Iterator[None]:
    """Temporarily enable a session config option if it is disabled.

    Only a thread that found the option disabled restores it, so it cannot be left enabled.
    """
    was_disabled = spark.conf.get(config_key) == off
    if was_disabled:
        spark.conf.set(config_key, on)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(config_key, off)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-"))
    return sc.getCheckpointDir()
