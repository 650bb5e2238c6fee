"""SparkSession helpers with the default configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cardflow.workspace import remove_scratch

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide a hot key from
    # AQE skew-join detection. This keeps the sizes of skewed blocks accurate.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming reports hold state for every merchant. RocksDB keeps it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cardflow",
    enable_hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. With `enable_hive`, published tables use the cluster's metastore."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()


@contextmanager
def job_session(
    app_name: str, enable_hive: bool = False, settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield a session for one job, then remove its scratch tables and stop it on exit."""
    spark = build_session(app_name, enable_hive, settings)
    try:
        yield spark
    finally:
        remove_scratch(spark)
        spark.stop()
