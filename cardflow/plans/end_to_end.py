"""The end-to-end pipeline: CSV replay, message ingestion, storage, reporting and export."""

from datetime import date

from pyspark.sql import SparkSession

from cardflow.plans.daily import run_daily
from cardflow.plans.exports import export_clean
from cardflow.settings import DEFAULT_RATE
from cardflow.sources.catalog import ReportCatalog
from cardflow.sources.store import TransactionStore
from cardflow.sources.topics import JsonLinesFolder
from cardflow.streaming.ingest import run_ingest
from cardflow.streaming.replay import run_replay


def run_pipeline(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    catalog: ReportCatalog,
    process_date: date | str,
    rate: float = DEFAULT_RATE,
) -> bool:
    """Run every stage on the new files in `csv_dir` and return whether reports were published.

    Writes `messages`, `store`, `export` and the streaming checkpoints under `output_dir`. Every
    stage either resumes or overwrites, so the pipeline is idempotent.
    """
    topic = JsonLinesFolder(f"{output_dir}/messages")
    store = TransactionStore(f"{output_dir}/store")
    run_replay(spark, csv_dir, topic, f"{output_dir}/replay-progress")
    run_ingest(spark, topic, store, rate, start="earliest")
    published = run_daily(store.read(spark), catalog, process_date)
    export_clean(spark, store, f"{output_dir}/export")
    return published
