"""CLI command handlers. Each maps its parsed arguments to a library call."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardflow.cli.options import LIVE_JOBS, named_queries
from cardflow.models import scorecard
from cardflow.plans.backfill import backfill
from cardflow.plans.compaction import compact_store
from cardflow.plans.cumulative import run_cumulative_update
from cardflow.plans.daily import run_daily
from cardflow.plans.end_to_end import run_pipeline
from cardflow.plans.exports import export_clean, export_reports
from cardflow.plans.redrive import redrive
from cardflow.plans.retention import apply_retention
from cardflow.quality.intake import validate_files
from cardflow.rates.lookups import get_current_rate
from cardflow.reports.standard import REPORT_KEYS
from cardflow.sources import csv_files, files, tables
from cardflow.sources.batch_tables import obsolete_paths
from cardflow.sources.catalog import ReportCatalog
from cardflow.sources.store import TransactionStore
from cardflow.sources.topics import KafkaTopic, Source
from cardflow.streaming.follow import tail_files
from cardflow.streaming.ingest import run_ingest
from cardflow.streaming.job import await_queries
from cardflow.streaming.replay import republish, run_replay
from cardflow.streaming.screening import FraudScoring, HistoryCheck, store_user_profiles
from cardflow.transactions import Period

Command = Callable[[SparkSession, Namespace], None]

# Maps each command name to its handler and option names, in help output order.
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}

# Cap the batch size when processing a backlog, so that a failure reprocesses only one batch.
MESSAGES_PER_BATCH = 50_000_000
FILES_PER_BATCH = 1_000

_TRIGGER_OPTIONS = ("--interval", "--batch-size")
_RATE_OPTIONS = ("--rate", "--rate-lookups")
_SINK_OPTIONS = ("--flat", "--quarantine", "--console")
_PUBLISH_OPTIONS = ("--date", "--reports", "--database")


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("validate", "--csv", "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Write invalid CSV lines to `rejected` and per-file counts to `files`."""
    files.require_disjoint_paths(spark, args.csv, args.output)
    counts = validate_files(
        csv_files.read_lines(spark, args.csv), f"{args.output}/rejected"
    )
    counts.write.parquet(f"{args.output}/files", mode="overwrite")


@_register_command("replay", "--csv", "--to", "--progress", *_TRIGGER_OPTIONS)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of new CSV files to a topic as JSON messages."""
    max_files = args.batch_size or FILES_PER_BATCH
    run_replay(spark, args.csv, args.to, args.progress, args.interval, max_files)


@_register_command("follow", "--csv", "--to", "--progress", "--by-header", "--finished")
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Tail CSV files and publish appended lines, optionally matching columns by header."""
    tail_files(spark, args.csv, args.to, args.progress, args.by_header, args.finished)


@_register_command("load", "--data", "--store")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Run a one-time load of a data folder's transaction history into the store."""
    TransactionStore(args.store).load(tables.history(spark, args.data))


@_register_command("republish", "--store", "--to")
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Republish all stored transactions to a topic."""
    republish(_read_transactions(spark, args), args.to)


@_register_command(
    "ingest",
    "--topic",
    "--store",
    *_RATE_OPTIONS,
    "--start",
    *_TRIGGER_OPTIONS,
    *_SINK_OPTIONS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append a topic's clean and fraud transactions to the store."""
    options = {
        name: getattr(args, name)
        for name in ("start", "interval", "console", "quarantine")
    }
    store = TransactionStore(args.store, by_month=not args.flat)
    run_ingest(spark, _build_source(args), store, _resolve_rate(spark, args), **options)


@_register_command("redrive", "--store", *_RATE_OPTIONS)
def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable quarantined records and add them to the store."""
    redrive(spark, TransactionStore(args.store), _resolve_rate(spark, args))


@_register_command(
    "daily",
    "--store",
    *_PUBLISH_OPTIONS,
    "--mode",
    "--big",
    "--big-per-mille",
    "--export",
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Publish the six reports for a process date."""
    transactions = _read_transactions(spark, args)
    catalog = ReportCatalog(spark, args.reports, args.database)
    published = run_daily(
        transactions, catalog, args.date, args.mode, args.big, args.big_per_mille
    )
    if published and args.export:
        export_reports(spark, catalog.published(REPORT_KEYS), args.export)


@_register_command("advance", "--store", "--progress", *_PUBLISH_OPTIONS)
def _advance(spark: SparkSession, args: Namespace) -> None:
    """Publish the six cumulative reports, reading only the files stored since the last run."""
    catalog = ReportCatalog(spark, args.reports, args.database)
    run_cumulative_update(
        TransactionStore(args.store), args.progress, catalog, args.date
    )


@_register_command("restore", "--reports", "--database")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Register published reports in a catalog that is missing their tables and views."""
    ReportCatalog(spark, args.reports, args.database).restore(REPORT_KEYS)


@_register_command("erase", "--store", "--before", *_PUBLISH_OPTIONS)
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete inactive users from the store and republish the reports without them."""
    catalog = ReportCatalog(spark, args.reports, args.database)
    apply_retention(TransactionStore(args.store), args.before, catalog, args.date)


@_register_command("backfill", "--store", "--report", "--since", "--date", "--output")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a history table with a cumulative report for each process date in a range."""
    period = Period(args.since, args.date)
    backfill(
        _read_transactions(spark, args), REPORT_KEYS[args.report], period, args.output
    )


@_register_command("export", "--store", "--output", "--in-parts")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the clean rows as one CSV file."""
    export_clean(spark, TransactionStore(args.store), args.output, args.in_parts)


@_register_command("compact", "--store")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's small files into a few large ones."""
    compact_store(spark, TransactionStore(args.store))


@_register_command("all", "--csv", "--output", *_PUBLISH_OPTIONS, *_RATE_OPTIONS)
def _all(spark: SparkSession, args: Namespace) -> None:
    """Run replay, ingest, the daily reports and the export in sequence."""
    catalog = ReportCatalog(spark, args.reports, args.database)
    run_pipeline(
        spark, args.csv, args.output, catalog, args.date, _resolve_rate(spark, args)
    )


@_register_command("live", "job", "--topic", "--output", *_TRIGGER_OPTIONS)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a report or alert table from a topic."""
    job = LIVE_JOBS[args.job](spark, args.output)
    await_queries([job.start(_build_source(args), args.interval)])


@_register_command("obsolete", "folder")
def _list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the paths that are safe to delete in a store, streaming job folder or table."""
    store_paths = TransactionStore(args.folder).obsolete_paths(spark)
    for path in store_paths + obsolete_paths(spark, args.folder):
        print(path)


@_register_command("train", "--store", "--model")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the fraud model and build user profiles from the stored transactions."""
    transactions = _read_transactions(spark, args)
    scorecard.train(transactions).save(args.model)
    store_user_profiles(transactions, f"{args.model}/habits")


@_register_command("screen", "--topic", "--model", "--output", *_TRIGGER_OPTIONS)
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages for fraud and check them against user profiles."""
    jobs = [
        FraudScoring(spark, f"{args.output}/scoring", args.model),
        HistoryCheck(spark, f"{args.output}/history-check", f"{args.model}/habits"),
    ]
    await_queries([job.start(_build_source(args), args.interval) for job in jobs])


@_register_command("query", "query", "--data", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder and write its result to a new Parquet folder."""
    named_queries()[args.query](spark, args.data).write.parquet(args.output)


def _read_transactions(spark: SparkSession, args: Namespace) -> DataFrame:
    return TransactionStore(args.store).read(spark)


def _build_source(args: Namespace) -> Source:
    limit_field = "max_messages" if isinstance(args.topic, KafkaTopic) else "max_files"
    return replace(args.topic, **{limit_field: args.batch_size})


def _resolve_rate(spark: SparkSession, args: Namespace) -> float:
    if args.rate_lookups is None:
        return args.rate
    data_dir = args.rate_lookups
    return get_current_rate(
        tables.rate_replies(spark, data_dir), tables.rate_pages(spark, data_dir)
    )
