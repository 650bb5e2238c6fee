"""Shared CLI options, defined once to keep them consistent across commands."""

import argparse
import inspect
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cardflow import settings
from cardflow.sources.topics import (
    START_POSITIONS,
    Destination,
    JsonLinesFolder,
    KafkaTopic,
    MessageArchive,
    Source,
)
from cardflow.streaming import alerts, hygiene, live_reports, retries, sessions
from cardflow.transactions import MODES

discover_queries = "reports rates quality fraud sketches models plans streaming".split()

LIVE_JOBS = {
    "quarantine": hygiene.Quarantine,
    "dedupe": hygiene.Deduplicator,
    "hour-report": live_reports.HourReport,
    "merchant-report": live_reports.MerchantReport,
    "channel-fraud-rate": live_reports.ChannelFraudRate,
    "lag": live_reports.LagMonitor,
    "high-volume": alerts.HighVolumeAlerts,
    "use-after-fraud": alerts.UseAfterFraud,
    "sessions": sessions.CardSessions,
    "retries": retries.RetryMatches,
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        import_module(f"cardflow.{package}.queries") for package in discover_queries
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def setting(text: str) -> tuple[str, str]:
    """Parse 'KEY=VALUE'."""
    key, value = text.split("=", 1)
    return key, value


def destination(uri: str) -> Destination:
    """Parse a destination URI: 'kafka://SERVERS/TOPIC' or 'json:FOLDER'."""
    scheme, _, location = uri.partition(":")
    servers, _, topic_name = location.removeprefix("//").partition("/")
    if scheme == "kafka" and servers and topic_name:
        return KafkaTopic(servers, topic_name)
    if scheme == "json" and location:
        return JsonLinesFolder(location)
    raise argparse.ArgumentTypeError("expected kafka://SERVERS/TOPIC or json:FOLDER")


def topic(uri: str) -> Source:
    """Parse a source URI: 'archive:FOLDER' or any URI that `destination` accepts."""
    scheme, _, location = uri.partition(":")
    return (
        MessageArchive(location)
        if scheme == "archive" and location
        else destination(uri)
    )


OPTIONS = {
    "job": {"choices": LIVE_JOBS},
    "query": {
        "choices": named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "folder": {"help": "a store, or the folder of a live job or of a table"},
    "--csv": {"required": True, "help": "folder of raw CSV files"},
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--store": {
        "required": True,
        "help": "folder that holds the clean and fraud folders",
    },
    "--flat": {
        "action": "store_true",
        "help": "no subfolder per month; same for every run",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--progress": {
        "required": True,
        "help": "folder that records what earlier runs have done",
    },
    "--reports": {"required": True, "help": "folder of the report tables"},
    "--model": {
        "required": True,
        "help": "folder of the fraud model and the users' habits",
    },
    "--topic": {
        "required": True,
        "type": topic,
        "help": "kafka://SERVERS/TOPIC, json:FOLDER or archive:FOLDER",
    },
    "--to": {
        "required": True,
        "type": destination,
        "help": "kafka://SERVERS/TOPIC or json:FOLDER",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "process date, YYYY-MM-DD",
    },
    "--since": {
        "default": settings.REPORT_START,
        "type": date.fromisoformat,
        "help": "first date",
    },
    "--report": {"choices": ("merchant", "city", "state"), "default": "state"},
    "--database": {
        "default": settings.REPORT_DATABASE,
        "help": "database of the report views",
    },
    "--mode": {"choices": MODES, "default": MODES[0]},
    "--big": {
        "type": float,
        "default": settings.BIG_AMOUNT_VND,
        "help": "large above this (VND)",
    },
    "--big-per-mille": {
        "type": int,
        "help": "large above this quantile instead, such as 950",
    },
    "--export": {"help": "also export the published reports as CSV to this folder"},
    "--rate": {
        "type": float,
        "default": settings.DEFAULT_RATE,
        "help": "VND per US dollar",
    },
    "--rate-lookups": {
        "help": "take the rate from the latest lookup in this data folder instead"
    },
    "--start": {
        "choices": START_POSITIONS,
        "default": "latest",
        "help": "for the very first run",
    },
    "--interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "--batch-size": {
        "type": int,
        "help": "most messages (Kafka) or files (folders) in a batch",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "keep the messages that no report counts",
    },
    "--by-header": {
        "action": "store_true",
        "help": "match columns by each file's header",
    },
    "--finished": {
        "action": "store_true",
        "help": "also send last lines without a line break",
    },
    "--in-parts": {
        "action": "store_true",
        "help": "write several files, as object stores need",
    },
    "--before": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the cut-off date",
    },
    "--console": {"action": "store_true", "help": "also print the clean rows"},
}
