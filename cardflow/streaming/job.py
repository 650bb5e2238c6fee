"""Base class and shared helpers for streaming jobs.

No job uses a watermark. Event times can be days late or in the future, and a single mistyped year
would advance the watermark past all subsequent messages. Jobs whose state is no larger than their
report use Spark's state store. The others keep state in time-sorted Parquet tables and read only
the time range that a micro-batch can affect. In both cases, results are independent of message
order and batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardflow.functions.times import DAY, MICROS_PER_SECOND
from cardflow.sources.batch_tables import AppendTable, KeyedTable
from cardflow.sources.messages import decode
from cardflow.sources.topics import Source
from cardflow.transactions import as_transactions, with_event_time

# Allowed lateness in seconds. Event-time jobs drop messages whose arrival lag exceeds this.
MAX_LATENESS = DAY


@dataclass
class LiveJob(ABC):
    """A streaming job that stores its checkpoint, state and output under one `folder`.

    When restarted with the same folder, it resumes without losing or duplicating messages. Jobs
    that compare messages with earlier ones retain their state indefinitely, so results stay exact
    regardless of how late messages arrive.
    """

    spark: SparkSession
    folder: str

    # Whether the job identifies messages by `msg_offset`, which not every source provides.
    needs_offsets: ClassVar[bool] = False

    def start(self, source: Source, interval: str | None = None) -> StreamingQuery:
        """Trigger every `interval` (e.g. '1 minute'); if None, process available data and stop."""
        if self.needs_offsets and not source.has_offsets:
            raise ValueError(
                f"{type(self).__name__} needs a source whose messages have offsets"
            )
        feed = as_transactions(decode(source.stream(self.spark)))
        return start_query(self._writer(feed), f"{self.folder}/progress", interval)

    def catch_up(self, source: Source) -> DataFrame:
        """Process all messages currently available in `source` and return the result."""
        await_queries([self.start(source)])
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the messages processed so far."""

    @abstractmethod
    def _writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of messages with decoded transaction columns."""

    def _memory(self, name: str, sort_columns: Sequence[str]) -> AppendTable:
        """Return an append-only state table for data from earlier messages."""
        return AppendTable(self.spark, f"{self.folder}/{name}", sort_columns)

    def _output(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return a keyed output table for results that later messages can update."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", key_columns)

    def _staged(self, df: DataFrame) -> DataFrame:
        """Stage the current micro-batch as Parquet so it is decoded once and its size is known.

        Each batch overwrites the previous one, so staging files do not accumulate.
        """
        path = f"{self.folder}/current-batch"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)


def start_query(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `checkpoint_dir`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_queries(
    queries: Sequence[StreamingQuery], meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    The `meanwhile` callback runs every few seconds, and once more at the end.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            meanwhile()
    finally:
        for query in active_queries:
            query.stop()


def lag_micros() -> Column:
    """Return the lag from event time (`moment`) to arrival time, in microseconds."""
    return unix_micros("arrived_at") - col("moment") * MICROS_PER_SECOND


def filter_on_time(feed: DataFrame) -> DataFrame:
    """Keep messages with a valid event time (`moment`) and a lag of at most `MAX_LATENESS`."""
    return with_event_time(feed).filter(
        lag_micros() <= MAX_LATENESS * MICROS_PER_SECOND
    )
