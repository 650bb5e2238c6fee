"""Message sources and sinks. Every source streams `msg_offset`, `arrived_at` and `payload`."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from cardflow.schema import TOPIC_SCHEMA

START_POSITIONS = ("earliest", "latest")

# Keep files small: gzip is not splittable, so a single task must read each file.
MESSAGES_PER_FILE = 50_000

Writer = DataFrameWriter | DataStreamWriter


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath."""

    servers: str
    name: str
    max_messages: int | None = None
    can_seek: ClassVar[bool] = True
    has_offsets: ClassVar[bool] = True

    def stream(
        self, spark: SparkSession, starting_offsets: str = "earliest"
    ) -> DataFrame:
        """Subscribe from `starting_offsets`, which applies only to queries without a checkpoint.

        Each micro-batch is split into offset ranges across all cores, even with skewed partitions.
        """
        reader = spark.readStream.format("kafka").options(
            **self.source_options(starting_offsets)
        )
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return self.as_messages(reader.load())

    def source_options(self, starting_offsets: str) -> dict[str, str]:
        """Build the Kafka source options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if self.max_messages:
            options["maxOffsetsPerTrigger"] = str(self.max_messages)
        return options

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert records to messages, packing the partition into a unique offset's high bits."""
        return records_df.selectExpr(
            "shiftleft(bigint(`partition`), 48) + `offset` AS msg_offset",
            "`timestamp` AS arrived_at",
            "value AS payload",
        )

    def sink(self, writer: Writer) -> Writer:
        """Configure a batch or streaming writer to deliver `value` to the topic at least once."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return writer.format("kafka").options(**options)


@dataclass(frozen=True)
class JsonLinesFolder:
    """A folder of plain or gzipped text files with one message per line and no offsets."""

    path: str
    max_files: int | None = None
    can_seek: ClassVar[bool] = False
    has_offsets: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the folder as a batch."""
        return self._as_messages(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new files in the folder, processing each once."""
        return self._as_messages(
            create_file_stream_reader(spark, self.max_files).text(self.path)
        )

    def sink(self, writer: Writer) -> Writer:
        """Configure a batch or streaming writer to deliver `value` to the folder exactly once.

        Files are compressed because the repeated JSON keys make up most of each message.
        """
        options = {"compression": "gzip", "maxRecordsPerFile": MESSAGES_PER_FILE}
        return writer.format("text").options(path=self.path, **options)

    @staticmethod
    def _as_messages(lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr(
            "bigint(NULL) AS msg_offset",
            "_metadata.file_modification_time AS arrived_at",
            "binary(value) AS payload",
        )


@dataclass(frozen=True)
class MessageArchive:
    """A Parquet archive of messages with their original topic offsets and arrival times."""

    path: str
    max_files: int | None = None
    can_seek: ClassVar[bool] = False
    has_offsets: ClassVar[bool] = True

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new files in the archive, processing each once."""
        return (
            create_file_stream_reader(spark, self.max_files)
            .schema(TOPIC_SCHEMA)
            .parquet(self.path)
        )


Source = KafkaTopic | JsonLinesFolder | MessageArchive
Destination = KafkaTopic | JsonLinesFolder


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a file stream reader that reads at most `max_files` files per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
