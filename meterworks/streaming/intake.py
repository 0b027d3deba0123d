"""Streaming sources for sensor messages. Each produces the columns ``msg_id``, ``value`` and ``ingest_ts``."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.frames import repartition_if_small
from meterworks.schemas import MESSAGE_COLUMNS, to_ddl

# Maximum number of messages per micro-batch.
MAX_BATCH_MESSAGES = 5_000


class BatchLimitExceeded(Exception):
    """Raised when a file or micro-batch exceeds the per-batch message limit."""

    def __init__(self, input_name: str, n_messages: int, intake_limit: int):
        super().__init__(
            f"{input_name} has {n_messages} messages, but the intake limit is {intake_limit}. Raise or lift it."
        )


class MessageSource(Protocol):
    """Interface for streaming message sources."""

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        """Return a stream with at most ``intake_limit`` messages per micro-batch. None disables the limit."""


@dataclass(frozen=True)
class KafkaMessageSource:
    """A source that reads a Kafka topic from the latest offsets. Requires the Spark Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, intake_limit: int | None) -> dict[str, str]:
        """Build the Kafka reader options. Entries in ``options`` override the defaults."""
        limit_options = (
            {} if intake_limit is None else {"maxOffsetsPerTrigger": str(intake_limit)}
        )
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
        }
        return {**base_options, **limit_options, **self.options}

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options(intake_limit))
        )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` packs the Kafka partition above a 48-bit offset."""
    return kafka_df.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS msg_id",
        "value",
        "timestamp AS ingest_ts",
    )


@dataclass(frozen=True)
class FileMessageSource:
    """A source that streams messages from Parquet files under a directory or glob.

    Micro-batches read whole files, so ``maxFilesPerTrigger`` is the intake limit divided by the largest
    file's row count at startup, or 1 if there are no files yet. A file over the limit is rejected.
    Set ``batch_bytes``, if known, so small batches are repartitioned and parsed on all cores.
    """

    path: str
    batch_bytes: int = 0

    def stream(self, spark: SparkSession, intake_limit: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).option(
            "recursiveFileLookup", True
        )
        if intake_limit is not None:
            reader = reader.option(
                "maxFilesPerTrigger", self._files_within(spark, intake_limit)
            )
        return repartition_if_small(
            reader.parquet(self.path), self.batch_bytes, "msg_id"
        )

    def _files_within(self, spark: SparkSession, intake_limit: int) -> int:
        messages_df = spark.read.schema(to_ddl(MESSAGE_COLUMNS)).parquet(
            self.path, recursiveFileLookup=True
        )
        largest_file = (
            messages_df.groupBy("_metadata.file_path")
            .count()
            .orderBy("count", ascending=False)
            .first()
        )
        if largest_file and largest_file["count"] > intake_limit:
            raise BatchLimitExceeded(*largest_file, intake_limit)
        return intake_limit // largest_file["count"] if largest_file else 1


def resolve_source(uri: str) -> MessageSource:
    """Return a Kafka source for ``kafka://SERVERS/TOPIC``, or a file source for any other path."""
    if uri.startswith("kafka://"):
        servers, _, topic = uri.removeprefix("kafka://").partition("/")
        return KafkaMessageSource(servers, topic)
    return FileMessageSource(uri)
