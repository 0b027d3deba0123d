"""Shared query inputs and default parameters."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterworks.functions.times import TimeRange
from meterworks.operators.documents import parse_documents
from meterworks.operators.sensors import parse_messages
from meterworks.session import new_work_dir
from meterworks.sources.collection import DocumentCollection
from meterworks.sources.monthly import write_months
from meterworks.sources.sensor_outputs import SensorOutputs
from meterworks.sources.served_summary import summary_table
from meterworks.sources.tables import (
    read_table,
    read_text_table,
    table_bytes,
    table_path,
)
from meterworks.streaming.intake import FileMessageSource
from meterworks.streaming.runner import Run

# The year processed by yearly jobs, and the day and high-traffic airport location used in lookups.
YEAR = 2019
FIRST_DAY = TimeRange.between("2019-01-01", "2019-01-02")
WHOLE_YEAR = TimeRange.between("2019-01-01", "2020-01-01")
AIRPORT_LOCATION_ID = 132

# Bytes of stored messages per state partition: (minimum to justify a partition, maximum per partition).
_STATE_BYTES = (512 << 10, 32 << 20)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trips."""
    return read_table(spark, data_dir, "trips_raw")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi zones."""
    return read_table(spark, data_dir, "taxi_zones")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the exported trip documents."""
    return parse_documents(read_text_table(spark, data_dir, "trip_docs"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored sensor messages without parsing them."""
    return read_text_table(spark, data_dir, "sensor_messages")


def landed(
    spark: SparkSession,
    data_dir: str,
    select: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> str:
    """Apply ``select`` to the raw trips, write them to a new store partitioned by month, and return its root path."""
    root = new_work_dir(spark, "trips")
    write_months(select(trips(spark, data_dir)), root)
    return root


def stored_summary(rows: DataFrame) -> str:
    """Create a summary table seeded with ``rows`` and return its root path."""
    root = new_work_dir(rows.sparkSession, "summary")
    summary_table(rows.sparkSession, root).append(rows)
    return root


def create_collection(spark: SparkSession, data_dir: str) -> DocumentCollection:
    """Load the exported documents into a new collection that a job can modify."""
    collection = DocumentCollection(spark, new_work_dir(spark, "collection"))
    collection.append(documents(spark, data_dir))
    return collection


def backlog(spark: SparkSession, data_dir: str) -> FileMessageSource:
    """Return a source that reads all stored messages in one batch. The braces form a glob, which can match a single file."""
    size_bytes = table_bytes(spark, data_dir, "sensor_messages")
    return FileMessageSource(
        table_path(data_dir, "{sensor_messages}"), batch_bytes=size_bytes
    )


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored messages as a stream of parsed events."""
    return parse_messages(backlog(spark, data_dir).stream(spark))


def new_run(spark: SparkSession, data_dir: str, keep_running: bool = False) -> Run:
    """Create a streaming run with a new checkpoint, scaling the state partition count to the input size."""
    size_bytes = table_bytes(spark, data_dir, "sensor_messages")
    max_partitions, min_partitions = (
        size_bytes // partition_bytes + 1 for partition_bytes in _STATE_BYTES
    )
    num_partitions = max(
        min_partitions, min(max_partitions, spark.sparkContext.defaultParallelism)
    )
    return Run(
        new_work_dir(spark, "checkpoint"), keep_running, state_partitions=num_partitions
    )


def new_outputs(spark: SparkSession) -> SensorOutputs:
    """Create empty outputs for the sensor job."""
    return SensorOutputs(spark, new_work_dir(spark, "sensors"))
