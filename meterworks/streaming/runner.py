"""Streaming query lifecycle helpers and exactly-once micro-batch processing."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterworks.session import session_settings
from meterworks.sources.filesystem import Location
from meterworks.sources.versioned import Version, VersionedTable

_STREAMING = "org.apache.spark.sql.execution.streaming"
_START_LOCK = threading.Lock()

# Store state in RocksDB instead of on the JVM heap, and checkpoint only the changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# No query here has multiple stateful operators. Declaring that makes Spark filter late events by the current
# watermark instead of the previous batch's, so lateness does not depend on intervening no-data batches.
_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# The local file system has its own checksums, and the default checkpoint manager spawns a process per rename on it.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_HANDLER_SETTINGS = {
    # Stateful queries disable AQE, but the foreachBatch handler runs ordinary batch queries.
    "spark.sql.adaptive.enabled": "true",
    # File creation dominates the runtime of small batches, so spread it across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming query.

    ``checkpoint`` is the location of the query's offsets and state. The query stops after processing the
    data available at startup, unless ``keep_running`` is set, which triggers a micro-batch every ``interval``.
    ``state_partitions`` is fixed by the first run on a checkpoint and defaults to the session's
    shuffle partitions.
    """

    checkpoint: str
    keep_running: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None

    def for_output(self, name: str) -> "Run":
        """Return a copy of this configuration with a separate checkpoint for the named output."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its identifiers. ``run_id`` is stable for the lifetime of the checkpoint."""

    rows: DataFrame
    run_id: int
    epoch_id: int

    @property
    def name(self) -> str:
        """A batch identifier that is unique across runs and stable across replays."""
        return f"{self.run_id}-{self.epoch_id}"


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    spark = stream_df.sparkSession
    defaults = _STATE_DEFAULTS | (
        _LOCAL_DEFAULTS if Location(spark, run.checkpoint).is_local() else {}
    )
    settings = {
        key: spark.conf.get(key, value) for key, value in defaults.items()
    } | _WATERMARK_SETTINGS
    if run.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(run.state_partitions)
    triggered_writer = (
        writer.trigger(processingTime=run.interval)
        if run.keep_running
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so queries must not start concurrently.
    with _START_LOCK, session_settings(spark, settings):
        return triggered_writer.option("checkpointLocation", run.checkpoint).start()


def start_file_sink(stream_df: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append a stream to Parquet files."""
    return _start_query(
        stream_df, stream_df.writeStream.format("parquet").option("path", path), run
    )


def start_foreach_batch(
    stream_df: DataFrame, handler: Callable[[MicroBatch], None], run: Run
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows. A batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = uuid.UUID(
            batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        with session_settings(batch_df.sparkSession, _HANDLER_SETTINGS):
            handler(MicroBatch(batch_df, query_id.int % 2**63, epoch_id))

    return _start_query(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        run,
    )


def start_table_sink(
    stream_df: DataFrame,
    table: VersionedTable,
    stage_fn: Callable[[DataFrame], Version],
    run: Run,
) -> StreamingQuery:
    """Stage each micro-batch with ``stage_fn`` and commit it exactly once by storing its epoch ID in the commit."""

    def commit_batch(batch: MicroBatch) -> None:
        writer_id = f"run {batch.run_id}"
        if batch.epoch_id > table.current().progress.get(writer_id, -1):
            table.publish(stage_fn(batch.rows), {writer_id: batch.epoch_id})
        else:
            # Already committed, but the batch must still be evaluated for the state store to advance.
            batch.rows.write.format("noop").mode("append").save()

    return start_foreach_batch(stream_df, commit_batch, run)


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the block exits, even if it raises."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopping(*queries):
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
