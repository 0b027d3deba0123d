"""Spark session configuration and the shared directory for checkpoints and intermediate data."""

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Parquet has no statistics for legacy INT96 timestamps, which would prevent data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Multi-step jobs and streaming queries need more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may go without that setting. It gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = configured_dir or active_dir
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="meterworks-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file://{temp_dir}"
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    # Spark checkpoints to a subdirectory of the given path, and later calls must return the same path as this one.
    return (configured_dir or sc.getCheckpointDir() or checkpoint_dir).rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpointed_df = rows.checkpoint()
    execution = checkpointed_df._jdf.queryExecution()
    if execution.analyzed().stats().sizeInBytes() < 2**63:
        return checkpointed_df
    # A checkpoint inherits its size estimate, and joins multiply estimates. In iterative jobs the value grows
    # large enough to stall query planning, so discard it once it is no longer meaningful.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), checkpointed_df._jdf.schema(), False
        ),
        spark,
    )


def materialize_large(rows: DataFrame) -> DataFrame:
    """Checkpoint like :func:`materialize`, and have Spark delete the shuffle files as soon as it finishes.

    This temporarily changes a session setting, so do not use it in steps that run concurrently.
    """
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # The setting is read when a DataFrame is created, so create a new one.
        return materialize(rows.select("*"))


def trigger_cleanup(spark: SparkSession) -> None:
    """Force garbage collection so that Spark can release unreferenced broadcasts, plans and checkpoints.

    Spark's cleanup relies on garbage collection, which by default may not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across several actions and unpersist it on exit. Spark recomputes lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
