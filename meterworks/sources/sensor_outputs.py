"""Batch readers and writers for the sensor job's curated, quarantine and metrics outputs."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import utc_date
from meterworks.operators.frames import (
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
    get_top_rows,
)
from meterworks.operators.sensors import QUARANTINE_REASONS, TIME_FIRST_KEY
from meterworks.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, LINE_COLUMNS, to_ddl
from meterworks.sources.filesystem import (
    Location,
    no_rows,
    read_if_present,
    read_lines,
    overwrite_partitions,
)

# ``origin`` identifies the job that wrote a reading: "stream", "late", "replay" or "csv".
CURATED_COLUMNS = EVENT_COLUMNS | {
    "origin": "string",
    "event_date": "date",
    "batch": "string",
}
QUARANTINE_COLUMNS = EVENT_COLUMNS | {
    "reason": "string",
    "quarantine_date": "date",
    "batch": "string",
}


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: Column | str,
    *partition_cols: str,
    format: str = "parquet",
) -> None:
    """Append rows idempotently to a partitioned output, with one subpartition per batch.

    Rewriting a batch overwrites its own files, so replaying after an interruption creates no duplicates.
    Unlike Spark's file sink, which hides files that it did not write, this lets batch jobs append too.
    """
    rebalanced_df = df.withColumn("batch", F.lit(batch_id)).hint(
        "rebalance", *partition_cols, "batch"
    )
    overwrite_partitions(rebalanced_df, path, *partition_cols, "batch", format=format)


def append_readings(
    readings_df: DataFrame, path: str, batch_id: Column | str, origin: str = "stream"
) -> None:
    """Append readings to a curated output, partitioned by event date."""
    metadata_cols = alias_columns(
        origin=F.lit(origin), event_date=utc_date(F.col("event_ts"))
    )
    append_batch(
        readings_df.select(*EVENT_COLUMNS, *metadata_cols), path, batch_id, "event_date"
    )


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated output deduplicated by key, or return an empty DataFrame if it does not exist yet.

    The stream is unaware of keys written by batch jobs and may later write the same key, in which case
    the streaming row takes precedence. Only dates that contain batch job output are checked for duplicates.
    """
    df = read_if_present(spark, path, to_ddl(CURATED_COLUMNS))
    # Streaming batch IDs are numeric, while those of batch jobs start with a letter.
    batch_job_dirs = Location(spark, path).matches("event_date=*/batch=[a-z]*")
    if not batch_job_dirs:
        return df
    dates = sorted(
        {
            unquote(batch_dir.split("/")[-2]).removeprefix("event_date=")
            for batch_dir in batch_job_dirs
        }
    )
    needs_dedup = F.col("event_date").isin([F.lit(date).cast("date") for date in dates])
    is_from_stream = "origin = 'stream'"
    batch_job_df = df.filter(needs_dedup).filter(f"NOT {is_from_stream}")
    batch_job_df = batch_job_df.join(
        df.filter(needs_dedup).filter(is_from_stream), list(TIME_FIRST_KEY), "left_anti"
    )
    return df.filter(~needs_dedup | F.expr(is_from_stream)).unionByName(batch_job_df)


@dataclass(frozen=True)
class SensorOutputs:
    """The sensor outputs under ``root``. Missing outputs are read as empty DataFrames; other errors propagate."""

    spark: SparkSession
    root: str

    @property
    def curated_path(self) -> str:
        return f"{self.root}/curated"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def metrics_path(self) -> str:
        return f"{self.root}/metrics"

    def curated(self) -> DataFrame:
        """Return the curated readings."""
        return read_readings(self.spark, self.curated_path)

    def quarantine(self, reason: str | None = None) -> DataFrame:
        """Return the quarantined messages, optionally filtered by reason."""
        df = read_if_present(
            self.spark, self.quarantine_path, to_ddl(QUARANTINE_COLUMNS)
        )
        return df if reason is None else df.filter(F.col("reason") == reason)

    def metrics_lines(self) -> DataFrame:
        """Return the metrics log lines, each with the ``run_id`` of the stream that wrote it."""
        log_exists = Location(self.spark, self.metrics_path).exists()
        lines_df = (
            read_lines(self.spark, self.metrics_path)
            if log_exists
            else no_rows(self.spark, to_ddl(LINE_COLUMNS))
        )
        return lines_df.withColumn(
            "run_id",
            F.regexp_extract("file_path", r"/batch=(\d+)-", 1).try_cast("bigint"),
        )

    def row_counts(self) -> DataFrame:
        """Count rows in the curated output and per quarantine reason, reporting 0 where nothing was written."""
        reasons_df = generate_rows(
            self.spark, F.explode(F.lit(list(QUARANTINE_REASONS))).alias("output_name")
        )
        curated_count_df = self.curated().agg(
            *alias_columns(output_name="'curated'", count="count(*)")
        )
        quarantine_counts_df = (
            self.quarantine().groupBy(F.col("reason").alias("output_name")).count()
        )
        return (
            union_by_name(reasons_df, curated_count_df, quarantine_counts_df)
            .groupBy("output_name")
            .agg(sum_or_zero("count").alias("n_rows"))
        )

    def last_quarantined(self, reason: str, n: int = 10) -> DataFrame:
        """Return the latest ``n`` quarantined rows for a reason, ranked by ``recency``.

        Rows are quarantined in arrival order, which unlike file modification times is preserved by a copy.
        """
        return get_top_rows(
            self.quarantine(reason),
            [F.desc(name) for name in ARRIVAL_ORDER],
            n,
            "recency",
        )
