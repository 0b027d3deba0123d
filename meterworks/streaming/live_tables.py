"""Materialized tables that streaming queries update after every micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.times import utc_date
from meterworks.operators.rollups import Rollup
from meterworks.operators.sensor_audits import active_devices, bad_share_windows
from meterworks.operators.summary import summarize
from meterworks.schemas import PARTITION_COLUMNS, SUMMARY_KEY, TRIP_COLUMNS, to_ddl
from meterworks.sources.served_summary import summary_table
from meterworks.sources.versioned import Version, VersionedTable
from meterworks.streaming.dedup import WATERMARK_DELAY, LIVE_CURATION, CurationPolicy
from meterworks.streaming.runner import Run, start_table_sink

_ALERT_COLUMNS = {
    "window_start": "timestamp",
    "n_messages": "bigint",
    "n_bad": "bigint",
    "alert": "boolean",
}
_ACTIVITY_COLUMNS = {
    "hour_start": "timestamp",
    "site": "string",
    "n_messages": "bigint",
    "active_devices": "bigint",
}


def rollup_table(spark: SparkSession, rollup: Rollup, root: str) -> VersionedTable:
    """Return the table that stores a rollup's merged partial aggregates."""
    return VersionedTable(spark, root, rollup.columns, rollup.partition())


def read_rollup(spark: SparkSession, rollup: Rollup, root: str) -> DataFrame:
    """Read the current result of a rollup maintained by :func:`start_rollup`."""
    return rollup.result(rollup_table(spark, rollup, root).read())


def start_rollup(
    events: DataFrame,
    rollup: Rollup,
    root: str,
    run: Run,
    curation: CurationPolicy = LIVE_CURATION,
) -> StreamingQuery:
    """Curate events and merge each micro-batch's new readings into the affected rollup partitions."""
    table = rollup_table(events.sparkSession, rollup, root)

    def stage_batch(batch_df: DataFrame) -> Version:
        partials_df = rollup.pieces(curation.new_readings(batch_df))
        return table.stage_merge(
            partials_df,
            lambda existing_df, new_df: rollup.merged(existing_df.unionByName(new_df)),
        )

    return start_table_sink(
        curation.tracked(events.drop("raw_payload")), table, stage_batch, run
    )


def _start_upserting(
    updates_df: DataFrame, table: VersionedTable, key: Sequence[str], run: Run
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation, so results for open windows are also visible."""
    return start_table_sink(
        updates_df, table, lambda batch_df: table.stage_upsert(batch_df, key), run
    )


def _with_optional_watermark(
    events: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    return events if lateness is None else events.withWatermark(time_col, lateness)


def alert_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table maintained by :func:`start_quality_alerts`."""
    return VersionedTable(spark, root, _ALERT_COLUMNS, utc_date(F.col("window_start")))


def start_quality_alerts(
    events: DataFrame, root: str, run: Run, lateness: str | None = WATERMARK_DELAY
) -> StreamingQuery:
    """Track the bad message rate over one-hour sliding windows and flag spikes."""
    windows_df = bad_share_windows(
        _with_optional_watermark(events, "ingest_ts", lateness)
    )
    return _start_upserting(
        windows_df, alert_table(events.sparkSession, root), ["window_start"], run
    )


def activity_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table maintained by :func:`start_active_devices`."""
    return VersionedTable(spark, root, _ACTIVITY_COLUMNS, utc_date(F.col("hour_start")))


def start_active_devices(
    events: DataFrame, root: str, run: Run, lateness: str | None = WATERMARK_DELAY
) -> StreamingQuery:
    """Track the approximate distinct device count per hour and site. State holds one sketch per group."""
    hourly_df = active_devices(_with_optional_watermark(events, "event_ts", lateness))
    return _start_upserting(
        hourly_df,
        activity_table(events.sparkSession, root),
        ["hour_start", "site"],
        run,
    )


def start_live_summary(
    spark: SparkSession, source_path: str, target_path: str, run: Run
) -> StreamingQuery:
    """Maintain the monthly summary of all trip files that arrive under ``source_path``."""
    trips_df = spark.readStream.schema(
        to_ddl(TRIP_COLUMNS | PARTITION_COLUMNS)
    ).parquet(source_path)
    return _start_upserting(
        summarize(trips_df), summary_table(spark, target_path), SUMMARY_KEY, run
    )
