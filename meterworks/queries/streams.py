"""Streaming jobs that replay stored messages and trips.

The input is bounded, so most of these runs disable the watermark and drop no late data. The sensor job
itself and the standalone deduplication keep the watermark enabled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import epoch_micros, timestamp_literal, utc_date
from meterworks.operators import rollups, sensors
from meterworks.operators.metrics_log import compute_log_totals, parse_log
from meterworks.plans.curated_upkeep import recover_late_arrivals
from meterworks.queries.inputs import (
    backlog,
    read_event_stream,
    messages,
    new_outputs,
    new_run,
    trips,
)
from meterworks.schemas import READING_COLUMNS, READING_KEY, TRIP_NATURAL_KEY
from meterworks.session import new_work_dir
from meterworks.sources.filesystem import read_if_present
from meterworks.sources.sensor_outputs import SensorOutputs
from meterworks.sources.served_summary import summary_table
from meterworks.sources.tables import read_table
from meterworks.streaming import live_tables, sensor_job
from meterworks.streaming.dedup import NO_WATERMARK_CURATION, CurationPolicy
from meterworks.streaming.replay import Replay
from meterworks.streaming.runner import Run, await_queries, start_file_sink

# In the restart scenario, the job stops after processing the messages ingested before this date.
_STOPPED_AT = "2025-03-01"
# Number of micro-batches for runs that only need more than one.
_SEVERAL = 3


def _materialize_stream(stream: DataFrame, data_dir: str) -> DataFrame:
    spark = stream.sparkSession
    path = new_work_dir(spark, "events")
    await_queries(start_file_sink(stream, path, new_run(spark, data_dir)))
    return read_if_present(spark, path, stream.schema.toNullable().toDDL())


def _run_sensor_job(spark: SparkSession, data_dir: str) -> SensorOutputs:
    outputs = new_outputs(spark)
    run = new_run(spark, data_dir)
    await_queries(
        sensor_job.start_sensor_job(
            spark, backlog(spark, data_dir), outputs.root, run, intake_limit=None
        )
    )
    return outputs


def _run_sensor_job_with_restart(spark: SparkSession, data_dir: str) -> SensorOutputs:
    batch_key = F.when(
        F.col("ingest_ts") < timestamp_literal(epoch_micros(_STOPPED_AT)), "first"
    ).otherwise("second")
    replay = Replay.by(
        read_table(spark, data_dir, "sensor_messages"),
        batch_key,
        new_work_dir(spark, "replay"),
    )
    source = replay.messages()
    outputs = new_outputs(spark)
    run = new_run(spark, data_dir)
    for batch_name in ("first", "second"):
        replay.deliver(batch_name)
        await_queries(
            sensor_job.start_sensor_job(
                spark, source, outputs.root, run, intake_limit=None
            )
        )
    return outputs


def _run_quarantine(spark: SparkSession, data_dir: str) -> SensorOutputs:
    outputs = new_outputs(spark)
    run = new_run(spark, data_dir)
    await_queries(
        sensor_job.start_quarantine(
            read_event_stream(spark, data_dir), outputs.quarantine_path, run
        )
    )
    return outputs


def _run_rollup(
    spark: SparkSession, data_dir: str, rollup: rollups.Rollup
) -> DataFrame:
    root = new_work_dir(spark, "rollup")
    run = new_run(spark, data_dir)
    await_queries(
        live_tables.start_rollup(
            read_event_stream(spark, data_dir), rollup, root, run, NO_WATERMARK_CURATION
        )
    )
    return live_tables.read_rollup(spark, rollup, root)


def parse_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all messages into typed events and flag corrupt records. The stored events retain the raw payload."""
    events = _materialize_stream(read_event_stream(spark, data_dir), data_dir)
    return events.select(
        "msg_id", "is_corrupt", *READING_KEY, *READING_COLUMNS, "ingest_ts"
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events ingested more than ten minutes after their event time."""
    late_stream = sensors.late(read_event_stream(spark, data_dir))
    return _materialize_stream(
        late_stream.select("msg_id", *READING_KEY, "ingest_ts", "lag_seconds"), data_dir
    )


def sensor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor job with its three outputs over all messages and return the curated readings."""
    curated = _run_sensor_job(spark, data_dir).curated()
    return curated.select(
        *READING_KEY, *READING_COLUMNS, "msg_id", "ingest_ts", "event_date"
    )


def inspect_stream_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor job and return row counts for the curated output and each quarantine reason."""
    return _run_sensor_job(spark, data_dir).row_counts()


def sensor_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor job, stop it, restart it on later messages, and return the curated readings."""
    return (
        _run_sensor_job_with_restart(spark, data_dir)
        .curated()
        .select(*READING_KEY, "msg_id", "ingest_ts", "temperature_c")
    )


def recover_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the curated output with valid readings that the restarted job dropped as late, and return them."""
    recovered = recover_late_arrivals(
        _run_sensor_job_with_restart(spark, data_dir), messages(spark, data_dir)
    )
    return recovered.select(
        *READING_KEY, *READING_COLUMNS, "msg_id", "ingest_ts", "event_date"
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid message once per violated rule and return the quarantined rows."""
    return (
        _run_quarantine(spark, data_dir)
        .quarantine()
        .select("msg_id", "reason", *READING_KEY, "quarantine_date")
    )


def latest_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest messages quarantined for an out-of-range temperature."""
    latest = _run_quarantine(spark, data_dir).last_quarantined("invalid_temp")
    return latest.select(
        "recency", "msg_id", *READING_KEY, "temperature_c", "ingest_ts"
    )


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log data quality metrics for each micro-batch and return their totals."""
    outputs = new_outputs(spark)
    await_queries(
        sensor_job.start_metrics_log(
            read_event_stream(spark, data_dir),
            outputs.metrics_path,
            new_run(spark, data_dir),
        )
    )
    return compute_log_totals(parse_log(outputs.metrics_lines()))


def stream_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events one ingest date at a time, using a watermark to bound state, and return the result."""
    ingest_date = utc_date(F.col("ingest_ts"))
    replay = Replay.by(
        read_table(spark, data_dir, "sensor_messages"),
        ingest_date,
        new_work_dir(spark, "replay"),
    )
    events = sensors.parse_messages(replay.messages().stream(spark))
    outputs = new_outputs(spark)
    run = new_run(spark, data_dir, keep_running=True)
    replay.feed(sensor_job.start_deduplicated(events, outputs.curated_path, run))
    return outputs.curated().select(
        *READING_KEY, ingest_date.alias("ingest_date"), "msg_id"
    )


def stream_curate_valid_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate readings, validating before deduplicating so that a corrected resend is retained."""
    events = read_event_stream(spark, data_dir)
    outputs = new_outputs(spark)
    run = new_run(spark, data_dir)
    await_queries(
        sensor_job.start_curated(
            events,
            outputs.curated_path,
            run,
            CurationPolicy(lateness=None, validate_first=True),
        )
    )
    return outputs.curated().select(*READING_KEY, *READING_COLUMNS, "msg_id")


def stream_fill_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate readings, filling missing event times with ingest time and partitioning by site, line and date."""
    path = new_work_dir(spark, "by-line")
    run = new_run(spark, data_dir)
    await_queries(
        sensor_job.start_curated_by_line(
            read_event_stream(spark, data_dir), path, run, NO_WATERMARK_CURATION
        )
    )
    curated = sensor_job.read_curated_by_line(spark, path)
    return curated.select(
        *READING_KEY,
        "msg_id",
        "time_filled",
        "site",
        "line",
        "event_date",
        "event_hour",
    )


def stream_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated readings by five-minute tumbling window, site and line."""
    return _run_rollup(spark, data_dir, rollups.LineWindows())


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings, closing a session after a gap of more than five minutes."""
    return _run_rollup(spark, data_dir, rollups.DeviceSessions())


def stream_warnings_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failure, summarize the same device's warnings in the preceding ten minutes."""
    return _run_rollup(spark, data_dir, rollups.FailureWarnings())


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading per device across several micro-batches replayed in ingest order."""
    raw_messages = read_table(spark, data_dir, "sensor_messages")
    ingest_seconds = F.unix_seconds("ingest_ts")
    min_seconds, max_seconds = (
        raw_messages.agg(F.min(ingest_seconds), F.max(ingest_seconds)).fillna(0).first()
    )
    batch_key = F.width_bucket(
        ingest_seconds, F.lit(min_seconds), F.lit(max_seconds + 1), _SEVERAL
    )
    replay = Replay.by(raw_messages, batch_key, new_work_dir(spark, "replay"))
    root = new_work_dir(spark, "devices")
    events = sensors.parse_messages(replay.messages().stream(spark))
    run = new_run(spark, data_dir, keep_running=True)
    replay.feed(
        live_tables.start_rollup(
            events, rollups.DeviceState(), root, run, NO_WATERMARK_CURATION
        )
    )
    return live_tables.read_rollup(spark, rollups.DeviceState(), root)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the invalid message rate over one-hour sliding windows and alert when it exceeds 10%."""
    root = new_work_dir(spark, "alerts")
    run = new_run(spark, data_dir)
    await_queries(
        live_tables.start_quality_alerts(
            read_event_stream(spark, data_dir), root, run, lateness=None
        )
    )
    return live_tables.alert_table(spark, root).read()


def stream_approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per site and hour."""
    root = new_work_dir(spark, "activity")
    run = new_run(spark, data_dir)
    await_queries(
        live_tables.start_active_devices(
            read_event_stream(spark, data_dir), root, run, lateness=None
        )
    )
    return live_tables.activity_table(spark, root).read()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the summary for all years as each month's trips arrive over several micro-batches."""
    batch_key = F.pmod(F.xxhash64(*TRIP_NATURAL_KEY), _SEVERAL)
    replay = Replay.by(trips(spark, data_dir), batch_key, new_work_dir(spark, "replay"))
    # One state partition is enough: the state has one row per month and passenger count.
    run = Run(new_work_dir(spark, "checkpoint"), keep_running=True, state_partitions=1)
    target_path = new_work_dir(spark, "summary")
    replay.feed(
        live_tables.start_live_summary(spark, f"{replay.inbox}/*", target_path, run)
    )
    return summary_table(spark, target_path).read()
