"""Batch queries on sensor data: message audits, metrics log reports and output maintenance."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.times import utc_date
from meterworks.operators import metrics_log, rollups, sensor_audits, sensors
from meterworks.operators.device_limits import compute_temperature_limits
from meterworks.plans import curated_upkeep
from meterworks.queries.inputs import read_event_stream, messages, new_outputs, new_run
from meterworks.schemas import READING_COLUMNS, READING_KEY
from meterworks.session import new_work_dir
from meterworks.sources.sensor_outputs import SensorOutputs, append_readings
from meterworks.sources.tables import read_text_table
from meterworks.streaming.runner import await_queries, stopping
from meterworks.streaming.sensor_job import start_quarantine


def _read_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics_log.parse_log(read_text_table(spark, data_dir, "metrics_log_lines"))


def _write_curated(
    outputs: SensorOutputs, data_dir: str, batch: Column | str = "backlog"
) -> None:
    """Populate the curated output from stored messages in batch mode; no streaming state is needed."""
    events = sensors.parse_messages(messages(outputs.spark, data_dir))
    append_readings(sensors.curated(events), outputs.curated_path, batch)


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by processing outcome for each day and device."""
    return sensor_audits.classify_message_outcomes(
        sensors.parse_messages(messages(spark, data_dir))
    )


def watermark_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each of four watermark delays could drop, per day."""
    return sensor_audits.count_late_messages(
        sensors.parse_messages(messages(spark, data_dir))
    )


def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and future-dated messages per device to find clock skew that makes other devices' events late."""
    return sensor_audits.clock_offsets(
        sensors.parse_messages(messages(spark, data_dir))
    )


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curated readings by five-minute window, site and line, and return the ten latest rows."""
    windows = rollups.LineWindows().of(
        sensors.get_curated_readings(messages(spark, data_dir))
    )
    return rollups.get_latest_windows(windows.drop("n_fail", "max_vibration_g"))


def device_temperature_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal temperature range for each device."""
    return compute_temperature_limits(
        sensors.get_curated_readings(messages(spark, data_dir))
    )


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest records in the metrics log."""
    return metrics_log.get_latest_records(_read_metrics_log(spark, data_dir))


def metrics_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily violation rates from the metrics log."""
    return metrics_log.compute_daily_rates(_read_metrics_log(spark, data_dir))


def metrics_epoch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and missing micro-batch epochs in the metrics log for each streaming run."""
    return metrics_log.audit_epochs(_read_metrics_log(spark, data_dir))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined readings with a misspelled status into the curated output and return them."""
    outputs = new_outputs(spark)
    query = start_quarantine(
        read_event_stream(spark, data_dir),
        outputs.quarantine_path,
        new_run(spark, data_dir),
    )
    with stopping(query):
        _write_curated(outputs, data_dir)
        await_queries(query)
    return curated_upkeep.recover_quarantined_readings(outputs).select(
        *READING_KEY, *READING_COLUMNS, "msg_id"
    )


def merge_sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logger CSV files into the curated output and return statistics per event date."""
    outputs = new_outputs(spark)
    lines = read_text_table(spark, data_dir, "sensor_csv_lines")
    _write_curated(outputs, data_dir)
    return curated_upkeep.merge_history(
        outputs, lines, new_work_dir(spark, "rejected-lines")
    )


def compact_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a curated output written as one batch per ingest date and return statistics per event date."""
    outputs = new_outputs(spark)
    _write_curated(outputs, data_dir, batch=utc_date(F.col("ingest_ts")))
    return curated_upkeep.compact(
        spark, outputs.curated_path, new_work_dir(spark, "compacted")
    )
