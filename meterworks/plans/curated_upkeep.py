"""Maintenance jobs for the curated sensor output: data recovery, historical backfill and file compaction."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterworks.functions.times import utc_date
from meterworks.operators.frames import (
    broadcast_if_small,
    alias_columns,
    union_by_name,
    sum_or_zero,
)
from meterworks.operators.keyed import first_per_key
from meterworks.operators.rules import INVALID_STATUS, SENSOR_RULES, violated_rule_names
from meterworks.operators.sensors import (
    TIME_FIRST_KEY,
    curated,
    deduplicate_by_arrival,
    repair_statuses,
    parse_messages,
)
from meterworks.schemas import LINE_COLUMNS, READING_COLUMNS, READING_KEY
from meterworks.session import cached, materialize
from meterworks.sources.csv_files import parse_sensor_lines
from meterworks.sources.filesystem import Location, no_rows, overwrite_partitions
from meterworks.sources.sensor_outputs import (
    CURATED_COLUMNS,
    SensorOutputs,
    append_readings,
    read_readings,
)
from meterworks.sources.versioned import VersionedTable

REJECTED_LINE_COLUMNS = LINE_COLUMNS | {"faults": "string"}


def _append_new_readings(
    outputs: SensorOutputs, readings: DataFrame, origin: str
) -> DataFrame:
    """Append readings with new keys and return the written rows. The anti-join scans only matching date partitions."""
    batch_id = f"{origin}-{uuid.uuid4().hex}"
    with cached(readings):
        dates = [
            date
            for (date,) in readings.select(utc_date(F.col("event_ts")))
            .distinct()
            .collect()
        ]
        existing = outputs.curated().filter(F.col("event_date").isin(dates))
        append_readings(
            readings.join(existing, list(TIME_FIRST_KEY), "left_anti"),
            outputs.curated_path,
            batch_id,
            origin,
        )
    return outputs.curated().filter(F.col("batch") == batch_id)


def recover_quarantined_readings(outputs: SensorOutputs) -> DataFrame:
    """Replay quarantined readings with a repairable status into the curated output, and return them."""
    return _append_new_readings(
        outputs,
        deduplicate_by_arrival(
            repair_statuses(outputs.quarantine(INVALID_STATUS.name))
        ),
        "replay",
    )


def recover_late_arrivals(outputs: SensorOutputs, messages: DataFrame) -> DataFrame:
    """Backfill readings from raw messages that the stream dropped as late, and return them.

    A reading is eligible if the first message for its key is valid. Missing readings are identified
    from the stored output alone, so the job is idempotent and safe to rerun after an interruption.
    """
    return _append_new_readings(outputs, curated(parse_messages(messages)), "late")


def merge_history(
    outputs: SensorOutputs, lines: DataFrame, rejects_path: str
) -> DataFrame:
    """Merge new, valid readings from logger CSV files into the curated output, and return a summary per event date.

    Keeps the first valid line per key. Malformed and invalid lines are written to the table at ``rejects_path``.
    """
    reject_reasons = F.when(F.col("is_malformed"), "malformed").otherwise(
        violated_rule_names(SENSOR_RULES)
    )
    validated = (
        parse_sensor_lines(lines)
        .withColumnRenamed("ts", "event_ts")
        .withColumn("faults", reject_reasons)
    )
    with cached(validated):
        VersionedTable(outputs.spark, rejects_path, REJECTED_LINE_COLUMNS).overwrite(
            validated.filter("faults != ''")
        )
        candidates = validated.filter("faults = ''").select(
            "line_id", *READING_KEY, *READING_COLUMNS
        )
        null_broker_cols = alias_columns(
            msg_id="bigint(NULL)",
            ingest_ts="timestamp(NULL)",
            raw_payload="binary(NULL)",
        )
        _append_new_readings(
            outputs,
            first_per_key(candidates, TIME_FIRST_KEY, ["line_id"]).select(
                "*", *null_broker_cols
            ),
            "csv",
        )
        candidate_counts = materialize(
            candidates.groupBy(utc_date(F.col("event_ts")).alias("event_date")).count()
        )

    grouped_by_date = union_by_name(
        outputs.curated().select("event_date", "origin", "temperature_c"),
        candidate_counts,
    ).groupBy("event_date")
    csv_count = F.expr("count_if(origin = 'csv')")
    return grouped_by_date.agg(
        *alias_columns(
            from_stream="count_if(origin != 'csv')",
            from_csv=csv_count,
            csv_skipped=F.greatest(sum_or_zero("count") - csv_count, F.lit(0)),
            avg_temperature_c="avg(temperature_c)",
        )
    )


def _files_per_date(spark: SparkSession, path: str) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` per event date, using only the file listing."""
    if not Location(spark, path).names():
        return no_rows(spark, "event_date date, n_files bigint, n_bytes bigint")
    files = spark.read.load(path, "binaryFile").groupBy(
        F.col("event_date").cast("date")
    )
    return files.agg(*alias_columns(n_files="count(*)", n_bytes="sum(length)"))


def compact(
    spark: SparkSession, source: str, destination: str, file_bytes: int = 256 << 20
) -> DataFrame:
    """Compact a curated output into files of about ``file_bytes``, and return per-date statistics of the written data.

    The source is never modified, so an interruption cannot lose data. Each output file is written by its
    own task, so large date partitions are written in parallel.
    """
    # One row per date. A running total of the target file counts gives each date its own range of file IDs.
    file_stats = _files_per_date(spark, source).withColumn(
        "n_wanted", F.ceil(F.col("n_bytes") / file_bytes)
    )
    compaction_plan = materialize(
        file_stats.withColumn(
            "files_so_far", F.sum("n_wanted").over(Window.orderBy("event_date"))
        )
    )
    n_dates, n_files = compaction_plan.agg(
        F.count("*"), sum_or_zero("n_wanted")
    ).first()
    readings = read_readings(spark, source).join(
        broadcast_if_small(compaction_plan, n_dates), "event_date"
    )
    file_id = F.col("files_so_far") - 1 - F.pmod(F.xxhash64(*READING_KEY), "n_wanted")
    repartitioned = readings.repartitionById(
        max(n_files, 1), file_id.cast("int")
    ).withColumn("batch", F.lit("compacted"))
    overwrite_partitions(
        repartitioned.select(*CURATED_COLUMNS), destination, "event_date", "batch"
    )

    aggregations = alias_columns(
        n_readings="count(*)",
        n_devices="count(DISTINCT device_id)",
        first_event="min(event_ts)",
        last_event="max(event_ts)",
    )
    return (
        read_readings(spark, destination)
        .groupBy("event_date")
        .agg(*aggregations)
        .join(
            compaction_plan.selectExpr("event_date", "n_files AS files_before"),
            "event_date",
        )
        .join(
            _files_per_date(spark, destination).selectExpr(
                "event_date", "n_files AS files_after"
            ),
            "event_date",
        )
    )
