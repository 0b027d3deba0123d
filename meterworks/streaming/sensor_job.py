"""Streaming job that reads sensor messages and writes curated readings, quarantine records and a metrics log.

The job runs as a single query, so all three outputs stay on the same micro-batch. Each output can
also be written by a standalone query.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.times import DAY, HOUR, utc_date
from meterworks.operators.frames import alias_columns
from meterworks.operators.rules import SENSOR_RULES, Rule
from meterworks.operators.sensors import (
    is_bad,
    parse_messages,
    quality_counts,
    get_quarantine_records,
    fill_missing_event_time,
)
from meterworks.schemas import EVENT_COLUMNS, to_ddl
from meterworks.session import cached, run_concurrently
from meterworks.sources.filesystem import read_if_present
from meterworks.sources.sensor_outputs import (
    SensorOutputs,
    append_batch,
    append_readings,
)
from meterworks.streaming.dedup import (
    WATERMARK_DELAY,
    LIVE_CURATION,
    CurationPolicy,
    get_batch_events,
)
from meterworks.streaming.intake import (
    MAX_BATCH_MESSAGES,
    BatchLimitExceeded,
    MessageSource,
)
from meterworks.streaming.runner import MicroBatch, Run, start_foreach_batch

_MAX_PARTITION_VALUE_LENGTH = 64
_BY_LINE_PARTITION_COLUMNS = {
    "site_folder": "string",
    "line_folder": "string",
    "event_date": "date",
}
_BY_LINE_COLUMNS = (
    EVENT_COLUMNS
    | {"time_filled": "boolean", "event_hour": "int", "batch": "string"}
    | _BY_LINE_PARTITION_COLUMNS
)


def start_sensor_job(
    spark: SparkSession,
    source: MessageSource,
    output_root: str,
    run: Run,
    intake_limit: int | None = MAX_BATCH_MESSAGES,
    curation: CurationPolicy = LIVE_CURATION,
) -> StreamingQuery:
    """Start the sensor job. A micro-batch over the intake limit fails the query before any of it is written."""
    outputs = SensorOutputs(spark, output_root)

    def write_outputs(batch: MicroBatch) -> None:
        with cached(batch.rows):
            events_batch = replace(batch, rows=get_batch_events(batch.rows))
            n_messages = events_batch.rows.count()
            if intake_limit is not None and n_messages > intake_limit:
                raise BatchLimitExceeded(
                    f"Micro-batch {batch.epoch_id}", n_messages, intake_limit
                )
            run_concurrently(
                batch.rows.sparkSession,
                lambda: append_readings(
                    curation.new_readings(batch.rows), outputs.curated_path, batch.name
                ),
                lambda: _write_quarantine(
                    events_batch, outputs.quarantine_path, curation.rules
                ),
                lambda: _log_metrics(events_batch, outputs.metrics_path),
            )

    return start_foreach_batch(
        curation.tracked(parse_messages(source.stream(spark, intake_limit))),
        write_outputs,
        run,
    )


def start_curated(
    events: DataFrame, path: str, run: Run, curation: CurationPolicy = LIVE_CURATION
) -> StreamingQuery:
    """Append curated readings, partitioned by event date."""

    def write_batch(batch: MicroBatch) -> None:
        append_readings(curation.new_readings(batch.rows), path, batch.name)

    return start_foreach_batch(curation.tracked(events), write_batch, run)


def start_deduplicated(
    events: DataFrame, path: str, run: Run, lateness: str | None = WATERMARK_DELAY
) -> StreamingQuery:
    """Like :func:`start_curated`, but keep invalid events for consumers that apply their own validation."""
    return start_curated(events, path, run, CurationPolicy(lateness, rules=()))


def start_quarantine(
    events: DataFrame, path: str, run: Run, rules: Sequence[Rule] = SENSOR_RULES
) -> StreamingQuery:
    """Append each bad message, including late ones and duplicates, to the partition of each failure reason."""
    return start_foreach_batch(
        events.filter(is_bad(rules)),
        partial(_write_quarantine, path=path, rules=rules),
        run,
    )


def start_metrics_log(events: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Log one JSON record of data quality counts per micro-batch, partitioned by processing date."""
    return start_foreach_batch(
        events.drop("raw_payload"), partial(_log_metrics, path=path), run
    )


def _write_quarantine(batch: MicroBatch, path: str, rules: Sequence[Rule]) -> None:
    append_batch(
        get_quarantine_records(batch.rows, rules),
        path,
        batch.name,
        "reason",
        "quarantine_date",
    )


def _log_metrics(batch: MicroBatch, path: str) -> None:
    now = datetime.now(UTC)
    time_cols = alias_columns(
        ts=F.lit(now.isoformat(timespec="milliseconds")), date=F.lit(now.date())
    )
    metrics_df = quality_counts(batch.rows).select(
        F.lit(batch.epoch_id).alias("epoch_id"), "*", *time_cols
    )
    append_batch(metrics_df, path, batch.name, "date", format="json")


def start_curated_by_line(
    events: DataFrame, path: str, run: Run, curation: CurationPolicy = LIVE_CURATION
) -> StreamingQuery:
    """Append curated readings partitioned by site, line and date. Missing event times default to the ingest time."""

    def sanitize_partition_value(value: Column) -> Column:
        # These values come from devices, so an invalid directory name or Spark's null partition name
        # must not fail the job. A hash suffix keeps long values with the same prefix distinct.
        escaped = F.regexp_replace(F.url_encode(value), "^_", "%5F")
        truncated = F.concat(
            F.substring(escaped, 1, _MAX_PARTITION_VALUE_LENGTH),
            F.lit("~"),
            F.sha2(value, 256),
        )
        return F.when(
            F.length(escaped) <= _MAX_PARTITION_VALUE_LENGTH, escaped
        ).otherwise(truncated)

    site = F.expr("nullif(site, '')")
    line = F.expr("nullif(line, '')")
    derived_cols = {
        "site": site,
        "line": line,
        "site_folder": sanitize_partition_value(site),
        "line_folder": sanitize_partition_value(line),
        "event_date": utc_date(F.col("event_ts")),
        "event_hour": F.expr(f"int(pmod(unix_micros(event_ts), {DAY}) div {HOUR})"),
    }

    def write_batch(batch: MicroBatch) -> None:
        append_batch(
            curation.new_readings(batch.rows).withColumns(derived_cols),
            path,
            batch.name,
            *_BY_LINE_PARTITION_COLUMNS,
        )

    return start_foreach_batch(
        curation.tracked(fill_missing_event_time(events)), write_batch, run
    )


def read_curated_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_curated_by_line`."""
    return read_if_present(spark, path, to_ddl(_BY_LINE_COLUMNS))
