"""Sensor messages: parsing, validation and deduplication.

All row-level transformations support both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.text import parse_json_record
from meterworks.functions.times import parse_iso_time, utc_date
from meterworks.operators.frames import prevent_filter_pushdown, alias_columns
from meterworks.operators.keyed import first_per_key
from meterworks.operators.rules import (
    INVALID_STATUS,
    MISSING_KEY,
    SENSOR_RULES,
    Rule,
    violated_rule_names,
    passes_rules,
)
from meterworks.schemas import (
    ARRIVAL_ORDER,
    EVENT_COLUMNS,
    READING_COLUMNS,
    READING_KEY,
    SENSOR_COLUMNS,
    to_ddl,
)

CORRUPT_REASON = "corrupt_json"
QUARANTINE_REASONS = (CORRUPT_REASON, *(rule.name for rule in SENSOR_RULES))

# Maps each metric name to the quarantine reason it counts.
METRIC_REASONS = {
    "bad_json": CORRUPT_REASON,
    "missing_key": "missing_key",
    "out_of_range_temp": "invalid_temp",
    "bad_vibration": "invalid_vibe",
    "bad_status": "invalid_status",
}

# The reading key with the timestamp first, so sorts rarely compare device IDs, which share a common prefix.
TIME_FIRST_KEY = ("event_ts", "device_id")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse broker messages into typed events, preserving the ``raw_payload``.

    A message must be exactly one JSON object with numeric readings and an ISO timestamp. Otherwise it
    is flagged ``is_corrupt`` and its parsed fields are null. Missing or null fields are allowed, and
    unknown fields are ignored.
    """
    payload = parse_json_record(
        F.col("value").cast("string"), to_ddl(SENSOR_COLUMNS | {"ts": "string"})
    )
    parsed = messages.select(
        *ARRIVAL_ORDER, *alias_columns(raw_payload="value", payload=payload)
    )
    with_event_ts = prevent_filter_pushdown(
        parsed.withColumn("event_ts", parse_iso_time(F.col("payload.ts"))),
        "payload",
        "event_ts",
    )
    flagged = with_event_ts.withColumn(
        "is_corrupt",
        F.expr("payload IS NULL OR (payload.ts IS NOT NULL AND event_ts IS NULL)"),
    )
    field_exprs = {
        name: f"if(is_corrupt, NULL, payload.{name}) AS {name}"
        for name in SENSOR_COLUMNS
    }
    return flagged.selectExpr(
        *(field_exprs.get(name, name) for name in EVENT_COLUMNS), "is_corrupt"
    )


def filter_non_null_keys(events: DataFrame) -> DataFrame:
    """Return events that have both a device ID and an event time."""
    return events.filter(~MISSING_KEY.broken)


def valid(events: DataFrame, rules: Sequence[Rule] = SENSOR_RULES) -> DataFrame:
    """Return events that pass all rules. Corrupt events have null keys, so they are always excluded."""
    return events.filter(passes_rules(rules))


def is_bad(rules: Sequence[Rule] = SENSOR_RULES) -> Column:
    """Return a predicate matching events that should be quarantined."""
    return F.col("is_corrupt") | ~passes_rules(rules)


def get_quarantine_records(
    events: DataFrame, rules: Sequence[Rule] = SENSOR_RULES
) -> DataFrame:
    """Return one row per invalid event and ``reason``, dated by ingestion. Corrupt events get only ``corrupt_json``."""
    reasons = F.when(F.col("is_corrupt"), CORRUPT_REASON).otherwise(
        violated_rule_names(rules)
    )
    return events.filter(is_bad(rules)).select(
        *EVENT_COLUMNS,
        F.explode(F.split(reasons, ",")).alias("reason"),
        utc_date(F.col("ingest_ts")).alias("quarantine_date"),
    )


def quality_counts(events: DataFrame) -> DataFrame:
    """Return one row with the total event count and the count per failure reason, computed in a single pass."""
    is_well_formed = ~F.col("is_corrupt")
    has_reason = {CORRUPT_REASON: ~is_well_formed} | {
        rule.name: is_well_formed & rule.broken for rule in SENSOR_RULES
    }
    counts = (
        F.count_if(has_reason[reason]).alias(metric)
        for metric, reason in METRIC_REASONS.items()
    )
    return events.agg(F.count("*").alias("rows"), *counts)


def late(
    events: DataFrame, minutes: int = 10, reference_time: Column | str = "ingest_ts"
) -> DataFrame:
    """Return events that lag ``reference_time`` by more than ``minutes``, adding ``lag_seconds``."""
    with_lag = events.withColumn(
        "lag_seconds", F.unix_seconds(reference_time) - F.unix_seconds("event_ts")
    )
    return with_lag.filter(F.col("lag_seconds") > minutes * 60)


def fill_missing_event_time(events: DataFrame) -> DataFrame:
    """Fill null event times with the ingestion time and flag those rows with ``time_filled``."""
    return events.withColumns(
        {
            "time_filled": F.isnull("event_ts"),
            "event_ts": F.coalesce("event_ts", "ingest_ts"),
        }
    )


def deduplicate_by_arrival(events: DataFrame) -> DataFrame:
    """Deduplicate a batch DataFrame by device and event time, keeping the earliest arrival."""
    return first_per_key(filter_non_null_keys(events), TIME_FIRST_KEY, ARRIVAL_ORDER)


def curated(events: DataFrame) -> DataFrame:
    """Deduplicate events, then drop invalid ones. Matches the streaming output when there is no late data."""
    return valid(deduplicate_by_arrival(events.drop("is_corrupt")))


def repair_statuses(events: DataFrame) -> DataFrame:
    """Trim and uppercase invalid statuses, and return the events that become valid as a result.

    Only ASCII letters are uppercased, so statuses containing Unicode homoglyphs stay invalid.
    """
    candidates = events.filter(
        INVALID_STATUS.broken & F.col("status").rlike(r"^[ A-Za-z]*\z")
    )
    return valid(candidates.withColumn("status", F.upper(F.trim("status"))))


def get_curated_readings(messages: DataFrame) -> DataFrame:
    """Return curated readings from a batch of messages for analysis, without raw payloads."""
    return curated(parse_messages(messages).drop("raw_payload")).select(
        *READING_KEY, *READING_COLUMNS
    )
