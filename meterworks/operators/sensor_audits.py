"""Audits of sensor message outcomes, device activity and the impact of watermark delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import MINUTE, utc_date
from meterworks.operators.frames import alias_columns
from meterworks.operators.profiling import SKETCH_BITS
from meterworks.operators.rules import CLOCK_AHEAD, SENSOR_RULES, passes_rules
from meterworks.operators.sensors import TIME_FIRST_KEY, filter_non_null_keys
from meterworks.operators.timeseries import with_preceding_max
from meterworks.schemas import ARRIVAL_ORDER


def classify_message_outcomes(events: DataFrame) -> DataFrame:
    """Count messages per ingest date and device, split into four mutually exclusive outcomes.

    Invalid messages are ``quarantined``. A valid message is ``curated`` if it is the first for its key,
    a duplicate if the first was also valid, and ``suppressed`` if the first was invalid. Messages are
    pre-aggregated by day, so the window for each key processes one row per day.
    """
    validated_df = events.withColumns(
        {
            "ingest_date": utc_date(F.col("ingest_ts")),
            "is_valid": passes_rules(SENSOR_RULES),
        }
    )
    daily_df = validated_df.groupBy(*TIME_FIRST_KEY, "ingest_date").agg(
        *alias_columns(
            n="count(*)",
            n_valid="count_if(is_valid)",
            starts_valid=F.min_by("is_valid", F.struct(*ARRIVAL_ORDER)),
        )
    )
    key_window = Window.partitionBy(*TIME_FIRST_KEY).orderBy("ingest_date")
    ranked_df = daily_df.withColumns(
        {
            "is_kept": F.first("starts_valid").over(key_window),
            "day": F.row_number().over(key_window),
        }
    )
    return ranked_df.groupBy("ingest_date", "device_id").agg(
        *alias_columns(
            n_messages="sum(n)",
            curated="count_if(is_kept AND day = 1)",
            quarantined="sum(n - n_valid)",
            duplicates="sum(if(is_kept, n_valid - int(day = 1), 0))",
            suppressed="sum(if(is_kept, 0, n_valid))",
        )
    )


def count_late_messages(
    events: DataFrame, delay_minutes: Sequence[int] = (1, 10, 60, 1440)
) -> DataFrame:
    """Per ingest date and delay, count messages with non-null keys that lag the max event time seen by at least that delay."""
    event_times = filter_non_null_keys(events).select(
        *ARRIVAL_ORDER, F.unix_micros("event_ts").alias("time")
    )
    running_max_df = with_preceding_max(event_times, ARRIVAL_ORDER, "time", "front")
    late_counts = F.array(
        *(
            F.expr(f"count_if(front - time >= {minutes * MINUTE})")
            for minutes in delay_minutes
        )
    )
    by_date = running_max_df.groupBy(utc_date(F.col("ingest_ts")).alias("ingest_date"))
    totals = by_date.agg(
        *alias_columns(
            n_messages="count(*)",
            behind=F.map_from_arrays(F.lit(list(delay_minutes)), late_counts),
        )
    )
    per_delay_df = totals.select(
        "ingest_date",
        "n_messages",
        F.explode("behind").alias("delay_minutes", "n_behind"),
    )
    return per_delay_df.select("ingest_date", "delay_minutes", "n_messages", "n_behind")


def clock_offsets(events: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Report each device's min and max ingestion lag and its counts of late and future-dated messages."""
    lag_df = filter_non_null_keys(events).withColumn(
        "lag", F.unix_seconds("ingest_ts") - F.unix_seconds("event_ts")
    )
    return lag_df.groupBy("device_id").agg(
        *alias_columns(
            n_messages="count(*)",
            n_late=f"count_if(lag > {late_minutes * 60})",
            n_ahead=F.count_if(CLOCK_AHEAD.broken),
            least_lag_seconds="min(lag)",
            greatest_lag_seconds="max(lag)",
        )
    )


def bad_share_windows(
    events: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
    least_messages: int = 20,
    one_in: int = 10,
) -> DataFrame:
    """Count total and invalid messages per sliding ingest-time window, for batch or streaming input.

    ``alert`` is true if a window has at least ``least_messages`` messages and its invalid rate exceeds ``1 / one_in``.
    """
    by_window = events.withColumn("is_bad", ~passes_rules(SENSOR_RULES)).groupBy(
        F.window("ingest_ts", length, slide)
    )
    counts = by_window.agg(
        *alias_columns(n_messages="count(*)", n_bad="count_if(is_bad)")
    )
    alert_condition = (
        f"n_messages >= {least_messages} AND n_bad * {one_in} > n_messages"
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "n_messages",
        "n_bad",
        f"{alert_condition} AS alert",
    )


def active_devices(events: DataFrame) -> DataFrame:
    """Count messages with non-null keys and estimate distinct devices per hour and site, for batch or streaming input."""
    distinct_devices = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS)
    )
    by_hour_and_site = filter_non_null_keys(events).groupBy(
        F.window("event_ts", "1 hour"), "site"
    )
    counts = by_hour_and_site.agg(
        *alias_columns(n_messages="count(*)", active_devices=distinct_devices)
    )
    return counts.selectExpr(
        "window.start AS hour_start", "site", "n_messages", "active_devices"
    )
