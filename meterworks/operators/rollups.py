"""Incremental rollups of curated readings, built from partial aggregates that can be merged in any order.

The same definition supports both batch and micro-batch processing. Partial aggregates can always
be merged into the stored state, so readings that arrive days late are still aggregated correctly.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.times import MINUTE, truncate_timestamp, utc_date
from meterworks.operators.frames import alias_columns, get_top_rows
from meterworks.operators.timeseries import with_rolling_aggregates
from meterworks.schemas import READING_COLUMNS, READING_KEY


class Rollup(ABC):
    """A mergeable aggregation. ``columns`` defines the schema of its partial aggregates."""

    columns: ClassVar[Mapping[str, str]]

    @abstractmethod
    def pieces(self, readings: DataFrame) -> DataFrame:
        """Compute partial aggregates for a batch of readings."""

    @abstractmethod
    def merged(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into as few rows as possible. The output can be merged again."""

    def partition(self) -> Column:
        """Return the partition expression for the stored aggregates. Partitions are independent of each other."""
        return F.col("day")

    def result(self, merged_df: DataFrame) -> DataFrame:
        """Convert merged partial aggregates to the final output."""
        return merged_df

    def of(self, readings: DataFrame) -> DataFrame:
        """Compute the rollup over a full table of readings."""
        return self.result(self.merged(self.pieces(readings)))


@dataclass(frozen=True)
class LineWindows(Rollup):
    """Reading and failure counts, mean temperature and peak vibration per tumbling window, site and line."""

    minutes: int = 5
    columns = {
        "day": "date",
        "window_start": "timestamp",
        "site": "string",
        "line": "string",
        "n_readings": "bigint",
        "n_fail": "bigint",
        "sum_temperature_c": "double",
        "max_vibration_g": "double",
    }

    def pieces(self, readings: DataFrame) -> DataFrame:
        window_start = truncate_timestamp(F.col("event_ts"), self.minutes * MINUTE)
        return readings.groupBy(
            *alias_columns(day=utc_date(window_start), window_start=window_start),
            "site",
            "line",
        ).agg(
            *alias_columns(
                n_readings="count(*)",
                n_fail="count_if(status = 'FAIL')",
                sum_temperature_c="sum(temperature_c)",
                max_vibration_g="max(vibration_g)",
            )
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("n_readings", "n_fail", "sum_temperature_c")
        )
        by_window = partials.groupBy("day", "window_start", "site", "line")
        return by_window.agg(
            *sum_exprs, F.max("max_vibration_g").alias("max_vibration_g")
        )

    def result(self, merged_df: DataFrame) -> DataFrame:
        avg_expr = "sum_temperature_c / n_readings AS avg_temperature_c"
        return merged_df.selectExpr(
            "window_start",
            "site",
            "line",
            "n_readings",
            "n_fail",
            avg_expr,
            "max_vibration_g",
        )


def get_latest_windows(windows: DataFrame, n: int = 10) -> DataFrame:
    """Return the latest ``n`` rows of :class:`LineWindows`, ranked in ``recency``."""
    return get_top_rows(
        windows, [F.desc("window_start"), F.asc("site"), F.asc("line")], n, "recency"
    )


@dataclass(frozen=True)
class DeviceState(Rollup):
    """Latest reading, reading count and last failure timestamp per device."""

    buckets: int = 16
    columns = {
        "device_id": "string",
        "event_ts": "timestamp",
        **READING_COLUMNS,
        "n_readings": "bigint",
        "last_fail_ts": "timestamp",
    }

    def partition(self) -> Column:
        return F.pmod(F.xxhash64("device_id"), self.buckets)

    def pieces(self, readings: DataFrame) -> DataFrame:
        state_cols = alias_columns(
            n_readings="1L", last_fail_ts="if(status = 'FAIL', event_ts, NULL)"
        )
        return readings.select(*READING_KEY, *READING_COLUMNS, *state_cols)

    def merged(self, partials: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("event_ts", *READING_COLUMNS))
        device_states = partials.groupBy("device_id").agg(
            *alias_columns(
                newest=latest_reading,
                n_readings="sum(n_readings)",
                last_fail_ts="max(last_fail_ts)",
            )
        )
        return device_states.select(
            "device_id", "newest.*", "n_readings", "last_fail_ts"
        )


@dataclass(frozen=True)
class DeviceSessions(Rollup):
    """Sessions per device, split by inactivity gaps longer than ``gap_minutes``.

    Readings in a time bucket of that length always belong to the same session and are pre-aggregated.
    The size of the per-device sort is therefore bounded by the time range, regardless of message volume.
    Sessions are stored per day and merged across day boundaries on read.
    """

    gap_minutes: int = 5
    columns = {
        "device_id": "string",
        "day": "date",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "n_readings": "bigint",
        "n_fail": "bigint",
        "max_temperature_c": "double",
    }

    def pieces(self, readings: DataFrame) -> DataFrame:
        bucket_start = truncate_timestamp(F.col("event_ts"), self.gap_minutes * MINUTE)
        partials = readings.groupBy(
            "device_id", *alias_columns(day=utc_date(bucket_start), slot=bucket_start)
        ).agg(
            *alias_columns(
                session_start="min(event_ts)",
                session_end="max(event_ts)",
                n_readings="count(*)",
                n_fail="count_if(status = 'FAIL')",
                max_temperature_c="max(temperature_c)",
            )
        )
        return partials.drop("slot")

    def merged(self, partials: DataFrame) -> DataFrame:
        return self._joined(partials, "device_id", "day")

    def result(self, merged_df: DataFrame) -> DataFrame:
        return self._joined(merged_df, "device_id")

    def _joined(self, intervals: DataFrame, *keys: str) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy("session_start")
        prev_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("session_start") - F.unix_micros(prev_end)
        flagged_df = intervals.withColumn(
            "opens", gap_micros > self.gap_minutes * MINUTE
        )
        sessionized_df = flagged_df.withColumn(
            "session", F.count_if("opens").over(window_spec)
        )
        sessions = sessionized_df.groupBy(*keys, "session").agg(
            *alias_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                n_readings="sum(n_readings)",
                n_fail="sum(n_fail)",
                max_temperature_c="max(max_temperature_c)",
            )
        )
        return sessions.drop("session")


@dataclass(frozen=True)
class FailureWarnings(Rollup):
    """Failures with the same device's warnings in a lookback window of ``minutes`` (at most one day).

    The partial state consists of the individual warning and failure events. Warnings shortly before
    midnight are replicated to the next day's partition, so each day can be processed independently.
    """

    minutes: int = 10
    columns = {
        "device_id": "string",
        "event_ts": "timestamp",
        "is_failure": "boolean",
        "day": "date",
        "n_warnings": "bigint",
        "first_warning_ts": "timestamp",
    }

    def pieces(self, readings: DataFrame) -> DataFrame:
        alarms = readings.filter("status IN ('WARN', 'FAIL')").withColumn(
            "is_failure", F.col("status") == "FAIL"
        )
        expiry_ts = F.expr(
            f"timestamp_micros(unix_micros(event_ts) + if(is_failure, 0, {self.minutes * MINUTE}))"
        )
        partition_dates = F.array_distinct(
            F.array(utc_date(F.col("event_ts")), utc_date(expiry_ts))
        )
        default_cols = alias_columns(
            n_warnings="0L", first_warning_ts="timestamp(NULL)"
        )
        return alarms.select(
            *READING_KEY,
            "is_failure",
            F.explode(partition_dates).alias("day"),
            *default_cols,
        )

    def merged(self, partials: DataFrame) -> DataFrame:
        warning_ts = F.expr("if(is_failure, NULL, event_ts)")
        aggs = {
            "n_warnings": ("count", warning_ts),
            "first_warning_ts": ("min", warning_ts),
        }
        return with_rolling_aggregates(
            partials,
            ["device_id", "day"],
            F.unix_micros("event_ts"),
            self.minutes * MINUTE,
            aggs,
        )

    def result(self, merged_df: DataFrame) -> DataFrame:
        failures = merged_df.filter("is_failure")
        return failures.selectExpr(
            "device_id", "event_ts AS fail_ts", "n_warnings", "first_warning_ts"
        )
