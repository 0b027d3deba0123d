"""Trips: timestamp normalization, partition filtering and partition drift checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import times
from meterworks.functions.labels import in_partition, format_partition_month
from meterworks.operators.frames import (
    broadcast_if_small,
    alias_columns,
    ensure_total_row,
)
from meterworks.schemas import DROPOFF, PARTITION_KEY, PICKUP, TRIP_TIMES


def normalize_times(
    df: DataFrame,
    columns: Sequence[str],
    source_timezone: str = "UTC",
    fallback_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert string, epoch microsecond or timezone-naive columns to timestamps. Unparseable strings become null.

    Values without a time zone are interpreted in ``source_timezone``. ``fallback_formats`` are Spark
    datetime patterns for strings that match neither default format.
    """
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: times.coerce_timestamp(
                F.col(name), dtypes[name], source_timezone, fallback_formats
            )
            for name in columns
        }
    )


def with_typed_times(
    trips: DataFrame, bounds: tuple[int, int] = times.VALID_EPOCH_SECONDS_RANGE
) -> DataFrame:
    """Convert pickup and dropoff times to second-precision timestamps. Values outside ``bounds`` become null.

    Accepts epoch microseconds or any format supported by :func:`normalize_times`.
    """
    non_epoch_cols = [
        name for name, dtype in trips.dtypes if name in TRIP_TIMES and dtype != "bigint"
    ]
    if non_epoch_cols:
        trips = normalize_times(trips, non_epoch_cols).withColumns(
            {name: F.unix_micros(name) for name in non_epoch_cols}
        )
    return trips.withColumns(
        {name: F.expr(times.bounded_timestamp_sql(name, bounds)) for name in TRIP_TIMES}
    )


def filter_by_partition(
    trips: DataFrame, year: int | str, month: int | str | None = None
) -> DataFrame:
    """Filter trips by partition year and optionally month, regardless of their timestamps."""
    return trips.filter(in_partition(year, month))


def list_partitions(trips: DataFrame) -> set[str]:
    """Return the distinct partitions as ``YYYY-MM``. There is at most one per month, so collecting is safe."""
    return {
        partition
        for (partition,) in trips.select(*PARTITION_KEY)
        .distinct()
        .select(format_partition_month())
        .collect()
    }


def row_counts(trips: DataFrame) -> DataFrame:
    """Count trips per month, with yearly subtotals (null month) and a grand total (null year and month)."""
    counts = (
        trips.groupBy(*PARTITION_KEY)
        .count()
        .rollup(*PARTITION_KEY)
        .agg(F.sum("count").alias("n_rows"))
    )
    return ensure_total_row(counts, "n_rows")


def preview_trips(trips: DataFrame, n: int = 10) -> DataFrame:
    """Return ``n`` arbitrary trips with formatted timestamps, for a quick inspection of a month."""
    pattern = "yyyy-MM-dd HH:mm:ss"
    return with_typed_times(trips.limit(n)).select(
        *PARTITION_KEY,
        *alias_columns(
            pickup=times.format_utc(F.col(PICKUP), pattern),
            dropoff=times.format_utc(F.col(DROPOFF), pattern),
        ),
    )


def pickup_time_ranges(typed_trips: DataFrame) -> DataFrame:
    """Return row counts and the pickup time range per partition, as a smoke test for a newly defined table."""
    return typed_trips.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            n_rows="count(*)",
            n_pickups=F.count(PICKUP),
            first_pickup=F.min(PICKUP),
            last_pickup=F.max(PICKUP),
        )
    )


def average_total_by_passengers(trips: DataFrame) -> DataFrame:
    """Return the average total amount per passenger count. Null counts form their own group."""
    averages = trips.groupBy("passenger_count").agg(
        F.avg("total_amount").alias("avg_total_amount")
    )
    return averages.orderBy("passenger_count")


def count_partition_drift(trips: DataFrame) -> DataFrame:
    """Count trips per partition that start or end outside its month. Null timestamps do not count as drift."""
    months = alias_columns(
        pickup=times.utc_month(F.col(PICKUP)), dropoff=times.utc_month(F.col(DROPOFF))
    )
    month_counts = with_typed_times(trips).groupBy(*PARTITION_KEY, *months).count()
    partition_month = F.concat_ws("-", *PARTITION_KEY, F.lit("01")).try_cast("date")
    is_pickup_outside = F.col("pickup") != partition_month
    is_dropoff_outside = F.col("dropoff") != partition_month

    def count_trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return month_counts.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            total_rows="sum(count)",
            pickup_outside=count_trips_where(is_pickup_outside),
            dropoff_outside=count_trips_where(is_dropoff_outside),
            either_outside=count_trips_where(is_pickup_outside | is_dropoff_outside),
            both_outside=count_trips_where(is_pickup_outside & is_dropoff_outside),
        )
    )


def assign_pickup_partition(trips: DataFrame) -> DataFrame:
    """Set the partition to the pickup month where known, keeping the original in ``old_year`` and ``old_month``."""
    month = times.format_utc_month(F.expr(times.bounded_timestamp_sql(PICKUP)))
    return trips.withColumns(
        {
            "old_year": F.col("year"),
            "old_month": F.col("month"),
            "year": F.coalesce(F.substring(month, 1, 4), "year"),
            "month": F.coalesce(F.substring(month, 6, 2), "month"),
        }
    )


def hourly_traffic(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per location and hour in a single scan, and add each location's district."""
    unpivot_expr = (
        f"stack(2, pulocationid, {PICKUP}, true, dolocationid, {DROPOFF}, false)"
    )
    trip_events = (
        with_typed_times(trips)
        .selectExpr(f"{unpivot_expr} AS (location_id, time, is_pickup)")
        .dropna()
    )
    traffic = trip_events.groupBy(
        "location_id",
        times.truncate_timestamp(F.col("time"), times.HOUR).alias("time_bucket"),
    ).agg(
        *alias_columns(
            n_pickups="count_if(is_pickup)", n_dropoffs="count_if(NOT is_pickup)"
        )
    )
    districts = broadcast_if_small(zones.select("location_id", "district"))
    return traffic.join(districts, "location_id", "left").select(
        "location_id", "time_bucket", "district", "n_pickups", "n_dropoffs"
    )
