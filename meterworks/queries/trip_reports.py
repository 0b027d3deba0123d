"""Reports on the raw trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import duplicates, profiling, volume
from meterworks.operators.trips import (
    average_total_by_passengers,
    hourly_traffic,
    count_partition_drift,
    filter_by_partition,
    preview_trips,
    row_counts,
    with_typed_times,
)
from meterworks.queries.inputs import YEAR, trips, zones
from meterworks.schemas import PARTITION_KEY
from meterworks.session import new_work_dir
from meterworks.sources.tables import read_table
from meterworks.sources.versioned import VersionedTable


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with times converted to timestamps; implausible times become null."""
    return with_typed_times(trips(spark, data_dir))


def count_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month, per year and overall as a first sanity check after a load."""
    return row_counts(trips(spark, data_dir))


def preview_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary trips from the January partition, with times formatted as strings."""
    return preview_trips(filter_by_partition(trips(spark, data_dir), YEAR, 1))


def avg_total_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average total amount per passenger count for the reporting year."""
    return average_total_by_passengers(
        filter_by_partition(trips(spark, data_dir), YEAR)
    )


def partition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each partition whose pickup or dropoff falls outside the partition month."""
    return count_partition_drift(trips(spark, data_dir))


def hourly_zone_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per location and hour."""
    return hourly_traffic(trips(spark, data_dir), zones(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for every day of the reporting year and flag unusually low or high volume."""
    return volume.check_daily_volume(
        trips(spark, data_dir), date(YEAR, 1, 1), date(YEAR + 1, 1, 1)
    )


def duplicate_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact and natural-key duplicates per month."""
    return duplicates.count_duplicates_by_month(trips(spark, data_dir))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate trips, resent with timestamps shifted by up to one minute."""
    return duplicates.find_near_duplicate_groups(trips(spark, data_dir))


def resent_month_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent month against the stored partition it would replace."""
    return duplicates.diff_delivery(
        trips(spark, data_dir), read_table(spark, data_dir, "trips_resent")
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per month: null count, distinct count, min, max and mean."""
    return profiling.profile_columns(trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of distance, fare and duration, for tuning the range checks."""
    return profiling.estimate_monthly_quantiles(trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one sketch per month and use the sketches to estimate distinct trips per month, per year and overall."""
    sketch_table = VersionedTable(
        spark, new_work_dir(spark, "sketches"), profiling.SKETCH_COLUMNS
    )
    sketch_table.upsert(
        profiling.build_monthly_sketches(trips(spark, data_dir)), PARTITION_KEY
    )
    return profiling.estimate_distinct_trips(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that cause data skew in lookups and storage."""
    return profiling.find_frequent_routes(trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the long-run probability that a taxi ends up there."""
    return profiling.rank_locations_by_flow(trips(spark, data_dir))
