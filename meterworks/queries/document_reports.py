"""Document collection lookups, profiling and reconciliation against the other stores."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import document_reports as reports
from meterworks.operators import reconcile, spatial
from meterworks.operators.document_schema import profile_schema
from meterworks.operators.documents import find_duplicate_ids, get_ids_after_backfill
from meterworks.queries.inputs import (
    AIRPORT_LOCATION_ID,
    FIRST_DAY,
    WHOLE_YEAR,
    documents,
    trips,
    zones,
)
from meterworks.sources.tables import read_table

# The longitude and latitude of Times Square.
_CITY_CENTRE = (-73.9855, 40.7580)


def lookup_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that started at the airport on the first day of the year."""
    return reports.filter_pickups_by_location(
        documents(spark, data_dir), AIRPORT_LOCATION_ID, FIRST_DAY
    )


def document_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup time range that a full backfill must cover."""
    return reports.get_pickup_range(documents(spark, data_dir))


def count_documents_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the year's documents by pickup date, with a grand total, to show where a load stopped."""
    return reports.count_pickups_per_day(documents(spark, data_dir), WHOLE_YEAR)


def documents_by_local_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per calendar month in both UTC and the city's local time zone."""
    return reports.count_pickups_by_local_month(documents(spark, data_dir))


def document_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents containing each field path used in reconciliation."""
    return reports.count_field_presence(documents(spark, data_dir))


def document_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per distinct set of top-level keys, with an example document ID for each."""
    return reports.count_key_sets(documents(spark, data_dir))


def document_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field path in the collection and its observed types."""
    return profile_schema(documents(spark, data_dir))


def trip_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trip IDs that would violate a unique constraint after the backfill."""
    return find_duplicate_ids(get_ids_after_backfill(documents(spark, data_dir)))


def pickup_time_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's documents by the data type of their pickup time."""
    return reconcile.count_time_types(documents(spark, data_dir))


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly document counts by partition and by pickup time, breaking down differences by cause."""
    return reconcile.reconcile_partition_counts(documents(spark, data_dir))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly trip counts across the warehouse, the collection and the served summary."""
    served_summary = read_table(spark, data_dir, "summary_served")
    return reconcile.reconcile_store_counts(
        trips(spark, data_dir), documents(spark, data_dir), served_summary
    )


def match_trips_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips dropped or duplicated by the document load, per pickup month."""
    return reconcile.count_trip_matches(
        trips(spark, data_dir), documents(spark, data_dir)
    )


def nearest_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup nearest to the city centre."""
    return spatial.nearest(
        spatial.extract_pickup_points(documents(spark, data_dir)), *_CITY_CENTRE
    )


def nearest_pickups_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five pickups nearest to the centre of each zone."""
    return spatial.nearest_per_zone(
        spatial.extract_pickup_points(documents(spark, data_dir)),
        zones(spark, data_dir),
    )


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of high pickup density."""
    return spatial.find_hotspots(
        spatial.extract_pickup_points(documents(spark, data_dir))
    )
