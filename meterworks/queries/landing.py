"""Landing queries: CSV and Parquet ingestion, monthly partitions and the warehouse table over them."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators.trips import list_partitions, pickup_time_ranges
from meterworks.plans import landing
from meterworks.queries.inputs import YEAR, landed, trips
from meterworks.session import get_shared_dir, new_work_dir
from meterworks.sources import catalog, trip_files
from meterworks.sources.monthly import empty_months, stored_months, write_months
from meterworks.sources.tables import read_text_table, table_path


def land_sensor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sensor CSV files into a typed table, quarantine malformed lines, and return the table."""
    lines = read_text_table(spark, data_dir, "sensor_csv_lines")
    work_dir = new_work_dir(spark, "sensor-csv")
    return landing.land_sensor_lines(
        lines, f"{work_dir}/readings", f"{work_dir}/malformed"
    )


def land_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip CSV files into monthly partitions, quarantine malformed lines, and return the stored trips."""
    lines = read_text_table(spark, data_dir, "trip_csv_lines")
    work_dir = new_work_dir(spark, "trip-csv")
    return landing.land_trip_lines(lines, f"{work_dir}/trips", f"{work_dir}/malformed")


def land_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resent months into a raw trip store, overwriting matching partitions, and report each month's status."""
    return landing.land_year(
        spark, table_path(data_dir, "trips_resent"), landed(spark, data_dir), YEAR
    )


def register_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table and a typed view over the landed trips, and query the view for monthly counts."""
    # Names are deterministic per application and data directory, so a rerun creates no new catalog objects.
    view = f"trips_{uuid.uuid5(uuid.NAMESPACE_URL, spark.sparkContext.applicationId + data_dir).hex}"
    root = f"{get_shared_dir(spark)}/{view}"
    incoming_trips = trips(spark, data_dir)
    if existing_partitions := stored_months(spark, root):
        empty_months(
            spark, root, set(existing_partitions) - list_partitions(incoming_trips)
        )
    write_months(incoming_trips, root)
    catalog.register_warehouse(spark, root, f"raw_{view}", view)
    return pickup_time_ranges(spark.table(view))


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List present and missing monthly partitions in the landing directory, with file, byte and row counts."""
    return trip_files.build_file_inventory(
        trip_files.describe_files(read_text_table(spark, data_dir, "trip_files")), YEAR
    )


def audit_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each landed file and the declared trip schema."""
    return trip_files.detect_schema_drift(
        trip_files.describe_files(read_text_table(spark, data_dir, "trip_files"))
    )


def conform_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable landed files conformed to the raw schema; record unreadable files separately."""
    files = read_text_table(spark, data_dir, "trip_files")
    work_dir = new_work_dir(spark, "conformed")
    return landing.land_trip_files(files, f"{work_dir}/trips", f"{work_dir}/unreadable")


def refile_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition trips by pickup month and count them by old and new partition."""
    return landing.refile_trips(trips(spark, data_dir), new_work_dir(spark, "refiled"))
