"""Catalog registration for the trip warehouse: an external table partitioned by month, and a typed view."""

from pyspark.sql import SparkSession

from meterworks.functions.times import bounded_timestamp_sql
from meterworks.schemas import (
    PARTITION_KEY,
    PARTITION_COLUMNS,
    TRIP_COLUMNS,
    TRIP_TIMES,
    to_ddl,
)
from meterworks.sources.filesystem import Location
from meterworks.sources.monthly import emptied_months


def create_trip_table(spark: SparkSession, table: str, root: str) -> None:
    """Create an external table over monthly partitions if it does not exist. Dropping it keeps the files."""
    # Qualify the path, or the catalog would resolve a relative one against its own directory.
    location = Location(spark, root).in_full().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(TRIP_COLUMNS | PARTITION_COLUMNS)}) "
        f"USING parquet PARTITIONED BY ({', '.join(PARTITION_KEY)}) LOCATION '{location}'"
    )


def discover_partitions(spark: SparkSession, table: str, root: str) -> list[str]:
    """Recover an external table's monthly partitions, drop the emptied ones and return all that remain."""
    spark.catalog.recoverPartitions(table)
    for year_month in emptied_months(spark, root):
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year = '{year_month[:4]}', month = '{year_month[5:]}')"
        )
    return [
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]


def create_typed_view(spark: SparkSession, view: str, table: str) -> None:
    """Create or replace a view that exposes a trip table's time columns as timestamps."""
    columns = (
        f"{bounded_timestamp_sql(name)} AS {name}" if name in TRIP_TIMES else name
        for name in TRIP_COLUMNS
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join((*columns, *PARTITION_KEY))} FROM {table}"
    )


def register_warehouse(
    spark: SparkSession, root: str, table: str, view: str
) -> list[str]:
    """Register landed trips for SQL access and return the monthly partitions. Reruns only add new partitions."""
    create_trip_table(spark, table, root)
    partitions = discover_partitions(spark, table, root)
    create_typed_view(spark, view, table)
    return partitions
