"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meterworks import schemas
from meterworks.operators.frames import repartition_if_small
from meterworks.sources.filesystem import Location

TABLES = {
    "trips_raw": schemas.TRIP_COLUMNS | schemas.PARTITION_COLUMNS,
    "trips_resent": schemas.TRIP_COLUMNS | schemas.PARTITION_COLUMNS,
    "trip_files": schemas.FILE_COLUMNS,
    "trip_csv_lines": schemas.LINE_COLUMNS,
    "trip_docs": {"doc_id": "bigint", "doc": "string"},
    "taxi_zones": schemas.ZONE_COLUMNS,
    "summary_served": schemas.SUMMARY_COLUMNS,
    "summary_loads": schemas.SUMMARY_LOAD_COLUMNS,
    "sensor_messages": schemas.MESSAGE_COLUMNS,
    "sensor_csv_lines": schemas.LINE_COLUMNS,
    "metrics_log_lines": schemas.LINE_COLUMNS | {"run_id": "bigint"},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def table_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return Location(spark, table_path(data_dir, name)).size()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw text or binary table, repartitioning it if small because parsing costs far more than scanning."""
    id_col = next(iter(TABLES[name]))
    return repartition_if_small(
        read_table(spark, data_dir, name), table_bytes(spark, data_dir, name), id_col
    )
