"""The monthly summary table, which both batch loads and the trip stream upsert into."""

from pyspark.sql import SparkSession

from meterworks.schemas import SUMMARY_COLUMNS
from meterworks.sources.versioned import VersionedTable


def summary_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the summary serving table. It is unpartitioned because it grows with time, not with trip volume."""
    return VersionedTable(spark, root, SUMMARY_COLUMNS)
