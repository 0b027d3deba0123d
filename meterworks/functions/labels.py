"""Expressions for year/month partitions. A trip's partition does not necessarily match its timestamps."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches Hive-style year/month partition directories.
_PARTITION_PATH_PATTERN = r"year=(\d{4})/month=(\d{2})"


def parse_partition_path(path: Column) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from the first partition in a path. Both are null if there is no match."""
    partition = F.regexp_substr(path, F.lit(_PARTITION_PATH_PATTERN))
    return {
        "year": F.regexp_extract(partition, _PARTITION_PATH_PATTERN, 1),
        "month": F.regexp_extract(partition, _PARTITION_PATH_PATTERN, 2),
    }


def in_partition(year: int | str, month: int | str | None = None) -> Column:
    """Check whether a row's partition matches the given year and, optionally, month.

    Zero-padding the arguments rather than the columns allows partition and row group pruning.
    """
    in_year = F.col("year") == f"{int(year):04d}"
    return (
        in_year if month is None else in_year & (F.col("month") == f"{int(month):02d}")
    )


def is_before_partition(year: int, month: int) -> Column:
    """Check whether a row's partition is earlier than the given year and month."""
    return (F.col("year") < f"{year:04d}") | (
        in_partition(year) & (F.col("month") < f"{month:02d}")
    )


def in_partitions(partitions: Collection[str]) -> Column:
    """Check whether a row is in any of the given ``YYYY-MM`` partitions. The first two predicates prune row groups."""
    years, months = (
        sorted({partition.split("-")[i] for partition in partitions}) for i in (0, 1)
    )
    return (
        F.col("year").isin(years)
        & F.col("month").isin(months)
        & format_partition_month().isin(sorted(partitions))
    )


def format_partition_month() -> Column:
    """Format a row's partition as ``YYYY-MM``."""
    return F.concat_ws("-", "year", "month")


def generate_month_partitions(year: int) -> Column:
    """Generate one ``year``, ``month`` row for each of a year's twelve partitions."""
    partitions_sql = ", ".join(
        f"('{year:04d}', '{month:02d}')" for month in range(1, 13)
    )
    return F.inline(F.expr(f"array({partitions_sql})")).alias("year", "month")
