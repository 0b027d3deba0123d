"""Jobs that ingest source data and maintain the trip store."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.labels import (
    in_partitions,
    format_partition_month,
    generate_month_partitions,
)
from meterworks.functions.money import exact_sum
from meterworks.operators.frames import (
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
)
from meterworks.operators.quality import screened, with_broken_rules
from meterworks.operators.rules import TRIP_RULES, Rule
from meterworks.operators.trips import (
    filter_by_partition,
    list_partitions,
    assign_pickup_partition,
)
from meterworks.schemas import (
    PARTITION_KEY,
    PARTITION_COLUMNS,
    LINE_COLUMNS,
    SENSOR_COLUMNS,
    TRIP_COLUMNS,
    TYPED_TRIP_COLUMNS,
)
from meterworks.session import cached, run_concurrently
from meterworks.sources.csv_files import parse_sensor_lines, parse_trip_lines
from meterworks.sources.monthly import (
    empty_months,
    has_month_folders,
    read_months,
    stored_months,
    write_months,
)
from meterworks.sources.trip_files import read_conformed_rows
from meterworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

UNREADABLE_FILE_COLUMNS = {"file_path": "string", "fault": "string"}
QUARANTINED_TRIP_COLUMNS = TRIP_COLUMNS | PARTITION_COLUMNS | {"broken_rules": "string"}


@contextmanager
def _reject_malformed_lines(parsed: DataFrame, rejects: str) -> Iterator[DataFrame]:
    """Write malformed lines to the table at ``rejects`` and yield the rest, caching to avoid parsing twice."""
    with cached(
        parsed.withColumn("line_text", F.expr("if(is_malformed, line_text, NULL)"))
    ) as lines:
        VersionedTable(parsed.sparkSession, rejects, LINE_COLUMNS).overwrite(
            lines.filter("is_malformed")
        )
        yield lines.filter("NOT is_malformed")


@contextmanager
def readable_rows(
    files: DataFrame, rejects: str, columns: Mapping[str, str] = TRIP_COLUMNS
) -> Iterator[DataFrame]:
    """Record unreadable files in the table at ``rejects`` and yield rows from the rest, caching to avoid decoding twice."""
    with cached(read_conformed_rows(files, columns)) as conformed:
        VersionedTable(files.sparkSession, rejects, UNREADABLE_FILE_COLUMNS).overwrite(
            conformed.filter("fault IS NOT NULL")
        )
        yield conformed.filter("fault IS NULL").drop("fault")


def land_sensor_lines(lines: DataFrame, destination: str, rejects: str) -> DataFrame:
    """Load sensor CSV lines into a typed table, overwriting existing data, and return its contents."""
    table = VersionedTable(lines.sparkSession, destination, SENSOR_COLUMNS)
    with _reject_malformed_lines(parse_sensor_lines(lines), rejects) as readings:
        table.overwrite(readings)
    return table.read()


def land_trip_lines(lines: DataFrame, destination: str, rejects: str) -> DataFrame:
    """Load trip CSV lines, overwriting the affected month partitions, and return the store's contents."""
    with _reject_malformed_lines(parse_trip_lines(lines), rejects) as trips:
        write_months(trips.select(*TYPED_TRIP_COLUMNS, *PARTITION_KEY), destination)
    return read_months(lines.sparkSession, destination, TYPED_TRIP_COLUMNS)


def land_trip_files(files: DataFrame, destination: str, rejects: str) -> DataFrame:
    """Conform Parquet files with schema drift to the raw schema, write them by month, and return the store's contents."""
    with readable_rows(files, rejects) as trips:
        write_months(trips, destination)
    stored_trips = read_months(
        files.sparkSession, destination, TRIP_COLUMNS | {"file_path": "string"}
    )
    return stored_trips.select(*TRIP_COLUMNS, *PARTITION_KEY, "file_path")


def land_year(
    spark: SparkSession, source: str, destination: str, year: int
) -> DataFrame:
    """Overwrite the month partitions of ``year`` present in the source, and summarize every month in the destination.

    Each month's status is ``replaced``, ``added``, ``kept``, or ``missing`` (in ``year`` but absent from both
    source and destination). Row counts and total amounts are computed from the destination after the write.
    """
    source_trips = filter_by_partition(read_months(spark, source), year)
    existing_months = stored_months(spark, destination)
    is_source_partitioned = has_month_folders(spark, source)
    source_months, _ = run_concurrently(
        spark,
        lambda: list_partitions(source_trips),
        lambda: write_months(source_trips, destination, is_source_partitioned),
    )
    for month in range(1, 13):
        if f"{year:04d}-{month:02d}" not in source_months:
            log.info("%s has no trips for %04d-%02d", source, year, month)

    aggregations = alias_columns(
        n_rows="count(*)", total=exact_sum(F.col("total_amount"))
    )
    monthly_totals = (
        read_months(spark, destination).groupBy(*PARTITION_KEY).agg(*aggregations)
    )
    in_source = format_partition_month().isin(source_months)
    already_exists = format_partition_month().isin(existing_months)
    status = (
        F.when(in_source & already_exists, "replaced")
        .when(in_source, "added")
        .when(already_exists, "kept")
    )
    grouped_by_month = union_by_name(
        monthly_totals, generate_rows(spark, generate_month_partitions(year))
    ).groupBy(*PARTITION_KEY)
    total = sum_or_zero("total").cast("decimal(28,2)")
    return grouped_by_month.agg(
        *alias_columns(
            status=status.otherwise("missing"),
            n_rows=sum_or_zero("n_rows"),
            total_sum=total,
        )
    )


def quarantine_invalid_trips(
    trips: DataFrame,
    clean_path: str,
    quarantine_path: str,
    rules: Sequence[Rule] = TRIP_RULES,
) -> DataFrame:
    """Write valid trips to month partitions and invalid trips to a quarantine table.

    Both outputs preserve raw values, and partitions absent from the input are left unchanged. Returns
    stored row counts per partition and set of violated rules.
    """
    spark = trips.sparkSession
    quarantine_table = VersionedTable(spark, quarantine_path, QUARANTINED_TRIP_COLUMNS)
    invalid_trips = with_broken_rules(trips, rules).filter("broken_rules != ''")
    if not quarantine_table.is_empty():
        invalid_trips = invalid_trips.unionByName(
            quarantine_table.read().filter(~in_partitions(list_partitions(trips)))
        )
    if stored_months(spark, clean_path):
        empty_months(
            spark,
            clean_path,
            list_partitions(trips) - list_partitions(screened(trips, rules)),
        )
    run_concurrently(
        spark,
        lambda: write_months(screened(trips, rules), clean_path),
        lambda: quarantine_table.overwrite(invalid_trips),
    )
    stored_trips = (
        read_months(spark, clean_path)
        .withColumn("broken_rules", F.lit("none"))
        .unionByName(quarantine_table.read())
    )
    return stored_trips.groupBy(*PARTITION_KEY, "broken_rules").agg(
        F.count("*").alias("n_rows")
    )


def refile_trips(trips: DataFrame, destination: str) -> DataFrame:
    """Write trips partitioned by pickup month, and return stored row counts per old and new partition.

    ``trips`` must be the full dataset, because every partition that receives a trip is overwritten and
    stale partitions populated only by a previous run are truncated.
    """
    spark = trips.sparkSession
    reassigned_trips = assign_pickup_partition(trips)

    def read_destination() -> DataFrame:
        return read_months(
            spark, destination, {"old_year": "string", "old_month": "string"}
        )

    if stored_months(spark, destination):
        empty_months(
            spark,
            destination,
            list_partitions(read_destination().filter("old_year IS NOT NULL"))
            - list_partitions(reassigned_trips),
        )
    write_months(reassigned_trips, destination)
    return (
        read_destination()
        .groupBy("old_year", "old_month", *PARTITION_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
