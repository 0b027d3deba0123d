"""Read-only queries on a document collection: lookups, time-based counts and field profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions import times, variants
from meterworks.functions.times import TimeRange
from meterworks.operators.documents import DOC, fields
from meterworks.operators.frames import (
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
    ensure_total_row,
)

CITY_TIME_ZONE = "America/New_York"

# Field paths that reconciliation depends on.
RECONCILED_PATHS = (
    "meta.year",
    "meta.month",
    "year",
    "month",
    "meta.time_bucket",
    "pickup.time",
)


def filter_pickups_by_location(
    documents: DataFrame, location_id: int, time_range: TimeRange
) -> DataFrame:
    """Return trips picked up at ``location_id`` within ``time_range``."""
    at_location = documents.filter(
        variants.integer_at(DOC, "pickup.location_id") == location_id
    )
    return at_location.filter(time_range.holds(F.col("pickup_time"))).select(
        "pickup_time",
        *alias_columns(
            pickup_location_id=F.lit(location_id).cast("bigint"),
            dropoff_time=variants.date_at(DOC, "dropoff.time"),
            dropoff_location_id=variants.integer_at(DOC, "dropoff.location_id"),
            passenger_count=variants.number_at(DOC, "passenger_count"),
            fare_amount=variants.number_at(DOC, "fare_amount"),
            trip_id=variants.string_at(DOC, "trip_id"),
        ),
    )


def get_pickup_range(documents: DataFrame) -> DataFrame:
    """Return the time range from the earliest pickup to one day after the latest.

    Fails the job if no document has a valid pickup date.
    """
    end = F.timestamp_micros(F.unix_micros(F.max("pickup_time")) + times.DAY)
    bounds = documents.agg(
        *alias_columns(
            n_dates="count(pickup_time)", range_start="min(pickup_time)", range_end=end
        )
    )
    return bounds.filter(
        "assert_true(n_dates > 0, 'No document has a date as its pickup time.') IS NULL"
    )


def count_pickups_per_day(documents: DataFrame, time_range: TimeRange) -> DataFrame:
    """Count pickups per UTC day within ``time_range``, plus a total row with a null date."""
    filtered = documents.filter(time_range.holds(F.col("pickup_time")))
    daily_counts = filtered.groupBy(
        times.utc_date(F.col("pickup_time")).alias("pickup_date")
    ).count()
    return ensure_total_row(
        daily_counts.rollup("pickup_date").agg(F.sum("count").alias("n_docs")), "n_docs"
    )


def count_ids_per_range(
    doc_counts: DataFrame, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Count documents, hour buckets, trip IDs and duplicate IDs per time range. Ranges may overlap or be empty.

    ``doc_counts`` must contain ``n_docs`` per ``trip_id``, pickup ``time`` and ``bucket``.
    """
    bounds = (
        alias_columns(
            range_start=times.timestamp_literal(r.start),
            range_end=times.timestamp_literal(r.end),
        )
        for r in set(ranges)
    )
    range_rows = F.inline(F.array(*(F.struct(*pair) for pair in bounds)))
    key = ("range_start", "range_end")
    in_range = doc_counts.select("*", range_rows).filter(
        "time >= range_start AND time < range_end"
    )
    ids = in_range.groupBy(*key, "trip_id").agg(F.sum("n_docs").alias("n_docs"))
    buckets = in_range.select(*key, "bucket").distinct()
    counts = alias_columns(
        n_docs=sum_or_zero("n_docs"),
        n_buckets="count(bucket)",
        n_ids="count(trip_id)",
        n_clashing_ids="count_if(n_docs > 1 AND trip_id IS NOT NULL)",
        last_trip_id="max(trip_id)",
    )
    return (
        union_by_name(generate_rows(doc_counts.sparkSession, range_rows), ids, buckets)
        .groupBy(*key)
        .agg(*counts)
    )


def count_pickups_by_local_month(
    documents: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Count pickups per calendar month in both UTC and local time, which differ at month boundaries."""
    time = F.col("pickup_time")
    pairs = documents.groupBy(
        *alias_columns(
            utc=times.utc_month(time), local=times.local_month(time, time_zone)
        )
    ).count()
    unpivoted = pairs.selectExpr(
        "stack(2, utc, count, 0L, local, 0L, count) AS (start, n_utc, n_local)"
    ).dropna()
    return unpivoted.groupBy(
        *alias_columns(year="year(start)", month="month(start)")
    ).agg(*alias_columns(n_utc="sum(n_utc)", n_local="sum(n_local)"))


def count_field_presence(
    documents: DataFrame, paths: Sequence[str] = RECONCILED_PATHS
) -> DataFrame:
    """Count the documents containing each path. An explicit null counts as present."""
    counts = F.array(*(F.count(variants.value_at(DOC, path)) for path in paths))
    by_path = documents.agg(
        F.map_from_arrays(F.lit(list(paths)), counts).alias("counts")
    )
    return by_path.select(F.explode("counts").alias("field_path", "n_docs"))


def count_key_sets(documents: DataFrame) -> DataFrame:
    """Count documents per set of top-level keys, with the lowest ``doc_id`` as a sample."""
    keys = F.array_join(F.sort_array(F.map_keys(variants.object_at(DOC))), ",")
    return documents.groupBy(keys.alias("top_level_keys")).agg(
        *alias_columns(n_docs="count(*)", first_doc_id="min(doc_id)")
    )
