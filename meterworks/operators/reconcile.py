"""Reconciliation of trip counts across the warehouse, the document collection and the serving summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.functions.money import round_to_cents
from meterworks.functions.times import utc_date, utc_month
from meterworks.operators.documents import (
    DOC,
    PICKUP_TIME,
    fields,
    identity,
    nested_identity,
    nest_trips,
    trip_id,
    select_with_partition,
)
from meterworks.operators.frames import alias_columns, union_by_name, sum_or_zero
from meterworks.schemas import PARTITION_KEY

_TRIP_KEY = ("time", "origin", "destination", "fare")


def _count_by_partition_and_time(documents: DataFrame) -> DataFrame:
    """Count documents by partition, pickup time data type and pickup month."""
    pickup_time = F.col("pickup_time")
    time_type = F.when(pickup_time.isNotNull(), "date").otherwise(
        variants.type_at(DOC, PICKUP_TIME)
    )
    projected_df = select_with_partition(
        documents, time_type=time_type, pickup_month=utc_month(pickup_time)
    )
    counts = projected_df.groupBy(*PARTITION_KEY, "time_type", "pickup_month").count()
    return counts.withColumn(
        "in_range", F.expr("if(pickup_month = make_date(year, month, 1), count, 0)")
    )


def count_time_types(documents: DataFrame) -> DataFrame:
    """Count documents by partition and pickup time data type, both in total and within the partition's month."""
    counts = _count_by_partition_and_time(documents)
    return counts.groupBy(*PARTITION_KEY, "time_type").agg(
        *alias_columns(total="sum(count)", in_range="sum(in_range)")
    )


def reconcile_partition_counts(documents: DataFrame) -> DataFrame:
    """Break down the difference between each partition's document count and the count by pickup time.

    ``excluded`` counts the partition's documents that a time filter misses: those dated in another
    month and those whose pickup time is not a date. Missing times are also reported separately.
    """
    stacked_df = _count_by_partition_and_time(documents).selectExpr(
        "stack(2, year, month, count, in_range, 0L, year(pickup_month), month(pickup_month), 0L, 0L, count)"
        " AS (year, month, labelled, in_range, timed)",
        "time_type",
    )
    by_month = stacked_df.dropna(subset=PARTITION_KEY).groupBy(*PARTITION_KEY)
    return by_month.agg(
        *alias_columns(
            by_label="sum(labelled)",
            in_range="sum(in_range)",
            date_out_of_range="sum(if(time_type = 'date', labelled - in_range, 0))",
            missing_time="sum(if(time_type = 'missing', labelled, 0))",
            non_date="sum(if(time_type != 'date', labelled, 0))",
            excluded="sum(labelled - in_range)",
            by_time="sum(timed)",
        )
    ).filter("by_label > 0")


def reconcile_store_counts(
    trips: DataFrame, documents: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compare monthly trip counts across the three stores, using the warehouse as the baseline."""
    raw_df = (
        trips.groupBy(*PARTITION_KEY)
        .count()
        .selectExpr("int(year)", "int(month)", "count AS raw_rows")
    )
    doc_df = (
        select_with_partition(documents)
        .groupBy(*PARTITION_KEY)
        .agg(F.count("year").alias("doc_rows"))
        .filter("doc_rows > 0")
    )
    serving_df = summary.selectExpr(*PARTITION_KEY, "n_trips AS served_trips")
    agg_exprs = (
        sum_or_zero(name).alias(name)
        for name in ("raw_rows", "doc_rows", "served_trips")
    )
    monthly_df = (
        union_by_name(raw_df, doc_df, serving_df)
        .groupBy(*PARTITION_KEY)
        .agg(*agg_exprs)
    )
    diff_df = monthly_df.select(
        "*",
        *alias_columns(
            doc_gap="doc_rows - raw_rows", served_gap="served_trips - raw_rows"
        ),
    )
    return diff_df.withColumn("agrees", F.expr("doc_gap = 0 AND served_gap = 0"))


def _union_trips_and_documents(
    nested_trips: DataFrame, documents: DataFrame
) -> DataFrame:
    """Union trips and documents with a shared trip key, so one aggregation matches them without join fan-out."""
    trips = nested_trips.select(
        "*", *alias_columns(**nested_identity(), is_document="false")
    )
    document_keys = fields(documents, **identity()).withColumn(
        "is_document", F.lit(True)
    )
    return (
        union_by_name(trips, document_keys)
        .filter("time IS NOT NULL")
        .withColumn("fare", round_to_cents(F.col("fare")))
    )


def count_trip_matches(trips: DataFrame, documents: DataFrame) -> DataFrame:
    """Count one-to-one matches between trips and documents, and unmatched rows on each side, per pickup month."""
    combined_df = _union_trips_and_documents(nest_trips(trips), documents)
    counts = combined_df.groupBy(*_TRIP_KEY).agg(
        *alias_columns(trips="count_if(NOT is_document)", docs="count_if(is_document)")
    )
    pickup_date = utc_date(F.col("time"))
    return counts.groupBy(
        *alias_columns(year=F.year(pickup_date), month=F.month(pickup_date))
    ).agg(
        *alias_columns(
            n_trips="sum(trips)",
            n_docs="sum(docs)",
            matched="sum(least(trips, docs))",
            only_in_trips="sum(greatest(trips - docs, 0))",
            only_in_docs="sum(greatest(docs - trips, 0))",
        )
    )


def find_missing_trips(nested_trips: DataFrame, documents: DataFrame) -> DataFrame:
    """Return one nested trip, with its ``trip_id``, for each trip key that has no matching document.

    Duplicates are resolved by earliest dropoff, then lowest passenger count, with nulls last.
    """
    sort_key = """struct(dropoff.time IS NULL, dropoff, passenger_count IS NULL, passenger_count,
                           fare_amount, meta, pickup)"""
    by_key = _union_trips_and_documents(nested_trips, documents).groupBy(*_TRIP_KEY)
    deduplicated_df = by_key.agg(
        *alias_columns(
            is_loaded="any(is_document)", trip=f"min(if(is_document, NULL, {sort_key}))"
        )
    )
    missing_df = deduplicated_df.filter("NOT is_loaded").select(
        "trip.pickup",
        "trip.dropoff",
        "trip.passenger_count",
        "trip.fare_amount",
        "trip.meta",
    )
    return missing_df.withColumn("trip_id", trip_id(**nested_identity()))
