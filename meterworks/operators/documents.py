"""Convert trips to documents and extract fields from document collections.

A collection is a DataFrame of ``doc_id``, ``doc`` and ``pickup_time``. The document is a variant whose
fields may have any type. Nearly every job needs the pickup time, so it is extracted once into its
own column, which is null unless the source field is a date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.functions.money import amount_text
from meterworks.functions.times import (
    HOUR,
    millisecond_time,
    truncate_timestamp,
    format_utc,
)
from meterworks.operators.frames import prevent_filter_pushdown, alias_columns
from meterworks.schemas import DROPOFF, PARTITION_KEY, PICKUP, ROUTE, TRIP_COLUMNS

DOC = "doc"
COLLECTION_COLUMNS = {"doc_id": "bigint", DOC: "variant", "pickup_time": "timestamp"}
TRIP_ENDPOINTS = ("pickup", "dropoff")
PICKUP_TIME = "pickup.time"

# Schema of a newly loaded document, before any type drift.
NESTED_TRIP_COLUMNS = {
    "pickup": "struct<time: timestamp, location_id: bigint>",
    "dropoff": "struct<time: timestamp, location_id: bigint>",
    "passenger_count": "int",
    "fare_amount": "double",
    "meta": "struct<partition: struct<year: string, month: string>>",
}
# The nested schema plus the derived fields added by a backfill.
DERIVED_TRIP_COLUMNS = NESTED_TRIP_COLUMNS | {
    "meta": "struct<partition: struct<year: string, month: string>, time_bucket: timestamp>",
    "trip_id": "string",
}
# Trip columns used to build a document.
SOURCE_COLUMNS = {
    name: TRIP_COLUMNS[name]
    for name in (PICKUP, DROPOFF, *ROUTE, "passenger_count", "fare_amount")
}


def nest_trips(trips: DataFrame) -> DataFrame:
    """Convert raw trips to nested documents, keeping top-level partition columns for writing.

    Times are truncated to milliseconds and nothing is validated. ``meta`` is null if the partition year is null.
    """

    def build_endpoint(time: str, location: str) -> Column:
        return F.struct(
            *alias_columns(time=millisecond_time(F.col(time)), location_id=location)
        )

    meta = F.when(
        F.col("year").isNotNull(), F.struct(F.struct(*PARTITION_KEY).alias("partition"))
    )
    return trips.select(
        *alias_columns(
            pickup=build_endpoint(PICKUP, "pulocationid"),
            dropoff=build_endpoint(DROPOFF, "dolocationid"),
        ),
        "passenger_count",
        "fare_amount",
        meta.alias("meta"),
        *PARTITION_KEY,
    )


def flatten_trips(nested_trips: DataFrame) -> DataFrame:
    """Flatten nested trips into top-level columns."""
    endpoint_columns = (
        F.col(name)[field].alias(f"{name}_{field}")
        for name in TRIP_ENDPOINTS
        for field in ("time", "location_id")
    )
    partition_columns = alias_columns(
        label_year="meta.partition.year", label_month="meta.partition.month"
    )
    return nested_trips.select(
        *endpoint_columns, "passenger_count", "fare_amount", *partition_columns
    )


def with_date_objects(nested_trips: DataFrame) -> DataFrame:
    """Convert pickup and dropoff times to the date object format used in JSON documents."""
    return nested_trips.withColumns(
        {
            name: F.col(name).withField(
                "time", variants.date_object(F.col(name)["time"])
            )
            for name in TRIP_ENDPOINTS
        }
    )


def parse_documents(raw_documents: DataFrame) -> DataFrame:
    """Parse the JSON strings in ``doc`` into a collection. Malformed JSON fails the job instead of being dropped."""
    return with_pickup_time(
        prevent_filter_pushdown(raw_documents.withColumn(DOC, F.parse_json(DOC)), DOC)
    )


def with_pickup_time(documents: DataFrame) -> DataFrame:
    """Add or refresh the ``pickup_time`` column from each document."""
    return documents.withColumn("pickup_time", variants.date_at(DOC, PICKUP_TIME))


def fields(
    documents: DataFrame, *passthrough_columns: str, **exprs: Column | str
) -> DataFrame:
    """Extract document fields as columns, evaluating each once regardless of how often it is used downstream."""
    return prevent_filter_pushdown(
        documents.select(*passthrough_columns, *alias_columns(**exprs)), *exprs
    )


def select_with_partition(documents: DataFrame, **exprs: Column) -> DataFrame:
    """Select the given expressions plus each document's partition as integer ``year`` and ``month``.

    Partition values come from ``meta.partition``, or directly from ``meta`` in the legacy
    layout. Both columns are null unless they form a valid year and month.
    """
    partition = F.when(
        variants.object_at(DOC, "meta.partition").isNull(),
        variants.value_at(DOC, "meta"),
    ).otherwise(variants.value_at(DOC, "meta.partition"))
    extracted = fields(documents, holder=partition, **exprs)
    parsed = extracted.select(
        *exprs,
        *(
            variants.coerce_integer_at("holder", name).alias(name)
            for name in PARTITION_KEY
        ),
    )
    is_valid = F.expr("year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12")
    return parsed.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in PARTITION_KEY}
    )


def identity() -> dict[str, Column]:
    """Return the natural key fields of a trip document."""
    return {
        "time": F.col("pickup_time"),
        "origin": variants.integer_at(DOC, "pickup.location_id"),
        "destination": variants.integer_at(DOC, "dropoff.location_id"),
        "fare": variants.number_at(DOC, "fare_amount"),
    }


def nested_identity() -> dict[str, Column]:
    """Return the natural key fields of a nested trip."""
    return {
        "time": F.col("pickup.time"),
        "origin": F.col("pickup.location_id"),
        "destination": F.col("dropoff.location_id"),
        "fare": F.col("fare_amount"),
    }


def trip_id(time: Column, origin: Column, destination: Column, fare: Column) -> Column:
    """Build a trip ID such as ``2019-01-10T10:05:06.780Z:132:na:7.5``, or null if ``time`` is null."""
    parts = (origin.cast("string"), destination.cast("string"), amount_text(fare))
    return F.concat(
        format_utc(time),
        F.lit(":"),
        F.concat_ws(":", *(F.coalesce(part, F.lit("na")) for part in parts)),
    )


def with_derived_fields(nested_trips: DataFrame) -> DataFrame:
    """Add the hour bucket and trip ID to nested trips. Both are null if the pickup time is null."""
    meta = F.struct(
        "meta.partition",
        truncate_timestamp(F.col(PICKUP_TIME), HOUR).alias("time_bucket"),
    )
    return nested_trips.withColumns(
        {"meta": meta, "trip_id": trip_id(**nested_identity())}
    )


def get_stored_ids(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``trip_id`` for documents that have a string trip ID."""
    return fields(
        documents, "doc_id", trip_id=variants.string_at(DOC, "trip_id")
    ).dropna()


def get_ids_after_backfill(documents: DataFrame) -> DataFrame:
    """Return the IDs from :func:`get_stored_ids` plus those a backfill would add."""
    extracted = fields(
        documents,
        "doc_id",
        lacks_id=variants.is_missing(DOC, "trip_id"),
        stored=variants.string_at(DOC, "trip_id"),
        **identity(),
    )
    computed_id = trip_id(
        F.col("time"), F.col("origin"), F.col("destination"), F.col("fare")
    )
    with_id = extracted.filter("stored IS NOT NULL OR (lacks_id AND time IS NOT NULL)")
    return with_id.select("doc_id", F.coalesce("stored", computed_id).alias("trip_id"))


def find_duplicate_ids(ids: DataFrame) -> DataFrame:
    """Return duplicate trip IDs with their document count and lowest ``doc_id``."""
    return (
        ids.groupBy("trip_id")
        .agg(*alias_columns(n_docs="count(*)", first_doc_id="min(doc_id)"))
        .filter("n_docs > 1")
    )
