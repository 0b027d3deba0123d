"""Field-level document updates. Each changes only missing or invalid values, so it is idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions import times, variants
from meterworks.functions.geo import is_valid_coordinate
from meterworks.functions.times import TimeRange
from meterworks.operators.documents import (
    DOC,
    TRIP_ENDPOINTS,
    PICKUP_TIME,
    fields,
    identity,
    trip_id,
    with_pickup_time,
)
from meterworks.operators.frames import (
    broadcast_if_small,
    generate_rows,
    alias_columns,
    union_by_name,
    sum_or_zero,
)

TIME_BUCKET = "meta.time_bucket"
TRIP_ID = "trip_id"
PICKUP_POINT = "pickup.loc"
TIME_PATHS = tuple(f"{endpoint}.time" for endpoint in TRIP_ENDPOINTS)


@dataclass(frozen=True)
class Edit:
    """An update that sets ``path`` to the variant ``value`` in documents matching ``where``."""

    path: str
    value: Column
    where: Column


def edited(documents: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    """Apply the edits and return all documents, leaving other fields unchanged."""
    temp_columns = {edit.path: f"value_{i}" for i, edit in enumerate(edits)}
    staged = documents.withColumns(
        {temp_columns[edit.path]: F.when(edit.where, edit.value) for edit in edits}
    )
    updated_doc = variants.set_paths(
        DOC, {path: F.col(name) for path, name in temp_columns.items()}
    )
    documents = staged.withColumn(DOC, F.coalesce(updated_doc, DOC)).drop(
        *temp_columns.values()
    )
    return (
        with_pickup_time(documents)
        if any(PICKUP_TIME.startswith(edit.path) for edit in edits)
        else documents
    )


def fill_time_bucket(time_range: TimeRange = times.FULL_TIME_RANGE) -> Edit:
    """Build an edit that backfills missing hour buckets for pickups in ``time_range``."""
    pickup_time = F.col("pickup_time")
    hour = variants.to_variant_date(times.truncate_timestamp(pickup_time, times.HOUR))
    return Edit(
        TIME_BUCKET,
        hour,
        variants.is_missing(DOC, TIME_BUCKET) & time_range.holds(pickup_time),
    )


def fill_trip_id(time_range: TimeRange = times.FULL_TIME_RANGE) -> Edit:
    """Build an edit that backfills missing trip IDs for pickups in ``time_range``."""
    needs_id = variants.is_missing(DOC, TRIP_ID) & time_range.holds(
        F.col("pickup_time")
    )
    return Edit(TRIP_ID, trip_id(**identity()).cast("variant"), needs_id)


def count_missing_derived_fields(
    documents: DataFrame, time_range: TimeRange, *group_keys: Column
) -> DataFrame:
    """Return document counts, missing derived field counts and the ``last`` pickup per ``month`` in ``time_range``."""
    month = times.format_utc_month(F.col("pickup_time")).alias("month")
    counts = alias_columns(
        n_docs="count(*)",
        no_bucket=F.count_if(variants.is_missing(DOC, TIME_BUCKET)),
        no_id=F.count_if(variants.is_missing(DOC, TRIP_ID)),
        last="unix_micros(max(pickup_time))",
    )
    return (
        documents.filter(time_range.holds(F.col("pickup_time")))
        .groupBy(month, *group_keys)
        .agg(*counts)
    )


def backfill_report(
    before: DataFrame, after: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Count documents, initially missing fields and backfilled fields per month in the range, plus a ``total`` row.

    Both inputs come from :func:`count_missing_derived_fields`. ``after`` may omit months that had no missing fields.
    """
    first = times.utc_month(times.timestamp_literal(time_range.start))
    last = times.utc_month(times.timestamp_literal(time_range.end - 1))
    month_starts = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias(
        "start"
    )
    monthly_counts = union_by_name(
        generate_rows(before.sparkSession, month_starts).selectExpr(
            "left(start, 7) AS month"
        ),
        before,
        after.selectExpr("month", "no_bucket AS buckets_left", "no_id AS ids_left"),
    )
    aggs = alias_columns(
        period="nvl(month, 'total')",
        n_docs=sum_or_zero("n_docs"),
        bucket_missing=sum_or_zero("no_bucket"),
        bucket_modified=sum_or_zero("no_bucket") - sum_or_zero("buckets_left"),
        id_missing=sum_or_zero("no_id"),
        id_modified=sum_or_zero("no_id") - sum_or_zero("ids_left"),
    )
    return monthly_counts.rollup("month").agg(*aggs).drop("month")


def _parse_time_value(value: Column, source_zone: str) -> Column:
    """Parse a time string or epoch microseconds into a timestamp with millisecond precision."""
    from_text = F.unix_micros(
        times.parse_time_text(variants.string_at(value), source_zone)
    )
    from_number = F.floor(variants.number_at(value, kind="decimal(38,18)")).try_cast(
        "bigint"
    )
    return times.millisecond_time(F.coalesce(from_text, from_number))


def repair_times(source_zone: str = "UTC") -> list[Edit]:
    """Build edits that convert string or numeric times to date objects, leaving unparseable values unchanged."""

    def build_edit(path: str) -> Edit:
        parsed = _parse_time_value(variants.value_at(DOC, path), source_zone)
        # Nearly all times are already date objects, so the cheap first check short-circuits for them.
        return Edit(
            path,
            variants.to_variant_date(parsed),
            variants.object_at(DOC, path).isNull() & parsed.isNotNull(),
        )

    return [build_edit(path) for path in TIME_PATHS]


def find_time_repairs(documents: DataFrame, source_zone: str = "UTC") -> DataFrame:
    """Return each time field stored as a string or number with its parsed timestamp, or null if unparseable."""
    values = F.create_map(
        *(
            part
            for path in TIME_PATHS
            for part in (F.lit(path), variants.value_at(DOC, path))
        )
    )
    exploded = documents.select(
        "doc_id", F.explode(values).alias("field_path", "value")
    )
    scalars = exploded.filter(variants.object_at("value").isNull())
    typed = fields(
        scalars, "doc_id", "field_path", "value", found_type=variants.type_at("value")
    )
    mistyped = typed.filter("found_type IN ('string', 'number')")
    return mistyped.withColumn(
        "repaired_time", _parse_time_value(F.col("value"), source_zone)
    ).drop("value")


def with_zone_centre(documents: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``centre`` where the pickup point is missing and the zone has valid coordinates."""
    centres = zones.filter(is_valid_coordinate(F.col("lon"), F.col("lat"))).selectExpr(
        "location_id", "struct(lon, lat) AS centre"
    )
    join_key = F.when(
        variants.is_missing(DOC, PICKUP_POINT),
        variants.integer_at(DOC, "pickup.location_id"),
    )
    keyed = documents.withColumn("location_id", join_key)
    return keyed.join(broadcast_if_small(centres), "location_id", "left").drop(
        "location_id"
    )


def fill_pickup_point() -> Edit:
    """Build an edit that sets the pickup point to the ``centre`` added by :func:`with_zone_centre`."""
    return Edit(
        PICKUP_POINT,
        variants.to_variant_point(F.col("centre.lon"), F.col("centre.lat")),
        F.isnotnull("centre"),
    )


def classify_point_sources(documents: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each document's pickup point and its source: ``kept``, ``zone`` or ``none``."""
    points = fields(
        with_zone_centre(documents, zones),
        "doc_id",
        "centre",
        own=variants.point_at(DOC, PICKUP_POINT),
    )
    return points.select(
        "doc_id",
        *alias_columns(
            origin="CASE WHEN own IS NOT NULL THEN 'kept' WHEN centre IS NOT NULL THEN 'zone' ELSE 'none' END",
            lon="coalesce(own.lon, centre.lon)",
            lat="coalesce(own.lat, centre.lat)",
        ),
    )
