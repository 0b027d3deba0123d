"""Maintenance jobs for a document collection. Each rewrites only the month partitions with changed documents."""

import logging
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import PySparkValueError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions import variants
from meterworks.functions.times import FULL_TIME_RANGE, DAY, TimeRange, epoch_micros
from meterworks.operators import document_edits as edits
from meterworks.operators.documents import (
    COLLECTION_COLUMNS,
    DOC,
    find_duplicate_ids,
    get_ids_after_backfill,
    get_stored_ids,
)
from meterworks.operators.frames import broadcast_if_small, alias_columns
from meterworks.session import cached, materialize, run_concurrently
from meterworks.sources.collection import DocumentCollection
from meterworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ID_COLLISION_COLUMNS = {
    "trip_id": "string",
    "n_docs": "bigint",
    "first_doc_id": "bigint",
}


def apply_edits(
    collection: DocumentCollection,
    changes: Sequence[edits.Edit],
    time_range: TimeRange = FULL_TIME_RANGE,
    prepare: Callable[[DataFrame], DataFrame] = lambda documents: documents,
) -> None:
    """Apply edits to the month partitions in ``time_range``. ``prepare`` adds any columns the edits require."""
    affected = prepare(collection.read_months(time_range)).filter(
        reduce(operator.or_, (edit.where for edit in changes))
    )
    if partitions := collection.partitions_of(affected):
        rewritten = edits.edited(
            prepare(collection.read_to_rewrite(partitions)), changes
        )
        collection.publish(collection.stage(rewritten, partitions))


def fill_derived_fields(
    collection: DocumentCollection, time_range: TimeRange = FULL_TIME_RANGE
) -> None:
    """Fill missing hour buckets and trip IDs for documents with a pickup time in ``time_range``."""
    apply_edits(
        collection,
        [edits.fill_time_bucket(time_range), edits.fill_trip_id(time_range)],
        time_range,
    )


def backfill(
    collection: DocumentCollection,
    duplicate_ids_path: str,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Backfill derived fields, check ID uniqueness, and return a report per month.

    ``time_range`` is inferred from the data if omitted, and is always aligned to the start of its first month.
    Duplicate IDs are recorded in the table at ``duplicate_ids_path``; no documents are removed.
    """
    if time_range is not None:
        time_range = _align_to_month_start(time_range)
    # A single per-month aggregation provides the time range, the partitions to rewrite and the report counts.
    documents = (
        collection.read() if time_range is None else collection.read_months(time_range)
    )
    stats_before = edits.count_missing_derived_fields(
        documents, time_range or FULL_TIME_RANGE, collection.partition.alias("part")
    ).toArrow()
    if time_range is None:
        if not (last_pickups := stats_before["last"].to_pylist()):
            raise PySparkValueError("No document has a date as its pickup time.")
        time_range = _align_to_month_start(
            TimeRange(min(last_pickups), max(last_pickups) + DAY)
        )
    partitions = {
        row["part"]
        for row in stats_before.to_pylist()
        if row["no_bucket"] or row["no_id"]
    }
    if partitions:
        changes = [edits.fill_time_bucket(time_range), edits.fill_trip_id(time_range)]
        collection.publish(
            collection.stage(
                edits.edited(collection.read_to_rewrite(partitions), changes),
                partitions,
            )
        )

    duplicate_ids_table = VersionedTable(
        collection.spark, duplicate_ids_path, ID_COLLISION_COLUMNS
    )
    ids = get_stored_ids(collection.read())
    rewritten = collection.read(partitions)
    stats_after, _ = run_concurrently(
        collection.spark,
        edits.count_missing_derived_fields(rewritten, time_range).toArrow,
        lambda: duplicate_ids_table.overwrite(find_duplicate_ids(ids)),
    )
    if not duplicate_ids_table.is_empty():
        log.warning(
            "Trip ids are not unique; the clashing ones are listed in %s",
            duplicate_ids_path,
        )
    return edits.backfill_report(
        *map(collection.spark.createDataFrame, (stats_before, stats_after)), time_range
    )


def _align_to_month_start(time_range: TimeRange) -> TimeRange:
    return TimeRange(epoch_micros(f"{time_range.months()[0]}-01"), time_range.end)


def repair_times(
    collection: DocumentCollection, source_timezone: str = "UTC"
) -> DataFrame:
    """Convert times stored as strings or numbers to date objects, and return the outcome for each value."""
    original_docs = collection.read()
    apply_edits(collection, edits.repair_times(source_timezone))
    return edits.find_time_repairs(original_docs, source_timezone)


def fill_pickup_points(collection: DocumentCollection, zones: DataFrame) -> DataFrame:
    """Fill missing pickup points with the zone centre, and return the point for every document."""
    original_docs = collection.read()
    apply_edits(
        collection,
        [edits.fill_pickup_point()],
        prepare=lambda documents: edits.with_zone_centre(documents, zones),
    )
    return edits.classify_point_sources(original_docs, zones)


def remove_duplicates(collection: DocumentCollection, archive_path: str) -> DataFrame:
    """Deduplicate by trip ID, keeping the first document and moving the rest to the table at ``archive_path``.

    Returns each retained document's IDs and the number of duplicates removed. Only IDs are aggregated,
    and documents are joined on the unique ``doc_id``, so a hot trip ID does not cause task skew.
    """
    with cached(get_ids_after_backfill(collection.read())) as ids:
        duplicate_ids = broadcast_if_small(materialize(find_duplicate_ids(ids)))
        docs_to_remove = materialize(
            ids.join(duplicate_ids, "trip_id")
            .filter("doc_id != first_doc_id")
            .select("doc_id")
        )
    docs_to_remove = broadcast_if_small(
        docs_to_remove.withColumn("is_surplus", F.lit(True))
    )

    trip_id_edit = edits.fill_trip_id()
    flagged = collection.read().join(docs_to_remove, "doc_id", "left")
    partitions = collection.partitions_of(
        flagged.filter(F.col("is_surplus") | trip_id_edit.where)
    )
    deduplicated = collection.read_to_rewrite(partitions).join(
        docs_to_remove, "doc_id", "left_anti"
    )
    staged_version = collection.stage(
        edits.edited(deduplicated, [trip_id_edit]), partitions
    )
    if not find_duplicate_ids(
        get_stored_ids(collection.read(version=staged_version))
    ).isEmpty():
        raise RuntimeError(
            "Trip ids still clash after the removal; the collection is unchanged."
        )
    archive_table = VersionedTable(collection.spark, archive_path, COLLECTION_COLUMNS)
    archive_table.upsert(
        collection.read(partitions).join(docs_to_remove, "doc_id", "left_semi"),
        ["doc_id"],
    )
    collection.publish(staged_version)

    retained_docs = collection.read().select(
        "doc_id", variants.string_at(DOC, "trip_id").alias("trip_id")
    )
    removed_counts = duplicate_ids.select(
        *alias_columns(doc_id="first_doc_id", n_removed="n_docs - 1")
    )
    return retained_docs.join(removed_counts, "doc_id", "left").fillna({"n_removed": 0})
