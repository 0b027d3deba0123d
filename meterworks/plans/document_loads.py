"""Jobs that load trips into document storage."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.times import TimeRange, millisecond_time
from meterworks.operators.document_reports import count_ids_per_range
from meterworks.operators.documents import (
    DERIVED_TRIP_COLUMNS,
    DOC,
    PICKUP_TIME,
    SOURCE_COLUMNS,
    nest_trips,
    parse_documents,
    with_date_objects,
    with_derived_fields,
)
from meterworks.operators.frames import alias_columns
from meterworks.operators.reconcile import find_missing_trips
from meterworks.operators.trips import filter_by_partition
from meterworks.plans.landing import readable_rows
from meterworks.schemas import PARTITION_COLUMNS, PICKUP, TRIP_COLUMNS
from meterworks.session import materialize
from meterworks.sources.collection import DocumentCollection, DocumentStore
from meterworks.sources.filesystem import read_lines
from meterworks.sources.monthly import read_months
from meterworks.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

ID_COUNT_COLUMNS = {"trip_id": "string", "n_docs": "bigint"}


def load_documents(source: str, store: DocumentStore, year: int) -> DataFrame:
    """Write a year of trips as nested documents, and return the store's contents."""
    store.write(nest_trips(filter_by_partition(read_months(store.spark, source), year)))
    return store.read()


def load_documents_from_files(
    files: DataFrame, store: DocumentStore, rejects_path: str
) -> DataFrame:
    """Like :func:`load_documents`, but from landed files of any schema. Unreadable files are listed at ``rejects_path``."""
    with readable_rows(files, rejects_path, SOURCE_COLUMNS) as trips:
        store.write(nest_trips(trips))
    return store.read()


def run_document_flow(
    source: str,
    store: DocumentStore,
    year: int,
    time_ranges: Sequence[TimeRange],
    duplicate_ids_path: str,
) -> DataFrame:
    """Load a year of trips with hour buckets and trip IDs, check ID uniqueness, and count stored pickups per time range.

    Derived fields are computed during the load, so the store is written only once. IDs duplicated anywhere
    in the store are recorded in the table at ``duplicate_ids_path``; no documents are removed.
    """
    store = replace(store, columns=DERIVED_TRIP_COLUMNS)
    store.write(
        with_derived_fields(
            nest_trips(filter_by_partition(read_months(store.spark, source), year))
        )
    )
    doc_counts = store.read().groupBy(
        "trip_id", *alias_columns(time=PICKUP_TIME, bucket="meta.time_bucket")
    )
    doc_counts = materialize(doc_counts.agg(F.count("*").alias("n_docs")))

    duplicate_ids_table = VersionedTable(
        store.spark, duplicate_ids_path, ID_COUNT_COLUMNS
    )
    id_counts = (
        doc_counts.filter("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    duplicate_ids_table.overwrite(id_counts.filter("n_docs > 1"))
    if not duplicate_ids_table.is_empty():
        log.warning(
            "Trip ids are not unique; the clashing ones are listed in %s",
            duplicate_ids_path,
        )
    return count_ids_per_range(doc_counts, time_ranges)


def import_json_documents(collection: DocumentCollection, source: str) -> None:
    """Insert each non-blank line of the JSON Lines files under ``source`` into the collection."""
    lines = read_lines(collection.spark, source).filter("trim(line_text) != ''")
    collection.insert(parse_documents(lines.select(F.col("line_text").alias(DOC))))


def insert_missing_trips(
    collection: DocumentCollection, trips: DataFrame, rejects_path: str
) -> DataFrame:
    """Resume an interrupted load by inserting one document per missing trip, and return the inserted trips.

    Trips without a pickup time have no ID to match on, so they are written to the table at ``rejects_path``.
    """
    rejected_trips = trips.filter(millisecond_time(F.col(PICKUP)).isNull())
    VersionedTable(
        collection.spark, rejects_path, TRIP_COLUMNS | PARTITION_COLUMNS
    ).overwrite(rejected_trips)
    missing_trips = materialize(
        find_missing_trips(nest_trips(trips), collection.read())
    )
    with_dates = with_date_objects(
        missing_trips.withColumn("pickup_time", F.col("pickup.time"))
    )
    collection.insert(
        with_dates.withColumn(
            DOC, F.to_variant_object(F.struct(*missing_trips.columns))
        )
    )
    return missing_trips
