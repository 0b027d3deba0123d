"""Jobs that load trip documents or update the stored collection."""

from pyspark.sql import DataFrame, SparkSession

from meterworks.functions import variants
from meterworks.functions.times import TimeRange
from meterworks.operators.document_edits import TIME_BUCKET, TRIP_ID
from meterworks.operators.documents import DOC, SOURCE_COLUMNS, flatten_trips
from meterworks.operators.frames import alias_columns, union_by_name
from meterworks.operators.trips import filter_by_partition
from meterworks.plans import document_loads, document_upkeep
from meterworks.queries.inputs import (
    AIRPORT_LOCATION_ID,
    FIRST_DAY,
    WHOLE_YEAR,
    YEAR,
    documents,
    landed,
    create_collection,
    trips,
    zones,
)
from meterworks.schemas import PARTITION_KEY
from meterworks.session import new_work_dir
from meterworks.sources.collection import DocumentStore
from meterworks.sources.lookup_store import ACCESS_PATHS, LookupStore
from meterworks.sources.tables import read_text_table, table_path


def load_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year's monthly partitions as nested documents and return them flattened."""
    source = landed(
        spark,
        data_dir,
        lambda df: filter_by_partition(df, YEAR).select(
            *SOURCE_COLUMNS, *PARTITION_KEY
        ),
    )
    return flatten_trips(
        document_loads.load_documents(
            source, DocumentStore(spark, new_work_dir(spark, "documents")), YEAR
        )
    )


def document_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the year's trips with hourly buckets and IDs, and count them for the first day, first month and full year."""
    store = DocumentStore(spark, new_work_dir(spark, "documents"))
    source = table_path(data_dir, "trips_raw")
    ranges = [FIRST_DAY, TimeRange.between("2019-01-01", "2019-02-01"), WHOLE_YEAR]
    return document_loads.run_document_flow(
        source, store, YEAR, ranges, new_work_dir(spark, "clashes")
    )


def documents_from_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files with mixed schemas as nested documents and return them flattened."""
    files = read_text_table(spark, data_dir, "trip_files")
    store = DocumentStore(spark, new_work_dir(spark, "documents"))
    return flatten_trips(
        document_loads.load_documents_from_files(
            files, store, new_work_dir(spark, "unreadable")
        )
    )


def merge_documents_by_trip_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the year's trips that are missing from the collection and return the inserted rows."""
    inserted = document_loads.insert_missing_trips(
        create_collection(spark, data_dir),
        filter_by_partition(trips(spark, data_dir), YEAR),
        new_work_dir(spark, "untimed"),
    )
    time_columns = alias_columns(pickup_time="pickup.time", dropoff_time="dropoff.time")
    return inserted.select("trip_id", *time_columns, "passenger_count")


def backfill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly buckets and trip IDs over the collection's full time range and return monthly counts."""
    return document_upkeep.backfill(
        create_collection(spark, data_dir), new_work_dir(spark, "clashes")
    )


def resume_document_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one day, resume from the stored result, and return every document's derived fields."""
    collection = create_collection(spark, data_dir)
    document_upkeep.fill_derived_fields(collection, FIRST_DAY)
    document_upkeep.fill_derived_fields(collection)
    derived_columns = alias_columns(
        time_bucket=variants.date_at(DOC, TIME_BUCKET),
        trip_id=variants.string_at(DOC, TRIP_ID),
    )
    return collection.read().select("doc_id", *derived_columns)


def repair_document_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert times stored as strings or numbers to dates and return the result of each conversion."""
    return document_upkeep.repair_times(create_collection(spark, data_dir))


def backfill_pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing pickup points with the zone centre and return every document's point."""
    return document_upkeep.fill_pickup_points(
        create_collection(spark, data_dir), zones(spark, data_dir)
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by trip ID and return each retained document with its count of removed duplicates."""
    return document_upkeep.remove_duplicates(
        create_collection(spark, data_dir), new_work_dir(spark, "removed")
    )


def cluster_documents_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the collection for lookups and query one day's documents through each access path."""
    store = LookupStore(spark, new_work_dir(spark, "lookup"))
    store.write(documents(spark, data_dir))
    return union_by_name(
        *(store.find(path, FIRST_DAY, AIRPORT_LOCATION_ID) for path in ACCESS_PATHS)
    ).select("access_path", "doc_id")
