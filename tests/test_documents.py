"""Tests for the document jobs and their effects on the stored collection."""

import json

import pytest
from pyspark.sql import functions as F

from meterworks.functions.times import TimeRange
from meterworks.operators import reconcile
from meterworks.operators.document_reports import (
    count_field_presence,
    filter_pickups_by_location,
    count_pickups_by_local_month,
    count_pickups_per_day,
)
from meterworks.operators.document_schema import profile_schema
from meterworks.operators.documents import COLLECTION_COLUMNS, nest_trips
from meterworks.plans import document_loads, document_upkeep
from meterworks.sources.collection import DocumentCollection, DocumentStore
from meterworks.sources.lookup_store import LookupStore
from meterworks.sources.versioned import VersionedTable
from tests import awkward_tables
from tests.helpers import (
    ABSENT,
    assert_rows_equal,
    at,
    list_data_files,
    make_document,
    create_documents_df,
    create_dataframe,
    json_date,
    get_physical_plan,
    point,
    recorded_plans,
    collect_rows,
    trip,
)


@pytest.fixture
def stored(spark, tmp_path):
    def create_collection(documents):
        collection = DocumentCollection(spark, f"{tmp_path}/collection")
        collection.append(create_documents_df(spark, documents))
        return collection

    return create_collection


def collect_documents(documents_df):
    return [
        json.loads(text)
        for _, text in sorted(
            collect_rows(documents_df.select("doc_id", F.to_json("doc")))
        )
    ]


def test_backfill_adds_only_trip_id_and_time_bucket(spark, stored, tmp_path):
    before = awkward_tables.documents()
    collection = stored(before)
    document_upkeep.backfill(collection, f"{tmp_path}/clashes")
    after = collect_documents(collection.read())

    assert after[0]["trip_id"] == "2019-01-10T10:05:06.780Z:132:7:7"
    assert after[0]["meta"]["time_bucket"] == json_date("2019-01-10 10:00")
    for old, new in zip(before, after, strict=True):
        expected = old
        if new != old:
            meta = old["meta"] if isinstance(old.get("meta"), dict) else {}
            expected = (
                {"trip_id": new["trip_id"]}
                | old
                | {"meta": {"time_bucket": new["meta"]["time_bucket"]} | meta}
            )
        assert new == expected
    assert (
        not VersionedTable(
            spark, f"{tmp_path}/clashes", document_upkeep.ID_COLLISION_COLUMNS
        )
        .read()
        .isEmpty()
    )

    version = collection.current()
    rerun_totals_df = document_upkeep.backfill(
        collection, f"{tmp_path}/clashes"
    ).filter("period = 'total'")
    assert (
        collect_rows(rerun_totals_df)[0][2:] == (0, 0, 0, 0)
        and collection.current() == version
    )


def test_repairing_one_undated_document_rewrites_only_one_file(stored):
    collection = stored(
        [
            make_document("2019-01-10 10:05:06"),
            *(make_document(None) for _ in range(40)),
        ]
    )
    files_before = set(collection.read().inputFiles())
    document_upkeep.repair_times(collection)
    assert (
        len(files_before) > 4
        and len(files_before - set(collection.read().inputFiles())) == 1
    )
    assert collection.read(["2019-01"]).count() == 1 and collection.read().count() == 41


def test_backfill_range_extends_to_month_start_and_skips_other_partitions(
    stored, tmp_path
):
    collection = stored(
        [
            make_document(json_date(day))
            for day in ("2019-01-02", "2019-01-20", "2019-02-02")
        ]
    )
    february_files = collection.read(["2019-02"]).inputFiles()
    report_df = document_upkeep.backfill(
        collection, f"{tmp_path}/clashes", TimeRange.between("2019-01-10", "2019-01-20")
    )
    assert_rows_equal(report_df, [("2019-01", 1, 1, 1, 1, 1), ("total", 1, 1, 1, 1, 1)])
    assert [
        "trip_id" in document for document in collect_documents(collection.read())
    ] == [True, False, False]
    assert collection.read(["2019-02"]).inputFiles() == february_files


def test_repaired_documents_move_to_their_month_partition(stored):
    collection = stored(
        [
            make_document("03/10/2019 02:30:00 AM"),
            make_document("soon"),
            make_document(dropoff={"time": 1999}),
        ]
    )
    assert document_upkeep.repair_times(collection).count() == 3
    expected = [make_document(json_date("2019-03-10 02:30")), make_document("soon")]
    assert collect_documents(collection.read()) == [
        *expected,
        make_document(dropoff={"time": json_date("1970-01-01 00:00:00.001")}),
    ]
    assert collect_documents(collection.read(["2019-03"])) == expected[:1]

    version = collection.current()
    assert_rows_equal(
        document_upkeep.repair_times(collection), [(2, "pickup.time", "string", None)]
    )
    assert collection.current() == version


def test_only_missing_points_are_filled(spark, stored):
    unchanged = [
        make_document(loc=None),
        make_document(loc="here"),
        make_document(loc=point(1, 2)),
        make_document(location_id=1),
    ]
    collection = stored([make_document(), *unchanged])
    document_upkeep.fill_pickup_points(
        collection, create_dataframe(spark, "taxi_zones", awkward_tables.zones())
    )
    assert collect_documents(collection.read()) == [
        make_document(loc=point(-73.78, 40.64)),
        *unchanged,
    ]


def test_deduplication_archives_duplicates_and_is_idempotent(spark, stored, tmp_path):
    without_id = [
        make_document(trip_id=None),
        make_document(trip_id=None),
        make_document("soon"),
    ]
    collection = stored([make_document(), make_document(note="second"), *without_id])
    for _ in range(2):
        document_upkeep.remove_duplicates(collection, f"{tmp_path}/removed")
        assert collect_documents(collection.read()) == [
            make_document(trip_id="2019-01-10T10:05:06.780Z:132:7:7"),
            *without_id,
        ]
        removed_df = VersionedTable(
            spark, f"{tmp_path}/removed", COLLECTION_COLUMNS
        ).read()
        assert collect_documents(removed_df) == [make_document(note="second")]


def test_insert_missing_trips_is_idempotent(spark, stored, tmp_path):
    collection = stored([make_document()])
    missing_trip = trip(
        "2019-01-11 08:00:00.5009", None, passenger_count=None, fare_amount=7.5
    )
    trips_df = create_dataframe(
        spark,
        "trips_raw",
        [
            trip("2019-01-10 10:05:06.780"),
            missing_trip,
            missing_trip,
            trip(pickup=None),
        ],
    )
    for n_inserted in (1, 0):
        assert (
            document_loads.insert_missing_trips(
                collection, trips_df, f"{tmp_path}/untimed"
            ).count()
            == n_inserted
        )
    inserted = make_document(
        json_date("2019-01-11 08:00:00.5"),
        dropoff={"time": None, "location_id": 7},
        passenger_count=None,
        fare_amount=7.5,
        trip_id="2019-01-11T08:00:00.500Z:132:7:7.5",
    )
    assert collect_documents(collection.read()) == [make_document(), inserted]
    assert (
        VersionedTable(spark, f"{tmp_path}/untimed", {"vendorid": "int"}).read().count()
        == 1
    )


def test_json_round_trip_preserves_nulls_and_omits_unknown_provenance(spark, tmp_path):
    times = ("2019-01-10 10:05:06.780", "2019-01-10 10:15")
    trips_df = create_dataframe(
        spark,
        "trips_raw",
        [trip(*times, fare_amount=None), trip(*times, year=None, month=None)],
    )
    DocumentStore(spark, f"{tmp_path}/json", "json").write(nest_trips(trips_df))
    expected = [make_document(fare_amount=None), make_document(meta=ABSENT)]
    assert [
        json.loads(path.read_text()) for path in sorted(list_data_files(tmp_path))
    ] == expected

    collection = DocumentCollection(spark, f"{tmp_path}/collection")
    document_loads.import_json_documents(collection, f"{tmp_path}/json")
    assert (
        sorted(collect_documents(collection.read()), key=len, reverse=True) == expected
    )


def test_connector_write_inserts_only_missing_documents(spark, tmp_path):
    # Use a built-in source's fully qualified name to simulate a database connector.
    store = DocumentStore(
        spark, None, "org.apache.spark.sql.parquet", {"path": str(tmp_path)}
    )
    for n_copies in (1, 2, 2):
        store.write(
            nest_trips(create_dataframe(spark, "trips_raw", [trip()] * n_copies))
        )
        assert_rows_equal(
            store.read().select("pickup.location_id", "meta.partition.month"),
            [(132, "01")] * n_copies,
        )


def test_lookups_push_down_filters_and_fetch_full_documents(spark, tmp_path):
    documents = [
        make_document(),
        make_document("soon"),
        make_document(json_date("2019-05-05"), dropoff=None),
        {},
    ]
    store = LookupStore(spark, str(tmp_path))
    store.write(create_documents_df(spark, documents))
    matches_df = store.find(
        "dropoff_location_time", TimeRange.between("2019-01-10", "2019-01-11"), 7
    )

    assert collect_documents(store.documents()) == documents
    assert collect_documents(store.fetch(matches_df)) == documents[:2]
    assert "GreaterThanOrEqual(micros" in get_physical_plan(
        matches_df
    ) and "EqualTo(location_id,7)" in get_physical_plan(matches_df)


def test_time_range_filter_is_pushed_down_to_collection_scan(stored):
    collection = stored([make_document(), make_document("soon")])
    pickups_df = filter_pickups_by_location(
        collection.read(), 132, TimeRange.between("2019-01-10", "2019-01-11")
    )
    assert (
        pickups_df.count() == 1
        and "GreaterThanOrEqual(pickup_time" in get_physical_plan(pickups_df)
    )


def test_reconciles_partition_counts_with_pickup_times(spark):
    times = [
        json_date("2019-01-31"),
        json_date("2019-02-01 03:00"),
        "2019-01-10 10:00:00",
        None,
        ABSENT,
    ]
    documents_df = create_documents_df(spark, [make_document(time) for time in times])
    assert_rows_equal(
        reconcile.reconcile_partition_counts(documents_df),
        [(2019, 1, 5, 1, 1, 1, 3, 4, 1)],
    )
    assert_rows_equal(
        count_field_presence(documents_df, ["pickup.time"]), [("pickup.time", 4)]
    )
    assert_rows_equal(
        count_pickups_by_local_month(documents_df), [(2019, 1, 1, 2), (2019, 2, 1, 0)]
    )


def test_schema_profile_handles_deep_nesting_without_python_udfs(spark):
    nested_doc = 1
    for _ in range(12):
        nested_doc = {"d": nested_doc}
    documents_df = create_documents_df(
        spark,
        [nested_doc, {"a": {"b": 1}, "a.b": 2.5}, {"a.b": json_date("2019-01-01")}],
    )
    with recorded_plans(spark) as plans:
        profile_df = profile_schema(documents_df)
    nested_rows = [
        (".".join("d" * depth), "object" if depth < 12 else "number", 1)
        for depth in range(1, 13)
    ]
    assert_rows_equal(
        profile_df,
        [*nested_rows, ("a", "object", 1), ("a.b", "number", 1), ("a.b", "date", 1)],
    )
    assert "Arrow" not in "".join([*plans, get_physical_plan(profile_df)])


def test_daily_counts_include_range_start_and_exclude_range_end(spark):
    times = [
        "2019-01-09 23:59:59.999",
        "2019-01-10",
        "2019-01-11 23:59:59.999",
        "2019-01-12",
    ]
    documents_df = create_documents_df(
        spark, [make_document(json_date(time)) for time in times]
    )
    expected = [(at("2019-01-10").date(), 1), (at("2019-01-11").date(), 1), (None, 2)]
    assert_rows_equal(
        count_pickups_per_day(
            documents_df, TimeRange.between("2019-01-10", "2019-01-12")
        ),
        expected,
    )
    assert_rows_equal(
        count_pickups_per_day(
            documents_df, TimeRange.between("2020-01-01", "2021-01-01")
        ),
        [(None, 0)],
    )
