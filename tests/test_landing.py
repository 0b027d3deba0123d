"""Tests for the landing jobs and catalog registration, using real directories."""

import os

import pytest

from meterworks.operators.duplicates import diff_delivery
from meterworks.plans import landing
from meterworks.queries.landing import register_trip_warehouse
from meterworks.schemas import LINE_COLUMNS
from meterworks.sources import catalog
from meterworks.sources.filesystem import read_lines
from meterworks.sources.versioned import VersionedTable
from tests.helpers import (
    assert_rows_equal,
    at,
    list_data_files,
    create_dataframe,
    collect_rows,
    trip,
)


def test_reloading_sensor_file_overwrites_previous_load(spark, tmp_path):
    file = tmp_path / "logger a+b.csv"
    for device in ("old", "new"):
        # The truncated line is synthetic test data.
        file.write_text(
            f'device_id,ts\r\n{device},2025-02-23 01:00:00+01:00,5,,OK,"a, b",L1\r\n\r\ncut,off\r\n'
        )
        landed = landing.land_sensor_lines(
            read_lines(spark, str(file)), f"{tmp_path}/table", f"{tmp_path}/rejects"
        )
        assert_rows_equal(
            landed, [(device, at("2025-02-23"), 5.0, None, "OK", "a, b", "L1")]
        )
    [(_, path, line)] = collect_rows(
        VersionedTable(spark, f"{tmp_path}/rejects", LINE_COLUMNS).read()
    )
    assert path.endswith("/logger a+b.csv") and line == "cut,off"


def test_trip_files_overwrite_only_their_month_partitions(spark, tmp_path):
    for month in ("01", "02", "02"):
        partition_dir = tmp_path / f"csv/year=2019/month={month}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "trips.csv").write_text("1" + "," * 17)
        landed = landing.land_trip_lines(
            read_lines(spark, str(partition_dir)),
            f"{tmp_path}/store",
            f"{tmp_path}/rejects",
        )
    assert_rows_equal(landed.select("year", "month"), [("2019", "01"), ("2019", "02")])


def test_corrected_month_clears_only_its_quarantine_partition(spark, tmp_path):
    for delivery in ([trip(pickup=None), trip(pickup=None, label="2019-02")], [trip()]):
        trips = create_dataframe(spark, "trips_raw", delivery)
        counts = landing.quarantine_invalid_trips(
            trips, f"{tmp_path}/clean", f"{tmp_path}/bad"
        )
    assert_rows_equal(
        counts, [("2019", "01", "none", 1), ("2019", "02", "missing_pickup_ts", 1)]
    )


def test_refile_trips_is_idempotent(spark, tmp_path):
    trips = create_dataframe(
        spark, "trips_raw", [trip(label="2019-05"), trip(pickup=None, label="2019-05")]
    )
    for _ in range(2):
        move_counts = landing.refile_trips(trips, str(tmp_path))
        assert_rows_equal(
            move_counts,
            [("2019", "05", "2019", "01", 1), ("2019", "05", "2019", "05", 1)],
        )


def test_fully_invalid_month_is_dropped_from_clean_table_until_corrected(
    spark, tmp_path
):
    for passengers, expected_reason, n_months in (
        (1, "none", 1),
        (None, "missing_pax", 0),
        (2, "none", 1),
    ):
        trips = create_dataframe(
            spark, "trips_raw", [trip(passenger_count=passengers)] * 2
        )
        counts = landing.quarantine_invalid_trips(
            trips, f"{tmp_path}/clean", f"{tmp_path}/bad"
        )
        assert_rows_equal(counts, [("2019", "01", expected_reason, 2)])
        assert (
            len(
                catalog.register_warehouse(
                    spark, f"{tmp_path}/clean", "clean_raw", "clean"
                )
            )
            == n_months
        )
        assert spark.table("clean").count() == 2 * n_months and list_data_files(
            tmp_path / "clean"
        )


def test_trip_with_corrected_timestamp_appears_in_only_one_partition(spark, tmp_path):
    for month in ("01", "02"):
        trips = create_dataframe(
            spark, "trips_raw", [trip(f"2019-{month}-10 10:00", label="2019-05")]
        )
        assert_rows_equal(
            landing.refile_trips(trips, str(tmp_path)),
            [("2019", "05", "2019", month, 1)],
        )


def test_catalog_registration_is_idempotent(spark, awkward_dir):
    first_result = collect_rows(register_trip_warehouse(spark, awkward_dir))
    tables = collect_rows(spark.sql("SHOW TABLES"))
    assert_rows_equal(register_trip_warehouse(spark, awkward_dir), first_result)
    assert_rows_equal(spark.sql("SHOW TABLES"), tables)
