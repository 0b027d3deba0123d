"""Tests for reading landed Parquet files with schema drift, checked against a row-by-row reference implementation."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext
from datetime import UTC, datetime, timedelta
from unittest.mock import MagicMock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterworks.functions.times import epoch_micros
from meterworks.plans.landing import UNREADABLE_FILE_COLUMNS, land_trip_files
from meterworks.queries import document_jobs, landing
from meterworks.schemas import DROPOFF, PICKUP, TRIP_COLUMNS, TRIP_TIMES
from meterworks.sources import parquet_bytes, trip_files
from meterworks.sources.versioned import VersionedTable
from tests.helpers import (
    assert_rows_equal,
    at,
    create_dataframe,
    to_parquet_bytes,
    get_physical_plan,
    collect_rows,
)

TYPE_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "double": "double",
    "string": "string",
    "timestamp": "timestamp",
}


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    """Return each sample file with its partition values (``label``) and Arrow ``table`` (None if unreadable)."""
    files = pq.read_table(f"{sample_dir}/trip_files.parquet").to_pylist()
    for file in files:
        partition_match = re.search(r"year=(\d+)/month=(\d+)", file["file_path"])
        file["label"] = partition_match.groups() if partition_match else (None, None)
        try:
            file["table"] = pq.read_table(pa.BufferReader(file["content"]))
        except pa.ArrowInvalid:
            file["table"] = None
    return files


def micros(timestamp):
    if timestamp is None or isinstance(timestamp, int):
        return timestamp
    for parse in (
        datetime.fromisoformat,
        lambda text: datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p"),
    ):
        try:
            return epoch_micros(parse(str(timestamp)).isoformat())
        except ValueError:
            continue
    return None


def conformed(files):
    for file in files:
        for row in file["table"].to_pylist() if file["table"] else []:
            raw_values = {name.lower(): value for name, value in row.items()}
            values = {
                name: (
                    micros(raw_values[name])
                    if name in TRIP_TIMES
                    else raw_values.get(name)
                )
                for name in TRIP_COLUMNS
            }
            for name, value in values.items():
                if TRIP_COLUMNS[name] in ("int", "bigint") and isinstance(value, float):
                    values[name] = int(value) if value.is_integer() else None
            yield values, file


def test_conformed_rows_match_reference(spark, sample_dir, sample_files):
    expected = [
        (*row.values(), *file["label"], file["file_path"])
        for row, file in conformed(sample_files)
    ]
    assert_rows_equal(landing.conform_trip_files(spark, sample_dir), expected)


def test_documents_match_reference(spark, sample_dir, sample_files):
    def make_trip_endpoint(ts_micros, location_id):
        return (
            None
            if ts_micros is None
            else at("1970-01-01") + timedelta(milliseconds=ts_micros // 1000)
        ), location_id

    expected = [
        (
            *make_trip_endpoint(row[PICKUP], row["pulocationid"]),
            *make_trip_endpoint(row[DROPOFF], row["dolocationid"]),
        )
        + (row["passenger_count"], row["fare_amount"], *file["label"])
        for row, file in conformed(sample_files)
    ]
    assert_rows_equal(
        document_jobs.documents_from_mixed_files(spark, sample_dir), expected
    )


def test_schema_audit_matches_reference(spark, sample_dir, sample_files):
    expected = []
    for file in sample_files:
        if file["table"] is None:
            expected.append((file["file_path"], "", "unreadable", None, None))
            continue
        file_schema = {
            field.name.lower(): TYPE_NAMES[str(field.type).split("[")[0]]
            for field in file["table"].schema
        }
        for name in {name for name, _ in file_schema.items() ^ TRIP_COLUMNS.items()}:
            issue = (
                "missing"
                if name not in file_schema
                else "type_changed" if name in TRIP_COLUMNS else "extra"
            )
            expected.append(
                (
                    file["file_path"],
                    name,
                    issue,
                    TRIP_COLUMNS.get(name),
                    file_schema.get(name),
                )
            )
    assert_rows_equal(landing.audit_file_schemas(spark, sample_dir), expected)


def test_partition_inventory_matches_reference(spark, sample_dir, sample_files):
    files_by_partition = defaultdict(
        list, {("2019", f"{month:02d}"): [] for month in range(1, 13)}
    )
    for file in sample_files:
        files_by_partition[file["label"]].append(file)
    expected = [
        (
            *partition,
            (
                "unexpected"
                if partition[0] != "2019"
                else "present" if files else "missing"
            ),
            len(files),
            sum(len(file["content"]) for file in files),
            sum(file["table"] is None for file in files),
            sum(len(file["table"] or []) for file in files),
            max(
                (file["modified_at"].replace(tzinfo=None) for file in files),
                default=None,
            ),
        )
        for partition, files in files_by_partition.items()
    ]
    assert_rows_equal(landing.partition_inventory(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("column", "values", "expected"),
    [
        (PICKUP, pa.array([-1, 1999, None], pa.timestamp("ns")), [-1, 1, None]),
        (PICKUP, pa.array([5, 2**62], pa.timestamp("ms", "Asia/Tokyo")), [5000, None]),
        (
            PICKUP,
            pa.array(["1970-01-01T01:00:00+01:00", "7", None]).dictionary_encode(),
            [0, None, None],
        ),
        (PICKUP, pa.array([2**63 - 1]), [2**63 - 1]),
        (
            "passenger_count",
            pa.array([1.0, 1.5, 2.0**31, float("nan"), float("inf")]),
            [1, None, None, None, None],
        ),
        ("passenger_count", pa.array([-(2**31), 2**31]), [-(2**31), None]),
        ("passenger_count", pa.array([[1], None]), [None, None]),
        ("pulocationid", pa.array([7, 2**64 - 1], pa.uint64()), [7, None]),
        ("pulocationid", pa.array([7], pa.int8()), [7]),
        ("fare_amount", pa.array([7, None]), [7.0, None]),
        ("store_and_fwd_flag", pa.array([" n"], pa.large_string()), [" n"]),
    ],
)
def test_nonstandard_column_types_are_cast_to_target_schema(
    spark, column, values, expected
):
    content = to_parquet_bytes(pa.table({column.upper(): values}))
    files = create_dataframe(
        spark,
        "trip_files",
        [{"file_path": "a", "modified_at": datetime.now(UTC), "content": content}],
    )
    assert_rows_equal(
        trip_files.read_conformed_rows(files).select(column),
        [(value,) for value in expected],
    )


def test_corrupt_files_are_reported_and_skipped(spark, tmp_path):
    valid_bytes = to_parquet_bytes(pa.table({"VendorID": list(range(500))}))
    # The corruption is synthetic.
    corrupt = {
        "zero": b"",
        "cut": valid_bytes[:-5],
        "headless": valid_bytes[4:],
        "holed": valid_bytes[:50] + valid_bytes[900:],
        "tiny": b"PAR1",
    }
    corrupt["garbled"] = valid_bytes[:4] + b"\xff" * 20 + valid_bytes[24:]
    unrelated_table = pa.table({"x": [1]})
    readable = {
        "whole": valid_bytes,
        "foreign": to_parquet_bytes(unrelated_table),
        "rowless": to_parquet_bytes(unrelated_table[:0]),
    }
    partition_dir = tmp_path / "landing/year=2019/month=04"
    partition_dir.mkdir(parents=True)
    for name, content in (corrupt | readable).items():
        (partition_dir / f"{name} file").write_bytes(content)

    files = trip_files.list_landing_folder(spark, f"{tmp_path}/landing")
    assert (
        land_trip_files(files, f"{tmp_path}/store", f"{tmp_path}/rejects").count()
        == 501
    )
    rejected_paths = (
        VersionedTable(spark, f"{tmp_path}/rejects", UNREADABLE_FILE_COLUMNS)
        .read()
        .select("file_path")
    )
    assert {path.split("/")[-1] for (path,) in collect_rows(rejected_paths)} == {
        f"{name} file" for name in corrupt
    }
    file_metadata = trip_files.describe_files(files)
    assert_rows_equal(
        trip_files.detect_schema_drift(file_metadata)
        .filter("issue = 'unreadable'")
        .select("file_path"),
        rejected_paths,
    )
    april_inventory = trip_files.build_file_inventory(file_metadata, 2019).filter(
        "status = 'present'"
    )
    assert_rows_equal(
        april_inventory.select("month", "n_files", "n_unreadable", "n_rows"),
        [("04", 9, 6, 501)],
    )
    assert "content" not in get_physical_plan(file_metadata) + get_physical_plan(
        trip_files.read_conformed_rows(files)
    )


def test_storage_error_is_not_treated_as_corruption(monkeypatch):
    input_file = MagicMock(
        **{
            "size.return_value": 100,
            "read_at.side_effect": TimeoutError("made up for the test"),
        }
    )
    filesystem = MagicMock(**{"open_input_file.return_value": nullcontext(input_file)})
    monkeypatch.setattr(
        parquet_bytes,
        "FileSystem",
        MagicMock(**{"from_uri.return_value": (filesystem, "trips")}),
    )
    with pytest.raises(TimeoutError):
        parquet_bytes.describe_files(pa.array(["hdfs:/trips"]))


def test_large_file_returns_all_rows_or_none(spark):
    valid_bytes = to_parquet_bytes(
        pa.table({"vendorid": range(1_200_000)}), row_group_size=400_000
    )
    page_offset = (
        pq.read_metadata(pa.BufferReader(valid_bytes))
        .row_group(2)
        .column(0)
        .data_page_offset
    )
    # The corruption is synthetic.
    contents = {
        "whole": valid_bytes,
        "garbled": valid_bytes[:page_offset]
        + b"\xff" * 20
        + valid_bytes[page_offset + 20 :],
    }
    files = create_dataframe(
        spark,
        "trip_files",
        [{"file_path": path, "content": content} for path, content in contents.items()],
    )
    counts = (
        trip_files.read_conformed_rows(files)
        .groupBy("file_path")
        .agg({"vendorid": "count"})
    )
    assert_rows_equal(counts, [("garbled", 0), ("whole", 1_200_000)])


def test_random_corruption_does_not_fail_job(spark, sample_files):
    rng, rows = random.Random(1), []
    for i in range(3_000):
        # The corruption is synthetic.
        content = bytearray(
            rng.choice([file for file in sample_files if file["table"]])["content"]
        )
        for _ in range(3):
            content[rng.randrange(len(content))] = rng.randrange(256)
        rows.append({"file_path": str(i), "content": bytes(content)})
    files = create_dataframe(spark, "trip_files", rows)
    rejected_by_describe = collect_rows(
        trip_files.describe_files(files).filter("n_rows IS NULL").select("file_path")
    )
    rejected_by_read = collect_rows(
        trip_files.read_conformed_rows(files)
        .filter("fault IS NOT NULL")
        .select("file_path")
    )
    assert rejected_by_describe == rejected_by_read and 0 < len(rejected_by_read) < len(
        rows
    )


def test_empty_input_reports_twelve_missing_months(spark, empty_dir):
    assert [
        row[2:] for row in collect_rows(landing.partition_inventory(spark, empty_dir))
    ] == [("missing", 0, 0, 0, 0, None)] * 12
    assert landing.conform_trip_files(spark, empty_dir).isEmpty()
