"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterworks.functions.times import epoch_micros
from meterworks.operators.documents import parse_documents
from meterworks.sources.tables import TABLES

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}

# Sentinel that omits a field from a document or message.
ABSENT = object()


def at(text):
    """Parse an ISO timestamp into a naive UTC datetime, as returned by :func:`collect_rows`."""
    return datetime.fromisoformat(text)


def create_arrow_table(rows, columns):
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )


def create_dataframe(spark, table_name, rows):
    """Create a DataFrame from dicts using the schema of the named table."""
    return spark.createDataFrame(create_arrow_table(rows, TABLES[table_name]))


def write_tables(data_dir, **rows):
    """Write every table as Parquet and return the directory path. Tables not passed in are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            create_arrow_table(rows.get(name, []), columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def trip(
    pickup="2019-01-10 10:00:00",
    dropoff="2019-01-10 10:10:00",
    label="2019-01",
    **overrides,
):
    """Build a valid raw trip record. Timestamps may be ISO strings, epoch microseconds or None."""
    pickup, dropoff = (
        epoch_micros(time) if isinstance(time, str) else time
        for time in (pickup, dropoff)
    )
    defaults = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 132,
        "dolocationid": 7,
        "fare_amount": 7.0,
        "total_amount": 10.0,
        "year": label[:4],
        "month": label[5:],
    }
    return defaults | overrides


def make_summary_row(year, month, passengers, avg_amount, n_trips, **extra_fields):
    passengers, avg_amount = (
        None if value is None else Decimal(str(value))
        for value in (passengers, avg_amount)
    )
    row = {
        "year": year,
        "month": month,
        "passenger_count": passengers,
        "avg_total_amount": avg_amount,
        "n_trips": n_trips,
    }
    return row | extra_fields


def _drop_absent_fields(fields):
    return {name: value for name, value in fields.items() if value is not ABSENT}


def json_date(text):
    return {"$date": at(text).isoformat(timespec="milliseconds") + "Z"}


def make_document(
    time=json_date("2019-01-10 10:05:06.780"), location_id=132, loc=ABSENT, **overrides
):
    """Build a valid trip document. ``time``, ``location_id`` and ``loc`` set the pickup fields."""
    defaults = {
        "pickup": _drop_absent_fields(
            {"time": time, "location_id": location_id, "loc": loc}
        ),
        "dropoff": {"time": json_date("2019-01-10 10:15:00"), "location_id": 7},
        "passenger_count": 1,
        "fare_amount": 7.0,
        "meta": {"partition": {"year": "2019", "month": "01"}},
    }
    return _drop_absent_fields(defaults | overrides)


def point(lon, lat):
    return {"type": "Point", "coordinates": [lon, lat]}


def serialize_documents(documents):
    return [
        {"doc_id": doc_id, "doc": json.dumps(content)}
        for doc_id, content in enumerate(documents, 1)
    ]


def create_documents_df(spark, documents):
    return parse_documents(
        create_dataframe(spark, "trip_docs", serialize_documents(documents))
    )


def payload(ts="2025-02-26T12:00:00Z", device_id="d1", **overrides):
    """Build a valid sensor reading as JSON-encoded bytes."""
    defaults = {
        "temperature_c": 60.0,
        "vibration_g": 0.3,
        "status": "OK",
        "site": "north",
        "line": "L1",
    }
    return json.dumps(
        _drop_absent_fields({"device_id": device_id, "ts": ts} | defaults | overrides)
    ).encode()


def message(msg_id, value, ingest_ts="2025-02-26 12:00:01"):
    return {
        "msg_id": msg_id,
        "value": value,
        "ingest_ts": at(ingest_ts).replace(tzinfo=UTC),
    }


def make_line_rows(lines_by_path):
    """Build one row per text line from a mapping of file paths to lines."""
    lines = (
        (path, text)
        for path, file_lines in lines_by_path.items()
        for text in file_lines
    )
    return [
        {"line_id": line_id, "file_path": path, "line_text": text}
        for line_id, (path, text) in enumerate(lines)
    ]


def to_parquet_bytes(table, **options):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _sort_key(value):
    return (
        value is None,
        f"{value + 0.0:.9g}" if isinstance(value, float) else str(value),
    )


def collect_rows(result, ordered=False):
    """Collect a DataFrame or Arrow table as tuples with naive UTC timestamps, sorted unless ``ordered`` is set."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    rows = list(zip(*(column.to_pylist() for column in columns)))
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [_sort_key(value) for value in row])
    )


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, (int, float)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(actual, expected):
    """Assert that rows match, ignoring order. ``expected`` is a list of tuples, a DataFrame or an Arrow table."""
    actual_rows = collect_rows(actual)
    expected_rows = expected if isinstance(expected, list) else collect_rows(expected)
    expected_rows = sorted(
        expected_rows, key=lambda row: [_sort_key(value) for value in row]
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark):
    """Record the physical plan of each DataFrame checkpointed inside the ``with`` block."""
    plans, dataframe_class = [], type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def record_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with patch.object(dataframe_class, "checkpoint", record_and_checkpoint):
        yield plans


def list_data_files(directory):
    """Return the data files under a directory, excluding Spark's marker and checksum files."""
    return {path for path in directory.rglob("part-*") if path.is_file()}
