"""Dataset schemas, defined as mappings of column names to Spark SQL types in storage order."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP_TIMES = (PICKUP, DROPOFF)
ROUTE = ("pulocationid", "dolocationid")

# Data columns of a trip file. Pickup and dropoff times are microseconds since the Unix epoch.
TRIP_COLUMNS = {
    "vendorid": "int",
    PICKUP: "bigint",
    DROPOFF: "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "ratecodeid": "int",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "int",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
TYPED_TRIP_COLUMNS = TRIP_COLUMNS | dict.fromkeys(TRIP_TIMES, "timestamp")

# Partition values identify the month a trip is stored under, e.g. "2019" and "01".
PARTITION_COLUMNS = {"year": "string", "month": "string"}
PARTITION_KEY = tuple(PARTITION_COLUMNS)

# Columns that identify a trip.
TRIP_NATURAL_KEY = (PICKUP, *ROUTE, "fare_amount")

SUMMARY_COLUMNS = {
    "year": "int",
    "month": "int",
    "passenger_count": "decimal(10,2)",
    "avg_total_amount": "decimal(18,4)",
    "n_trips": "bigint",
}
SUMMARY_KEY = ("year", "month", "passenger_count")
SUMMARY_MEASURES = ("avg_total_amount", "n_trips")
SUMMARY_LOAD_COLUMNS = {
    "load_row_id": "bigint",
    "sent_at": "timestamp",
} | SUMMARY_COLUMNS

ZONE_COLUMNS = {
    "location_id": "bigint",
    "zone_name": "string",
    "district": "string",
    "lon": "double",
    "lat": "double",
}

FILE_COLUMNS = {"file_path": "string", "modified_at": "timestamp", "content": "binary"}
LINE_COLUMNS = {"line_id": "bigint", "file_path": "string", "line_text": "string"}

MESSAGE_COLUMNS = {"msg_id": "bigint", "value": "binary", "ingest_ts": "timestamp"}
# Sort key that orders messages by arrival.
ARRIVAL_ORDER = ("ingest_ts", "msg_id")

# Sensor payload fields other than the device ID and timestamp.
READING_COLUMNS = {
    "temperature_c": "double",
    "vibration_g": "double",
    "status": "string",
    "site": "string",
    "line": "string",
}
READING_KEY = ("device_id", "event_ts")
SENSOR_COLUMNS = {"device_id": "string", "ts": "timestamp"} | READING_COLUMNS

# Schema of a parsed message.
EVENT_COLUMNS = {
    "device_id": "string",
    "event_ts": "timestamp",
    **READING_COLUMNS,
    "msg_id": "bigint",
    "ingest_ts": "timestamp",
    "raw_payload": "binary",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
