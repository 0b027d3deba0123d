"""DuckDB SQL for shared query inputs. Query constants are CTEs; timestamps are UTC."""

from collections.abc import Callable

ISO_TIME = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def iso_time(text: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp."""
    with_offset = (
        rf"if(regexp_matches({text}, '(Z|[+-]\d\d:\d\d)$'), {text}, {text} || 'Z')"
    )
    parsed = f"make_timestamp(epoch_us(try_cast({with_offset} AS TIMESTAMPTZ)))"
    return f"if(regexp_full_match({text}, '{ISO_TIME}'), {parsed}, NULL)"


def time_text(text: str) -> str:
    """Return SQL that parses a timestamp in ISO 8601 or 12-hour format."""
    return f"coalesce({iso_time(text)}, try_strptime({text}, '%m/%d/%Y %I:%M:%S %p'))"


def typed_time(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a whole-second timestamp, or NULL outside the plausible range."""
    is_plausible = f"{micros} // 1000000 BETWEEN 946684800 AND 1893456000"
    return f"if({is_plausible}, make_timestamp({micros} - {micros} % 1000000), NULL)"


def millisecond_time(micros: str) -> str:
    """Return SQL that converts epoch microseconds to a millisecond timestamp, or NULL outside years 1 to 9999."""
    in_range = f"{micros} BETWEEN -62135596800000000 AND 253402300799999999"
    return f"make_timestamp(if({in_range}, {micros} - ({micros} % 1000 + 1000) % 1000, NULL))"


def round_to_cents(amount: str) -> str:
    """Return SQL that rounds an amount to two decimal places using its shortest decimal representation."""
    return f"CAST(CAST({amount} AS VARCHAR) AS DECIMAL(28, 2))"


def json_string(json: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path."""
    return f"if(json_type({json}, '$.{path}') = 'VARCHAR', json_extract_string({json}, '$.{path}'), NULL)"


def json_number(json: str, path: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that extracts the number at a JSON path."""
    value = f"try_cast(json_extract_string({json}, '$.{path}') AS {sql_type})"
    return f"if(json_type({json}, '$.{path}') IN {JSON_NUMBERS}, {value}, NULL)"


def json_integer(json: str, path: str) -> str:
    """Return SQL that extracts the integer at a JSON path."""
    return f"if({json_number(json, path)} % 1 = 0, {json_number(json, path, 'BIGINT')}, NULL)"


def json_date(json: str, path: str) -> str:
    """Return SQL that extracts the date at a JSON path. The path must start with ``$``."""
    text = f"""json_extract_string({json}, '{path}."$date"')"""
    return f"if(json_keys({json}, '{path}') = ['$date'], {iso_time(text)}, NULL)"


def trips_with_rule_flags(table: str) -> str:
    """Return SQL that adds ``pickup`` and ``dropoff`` timestamps and a list of violated rules to a trip table."""
    return f"""
    SELECT *, {typed_time("tpep_pickup_datetime")} AS pickup, {typed_time("tpep_dropoff_datetime")} AS dropoff,
           list_filter([if(pickup >= dropoff, 'bad_time_order', NULL),
                        if(trip_distance NOT BETWEEN 0 AND 300, 'bad_trip_distance', NULL),
                        if(fare_amount NOT BETWEEN 0 AND 1000, 'bad_fare_amount', NULL),
                        if(pickup IS NULL, 'missing_pickup_ts', NULL),
                        if(dropoff IS NULL, 'missing_dropoff_ts', NULL),
                        if(passenger_count IS NULL, 'missing_pax', NULL)], lambda name: name IS NOT NULL) AS broken
    FROM {table}"""


def monthly_summary_sql(trips: str) -> str:
    """Return SQL that aggregates a table or subquery of trips into the monthly summary."""
    return f"""
    SELECT year, month, passenger_count,
           CAST(sign(cents) * ((abs(cents) * 200 + n_totals) // (2 * n_totals)) * 0.0001 AS DECIMAL(18, 4))
               AS avg_total_amount,
           n_trips
    FROM (SELECT year::INT AS year, month::INT AS month,
                 coalesce(passenger_count, -1)::DECIMAL(10, 2) AS passenger_count,
                 CAST(sum({round_to_cents("total_amount")}) * 100 AS BIGINT) AS cents,
                 count(total_amount) AS n_totals, count(*) AS n_trips
          FROM {trips} GROUP BY ALL)"""


def csv_rows(
    table: str, columns: dict[str, str], parse_time: Callable[[str], str]
) -> str:
    """Return SQL that parses a table of CSV lines into typed rows, dropping malformed lines."""
    patterns = {
        "int": r"[+-]?\d+",
        "bigint": r"[+-]?\d+",
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
    }

    def cast_field(text: str, sql_type: str) -> str:
        if sql_type in patterns:
            return f"if(regexp_full_match({text}, '{patterns[sql_type]}'), try_cast({text} AS {sql_type}), NULL)"
        return parse_time(text) if sql_type == "timestamp" else text

    select_list = ", ".join(
        f"{cast_field(f'f[{i}]', sql_type)} AS {name}"
        for i, (name, sql_type) in enumerate(columns.items(), 1)
    )
    all_fields_valid = " AND ".join(
        f"(f[{i}] IS NULL OR {name} IS NOT NULL)" for i, name in enumerate(columns, 1)
    )
    return rf"""
    SELECT * EXCLUDE (f) FROM (
        SELECT line_id, file_path, f, {select_list} FROM (
            SELECT *, list_transform(regexp_extract_all(',' || line_text, ',((?:"[^"]*"?|[^,"])*)', 1),
                                     lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS f
            FROM {table} WHERE NOT starts_with(lower(line_text), '{next(iter(columns))}')))
    WHERE len(f) = {len(columns)} AND {all_fields_valid}"""


FLAGGED_TRIPS = f"judged AS ({trips_with_rule_flags('trips_raw')})"

DOCUMENTS = rf"""
read_docs AS (
    SELECT doc_id, doc,
           {json_date("doc", "$.pickup.time")} AS pickup, {json_integer("doc", "pickup.location_id")} AS origin,
           {json_date("doc", "$.dropoff.time")} AS dropoff, {json_integer("doc", "dropoff.location_id")} AS destination,
           {json_number("doc", "fare_amount")} AS fare, {json_string("doc", "trip_id")} AS stored_id,
           {json_date("doc", "$.meta.time_bucket")} AS stored_bucket,
           json_type(doc, '$.trip_id') IS NULL AS lacks_id,
           json_type(doc, '$.meta.time_bucket') IS NULL AS lacks_bucket,
           json_extract(doc, if(json_type(doc, '$.meta.partition') = 'OBJECT', '$.meta.partition', '$.meta')) AS holder,
           try_cast(regexp_extract(json_extract_string(holder, '$.year'), '^\d+$') AS INT) AS any_year,
           try_cast(regexp_extract(json_extract_string(holder, '$.month'), '^\d+$') AS INT) AS any_month
    FROM trip_docs),
docs AS (
    SELECT *, if(any_year BETWEEN 1 AND 9999 AND any_month BETWEEN 1 AND 12, any_year, NULL) AS year,
           if(any_year BETWEEN 1 AND 9999 AND any_month BETWEEN 1 AND 12, any_month, NULL) AS month
    FROM read_docs)"""

# Raw trips with columns aliased to match ``docs``.
TRIPS_AS_DOCUMENTS = f"""
trip_rows AS (
    SELECT {millisecond_time("tpep_pickup_datetime")} AS pickup, pulocationid AS origin,
           {millisecond_time("tpep_dropoff_datetime")} AS dropoff, dolocationid AS destination,
           passenger_count, fare_amount AS fare, year, month
    FROM trips_raw)"""

COMPUTED_ID = f"""(strftime(pickup, '%Y-%m-%dT%H:%M:%S.%gZ') || ':' || coalesce(origin::VARCHAR, 'na') || ':'
    || coalesce(destination::VARCHAR, 'na') || ':'
    || coalesce(rtrim(rtrim({round_to_cents("fare")}::VARCHAR, '0'), '.'), 'na'))"""

POINTS = f"""
points AS (
    SELECT doc_id, {json_number("doc", "pickup.loc.coordinates[0]")} AS lon,
           {json_number("doc", "pickup.loc.coordinates[1]")} AS lat
    FROM trip_docs
    WHERE {json_string("doc", "pickup.loc.type")} = 'Point' AND json_array_length(doc, '$.pickup.loc.coordinates') = 2
      AND abs(lon) <= 180 AND abs(lat) <= 90)"""

EVENTS = f"""
payloads AS (
    SELECT msg_id, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, try_cast(try(decode(value)) AS JSON) AS payload
    FROM sensor_messages),
checked AS (
    SELECT msg_id, ingest_ts, {iso_time("json_extract_string(payload, '$.ts')")} AS time,
           if(json_type(payload) = 'OBJECT'
              AND (json_extract_string(payload, '$.ts') IS NULL OR time IS NOT NULL)
              AND coalesce(nullif(json_type(payload, '$.temperature_c'), 'NULL'), 'DOUBLE') IN {JSON_NUMBERS}
              AND coalesce(nullif(json_type(payload, '$.vibration_g'), 'NULL'), 'DOUBLE') IN {JSON_NUMBERS},
              payload, NULL) AS sound
    FROM payloads),
events AS (
    SELECT msg_id, ingest_ts, sound IS NULL AS is_corrupt, (sound ->> 'device_id') AS device_id,
           if(sound IS NULL, NULL, time) AS event_ts,
           (sound ->> 'temperature_c')::DOUBLE AS temperature_c, (sound ->> 'vibration_g')::DOUBLE AS vibration_g,
           (sound ->> 'status') AS status, (sound ->> 'site') AS site, (sound ->> 'line') AS line,
           device_id IS NOT NULL AND event_ts IS NOT NULL AS is_keyed
    FROM checked)"""

IS_VALID = """coalesce(device_id IS NOT NULL AND event_ts IS NOT NULL AND temperature_c BETWEEN -50 AND 150
    AND coalesce(vibration_g, 0) >= 0 AND coalesce(status, 'OK') IN ('OK', 'WARN', 'FAIL'), false)"""

ARRIVAL_WINDOW = "(PARTITION BY device_id, event_ts ORDER BY ingest_ts, msg_id)"

CURATED = f"""{EVENTS},
curated AS (SELECT * FROM events WHERE is_keyed QUALIFY row_number() OVER {ARRIVAL_WINDOW} = 1 AND {IS_VALID})"""
