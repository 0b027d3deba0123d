"""DuckDB SQL for document lookups, profiling and reconciliation."""

from meterworks.queries.inputs_sql import (
    COMPUTED_ID,
    DOCUMENTS,
    JSON_NUMBERS,
    POINTS,
    TRIPS_AS_DOCUMENTS,
    json_date,
    json_number,
    round_to_cents,
)


def _json_type_name(json: str, path: str) -> str:
    type_expr = f"json_type({json}, '{path}')"
    return f"""CASE WHEN {json_date(json, path)} IS NOT NULL THEN 'date' WHEN {type_expr} IN {JSON_NUMBERS} THEN 'number'
                    WHEN {type_expr} = 'VARCHAR' THEN 'string' ELSE coalesce(lower({type_expr}), 'missing') END"""


def _haversine_metres(lon: str, lat: str) -> str:
    return f"""2 * 6378100 * asin(sqrt(least(1, pow(sin(radians(points.lat - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians(points.lat)) * pow(sin(radians(points.lon - {lon}) / 2), 2))))"""


LOOKUP_PICKUPS = f"""
WITH {DOCUMENTS}
SELECT pickup AS pickup_time, origin AS pickup_location_id, dropoff AS dropoff_time, destination AS dropoff_location_id,
       {json_number("doc", "passenger_count")} AS passenger_count, fare AS fare_amount, stored_id AS trip_id
FROM docs WHERE origin = 132 AND pickup::DATE = DATE '2019-01-01'"""

DOCUMENT_TIME_RANGE = f"""
WITH {DOCUMENTS}
SELECT count(pickup) AS n_dates, min(pickup) AS range_start, max(pickup) + INTERVAL 24 HOUR AS range_end FROM docs"""

COUNT_DOCUMENTS_BY_DAY = f"""
WITH {DOCUMENTS}
SELECT pickup::DATE AS pickup_date, count(*) AS n_docs
FROM docs WHERE year(pickup) = 2019 GROUP BY ROLLUP (pickup_date)"""

DOCUMENTS_BY_LOCAL_MONTH = f"""
WITH {DOCUMENTS},
clocks AS (
    SELECT pickup AS time, true AS is_utc FROM docs
    UNION ALL SELECT timezone('America/New_York', timezone('UTC', pickup)), false FROM docs)
SELECT year(time)::INT AS year, month(time)::INT AS month,
       count(*) FILTER (is_utc) AS n_utc, count(*) FILTER (NOT is_utc) AS n_local
FROM clocks WHERE time IS NOT NULL GROUP BY ALL"""

DOCUMENT_FIELD_PRESENCE = """
SELECT field_path, (SELECT count(json_type(doc, '$.' || field_path)) FROM trip_docs) AS n_docs
FROM (SELECT unnest(['meta.year', 'meta.month', 'year', 'month', 'meta.time_bucket', 'pickup.time']) AS field_path)"""

DOCUMENT_KEY_SETS = """
SELECT coalesce(array_to_string(list_sort(json_keys(doc)), ','), '') AS top_level_keys,
       count(*) AS n_docs, min(doc_id) AS first_doc_id
FROM trip_docs GROUP BY ALL"""

DOCUMENT_SCHEMA_PROFILE = f"""
WITH RECURSIVE walk AS (
    SELECT doc_id, NULL::VARCHAR AS field_path, doc::JSON AS member, 'object' AS field_type FROM trip_docs
    UNION ALL
    SELECT doc_id, deeper_path, child, {_json_type_name("child", "$")}
    FROM (SELECT doc_id, concat_ws('.', field_path, name) AS deeper_path,
                 json_extract(member, '$."' || name || '"') AS child
          FROM (SELECT *, unnest(json_keys(member)) AS name FROM walk WHERE field_type = 'object')))
SELECT field_path, replace(field_type, 'missing', 'null') AS field_type, count(DISTINCT doc_id) AS n_docs
FROM walk WHERE field_path IS NOT NULL GROUP BY ALL"""

TRIP_ID_CLASHES = f"""
WITH {DOCUMENTS}
SELECT if(lacks_id, {COMPUTED_ID}, stored_id) AS trip_id, count(*) AS n_docs, min(doc_id) AS first_doc_id
FROM docs WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING n_docs > 1"""

PICKUP_TIME_TYPES = f"""
WITH {DOCUMENTS}
SELECT year, month, {_json_type_name("doc", "$.pickup.time")} AS time_type, count(*) AS total,
       count(*) FILTER (year(pickup) = year AND month(pickup) = month) AS in_range
FROM docs GROUP BY ALL"""

RECONCILE_DOCUMENTS = f"""
WITH {DOCUMENTS},
labels AS (
    SELECT year, month, count(*) AS by_label,
           count(*) FILTER (year(pickup) = year AND month(pickup) = month) AS in_range,
           count(pickup) - in_range AS date_out_of_range,
           count(*) FILTER (json_type(doc, '$.pickup.time') IS NULL) AS missing_time,
           count(*) - count(pickup) AS non_date, date_out_of_range + non_date AS excluded
    FROM docs WHERE year IS NOT NULL GROUP BY year, month)
SELECT *, (SELECT count(*) FROM docs WHERE year(pickup) = labels.year AND month(pickup) = labels.month) AS by_time
FROM labels"""

RECONCILE_STORES = f"""
WITH {DOCUMENTS},
stores AS (
    SELECT year::INT AS year, month::INT AS month, 1 AS in_raw FROM trips_raw
    UNION ALL BY NAME SELECT year, month, 1 AS in_docs FROM docs WHERE year IS NOT NULL
    UNION ALL BY NAME SELECT year, month, n_trips FROM summary_served)
SELECT year, month, count(in_raw) AS raw_rows, count(in_docs) AS doc_rows,
       coalesce(sum(n_trips), 0)::BIGINT AS served_trips,
       doc_rows - raw_rows AS doc_gap, served_trips - raw_rows AS served_gap, doc_gap = 0 AND served_gap = 0 AS agrees
FROM stores GROUP BY year, month"""

MATCH_TRIPS_TO_DOCUMENTS = f"""
WITH {DOCUMENTS}, {TRIPS_AS_DOCUMENTS},
sent AS (SELECT pickup, origin, destination, {round_to_cents("fare")} FROM trip_rows),
loaded AS (SELECT pickup, origin, destination, {round_to_cents("fare")} FROM docs),
marked AS (
    SELECT pickup, 'trip' AS side FROM sent
    UNION ALL SELECT pickup, 'doc' FROM loaded
    UNION ALL SELECT pickup, 'both' FROM (SELECT * FROM sent INTERSECT ALL SELECT * FROM loaded))
SELECT year(pickup)::INT AS year, month(pickup)::INT AS month, count(*) FILTER (side = 'trip') AS n_trips,
       count(*) FILTER (side = 'doc') AS n_docs, count(*) FILTER (side = 'both') AS matched,
       n_trips - matched AS only_in_trips, n_docs - matched AS only_in_docs
FROM marked WHERE pickup IS NOT NULL GROUP BY 1, 2"""

NEAREST_PICKUP = f"""
WITH {POINTS}
SELECT *, {_haversine_metres("-73.9855", "40.7580")} AS d FROM points ORDER BY round(d, 3), doc_id LIMIT 1"""

NEAREST_PICKUPS_PER_ZONE = f"""
WITH {POINTS}
SELECT location_id, (row_number() OVER (PARTITION BY location_id ORDER BY round(d, 3), doc_id))::INT AS nearness,
       doc_id, d
FROM (SELECT location_id, doc_id, {_haversine_metres("zones.lon", "zones.lat")} AS d
      FROM points JOIN taxi_zones AS zones ON abs(zones.lon) <= 180 AND abs(zones.lat) <= 90)
QUALIFY nearness <= 5"""

PICKUP_HOTSPOTS = f"""
WITH RECURSIVE {POINTS},
dense AS MATERIALIZED (
    SELECT floor(lon::VARCHAR::DECIMAL(18, 5) * 1000)::INT AS x, floor(lat::VARCHAR::DECIMAL(18, 5) * 1000)::INT AS y,
           count(*) AS n
    FROM points GROUP BY ALL HAVING n >= 2 AND n * 5000 >= (SELECT count(*) FROM points)),
touching AS MATERIALIZED (
    SELECT [a.x, a.y] AS cell, [b.x, b.y] AS other
    FROM dense AS a JOIN dense AS b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
spread AS (
    SELECT cell, cell AS corner FROM touching GROUP BY cell HAVING cell = min(other)
    UNION SELECT other, corner FROM spread JOIN touching USING (cell) WHERE other > corner)
SELECT corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS n_cells, sum(n)::BIGINT AS n_points
FROM dense JOIN (SELECT cell, min(corner) AS corner FROM spread GROUP BY cell) ON cell = [x, y] GROUP BY ALL"""
