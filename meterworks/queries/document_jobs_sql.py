"""DuckDB SQL for the jobs that load or update documents."""

from meterworks.queries.inputs_sql import (
    COMPUTED_ID,
    DOCUMENTS,
    JSON_NUMBERS,
    POINTS,
    TRIPS_AS_DOCUMENTS,
    millisecond_time,
    time_text,
)

LOAD_TRIP_DOCUMENTS = f"""
WITH {TRIPS_AS_DOCUMENTS}
SELECT pickup AS pickup_time, origin AS pickup_location_id, dropoff AS dropoff_time, destination AS dropoff_location_id,
       passenger_count, fare AS fare_amount, year AS label_year, month AS label_month
FROM trip_rows WHERE year = '2019'"""

DOCUMENT_STORE_JOB = f"""
WITH {TRIPS_AS_DOCUMENTS},
ids AS (SELECT {COMPUTED_ID} AS trip_id, pickup, count(*) AS copies FROM trip_rows WHERE year = '2019' GROUP BY ALL)
SELECT TIMESTAMP '2019-01-01' AS range_start, range_end, coalesce(sum(copies), 0)::BIGINT AS n_docs,
       count(DISTINCT date_trunc('hour', pickup)) AS n_buckets, count(trip_id) AS n_ids,
       count(*) FILTER (copies > 1) AS n_clashing_ids, max(trip_id) AS last_trip_id
FROM (SELECT unnest(['2019-01-02', '2019-02-01', '2020-01-01'])::TIMESTAMP AS range_end)
LEFT JOIN ids ON pickup >= '2019-01-01' AND pickup < range_end GROUP BY range_end"""

MERGE_DOCUMENTS_BY_TRIP_ID = f"""
WITH {DOCUMENTS}, {TRIPS_AS_DOCUMENTS}
SELECT {COMPUTED_ID} AS trip_id, pickup AS pickup_time, dropoff AS dropoff_time, passenger_count
FROM trip_rows
WHERE year = '2019' AND pickup IS NOT NULL AND trip_id NOT IN (SELECT {COMPUTED_ID} FROM docs WHERE pickup IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY dropoff NULLS LAST, passenger_count NULLS LAST) = 1"""

BACKFILL_DOCUMENTS = f"""
WITH {DOCUMENTS},
months AS (
    SELECT strftime(unnest(range(date_trunc('month', min(pickup)), max(pickup) + INTERVAL 1 DAY, INTERVAL 1 MONTH)),
                    '%Y-%m') AS name
    FROM docs)
SELECT coalesce(name, 'total') AS period, count(doc_id) AS n_docs,
       count(*) FILTER (lacks_bucket) AS bucket_missing, bucket_missing AS bucket_modified,
       count(*) FILTER (lacks_id) AS id_missing, id_missing AS id_modified
FROM months LEFT JOIN docs ON name = strftime(pickup, '%Y-%m') GROUP BY ROLLUP (name)"""

RESUME_DOCUMENT_BACKFILL = f"""
WITH {DOCUMENTS}
SELECT doc_id, if(lacks_bucket, date_trunc('hour', pickup), stored_bucket) AS time_bucket,
       if(lacks_id, {COMPUTED_ID}, stored_id) AS trip_id
FROM docs"""

REPAIR_DOCUMENT_TIMES = f"""
WITH found AS (
    SELECT doc_id, field_path, json_type(doc, '$.' || field_path) AS kind,
           json_extract_string(doc, '$.' || field_path) AS text
    FROM (SELECT *, unnest(['pickup.time', 'dropoff.time']) AS field_path FROM trip_docs)),
read_times AS (
    SELECT *, if(kind = 'VARCHAR', epoch_us({time_text("text")}),
                 try_cast(floor(try_cast(text AS DECIMAL(38, 10))) AS BIGINT)) AS micros
    FROM found WHERE kind = 'VARCHAR' OR kind IN {JSON_NUMBERS})
SELECT doc_id, field_path, if(kind = 'VARCHAR', 'string', 'number') AS found_type,
       {millisecond_time("micros")} AS repaired_time
FROM read_times"""

BACKFILL_PICKUP_POINTS = f"""
WITH {DOCUMENTS}, {POINTS}
SELECT doc_id,
       CASE WHEN points.lon IS NOT NULL THEN 'kept' WHEN zones.lon IS NOT NULL THEN 'zone' ELSE 'none' END AS origin,
       coalesce(points.lon, zones.lon) AS lon, coalesce(points.lat, zones.lat) AS lat
FROM docs LEFT JOIN points USING (doc_id)
LEFT JOIN (SELECT * FROM taxi_zones WHERE abs(lon) <= 180 AND abs(lat) <= 90) AS zones
       ON zones.location_id = if(json_type(doc, '$.pickup.loc') IS NULL, docs.origin, NULL)"""

DEDUP_DOCUMENTS = f"""
SELECT min(doc_id) AS doc_id, trip_id, count(*) - 1 AS n_removed
FROM ({RESUME_DOCUMENT_BACKFILL}) AS filled GROUP BY trip_id, if(trip_id IS NULL, filled.doc_id, NULL)"""

CLUSTER_DOCUMENTS_FOR_LOOKUP = f"""
WITH {DOCUMENTS}
SELECT access_path, doc_id
FROM (SELECT 'pickup_time' AS access_path, doc_id, pickup AS time FROM docs
      UNION ALL SELECT 'dropoff_time', doc_id, dropoff FROM docs
      UNION ALL SELECT 'pickup_location_time', doc_id, pickup FROM docs WHERE origin = 132
      UNION ALL SELECT 'dropoff_location_time', doc_id, dropoff FROM docs WHERE destination = 132
      UNION ALL SELECT 'time_bucket', doc_id, stored_bucket FROM docs)
WHERE time::DATE = DATE '2019-01-01'"""
