"""DuckDB SQL for the reports on raw trips."""

from meterworks.queries.inputs_sql import FLAGGED_TRIPS, round_to_cents
from meterworks.schemas import TRIP_COLUMNS

TYPED_TRIPS = f"""
WITH {FLAGGED_TRIPS}
SELECT * EXCLUDE (pickup, dropoff, broken) REPLACE (pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime)
FROM judged"""

COUNT_TRIPS = "SELECT year, month, count(*) AS n_rows FROM trips_raw GROUP BY ROLLUP (year, month)"

AVG_TOTAL_BY_PASSENGERS = """
SELECT passenger_count, mean(total_amount) AS avg_total_amount FROM trips_raw WHERE year = '2019' GROUP BY ALL"""

PARTITION_DRIFT = f"""
WITH {FLAGGED_TRIPS},
placed AS (
    SELECT year, month, strftime(pickup, '%Y%m') != year || month AS starts_out,
           strftime(dropoff, '%Y%m') != year || month AS ends_out
    FROM judged)
SELECT year, month, count(*) AS total_rows,
       count(*) FILTER (starts_out) AS pickup_outside, count(*) FILTER (ends_out) AS dropoff_outside,
       count(*) FILTER (starts_out OR ends_out) AS either_outside,
       count(*) FILTER (starts_out AND ends_out) AS both_outside
FROM placed GROUP BY ALL"""

HOURLY_ZONE_TRAFFIC = f"""
WITH {FLAGGED_TRIPS},
ends AS (
    SELECT pulocationid AS location_id, pickup AS time, true AS is_pickup FROM judged
    UNION ALL SELECT dolocationid, dropoff, false FROM judged)
SELECT location_id, date_trunc('hour', time) AS time_bucket, district,
       count(*) FILTER (is_pickup) AS n_pickups, count(*) FILTER (NOT is_pickup) AS n_dropoffs
FROM ends LEFT JOIN taxi_zones USING (location_id)
WHERE location_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""

DAILY_VOLUME_CHECK = f"""
WITH {FLAGGED_TRIPS},
days AS (
    SELECT day::DATE AS pickup_date, count(pickup) AS n_trips
    FROM range(DATE '2018-12-01', DATE '2020-01-01', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN judged ON pickup::DATE = day::DATE GROUP BY ALL)
SELECT today.pickup_date, today.n_trips, median(earlier.n_trips)::DOUBLE AS baseline,
       CASE WHEN today.n_trips < baseline / 2 THEN 'low' WHEN today.n_trips > baseline * 2 THEN 'high' ELSE 'normal' END
           AS verdict
FROM days AS today JOIN days AS earlier ON today.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
WHERE year(today.pickup_date) = 2019 GROUP BY today.pickup_date, today.n_trips"""

DUPLICATE_TRIPS_BY_MONTH = """
WITH identical AS (SELECT *, count(*) AS n FROM trips_raw GROUP BY ALL),
identities AS (
    SELECT year, month, tpep_pickup_datetime, pulocationid, dolocationid, fare_amount, count(*) AS n
    FROM trips_raw GROUP BY ALL)
SELECT *
FROM (SELECT year, month, sum(n)::BIGINT AS n_rows, count(*) FILTER (n > 1) AS exact_groups,
             sum(n - 1)::BIGINT AS exact_surplus FROM identical GROUP BY ALL)
JOIN (SELECT year, month, count(*) FILTER (n > 1) AS key_groups, sum(n - 1)::BIGINT AS key_surplus
      FROM identities GROUP BY ALL) USING (year, month)"""

NEAR_DUPLICATE_TRIP_GROUPS = f"""
WITH RECURSIVE {FLAGGED_TRIPS},
rides AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT pulocationid, dolocationid, trip_distance, fare_amount, pickup, dropoff, count(*) AS n
          FROM judged GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM rides AS a JOIN rides AS b USING (pulocationid, dolocationid, trip_distance, fare_amount)
    WHERE abs(epoch(a.pickup) - epoch(b.pickup)) <= 60 AND abs(epoch(a.dropoff) - epoch(b.dropoff)) <= 60),
reach AS (SELECT * FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id)
SELECT pulocationid, dolocationid, trip_distance, fare_amount, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       max(dropoff) AS last_dropoff, sum(n)::BIGINT AS n_rows
FROM rides JOIN (SELECT id, min(other) AS component FROM reach GROUP BY id) USING (id)
GROUP BY pulocationid, dolocationid, trip_distance, fare_amount, component HAVING n_rows > 1"""

RESENT_MONTH_DIFF = f"""
WITH marked AS (
    SELECT *, 'old' AS side FROM trips_raw
    UNION ALL SELECT *, 'new' FROM trips_resent
    UNION ALL SELECT *, 'same' FROM (SELECT * FROM trips_raw INTERSECT ALL SELECT * FROM trips_resent))
SELECT year, month, count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new,
       count(*) FILTER (side = 'same') AS n_same, n_old - n_same AS n_removed, n_new - n_same AS n_added,
       coalesce(sum({round_to_cents("total_amount")} * CASE side WHEN 'new' THEN 1 WHEN 'old' THEN -1 END),
                0)::DECIMAL(28, 2) AS total_change
FROM marked GROUP BY year, month HAVING n_new > 0"""

TRIP_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT year, month, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
           mean({name}) AS mean_value
    FROM trips_raw GROUP BY year, month"""
    for name, data_type in TRIP_COLUMNS.items()
    if data_type != "string"
)

APPROX_HEAVY_ROUTES = """
SELECT pulocationid, dolocationid, count(*) AS estimated_trips
FROM trips_raw WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid QUALIFY count(*) >= 0.0015 * sum(count(*)) OVER ()"""
