"""DuckDB SQL for the landing queries."""

from meterworks.queries.inputs_sql import (
    FLAGGED_TRIPS,
    csv_rows,
    iso_time,
    time_text,
    round_to_cents,
)
from meterworks.schemas import SENSOR_COLUMNS, TYPED_TRIP_COLUMNS

LAND_SENSOR_CSV = f"""
SELECT * EXCLUDE (line_id, file_path) FROM ({csv_rows("sensor_csv_lines", SENSOR_COLUMNS, iso_time)})"""

LAND_TRIP_CSV = rf"""
SELECT * EXCLUDE (line_id, file_path),
       nullif(regexp_extract(file_path, 'year=(\d\d\d\d)/month=(\d\d)', 1), '') AS year,
       nullif(regexp_extract(file_path, 'year=(\d\d\d\d)/month=(\d\d)', 2), '') AS month
FROM ({csv_rows("trip_csv_lines", TYPED_TRIP_COLUMNS, time_text)})"""

LAND_MONTHLY_TRIPS = f"""
WITH sent AS (SELECT * FROM trips_resent WHERE year = '2019'),
store AS (
    SELECT year, month, total_amount, 'kept' AS status FROM trips_raw ANTI JOIN sent USING (year, month)
    UNION ALL SELECT year, month, total_amount, 'replaced' FROM sent SEMI JOIN trips_raw USING (year, month)
    UNION ALL SELECT year, month, total_amount, 'added' FROM sent ANTI JOIN trips_raw USING (year, month))
SELECT year, month, status, count(*) AS n_rows,
       coalesce(sum({round_to_cents("total_amount")}), 0)::DECIMAL(28, 2) AS total_sum
FROM store GROUP BY ALL
UNION ALL
SELECT *, 'missing', 0, 0
FROM (SELECT '2019' AS year, printf('%02d', n) AS month FROM range(1, 13) AS months(n))
ANTI JOIN store USING (year, month)"""

REGISTER_TRIP_WAREHOUSE = f"""
WITH {FLAGGED_TRIPS}
SELECT year, month, count(*) AS n_rows, count(pickup) AS n_pickups,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM judged GROUP BY ALL"""

REFILE_BY_PICKUP_MONTH = f"""
WITH {FLAGGED_TRIPS}
SELECT judged.year AS old_year, judged.month AS old_month, coalesce(strftime(pickup, '%Y'), judged.year) AS year,
       coalesce(strftime(pickup, '%m'), judged.month) AS month, count(*) AS n_rows
FROM judged GROUP BY ALL"""
