"""DuckDB SQL for the monthly summary queries."""

from meterworks.queries.inputs_sql import monthly_summary_sql

MONTHLY_SUMMARY = monthly_summary_sql("trips_raw WHERE year = '2019'")

TRIPS_BY_MONTH = """
SELECT year::INT AS year, month::INT AS month, count(*) AS trips FROM trips_raw WHERE year = '2019' GROUP BY ALL"""

SUMMARY_READER_VIEW = """
SELECT * REPLACE (if(passenger_count = -1, NULL, passenger_count) AS passenger_count) FROM summary_served"""

MONTHLY_TRIP_SERIES = """
SELECT year, month, printf('%d-%02d', year, month) AS ym, sum(n_trips)::BIGINT AS trips,
       (row_number() OVER (ORDER BY year, month))::INT AS seq
FROM summary_served GROUP BY year, month"""

LOAD_MONTHLY_SUMMARY = f"""
WITH fresh AS ({MONTHLY_SUMMARY})
SELECT * FROM fresh UNION ALL SELECT * FROM summary_served ANTI JOIN fresh USING (year, month, passenger_count)"""

LOAD_SUMMARY_DATABASE = f"""
SELECT * REPLACE (if(passenger_count = -1, NULL, passenger_count) AS passenger_count) FROM ({LOAD_MONTHLY_SUMMARY})"""

GATED_DATABASE_LOAD = f"""
WITH fresh AS ({MONTHLY_SUMMARY}),
judged AS (
    SELECT *, len(list_filter([month NOT BETWEEN 1 AND 12, n_trips < 0, avg_total_amount NOT BETWEEN 0 AND 1000,
                               passenger_count != floor(passenger_count), passenger_count < -1], lambda b: b)) AS broken
    FROM (SELECT *, n_trips AS loaded FROM fresh
          UNION ALL SELECT *, 0 FROM summary_served ANTI JOIN fresh USING (year, month, passenger_count)))
SELECT run_name, year, month, count(broken) AS n_rows, sum(n_trips)::BIGINT AS trips,
       coalesce(sum(loaded), 0)::BIGINT AS source_trips, coalesce(sum(broken), 0)::BIGINT AS violations,
       violations = 0 AS passed
FROM (VALUES ('served'), ('sound')) AS runs(run_name)
LEFT JOIN judged ON run_name = 'served' OR loaded > 0 OR broken = 0
GROUP BY GROUPING SETS ((run_name, year, month), (run_name)) HAVING grouping(year) = 1 OR n_rows > 0"""

REFRESH_SUMMARY_AFTER_RESEND = f"""
WITH earlier AS ({MONTHLY_SUMMARY}), resent AS ({monthly_summary_sql("trips_resent WHERE year = '2019'")})
SELECT resent.*,
       CASE WHEN earlier.year IS NULL THEN 'inserted'
            WHEN earlier.n_trips = resent.n_trips
             AND earlier.avg_total_amount IS NOT DISTINCT FROM resent.avg_total_amount
            THEN 'same' ELSE 'updated' END AS change_kind
FROM resent LEFT JOIN earlier USING (year, month, passenger_count)
UNION ALL
SELECT *, if(month IN (SELECT month FROM resent), 'stale', 'untouched')
FROM earlier ANTI JOIN resent USING (year, month, passenger_count)"""

RESUME_SUMMARY_LOADS = """
SELECT year, month, passenger_count, avg_total_amount, n_trips
FROM (SELECT * FROM summary_served UNION ALL BY NAME SELECT * FROM summary_loads)
WHERE year IS NOT NULL AND month IS NOT NULL AND passenger_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, month, passenger_count
                           ORDER BY sent_at DESC NULLS LAST, load_row_id DESC) = 1"""
