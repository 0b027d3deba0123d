"""DuckDB SQL for the data quality reports and gates."""

from meterworks.queries.inputs_sql import (
    FLAGGED_TRIPS,
    trips_with_rule_flags,
    monthly_summary_sql,
)


def _summary_metrics(table: str) -> str:
    return f"""
    SELECT count(*) FILTER (month < 1 OR month > 12) AS invalid_month,
           count(*) FILTER (n_trips < 0) AS invalid_n_trips,
           count(*) FILTER (avg_total_amount NOT BETWEEN 0 AND 1000) AS invalid_avg_total_amount,
           count(*) - count(passenger_count) AS missing_passenger_count,
           count(*) FILTER (passenger_count != floor(passenger_count)) AS non_integer_passenger_count,
           count(*) FILTER (passenger_count < -1) AS invalid_passenger_lt_minus1,
           count(*) FILTER (copy = 2) AS dup_summary_rows,
           count(*) FILTER (copy > 1) AS dup_surplus_rows,
           invalid_month + invalid_n_trips + invalid_avg_total_amount + missing_passenger_count
               + non_integer_passenger_count + invalid_passenger_lt_minus1 + dup_surplus_rows AS violations_total
    FROM (SELECT *, row_number() OVER (PARTITION BY year, month, passenger_count) AS copy FROM {table})"""


def _gated_load_sql(run_name: str, trips_table: str, target_table: str) -> str:
    return f"""(
    WITH fresh AS ({monthly_summary_sql(trips_table)}),
    loaded AS (SELECT * FROM fresh
           UNION ALL SELECT * FROM {target_table} ANTI JOIN fresh USING (year, month, passenger_count)),
    totals AS (
        SELECT (SELECT coalesce(sum(len(broken)), 0)::BIGINT FROM {trips_table}) AS at_source,
               (SELECT count(*) FROM fresh) AS n_loaded,
               (SELECT violations_total FROM ({_summary_metrics("loaded")})) AS at_target)
    SELECT '{run_name}' AS run_name, unnest(['source_gate', 'load', 'target_gate']) AS stage,
           unnest(if(at_source > 0, ['failed', 'skipped', 'skipped'],
                     ['passed', 'passed', if(at_target > 0, 'failed', 'passed')])) AS outcome,
           unnest(if(at_source > 0, [at_source, NULL, NULL], [0, n_loaded, at_target])) AS n
    FROM totals)"""


TRIP_QUALITY_REPORT = f"""
WITH {FLAGGED_TRIPS},
violations AS (SELECT unnest(broken) AS rule FROM judged WHERE year = '2019')
SELECT ord, metric, (SELECT count(*) FROM violations WHERE ord = 7 OR rule = split_part(metric, '.', 2)) AS value
FROM (VALUES (1, 'accuracy.bad_time_order'), (2, 'validity.bad_trip_distance'), (3, 'validity.bad_fare_amount'),
             (4, 'completeness.missing_pickup_ts'), (5, 'completeness.missing_dropoff_ts'),
             (6, 'completeness.missing_pax'), (7, 'violations_total')) AS metrics(ord, metric)"""

GATE_RESENT_MONTHS = f"""
SELECT year, month, count(*) AS n_rows, count(*) FILTER (len(broken) > 0) AS bad_rows,
       sum(len(broken))::BIGINT AS violations_total, violations_total = 0 AS passed
FROM ({trips_with_rule_flags("trips_resent")}) GROUP BY year, month"""

VENDOR_QUALITY_SCORECARD = f"""
WITH {FLAGGED_TRIPS}
SELECT CASE grouping(vendorid, period) WHEN 0 THEN 'vendor_month' WHEN 1 THEN 'vendor' WHEN 2 THEN 'month'
            ELSE 'all' END AS grain,
       vendorid, period, count(*) AS n_rows, count(*) FILTER (len(broken) > 0) AS bad_rows,
       sum(len(broken))::BIGINT AS violations, bad_rows / n_rows AS bad_share
FROM (SELECT *, year || '-' || month AS period FROM judged) GROUP BY CUBE (vendorid, period) HAVING n_rows > 0"""

QUARANTINE_BAD_TRIPS = f"""
WITH {FLAGGED_TRIPS}
SELECT year, month, if(len(broken) = 0, 'none', array_to_string(broken, ',')) AS broken_rules, count(*) AS n_rows
FROM judged GROUP BY ALL"""

SUMMARY_QUALITY_REPORT = f"""
UNPIVOT (SELECT 'summary_served' AS table_name, * FROM ({_summary_metrics("summary_served")})
         UNION ALL SELECT 'summary_loads', * FROM ({_summary_metrics("summary_loads")}))
ON COLUMNS(* EXCLUDE (table_name)) INTO NAME metric VALUE value"""

SUMMARY_DUPLICATE_KEYS = """
SELECT year, month, passenger_count, count(*) AS n_rows, count(*) - 1 AS surplus_rows,
       count(DISTINCT (avg_total_amount, n_trips)) AS n_versions
FROM summary_loads GROUP BY ALL HAVING n_rows > 1"""

GATED_SUMMARY_LOAD = f"""
WITH {FLAGGED_TRIPS},
of_year AS (SELECT * FROM judged WHERE year = '2019'),
screened AS (SELECT * FROM of_year WHERE len(broken) = 0),
no_rows AS (SELECT * FROM summary_served WHERE false)
{_gated_load_sql("raw", "of_year", "no_rows")}
UNION ALL {_gated_load_sql("screened", "screened", "no_rows")}
UNION ALL {_gated_load_sql("screened_served", "screened", "summary_served")}"""
