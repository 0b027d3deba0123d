"""DuckDB SQL for the batch queries on sensor data."""

from meterworks.queries.inputs_sql import (
    ARRIVAL_WINDOW,
    CURATED,
    EVENTS,
    IS_VALID,
    csv_rows,
    iso_time,
    json_string,
    json_integer,
)
from meterworks.schemas import SENSOR_COLUMNS

_VIOLATION_METRICS = (
    "bad_json",
    "missing_key",
    "out_of_range_temp",
    "bad_vibration",
    "bad_status",
)

_RECORDS = f"""
records AS (
    SELECT line_id, run_id, file_path, {json_integer("entry", "epoch_id")} AS epoch_id,
           {iso_time(json_string("entry", "ts"))} AS ts, {json_integer("entry", "rows")} AS n_rows,
           {", ".join(f"{json_integer('entry', metric)} AS {metric}" for metric in _VIOLATION_METRICS)}
    FROM (SELECT *, try_cast(line_text AS JSON) AS entry FROM metrics_log_lines) WHERE epoch_id >= 0)"""

MESSAGE_ACCOUNTING = f"""
WITH {EVENTS},
placed AS (
    SELECT *, {IS_VALID} AS is_valid, row_number() OVER {ARRIVAL_WINDOW} = 1 AS is_first,
           first_value({IS_VALID}) OVER {ARRIVAL_WINDOW} AS first_is_valid
    FROM events)
SELECT ingest_ts::DATE AS ingest_date, device_id, count(*) AS n_messages,
       count(*) FILTER (is_valid AND is_first) AS curated, count(*) FILTER (NOT is_valid) AS quarantined,
       count(*) FILTER (is_valid AND NOT is_first AND first_is_valid) AS duplicates,
       count(*) FILTER (is_valid AND NOT first_is_valid) AS suppressed
FROM placed GROUP BY ALL"""

WATERMARK_DELAY_AUDIT = f"""
WITH {EVENTS},
fronted AS (
    SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM events WHERE is_keyed)
SELECT ingest_ts::DATE AS ingest_date, delay_minutes, count(*) AS n_messages,
       count(*) FILTER (event_ts <= front - to_minutes(delay_minutes)) AS n_behind
FROM (SELECT *, unnest([1, 10, 60, 1440]) AS delay_minutes FROM fronted) GROUP BY ALL"""

DEVICE_CLOCK_AUDIT = f"""
WITH {EVENTS}
SELECT device_id, count(*) AS n_messages, count(*) FILTER (behind > 600) AS n_late,
       count(*) FILTER (behind < -60) AS n_ahead, min(behind) AS least_lag_seconds, max(behind) AS greatest_lag_seconds
FROM (SELECT *, (floor(epoch(ingest_ts)) - floor(epoch(event_ts)))::BIGINT AS behind FROM events WHERE is_keyed)
GROUP BY device_id"""

LATEST_WINDOWS = f"""
WITH {CURATED}
SELECT (row_number() OVER (ORDER BY window_start DESC, site NULLS FIRST, line NULLS FIRST))::INT AS recency, *
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, site, line, count(*) AS n_readings,
             mean(temperature_c) AS avg_temperature_c
      FROM curated GROUP BY ALL)
QUALIFY recency <= 10"""

DEVICE_TEMPERATURE_LIMITS = f"""
WITH RECURSIVE {CURATED},
passes AS (
    SELECT device_id, count(*) AS n_readings, list(temperature_c) AS kept FROM curated GROUP BY device_id
    UNION ALL
    SELECT device_id, n_readings, list_filter(kept, lambda value: abs(value - centre) <= reach) AS fewer
    FROM (SELECT *, list_avg(kept) AS centre, 3 * list_stddev_pop(kept) + 1e-9 AS reach FROM passes)
    WHERE list_max(kept) - centre > reach OR centre - list_min(kept) > reach)
SELECT device_id, n_readings, len(kept) AS n_kept, list_avg(kept) AS mean_c,
       mean_c - 3 * list_stddev_pop(kept) AS low_c, mean_c + 3 * list_stddev_pop(kept) AS high_c
FROM passes QUALIFY n_kept = min(n_kept) OVER (PARTITION BY device_id)"""

LATEST_METRICS = f"""
WITH {_RECORDS}
SELECT (row_number() OVER (ORDER BY ts DESC NULLS LAST, file_path DESC, line_id DESC))::INT AS recency,
       * EXCLUDE (line_id, file_path)
FROM records QUALIFY recency <= 20"""

METRICS_DAILY_RATES = f"""
WITH {_RECORDS},
kept AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch_id ORDER BY ts DESC NULLS LAST, line_id DESC) = 1)
SELECT *, violations / nullif(n_rows, 0) AS violation_rate
FROM (SELECT try_cast(regexp_extract(file_path, 'date=([0-9-]+)', 1) AS DATE) AS log_date, count(*) AS n_batches,
             coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
             coalesce(sum(list_sum([{", ".join(_VIOLATION_METRICS)}])), 0)::BIGINT AS violations
      FROM kept GROUP BY log_date)"""

METRICS_EPOCH_AUDIT = f"""
WITH {_RECORDS},
epochs AS (
    SELECT run_id, epoch_id, count(*) AS n,
           epoch_id - lag(epoch_id, 1, -1) OVER (PARTITION BY run_id ORDER BY epoch_id) - 1 AS gap
    FROM records GROUP BY run_id, epoch_id)
SELECT run_id, (n_lines - coalesce(sum(n), 0))::BIGINT AS bad_lines,
       count(epoch_id) AS n_epochs, max(epoch_id) AS last_epoch,
       count(*) FILTER (n > 1) AS replayed_epochs, coalesce(sum(gap), 0)::BIGINT AS missing_epochs,
       coalesce(max(gap), 0) AS longest_gap
FROM (SELECT run_id, count(*) AS n_lines FROM metrics_log_lines GROUP BY run_id) LEFT JOIN epochs USING (run_id)
GROUP BY run_id, n_lines"""

REPLAY_QUARANTINE = f"""
WITH {CURATED},
mended AS (
    SELECT * REPLACE (translate(trim(status, ' '), 'okwarnfil', 'OKWARNFIL') AS status)
    FROM events WHERE status NOT IN ('OK', 'WARN', 'FAIL'))
SELECT device_id, event_ts, temperature_c, vibration_g, status, site, line, msg_id
FROM mended ANTI JOIN curated USING (device_id, event_ts) WHERE {IS_VALID} QUALIFY row_number() OVER {ARRIVAL_WINDOW} = 1"""

MERGE_SENSOR_HISTORY = f"""
WITH {CURATED},
logged AS (SELECT * RENAME (ts AS event_ts) FROM ({csv_rows("sensor_csv_lines", SENSOR_COLUMNS, iso_time)})),
offered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, event_ts ORDER BY line_id NULLS FIRST) = 1 AS wins
    FROM (SELECT * FROM curated UNION ALL BY NAME SELECT * FROM logged WHERE {IS_VALID}))
SELECT event_ts::DATE AS event_date, count(msg_id) AS from_stream, count(line_id) FILTER (wins) AS from_csv,
       count(*) FILTER (NOT wins) AS csv_skipped, mean(temperature_c) FILTER (wins) AS avg_temperature_c
FROM offered GROUP BY ALL"""

# Invariants that compaction must preserve. File counts are excluded because they depend on the cluster.
CURATED_DATES = f"""
WITH {CURATED}
SELECT event_ts::DATE AS event_date, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices,
       min(event_ts) AS first_event, max(event_ts) AS last_event
FROM curated GROUP BY ALL"""
