"""DuckDB SQL for the final results of the streaming jobs."""

from meterworks.queries.inputs_sql import (
    ARRIVAL_WINDOW,
    CURATED,
    EVENTS,
    IS_VALID,
    monthly_summary_sql,
)

_READING_FIELDS = "device_id, event_ts, temperature_c, vibration_g, status, site, line"

_QUARANTINE = """
quarantine AS (
    SELECT * FROM (
        SELECT *, unnest(if(is_corrupt, ['corrupt_json'], [
            if(is_keyed, NULL, 'missing_key'),
            if(temperature_c NOT BETWEEN -50 AND 150, 'invalid_temp', NULL),
            if(temperature_c IS NULL, 'missing_temp', NULL),
            if(vibration_g < 0, 'invalid_vibe', NULL),
            if(status NOT IN ('OK', 'WARN', 'FAIL'), 'invalid_status', NULL)])) AS reason
        FROM events)
    WHERE reason IS NOT NULL)"""

PARSE_SENSOR_EVENTS = (
    f"WITH {EVENTS} SELECT msg_id, is_corrupt, {_READING_FIELDS}, ingest_ts FROM events"
)

LATE_EVENTS = f"""
WITH {EVENTS}
SELECT msg_id, device_id, event_ts, ingest_ts, (floor(epoch(ingest_ts)) - floor(epoch(event_ts)))::BIGINT AS lag_seconds
FROM events WHERE lag_seconds > 600"""

SENSOR_STREAM_JOB = f"WITH {CURATED} SELECT {_READING_FIELDS}, msg_id, ingest_ts, event_ts::DATE AS event_date FROM curated"

INSPECT_STREAM_OUTPUTS = f"""
WITH {CURATED}, {_QUARANTINE}
SELECT 'curated' AS output_name, count(*) AS n_rows FROM curated
UNION ALL
SELECT reason, count(msg_id)
FROM (SELECT unnest(['corrupt_json', 'missing_key', 'invalid_temp', 'missing_temp', 'invalid_vibe', 'invalid_status'])
                 AS reason)
LEFT JOIN quarantine USING (reason) GROUP BY reason"""

SENSOR_STREAM_RESTART = f"""
WITH {CURATED}
SELECT device_id, event_ts, msg_id, ingest_ts, temperature_c FROM curated
WHERE ingest_ts < '2025-03-01'
   OR event_ts > ALL (SELECT date_trunc('millisecond', event_ts) - INTERVAL 10 MINUTE
                      FROM events WHERE is_keyed AND ingest_ts < '2025-03-01' ORDER BY event_ts DESC LIMIT 1)"""

RECOVER_LATE_READINGS = f"SELECT * FROM ({SENSOR_STREAM_JOB}) ANTI JOIN ({SENSOR_STREAM_RESTART}) USING (msg_id)"

STREAM_QUARANTINE = f"""
WITH {EVENTS}, {_QUARANTINE}
SELECT msg_id, reason, device_id, event_ts, ingest_ts::DATE AS quarantine_date FROM quarantine"""

LATEST_QUARANTINED = f"""
WITH {EVENTS}
SELECT (row_number() OVER (ORDER BY ingest_ts DESC, msg_id DESC))::INT AS recency,
       msg_id, device_id, event_ts, temperature_c, ingest_ts
FROM events WHERE temperature_c NOT BETWEEN -50 AND 150 QUALIFY recency <= 10"""

STREAM_BATCH_METRICS = f"""
WITH {EVENTS}, {_QUARANTINE}
SELECT (SELECT count(*) FROM events) AS n_rows, count(*) FILTER (reason = 'corrupt_json') AS bad_json,
       count(*) FILTER (reason = 'missing_key') AS missing_key,
       count(*) FILTER (reason = 'invalid_temp') AS out_of_range_temp,
       count(*) FILTER (reason = 'invalid_vibe') AS bad_vibration,
       count(*) FILTER (reason = 'invalid_status') AS bad_status
FROM quarantine"""

STREAM_DEDUP_WATERMARK = f"""
WITH {EVENTS}
SELECT device_id, event_ts, ingest_ts::DATE AS ingest_date, msg_id FROM events WHERE is_keyed
QUALIFY row_number() OVER {ARRIVAL_WINDOW} = 1 AND coalesce(
    event_ts + INTERVAL 10 MINUTE
        > max(date_trunc('millisecond', event_ts))
          OVER (ORDER BY ingest_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
    true)"""

STREAM_CURATE_VALID_FIRST = f"""
WITH {EVENTS} SELECT {_READING_FIELDS}, msg_id FROM events WHERE {IS_VALID} QUALIFY row_number() OVER {ARRIVAL_WINDOW} = 1"""

STREAM_FILL_EVENT_TIME = f"""
WITH {EVENTS},
filled AS (SELECT * REPLACE (coalesce(event_ts, ingest_ts) AS event_ts), event_ts IS NULL AS time_filled FROM events)
SELECT device_id, event_ts, msg_id, time_filled, nullif(site, '') AS site, nullif(line, '') AS line,
       event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour
FROM filled QUALIFY row_number() OVER {ARRIVAL_WINDOW} = 1 AND {IS_VALID}"""

STREAM_WINDOW_READINGS = f"""
WITH {CURATED}
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, site, line, count(*) AS n_readings,
       count(*) FILTER (status = 'FAIL') AS n_fail, mean(temperature_c) AS avg_temperature_c,
       max(vibration_g) AS max_vibration_g
FROM curated GROUP BY ALL"""

STREAM_DEVICE_SESSIONS = f"""
WITH {CURATED},
gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) + INTERVAL 5 MINUTE AS opens
    FROM curated),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS number FROM gaps)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_readings,
       count(*) FILTER (status = 'FAIL') AS n_fail, max(temperature_c) AS max_temperature_c
FROM numbered GROUP BY device_id, number"""

STREAM_WARNINGS_BEFORE_FAILURE = f"""
WITH {CURATED}
SELECT failed.device_id, failed.event_ts AS fail_ts,
       count(warned.event_ts) AS n_warnings, min(warned.event_ts) AS first_warning_ts
FROM (SELECT * FROM curated WHERE status = 'FAIL') AS failed
LEFT JOIN (SELECT * FROM curated WHERE status = 'WARN') AS warned
       ON warned.device_id = failed.device_id
      AND warned.event_ts BETWEEN failed.event_ts - INTERVAL 10 MINUTE AND failed.event_ts
GROUP BY ALL"""

STREAM_DEVICE_STATE = f"""
WITH {CURATED}
SELECT {_READING_FIELDS}, count(*) OVER device AS n_readings,
       max(event_ts) FILTER (status = 'FAIL') OVER device AS last_fail_ts
FROM curated WINDOW device AS (PARTITION BY device_id) QUALIFY event_ts = max(event_ts) OVER device"""

STREAM_QUALITY_ALERTS = f"""
WITH {EVENTS}
SELECT time_bucket(INTERVAL 15 MINUTE, ingest_ts) - to_minutes(back) AS window_start, count(*) AS n_messages,
       count(*) FILTER (NOT {IS_VALID}) AS n_bad, n_messages >= 20 AND n_bad * 10 > n_messages AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM events) GROUP BY window_start"""

STREAM_MONTHLY_SUMMARY = monthly_summary_sql("trips_raw")
