"""DuckDB reference queries for testing each streaming job's result after all rows have arrived."""

from faultboard.sources.sql import (
    ALARM_VIEWS_CTE,
    FAULT_EVENTS_CTE,
    MERGED_ALARMS_CTE,
    alarm_views_cte,
    digest_sections_cte,
    hour_spine_cte,
    local_hour_sql,
)

STREAM_HOURLY_FAULT_COUNTS = f"WITH {FAULT_EVENTS_CTE} FROM hourly"

STREAM_DIGEST = f"""
WITH {FAULT_EVENTS_CTE}, {digest_sections_cte("hourly", "line_name, window_start", 20)}
FROM digest
"""

STREAM_SHIFT_COUNTS = f"""
WITH {FAULT_EVENTS_CTE}, {hour_spine_cte("events", "fault_at")}
SELECT line_name, hour_at AS shift_end, station_name, count(counted) AS fail_count
FROM events JOIN hours ON fault_at > hour_at - INTERVAL 8 HOUR AND fault_at <= hour_at
WHERE {local_hour_sql("hour_at")} IN (5, 15)
GROUP BY ALL HAVING fail_count > 0
"""

STREAM_LATE_ALARMS = f"""
WITH {ALARM_VIEWS_CTE}
SELECT line_name, window_start,
       count(*) FILTER (ingested_at <= window_start + INTERVAL 3 HOUR) AS on_time_count,
       count(*) FILTER (ingested_at > window_start + INTERVAL 3 HOUR) AS late_count
FROM urgent GROUP BY line_name, window_start
"""

STREAM_ALARM_DEDUP = """
SELECT * FROM scada_alarms
QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at) = 1
"""

STREAM_OPEN_ALARMS = f"""
WITH {MERGED_ALARMS_CTE}, {alarm_views_cte("merged")}
SELECT line_name, station_name, count(*) AS open_count,
       count(*) FILTER (alarm_priority_desc = 'critical') AS critical_count,
       min(activated_at) AS oldest_at
FROM named_alarms
WHERE is_urgent AND line_name IS NOT NULL AND activated_at IS NOT NULL AND cleared_at IS NULL
GROUP BY line_name, station_name
"""

STREAM_ALARM_BURSTS = f"""
WITH {ALARM_VIEWS_CTE},
paused AS (
    SELECT *, activated_at - lag(activated_at) OVER (
               PARTITION BY line_name, station_name ORDER BY activated_at
           ) AS pause
    FROM urgent
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
                  OVER (PARTITION BY line_name, station_name ORDER BY activated_at) AS n
    FROM paused
)
SELECT line_name, station_name, min(activated_at) AS started_at, max(activated_at) AS ended_at,
       count(*) AS fail_count, count(*) FILTER (alarm_priority_desc = 'critical') AS critical_count
FROM numbered GROUP BY line_name, station_name, n
"""

STREAM_REJECT_END_TESTS = """
WITH rejects AS (
    SELECT DISTINCT file_id, serial_no, last_modified_at AS rejected_at FROM press_files
    WHERE station_name = '040' AND contains(relative_path, 'NOK')
      AND serial_no IS NOT NULL AND last_modified_at IS NOT NULL
),
failures AS (
    SELECT DISTINCT result_id, serial_no, parameter_name, recorded_at FROM station_results
    WHERE station_name = '210' AND verdict = 'NOK'
)
SELECT file_id, result_id, rejects.serial_no, rejected_at, parameter_name, recorded_at
FROM rejects LEFT JOIN failures
  ON failures.serial_no = rejects.serial_no
 AND recorded_at > rejected_at AND recorded_at <= rejected_at + INTERVAL 8 HOUR
"""

STREAM_FLOOD_ALERTS = f"""
WITH {ALARM_VIEWS_CTE}
SELECT line_name, time_bucket(INTERVAL 10 MINUTE, ingested_at) AS slot_start,
       count(*) AS deliveries, count(*) FILTER (is_urgent) AS urgent_count
FROM named_alarms WHERE line_name IS NOT NULL
GROUP BY ALL HAVING deliveries > 10
"""
