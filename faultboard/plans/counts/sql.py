"""DuckDB reference queries for testing the count jobs with their default settings."""

from faultboard.sources.sql import ALARM_VIEWS_CTE, FAULT_EVENTS_CTE

ALARM_COUNTS_BY_STATION = f"""
WITH {ALARM_VIEWS_CTE}
SELECT station_name, parameter_name, count(parameter_name) AS fail_count
FROM named_alarms
WHERE is_urgent AND activated_at > TIMESTAMP '2024-03-01 00:00:00'
  AND contains(lower(alarm_source_scada_short_name), 'rotr01')
GROUP BY station_name, parameter_name
"""

PRESS_REJECT_COUNTS = """
SELECT shop_name, line_name, station_name, last_modified_at::DATE AS fault_date,
       count(file_name) AS file_count,
       count(file_name) FILTER (contains(relative_path, 'NOK')) AS fail_count,
       fail_count / nullif(file_count, 0) AS reject_rate
FROM press_files WHERE last_modified_at IS NOT NULL
GROUP BY shop_name, line_name, station_name, fault_date
"""

MULTI_STATION_REJECTS = """
SELECT line_name, station_name, coalesce(alarm_description, parameter_name) AS parameter_name,
       recorded_at::DATE AS fault_date,
       count(*) AS result_count, count(*) FILTER (verdict = 'NOK') AS fail_count
FROM station_results
WHERE station_name IN ('050', '060', '065', '080', '100', '110', '210')
  AND line_name IS NOT NULL AND recorded_at IS NOT NULL
GROUP BY ALL HAVING fail_count > 0
"""

STATION_UNIQUE_UNITS = """
WITH units AS (
    SELECT line_name, station_name, recorded_at::DATE AS fault_date, serial_no,
           count(*) AS fail_rows, count(DISTINCT recorded_at) AS attempts
    FROM station_results
    WHERE verdict = 'NOK' AND line_name IS NOT NULL AND station_name IS NOT NULL
      AND recorded_at IS NOT NULL
    GROUP BY ALL
)
SELECT line_name, station_name, fault_date, sum(fail_rows)::BIGINT AS fail_rows,
       count(serial_no) AS failed_units, count(serial_no) FILTER (attempts >= 2) AS repeat_units
FROM units GROUP BY ALL
"""

COMBINED_FAULTS_ALIGNED = f"""
WITH {ALARM_VIEWS_CTE}
SELECT 'alarm' AS fault_source, alarm_id AS source_id, line_name, station_name, parameter_name,
       activated_at AS fault_at, alarm_priority_desc AS priority,
       NULL::VARCHAR AS serial_no, NULL::DOUBLE AS measured_value
FROM named_alarms WHERE is_urgent
UNION ALL
SELECT 'press', file_id, line_name, station_name, 'Short-Stab',
       last_modified_at, NULL, serial_no, NULL
FROM press_files WHERE station_name = '040' AND contains(relative_path, 'NOK')
UNION ALL
SELECT 'result', result_id, line_name, station_name, coalesce(alarm_description, parameter_name),
       recorded_at, NULL, serial_no, if(isnan(measured_value), NULL, measured_value)
FROM station_results WHERE verdict = 'NOK'
"""

HOURLY_FAULT_COUNTS = f"WITH {FAULT_EVENTS_CTE} FROM hourly"

STATION_TOTALS_FULL = f"""
WITH {FAULT_EVENTS_CTE},
faults AS (
    SELECT line_name, fault_source, station_name, parameter_name, count(counted) AS fault_count
    FROM events GROUP BY ALL
),
totals AS (
    SELECT line_name, station_name, sum(fault_count)::BIGINT AS fail_count,
           count(*) FILTER (fault_count > 0) AS fault_kinds
    FROM faults GROUP BY ALL
)
SELECT *, row_number() OVER (
           PARTITION BY line_name ORDER BY fail_count DESC, station_name
       ) AS row_no
FROM totals
"""

FAULT_ROLLUP = f"""
WITH {FAULT_EVENTS_CTE}
SELECT fault_at::DATE AS fault_date, 'parameter' AS rollup_level,
       line_name, station_name, parameter_name, count(counted) AS fail_count
FROM events GROUP BY ALL
UNION ALL
SELECT fault_at::DATE, 'station', line_name, station_name, NULL, count(counted)
FROM events GROUP BY ALL
UNION ALL
SELECT fault_at::DATE, 'line', line_name, NULL, NULL, count(counted) FROM events GROUP BY ALL
UNION ALL
SELECT fault_at::DATE, 'all', NULL, NULL, NULL, count(counted) FROM events GROUP BY ALL
"""

# Exact results used to validate the approximate aggregations.
EXACT_FAILED_UNITS = """
WITH failures AS (
    SELECT station_name, recorded_at::DATE AS fault_date, serial_no
    FROM station_results
    WHERE verdict = 'NOK' AND station_name IS NOT NULL AND serial_no IS NOT NULL
      AND recorded_at IS NOT NULL
),
days AS (
    SELECT station_name, fault_date, count(*) AS fail_rows, count(DISTINCT serial_no) AS day_units
    FROM failures GROUP BY ALL
)
SELECT days.*, count(DISTINCT serial_no) AS week_units
FROM days JOIN failures
  ON failures.station_name = days.station_name
 AND failures.fault_date BETWEEN days.fault_date - 6 AND days.fault_date
GROUP BY ALL
"""

EXACT_FAULT_ROWS = f"""
WITH {ALARM_VIEWS_CTE}
SELECT station_name, parameter_name, count(*) AS fault_rows
FROM named_alarms WHERE is_urgent AND station_name IS NOT NULL AND parameter_name IS NOT NULL
GROUP BY ALL
"""

SORTED_CLEAR_TIMES = f"""
WITH {ALARM_VIEWS_CTE}
SELECT line_name, alarm_priority_desc AS priority,
       list_sort(list(date_diff('microsecond', activated_at, cleared_at) / 1e6)) AS durations
FROM named_alarms WHERE is_urgent AND line_name IS NOT NULL AND cleared_at >= activated_at
GROUP BY GROUPING SETS ((line_name, priority), (priority))
"""
