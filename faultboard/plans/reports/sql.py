"""DuckDB reference queries for testing the report jobs with their default settings."""

from faultboard.sources.sql import (
    ALARM_VIEWS_CTE,
    FAULT_EVENTS_CTE,
    FAULT_ORDER,
    digest_sections_cte,
    hour_spine_cte,
    local_hour_sql,
    top_faults_sql,
)


def _line_groups_cte(since: str) -> str:
    return f"""{ALARM_VIEWS_CTE},
alarm_groups AS (
    SELECT station_name, parameter_name, count(parameter_name) AS fail_count
    FROM named_alarms
    WHERE is_urgent AND activated_at > TIMESTAMP '{since}'
      AND contains(lower(alarm_source_scada_short_name), 'rotr01')
    GROUP BY station_name, parameter_name
),
all_groups AS (
    FROM alarm_groups
    UNION ALL
    SELECT station_name, 'Short-Stab', count(file_name)
    FROM press_files
    WHERE (shop_name, line_name, station_name) = ('DU02', 'ROTR01', '040')
      AND contains(relative_path, 'NOK') AND last_modified_at > TIMESTAMP '{since}'
    GROUP BY station_name
)"""


FAULT_DIGEST_RUN = f"""
WITH {_line_groups_cte("2024-03-14 19:00:00")},
counts AS (
    SELECT 'hourly' AS report, * FROM all_groups
    UNION ALL
    SELECT 'shift', * FROM alarm_groups WHERE fail_count > 0
),
{digest_sections_cte("counts", "report", "if(report = 'hourly', 20, 10)")}
SELECT report || '_' || section AS section, row_no, station_name, parameter_name, fail_count
FROM digest
"""

SHIFT_SUMMARY_RUN = f"""
WITH {_line_groups_cte("2024-03-14 12:00:00")},
counts AS (SELECT 'shift' AS report, * FROM all_groups WHERE fail_count > 0),
{digest_sections_cte("counts", "report", 10)}
SELECT * EXCLUDE (report) FROM digest
"""

TOP_FAULTS_PER_LINE_HOUR = f"""
WITH {FAULT_EVENTS_CTE}
SELECT *, row_number() OVER (
           PARTITION BY line_name, window_start ORDER BY {FAULT_ORDER}, fault_source
       ) AS row_no
FROM hourly QUALIFY row_no <= 20
"""

STATION_PARETO_PER_LINE_HOUR = f"""
WITH {FAULT_EVENTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line_name, window_start ORDER BY {FAULT_ORDER}) AS n
    FROM hourly
),
totals AS (
    SELECT line_name, window_start, station_name,
           sum(if(n <= 20, fail_count, 0))::BIGINT AS shown_count,
           sum(fail_count)::BIGINT AS full_count
    FROM ranked GROUP BY ALL HAVING full_count > 0
)
SELECT *,
       row_number() OVER (
           PARTITION BY line_name, window_start ORDER BY shown_count DESC, station_name
       ) AS shown_rank,
       row_number() OVER (
           PARTITION BY line_name, window_start ORDER BY full_count DESC, station_name
       ) AS full_rank
FROM totals
"""

_ALL_EVENTS_CTE = f"""{FAULT_EVENTS_CTE},
all_events AS (
    FROM events
    UNION ALL BY NAME
    SELECT 'result' AS fault_source, line_name, station_name, serial_no, recorded_at AS fault_at,
           coalesce(alarm_description, parameter_name) AS parameter_name, verdict AS counted,
           date_trunc('hour', recorded_at - INTERVAL 1 MICROSECOND) AS window_start
    FROM station_results
    WHERE verdict = 'NOK' AND line_name IS NOT NULL AND recorded_at IS NOT NULL
      AND station_name IN ('050', '060', '065', '080', '100', '110', '210')
)"""


def _end_test_digest_cte(events_table: str, group_keys: str, limit: int | str) -> str:
    """Build the ``numbered`` digest CTE; the end-test station total counts distinct failed units."""
    return f"""
counts AS (
    SELECT {group_keys}, fault_source, station_name, parameter_name, count(counted) AS fail_count
    FROM {events_table} GROUP BY ALL HAVING fail_count > 0
),
{digest_sections_cte("counts", group_keys, limit)},
units AS (
    SELECT {group_keys}, 'stations' AS section, station_name,
           nullif(count(DISTINCT serial_no), 0) AS failed_units
    FROM {events_table} WHERE station_name = '210' GROUP BY ALL
),
overridden AS (
    SELECT {group_keys}, section, station_name, parameter_name,
           coalesce(failed_units, fail_count) AS fail_count
    FROM digest LEFT JOIN units USING ({group_keys}, section, station_name)
),
numbered AS (
    SELECT {group_keys}, section,
           row_number() OVER (PARTITION BY {group_keys}, section ORDER BY {FAULT_ORDER}) AS row_no,
           station_name, parameter_name, fail_count
    FROM overridden
)"""


ALL_STATION_DIGEST = f"""
WITH {_ALL_EVENTS_CTE}, {_end_test_digest_cte("all_events", "line_name, window_start", 20)}
FROM numbered
"""

ALL_STATION_SHIFT_SUMMARY = f"""
WITH {_ALL_EVENTS_CTE}, {hour_spine_cte("all_events", "fault_at")},
in_shifts AS (
    SELECT all_events.*, hour_at AS shift_end
    FROM all_events JOIN hours ON fault_at > hour_at - INTERVAL 8 HOUR AND fault_at <= hour_at
    WHERE {local_hour_sql("hour_at")} IN (5, 15)
),
{_end_test_digest_cte("in_shifts", "line_name, shift_end", 10)},
origins AS (
    SELECT line_name, shift_end, station_name,
           nullif(regexp_extract(origin_station, '^ *([0-9]{{1,9}}) *$', 1), '')::INT AS origin_no,
           count(DISTINCT serial_no) AS fail_count
    FROM in_shifts LEFT JOIN component_links ON parent_serial = serial_no
    WHERE serial_no IS NOT NULL AND station_name IN ('040', '050', '065')
    GROUP BY ALL
)
FROM numbered
UNION ALL BY NAME
SELECT *, 'origins' AS section, row_number() OVER (
           PARTITION BY line_name, shift_end
           ORDER BY fail_count DESC, station_name, origin_no NULLS LAST
       ) AS row_no
FROM origins
"""


def _format_cell_sql(value: str) -> str:
    return (
        f"replace(replace(replace(coalesce({value}, 'None'), "
        r"chr(9), '\t'), chr(13), '\r'), chr(10), '\n')"
    )


DIGEST_TEXT_TABLES = f"""
WITH {FAULT_EVENTS_CTE},
top AS ({top_faults_sql("hourly", "line_name, window_start", 20)}),
cells AS (
    SELECT line_name, window_start, row_no, fail_count::VARCHAR AS counted,
           {_format_cell_sql("station_name")} AS station, {_format_cell_sql("parameter_name")} AS fault
    FROM top
    UNION ALL
    SELECT DISTINCT line_name, window_start, 0, 'COUNT', 'STATION_NAME', 'PARAMETER_NAME' FROM top
)
SELECT line_name, window_start, row_no,
       lpad(counted, greatest(6, max(length(counted)) OVER printed)::INT, ' ') || ' ' ||
       lpad(station, (max(length(station)) OVER printed)::INT, ' ') || ' ' ||
       lpad(fault, (max(length(fault)) OVER printed)::INT, ' ') AS row_text
FROM cells
WINDOW printed AS (PARTITION BY line_name, window_start)
"""


def _build_replay_query(
    schedule_filter: str, minutes: int, min_count: int, limit: int
) -> str:
    return f"""
WITH {FAULT_EVENTS_CTE}, {hour_spine_cte("events", "fault_at")},
runs AS (
    SELECT hour_at + INTERVAL 30 MINUTE AS as_of, as_of - INTERVAL {minutes} MINUTE AS window_start
    FROM hours WHERE {schedule_filter}
),
counts AS (
    SELECT line_name, as_of, runs.window_start, fault_source, station_name, parameter_name,
           count(counted) AS fail_count
    FROM events JOIN runs ON fault_at > runs.window_start AND fault_at <= as_of
    GROUP BY ALL HAVING fail_count >= {min_count}
),
{digest_sections_cte("counts", "line_name, as_of, window_start", limit)}
FROM digest
"""


DIGEST_REPLAY = _build_replay_query("true", minutes=90, min_count=0, limit=20)
SHIFT_REPLAY = _build_replay_query(
    f"{local_hour_sql('hour_at')} IN (5, 15)", minutes=510, min_count=1, limit=10
)

# Covers every column of digest_messages except the message body.
DIGEST_MESSAGE_TOTALS = f"""
WITH {FAULT_EVENTS_CTE},
reports AS (
    SELECT run_id, as_of, lookback, row_limit
    FROM report_runs, (VALUES (1, 20), (8, 10)) AS kinds(lookback, row_limit)
),
counts AS (
    SELECT run_id, line_name, lookback, row_limit, fault_source, station_name, parameter_name,
           count(counted) AS fail_count
    FROM events JOIN reports
      ON fault_at > date_trunc('hour', as_of - to_hours(lookback)) AND fault_at <= as_of
    GROUP BY ALL
),
top AS ({top_faults_sql("counts", "run_id, line_name, lookback", "row_limit")}),
due AS (
    SELECT run_id, line_name, {local_hour_sql("as_of")} IN (5, 15) AS ends_shift
    FROM report_runs, (SELECT DISTINCT line_name FROM events)
)
SELECT run_id, line_name,
       sum(if(lookback = 1, fail_count, 0))::BIGINT AS hourly_total,
       if(ends_shift, sum(if(lookback = 8, fail_count, 0)), NULL)::BIGINT AS shift_total,
       if(ends_shift, 13, 6) AS block_count
FROM due LEFT JOIN top USING (run_id, line_name)
GROUP BY run_id, line_name, ends_shift
"""

CONFIGURED_DIGESTS = f"""
WITH {ALARM_VIEWS_CTE}, {hour_spine_cte("scada_alarms", "activated_at")},
configs AS MATERIALIZED (
    SELECT config_id, source_pattern,
           coalesce(priorities, ['critical', 'high']) AS priorities,
           coalesce(zone_name, 'America/Chicago') AS zone_name,
           coalesce(gate_hours, [5, 15]) AS gate_hours,
           coalesce(row_limits.hourly, 20) AS hourly_limit,
           coalesce(row_limits.shift, 10) AS shift_limit
    FROM report_configs
    WHERE source_pattern IS NOT NULL
      AND (zone_name IS NULL OR zone_name IN (SELECT name FROM pg_timezone_names()))
),
times AS (SELECT hour_at + INTERVAL 30 MINUTE AS as_of FROM hours),
runs AS (
    SELECT config_id, as_of, 'hourly' AS section, 90 AS reach, hourly_limit AS row_limit
    FROM configs, times
    UNION ALL
    SELECT config_id, as_of, 'shift', 510, shift_limit
    FROM configs, times WHERE list_contains(gate_hours, {local_hour_sql("as_of", "zone_name")})
),
matched AS (
    SELECT config_id, station_name, parameter_name, activated_at
    FROM named_alarms JOIN configs
      ON contains(lower(alarm_source_scada_short_name), lower(source_pattern))
     AND list_contains(priorities, alarm_priority_desc)
),
counts AS (
    SELECT config_id, as_of, section, row_limit, station_name, parameter_name,
           count(parameter_name) AS fail_count
    FROM matched JOIN runs USING (config_id)
    WHERE activated_at > as_of - to_minutes(reach) AND activated_at <= as_of
    GROUP BY ALL HAVING section = 'hourly' OR fail_count > 0
)
SELECT config_id, as_of, section, row_no, station_name, parameter_name, fail_count
FROM ({top_faults_sql("counts", "config_id, as_of, section", "row_limit")})
"""

ALL_STATION_MESSAGE_TOTALS = f"""
WITH {_ALL_EVENTS_CTE},
reports AS (
    SELECT run_id, as_of, lookback, row_limit
    FROM report_runs, (VALUES (1, 20), (8, 10)) AS kinds(lookback, row_limit)
    WHERE lookback = 1 OR {local_hour_sql("as_of")} IN (5, 15)
),
in_runs AS (
    FROM all_events JOIN reports
      ON fault_at > date_trunc('hour', as_of - to_hours(lookback)) AND fault_at <= as_of
),
{_end_test_digest_cte("in_runs", "run_id, line_name, lookback, row_limit", "row_limit")},
shown AS (
    FROM numbered
    UNION ALL BY NAME
    SELECT run_id, line_name, lookback, 'origins' AS section, station_name,
           nullif(regexp_extract(origin_station, '^ *([0-9]{{1,9}}) *$', 1), '')::INT AS origin_no,
           count(DISTINCT serial_no) AS fail_count
    FROM in_runs LEFT JOIN component_links ON parent_serial = serial_no
    WHERE station_name IN ('050', '065') OR (station_name = '040' AND lookback = 1)
    GROUP BY ALL
),
due AS (
    FROM reports, (SELECT DISTINCT line_name FROM all_events WHERE counted IS NOT NULL),
         (VALUES (1, 'faults'), (2, 'stations'), (3, 'origins')) AS sections(place, section)
),
sums AS (
    SELECT run_id, line_name, lookback, place, coalesce(sum(fail_count), 0)::BIGINT AS total
    FROM due LEFT JOIN shown USING (run_id, line_name, lookback, section)
    GROUP BY ALL
)
SELECT run_id, line_name, list(total ORDER BY lookback, place) AS totals FROM sums GROUP BY ALL
"""
