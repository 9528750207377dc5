"""DuckDB reference queries for testing the audit jobs."""

from faultboard.sources.sql import ALARM_VIEWS_CTE

SOURCE_QUALITY_REPORT = f"""
WITH {ALARM_VIEWS_CTE},
alarm_rules AS (
    SELECT 'scada_alarms' AS table_name, count(*) AS total_rows,
           count(*) FILTER (activated_at IS NULL) AS no_time,
           count(*) FILTER (activated_at > ingested_at) AS future_time,
           count(*) FILTER (alarm_description IS NULL) AS no_description,
           count(*) FILTER (
               (is_urgent OR alarm_priority_desc IN ('medium', 'low', 'diagnostic')) IS NOT TRUE
           ) AS unknown_priority,
           count(*) - count(stations.station_name) AS unknown_station,
           count(*) - count(DISTINCT alarm_id) AS repeated_id
    FROM named_alarms LEFT JOIN stations USING (station_name)
),
press_rules AS (
    SELECT 'press_files' AS table_name, count(*) AS total_rows,
           count(*) FILTER (last_modified_at IS NULL) AS no_time,
           count(*) FILTER (file_name IS NULL) AS no_file_name,
           count(*) FILTER (shop_name IS NULL OR line_name IS NULL) AS no_place,
           count(*) - count(stations.station_name) AS unknown_station,
           count(*) FILTER (
               contains(lower(relative_path), 'nok') AND NOT contains(relative_path, 'NOK')
           ) AS hidden_reject,
           count(*) - count(DISTINCT file_id) AS repeated_id
    FROM press_files LEFT JOIN stations USING (station_name)
)
SELECT table_name, rule_name, bad_rows, total_rows
FROM (FROM alarm_rules UNION ALL BY NAME FROM press_rules)
UNPIVOT (bad_rows FOR rule_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
"""

SILENT_LINES = f"""
WITH {ALARM_VIEWS_CTE},
signs AS (
    SELECT line_name, activated_at AS seen_at, ingested_at FROM named_alarms
    UNION ALL SELECT upper(line_name), last_modified_at, ingested_at FROM press_files
    UNION ALL SELECT upper(line_name), recorded_at, ingested_at FROM station_results
),
times AS (
    SELECT DISTINCT line_name, seen_at FROM signs
    WHERE line_name IS NOT NULL AND seen_at IS NOT NULL
),
gaps AS (
    SELECT line_name, seen_at AS silent_from,
           lead(seen_at) OVER (PARTITION BY line_name ORDER BY seen_at) AS silent_until,
           (SELECT max(ingested_at) FROM signs) AS newest
    FROM times
)
SELECT line_name, silent_from, silent_until,
       date_diff('microsecond', silent_from, coalesce(silent_until, newest)) / 1e6 AS silent_seconds
FROM gaps WHERE silent_seconds > 7200
"""

DIGEST_RESTATEMENT = f"""
WITH {ALARM_VIEWS_CTE},
counts AS (
    SELECT run_id, line_name, station_name, parameter_name,
           count(*) FILTER (ingested_at <= as_of) AS posted, count(*) AS known
    FROM urgent JOIN report_runs
      ON activated_at > date_trunc('hour', as_of - INTERVAL 1 HOUR) AND activated_at <= as_of
    GROUP BY ALL
),
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY run_id, line_name ORDER BY posted DESC, station_name, parameter_name
           ) AS posted_rank,
           row_number() OVER (
               PARTITION BY run_id, line_name ORDER BY known DESC, station_name, parameter_name
           ) AS final_rank
    FROM counts
)
SELECT run_id, line_name, sum(posted)::BIGINT AS posted_count, sum(known)::BIGINT AS final_count,
       count(*) FILTER (final_rank <= 20 AND (posted = 0 OR posted_rank > 20)) AS missed_top,
       bool_or(final_rank = 1 AND (posted = 0 OR posted_rank > 1)) AS leader_changed
FROM ranked GROUP BY ALL HAVING posted_count <> final_count
"""

RUN_COVERAGE_AUDIT = f"""
WITH {ALARM_VIEWS_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM urgent),
seen AS (
    SELECT row_id, line_name, activated_at::DATE AS fault_date, count(run_id) AS times_seen
    FROM numbered LEFT JOIN report_runs
      ON ingested_at <= as_of AND activated_at > date_trunc('hour', as_of - INTERVAL 1 HOUR)
    GROUP BY ALL
)
SELECT line_name, fault_date, times_seen, count(*) AS alarm_rows FROM seen GROUP BY ALL
"""

ARRIVAL_DELAYS = f"""
WITH {ALARM_VIEWS_CTE},
delays(table_name, line_name, delay) AS (
    SELECT 'scada_alarms', line_name, ingested_at - activated_at FROM named_alarms
    UNION ALL
    SELECT 'press_files', upper(line_name), ingested_at - last_modified_at FROM press_files
    UNION ALL
    SELECT 'station_results', upper(line_name), ingested_at - recorded_at FROM station_results
)
SELECT table_name, line_name, count(*) AS timed_rows,
       count(*) FILTER (delay < INTERVAL 0 SECOND) AS ahead_of_time,
       count(*) FILTER (delay > INTERVAL 1 MINUTE) AS over_a_minute,
       count(*) FILTER (delay > INTERVAL 30 MINUTE) AS over_half_an_hour,
       count(*) FILTER (delay > INTERVAL 2 HOUR) AS over_two_hours,
       count(*) FILTER (delay > INTERVAL 1 DAY) AS over_a_day,
       epoch(max(delay)) AS longest_seconds
FROM delays WHERE line_name IS NOT NULL AND delay IS NOT NULL GROUP BY ALL
"""
