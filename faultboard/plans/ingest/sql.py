"""DuckDB reference queries for testing the ingest jobs."""

from faultboard.sources.sql import FAULT_EVENTS_CTE, MERGED_ALARMS_CTE, alarm_views_cte

PRESS_FILE_INGEST = r"""
WITH entries AS (
    SELECT DISTINCT replace(relative_path, '\', '/') AS file_path, *
    FROM press_files WHERE relative_path IS NOT NULL
)
SELECT file_path, file_id, coalesce(file_name, string_split(file_path, '/')[-1]) AS file_name,
       line_name, station_name, serial_no, last_modified_at,
       count(*) OVER (PARTITION BY file_path) AS listings,
       CASE upper(string_split(file_path, '/')[-2]) WHEN 'OK' THEN 'OK' WHEN 'NOK' THEN 'NOK' END
           AS folder_verdict,
       contains(file_path, 'NOK') AS counted_as_reject
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY file_path ORDER BY last_modified_at DESC NULLS LAST, file_id DESC
) = 1
"""

ALARM_CHANGES_MERGE = f"""
WITH {MERGED_ALARMS_CTE}
SELECT alarm_id, alarm_source_scada_short_name, alarm_description, alarm_priority_desc,
       activated_at, cleared_at, change_id AS last_change_id
FROM merged
"""

HOURLY_COUNTS_INCREMENTAL = f"""
WITH {FAULT_EVENTS_CTE}
SELECT line_name, window_start, fault_source, station_name, parameter_name,
       count(counted) AS fail_count,
       min(ingested_at)::DATE AS first_load, max(ingested_at)::DATE AS last_load
FROM events GROUP BY ALL
"""

HOURLY_COUNTS_CORRECTIONS = f"""
WITH {MERGED_ALARMS_CTE},
states AS (
    SELECT *, false AS is_after FROM latest UNION ALL BY NAME SELECT *, true AS is_after FROM merged
),
{alarm_views_cte("states")},
counts AS (
    SELECT line_name, window_start, station_name, parameter_name,
           count(*) FILTER (NOT is_after) AS old_count, count(*) FILTER (is_after) AS new_count
    FROM urgent GROUP BY ALL
)
SELECT *, CASE WHEN old_count = 0 THEN 'insert' WHEN new_count = 0 THEN 'delete' ELSE 'update' END
           AS action
FROM counts WHERE old_count <> new_count
"""

# Expected contents of the table written by hourly_counts_corrections.
CORRECTED_HOURLY_COUNTS = f"""
WITH {MERGED_ALARMS_CTE}, {alarm_views_cte("merged")}
SELECT line_name, window_start, station_name, parameter_name, count(*) AS fail_count
FROM urgent GROUP BY ALL
"""
