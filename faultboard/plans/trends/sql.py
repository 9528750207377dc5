"""DuckDB reference queries for testing the trend jobs with their default settings."""

from faultboard.sources.sql import (
    ALARM_VIEWS_CTE,
    FAULT_ORDER,
    hour_spine_cte,
    local_hour_sql,
    top_faults_sql,
)

FAULT_PARETO_CUMULATIVE = f"""
WITH {ALARM_VIEWS_CTE},
counts AS (
    SELECT line_name, station_name, parameter_name, count(*) AS fail_count FROM urgent GROUP BY ALL
),
summed AS (
    SELECT *, row_number() OVER ranked AS row_no, sum(fail_count) OVER ranked AS so_far,
           sum(fail_count) OVER (PARTITION BY line_name) AS total
    FROM counts WINDOW ranked AS (PARTITION BY line_name ORDER BY {FAULT_ORDER})
)
SELECT line_name, row_no, station_name, parameter_name, fail_count,
       so_far / total AS cumulative_share, 5 * (so_far - fail_count) < 4 * total AS vital
FROM summed
"""

CHRONIC_TOP_FAULTS = f"""
WITH {ALARM_VIEWS_CTE},
counts AS (
    SELECT line_name, window_start, station_name, parameter_name, count(*) AS fail_count
    FROM urgent GROUP BY ALL
),
top AS ({top_faults_sql("counts", "line_name, window_start", 20)}),
marked AS (
    SELECT *, lag(window_start) OVER (
               PARTITION BY line_name, station_name, parameter_name ORDER BY window_start
           ) IS DISTINCT FROM window_start - INTERVAL 1 HOUR AS opens
    FROM top
),
streaks AS (
    SELECT *, max(if(opens, window_start, NULL)) OVER (
               PARTITION BY line_name, station_name, parameter_name ORDER BY window_start
           ) AS first_hour
    FROM marked
)
SELECT line_name, station_name, parameter_name, first_hour, count(*) AS streak_hours,
       sum(fail_count)::BIGINT AS fail_count, min(row_no) AS best_rank
FROM streaks GROUP BY ALL HAVING streak_hours >= 3
"""

FAULT_HOUR_OF_DAY_PROFILE = f"""
WITH {ALARM_VIEWS_CTE},
seen AS (
    SELECT line_name, station_name, histogram({local_hour_sql("activated_at")}) AS per_hour,
           count(*) AS fail_count
    FROM urgent GROUP BY ALL
)
SELECT line_name, station_name,
       [coalesce(per_hour[h], 0)::BIGINT FOR h IN range(24)] AS hour_counts, fail_count,
       (list_position(hour_counts, list_max(hour_counts)) - 1)::INT AS peak_hour
FROM seen
"""

SHIFT_OVER_SHIFT_CHANGE = f"""
WITH {ALARM_VIEWS_CTE}, {hour_spine_cte("urgent", "activated_at")},
shifts AS (
    SELECT hour_at AS shift_end, lead(hour_at) OVER (ORDER BY hour_at) AS next_end
    FROM hours WHERE {local_hour_sql("hour_at")} IN (5, 15)
),
in_shift AS (
    SELECT line_name, shift_end, next_end, station_name, parameter_name
    FROM urgent JOIN shifts
      ON activated_at > shift_end - INTERVAL 8 HOUR AND activated_at <= shift_end
),
compared AS (
    SELECT line_name, shift_end, station_name, parameter_name,
           count(*) FILTER (own) AS fail_count, count(*) FILTER (NOT own) AS previous_count
    FROM (
        SELECT line_name, shift_end, station_name, parameter_name, true AS own FROM in_shift
        UNION ALL
        SELECT line_name, next_end, station_name, parameter_name, false FROM in_shift
    ) SEMI JOIN in_shift USING (line_name, shift_end)
    GROUP BY ALL HAVING fail_count <> previous_count
)
SELECT line_name, shift_end,
       row_number() OVER (
           PARTITION BY line_name, shift_end
           ORDER BY abs(fail_count - previous_count) DESC, station_name, parameter_name
       ) AS row_no,
       station_name, parameter_name, fail_count, previous_count,
       fail_count - previous_count AS count_change
FROM compared QUALIFY row_no <= 10
"""

NEW_AND_RETURNING_FAULTS = f"""
WITH {ALARM_VIEWS_CTE},
times AS (
    SELECT DISTINCT line_name, station_name, parameter_name, activated_at AS seen_at FROM urgent
),
onsets AS (
    SELECT *, lag(seen_at) OVER (
               PARTITION BY line_name, station_name, parameter_name ORDER BY seen_at
           ) AS previous_at
    FROM times QUALIFY previous_at IS NULL OR seen_at > previous_at + INTERVAL 72 HOUR
)
SELECT line_name, station_name, parameter_name, onsets.seen_at,
       if(previous_at IS NULL, 'new', 'returned') AS kind, previous_at, count(*) AS next_day_count
FROM onsets JOIN times USING (line_name, station_name, parameter_name)
WHERE times.seen_at >= onsets.seen_at AND times.seen_at < onsets.seen_at + INTERVAL 24 HOUR
GROUP BY ALL
"""

FAULT_SPIKES = f"""
WITH {ALARM_VIEWS_CTE},
counts AS (
    SELECT line_name, station_name, window_start, count(*) AS fail_count FROM urgent GROUP BY ALL
),
judged AS (
    SELECT * FROM counts
    QUALIFY window_start >= min(window_start) OVER (PARTITION BY line_name) + INTERVAL 24 HOUR
),
baselines AS (
    SELECT judged.*, coalesce(sum(earlier.fail_count), 0) AS total,
           coalesce(sum(earlier.fail_count * earlier.fail_count), 0) AS squares
    FROM judged LEFT JOIN counts AS earlier
      ON earlier.line_name = judged.line_name AND earlier.station_name = judged.station_name
     AND earlier.window_start >= judged.window_start - INTERVAL 24 HOUR
     AND earlier.window_start < judged.window_start
    GROUP BY ALL
)
SELECT line_name, station_name, window_start, fail_count,
       total / 24 AS baseline_mean, sqrt(24 * squares - total * total) / 24 AS baseline_sd
FROM baselines
WHERE fail_count >= 5 AND 24 * fail_count > total
  AND (24 * fail_count - total) * (24 * fail_count - total) > 9 * (24 * squares - total * total)
"""
