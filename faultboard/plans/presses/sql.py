"""DuckDB reference queries that give the expected output of the press jobs in tests."""

from faultboard.sources.sql import ALARM_VIEWS_CTE, STROKES_CTE

PRESS_REJECT_PRECEDING_ALARM = f"""
WITH {ALARM_VIEWS_CTE}, {STROKES_CTE}
SELECT file_id, strokes.line_name, strokes.station_name, last_modified_at,
       alarm_id, alarm_description,
       date_diff('microsecond', activated_at, last_modified_at) / 1e6 AS lead_seconds
FROM strokes LEFT JOIN urgent
  ON urgent.line_name = strokes.line_name AND urgent.station_name = strokes.station_name
 AND activated_at BETWEEN last_modified_at - INTERVAL 10 MINUTE AND last_modified_at
WHERE rejected
QUALIFY row_number() OVER (
    PARTITION BY file_id ORDER BY activated_at DESC, alarm_id DESC, ingested_at DESC
) = 1
"""

PRESS_REJECT_STREAKS = f"""
WITH {STROKES_CTE},
placed AS (
    SELECT *, row_number() OVER press AS place, lead(file_id) OVER press IS NULL AS is_last,
           row_number() OVER (
               PARTITION BY line_name, station_name, rejected ORDER BY last_modified_at, file_id
           ) AS place_in_kind
    FROM strokes
    WINDOW press AS (PARTITION BY line_name, station_name ORDER BY last_modified_at, file_id)
)
SELECT line_name, station_name, arg_min(file_id, place) AS first_file_id,
       min(last_modified_at) AS started_at, max(last_modified_at) AS ended_at,
       count(*) AS rejects, count(DISTINCT serial_no) AS unit_count, bool_or(is_last) AS ongoing
FROM placed WHERE rejected
GROUP BY line_name, station_name, place - place_in_kind HAVING rejects >= 3
"""

PRESS_REJECT_CONTROL_CHART = f"""
WITH {STROKES_CTE},
days AS (
    SELECT line_name, station_name, last_modified_at::DATE AS fault_date,
           count(*) AS strokes, count(*) FILTER (rejected) AS rejects
    FROM strokes GROUP BY ALL
),
weeks AS (
    SELECT today.*, sum(earlier.strokes) AS n, sum(earlier.rejects) AS r
    FROM days AS today LEFT JOIN days AS earlier
      ON earlier.line_name = today.line_name AND earlier.station_name = today.station_name
     AND earlier.fault_date BETWEEN today.fault_date - 7 AND today.fault_date - 1
    GROUP BY ALL
)
SELECT line_name, station_name, fault_date, strokes, rejects, r / n AS baseline_rate,
       if(n > 0, least(1, r / n + 3 * sqrt(r / n * (1 - r / n) / strokes)), NULL) AS upper_rate,
       rejects * n > r * strokes
           AND (rejects * n - r * strokes) * (rejects * n - r * strokes) > 9 * r * (n - r) * strokes
           AS out_of_control
FROM weeks
"""

PRESS_CURVE_FEATURES = """
WITH samples AS (
    SELECT file_id, unnest(force_kn) AS kn, unnest(range(len(force_kn))) AS i FROM press_curves
),
usable AS (FROM samples WHERE isfinite(kn)),
figures AS (
    SELECT a.file_id, count(*) AS valid_samples, max(a.kn) AS peak_kn,
           first(a.i ORDER BY a.kn DESC, a.i) AS peak_step, max(a.i) AS last_step,
           coalesce(sum((a.kn + b.kn) / 2), 0) AS area
    FROM usable AS a LEFT JOIN usable AS b ON b.file_id = a.file_id AND b.i = a.i + 1
    GROUP BY a.file_id
),
steps AS (
    SELECT file_id, if(isfinite(step_mm) AND step_mm > 0, step_mm, NULL) AS step FROM press_curves
),
verdicts AS (SELECT DISTINCT file_id, contains(relative_path, 'NOK') AS rejected FROM press_files)
SELECT file_id, coalesce(valid_samples, 0)::INT AS valid_samples, peak_kn,
       peak_step * step AS peak_mm, last_step * step AS travel_mm, area * step AS work_j, rejected
FROM steps LEFT JOIN figures USING (file_id) LEFT JOIN verdicts USING (file_id)
"""
