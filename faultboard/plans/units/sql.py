"""DuckDB reference queries that give the expected output of the unit jobs in tests."""

from faultboard.sources.sql import (
    FAULT_EVENTS_CTE,
    STROKES_CTE,
    hour_spine_cte,
    local_hour_sql,
)

FIRST_PASS_YIELD = """
WITH attempts AS (
    SELECT line_name, station_name, serial_no, recorded_at,
           count(*) FILTER (verdict = 'NOK') = 0 AS passed
    FROM station_results
    WHERE line_name IS NOT NULL AND station_name IS NOT NULL AND serial_no IS NOT NULL
      AND recorded_at IS NOT NULL
    GROUP BY ALL
),
units AS (
    SELECT line_name, station_name, serial_no, min(recorded_at)::DATE AS test_date,
           arg_min(passed, recorded_at) AS at_first, arg_max(passed, recorded_at) AS at_last,
           count(*) - 1 AS retests
    FROM attempts GROUP BY ALL
)
SELECT line_name, station_name, test_date, count(*) AS unit_count,
       count(*) FILTER (at_first) AS first_pass, count(*) FILTER (at_last) AS final_pass,
       sum(retests)::BIGINT AS retests, first_pass / unit_count AS first_pass_rate
FROM units GROUP BY line_name, station_name, test_date
"""

ESCAPED_REJECTS = f"""
WITH {STROKES_CTE},
last_strokes AS (
    SELECT * FROM strokes WHERE serial_no IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_no, station_name ORDER BY last_modified_at DESC, file_id DESC
    ) = 1
),
last_tests AS (
    SELECT serial_no, recorded_at, verdict FROM station_results WHERE station_name = '210'
    QUALIFY recorded_at = max(recorded_at) OVER (PARTITION BY serial_no)
)
SELECT serial_no, station_name, line_name, file_id, last_modified_at AS rejected_at,
       recorded_at AS end_test_at, count(*) FILTER (verdict = 'NOK') = 0 AS passed_end_test
FROM last_strokes JOIN last_tests USING (serial_no)
WHERE rejected AND recorded_at > last_modified_at
GROUP BY ALL
"""

PARAMETER_CAPABILITY = """
WITH readings AS (
    SELECT DISTINCT result_id, line_name, station_name, parameter_name, measured_value AS x,
           if(isfinite(lower_limit), lower_limit, NULL) AS lower_limit,
           if(isfinite(upper_limit), upper_limit, NULL) AS upper_limit
    FROM station_results
    WHERE line_name IS NOT NULL AND station_name IS NOT NULL AND parameter_name IS NOT NULL
      AND isfinite(measured_value)
)
SELECT line_name, station_name, parameter_name, lower_limit, upper_limit, count(*) AS readings,
       count(*) FILTER (x < lower_limit OR x > upper_limit) AS outside,
       avg(x) AS mean_value, stddev_samp(x) AS sd_value,
       CASE WHEN min(x) < max(x)
            THEN least(upper_limit - mean_value, mean_value - lower_limit) / (3 * sd_value)
       END AS cpk
FROM readings GROUP BY line_name, station_name, parameter_name, lower_limit, upper_limit
"""

FAULT_ORIGIN_COUNTS = """
WITH failures AS (
    SELECT line_name, station_name, serial_no FROM press_files
    WHERE station_name = '040' AND contains(relative_path, 'NOK')
    UNION ALL
    SELECT line_name, station_name, serial_no FROM station_results
    WHERE station_name IN ('050', '065') AND verdict = 'NOK'
),
counts AS (
    SELECT line_name, station_name,
           nullif(regexp_extract(origin_station, '^ *([0-9]{1,9}) *$', 1), '')::INT AS origin_no,
           count(DISTINCT serial_no) AS fail_count
    FROM failures LEFT JOIN component_links ON parent_serial = serial_no
    WHERE line_name IS NOT NULL AND serial_no IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
           PARTITION BY line_name ORDER BY fail_count DESC, station_name, origin_no NULLS LAST
       ) AS row_no
FROM counts
"""

_GENEALOGY_CTE = """
parts AS (
    SELECT DISTINCT parent_serial, child_serial FROM component_links
    WHERE parent_serial <> child_serial
),
failed AS (
    SELECT DISTINCT serial_no FROM station_results
    WHERE station_name = '210' AND verdict = 'NOK' AND serial_no IS NOT NULL
)"""

FAILED_UNIT_ROOT_LOTS = f"""
WITH RECURSIVE {_GENEALOGY_CTE},
reached(serial_no, item, hops) USING KEY (serial_no, item) AS (
    SELECT serial_no, serial_no, 0 FROM failed
    UNION ALL
    SELECT DISTINCT reached.serial_no, child_serial, reached.hops + 1
    FROM reached JOIN parts ON parent_serial = reached.item
    ANTI JOIN recurring.reached AS known
      ON known.serial_no = reached.serial_no AND known.item = child_serial
),
roots AS (
    SELECT * FROM reached WHERE hops > 0 AND item NOT IN (SELECT parent_serial FROM parts)
)
SELECT serial_no, item AS root_serial, hops FROM failed LEFT JOIN roots USING (serial_no)
"""

LOT_CONTAINMENT = f"""
WITH RECURSIVE {_GENEALOGY_CTE},
items(item) AS (SELECT parent_serial FROM parts UNION SELECT child_serial FROM parts),
reached AS (
    SELECT item AS lot_serial, item FROM items WHERE starts_with(item, 'LT')
    UNION
    SELECT lot_serial, parent_serial FROM reached JOIN parts ON child_serial = item
)
SELECT lot_serial, count(*) FILTER (starts_with(item, 'SN')) AS unit_count,
       count(serial_no) FILTER (starts_with(item, 'SN')) AS failed_units,
       failed_units / nullif(unit_count, 0) AS fail_rate
FROM reached LEFT JOIN failed ON serial_no = item
GROUP BY lot_serial
"""

SHIFT_FAULT_RATES = f"""
WITH {FAULT_EVENTS_CTE},
happenings AS (
    SELECT line_name, fault_at, counted, NULL AS serial_no FROM events
    UNION ALL
    SELECT line_name, recorded_at, NULL, serial_no FROM station_results
    WHERE line_name IS NOT NULL AND serial_no IS NOT NULL
),
{hour_spine_cte("happenings", "fault_at")}
SELECT line_name, hour_at AS shift_end, count(counted) AS fail_count,
       count(DISTINCT serial_no) AS unit_count,
       100 * fail_count / nullif(unit_count, 0) AS fault_rate
FROM happenings JOIN hours ON fault_at > hour_at - INTERVAL 8 HOUR AND fault_at <= hour_at
WHERE {local_hour_sql("hour_at")} IN (5, 15)
GROUP BY line_name, hour_at
"""

RETEST_RECOVERIES = """
WITH failed AS (
    SELECT line_name, station_name, parameter_name, serial_no,
           min(recorded_at) AS first_failure, max(recorded_at) AS last_failure
    FROM station_results WHERE verdict = 'NOK' AND recorded_at IS NOT NULL GROUP BY ALL
)
SELECT line_name, station_name, parameter_name, count(DISTINCT serial_no) AS failed_units,
       count(DISTINCT serial_no) FILTER (recorded_at > first_failure) AS retested_units,
       count(DISTINCT serial_no) FILTER (recorded_at > last_failure AND verdict = 'OK')
           AS recovered_units,
       recovered_units / nullif(retested_units, 0) AS recovery_rate
FROM failed JOIN station_results USING (line_name, station_name, parameter_name, serial_no)
GROUP BY line_name, station_name, parameter_name
"""

HOURLY_FAULT_ORIGINS = """
WITH failures AS (
    SELECT line_name, station_name, serial_no, last_modified_at AS failed_at FROM press_files
    WHERE station_name = '040' AND contains(relative_path, 'NOK')
    UNION ALL
    SELECT line_name, station_name, serial_no, recorded_at FROM station_results
    WHERE station_name IN ('050', '065') AND verdict = 'NOK'
),
counts AS (
    SELECT line_name, date_trunc('hour', failed_at - INTERVAL 1 MICROSECOND) AS window_start,
           station_name,
           nullif(regexp_extract(origin_station, '^ *([0-9]{1,9}) *$', 1), '')::INT AS origin_no,
           count(DISTINCT serial_no) AS fail_count
    FROM failures LEFT JOIN component_links ON parent_serial = serial_no
    WHERE line_name IS NOT NULL AND serial_no IS NOT NULL AND failed_at IS NOT NULL
    GROUP BY ALL
)
SELECT line_name, window_start,
       row_number() OVER (
           PARTITION BY line_name, window_start
           ORDER BY fail_count DESC, station_name, origin_no NULLS LAST
       ) AS row_no,
       station_name, origin_no, fail_count
FROM counts
"""

_UNIT_OBSERVATIONS_CTE = """
sightings AS (
    FROM (
        SELECT line_name, serial_no, station_name, last_modified_at AS seen_at,
               coalesce(contains(relative_path, 'NOK'), false) AS failed
        FROM press_files
        UNION ALL
        SELECT line_name, serial_no, station_name, recorded_at, coalesce(verdict = 'NOK', false)
        FROM station_results
    )
    WHERE serial_no IS NOT NULL AND station_name IS NOT NULL AND seen_at IS NOT NULL
)"""

LINE_BOTTLENECKS = f"""
WITH {_UNIT_OBSERVATIONS_CTE},
moves AS (
    SELECT line_name, lag(station_name) OVER unit AS from_station, station_name AS to_station,
           lag(seen_at) OVER unit AS left_at, seen_at
    FROM sightings WHERE line_name IS NOT NULL
    WINDOW unit AS (PARTITION BY line_name, serial_no ORDER BY seen_at, station_name)
    QUALIFY from_station <> to_station
),
queues AS (
    SELECT line_name, from_station, to_station,
           sum(step) OVER (
               PARTITION BY line_name, from_station, to_station ORDER BY instant
           ) AS size
    FROM (SELECT *, unnest([left_at, seen_at]) AS instant, unnest([1, -1]) AS step FROM moves)
),
peaks AS (SELECT * EXCLUDE size, max(size)::BIGINT AS peak_waiting FROM queues GROUP BY ALL),
waits AS (
    SELECT line_name, from_station, to_station, count(*) AS moves,
           sum(epoch_us(seen_at) - epoch_us(left_at)) / 1e6 AS total_seconds,
           median(epoch_us(seen_at) - epoch_us(left_at)) / 1e6 AS median_seconds
    FROM moves GROUP BY ALL
)
SELECT *, row_number() OVER (
           PARTITION BY line_name ORDER BY total_seconds DESC, from_station, to_station
       ) AS row_no
FROM waits JOIN peaks USING (line_name, from_station, to_station)
"""

UNIT_BUILD_RECORDS = f"""
WITH {_UNIT_OBSERVATIONS_CTE},
attempts AS (
    SELECT serial_no, station_name, seen_at, bool_or(failed) AS failed FROM sightings GROUP BY ALL
),
visits AS (
    SELECT serial_no, station_name, min(seen_at) AS first_at, max(seen_at) AS last_at,
           count(*) AS attempts, NOT arg_max(failed, seen_at) AS passed,
           ['020', '040', '050', '060', '065', '080', '100', '110', '150', '210'] AS route
    FROM attempts GROUP BY ALL
),
units AS (
    SELECT serial_no, route, bool_and(passed) AS all_passed, list(station_name) AS visited,
           coalesce(max(list_position(route, station_name)), 0) AS furthest,
           list(struct_pack(station_name, first_at, last_at, attempts, passed)
                ORDER BY first_at, station_name) AS visits
    FROM visits GROUP BY serial_no, route
)
SELECT serial_no, visits,
       [stop FOR stop IN route[:furthest] IF NOT list_contains(visited, stop)] AS skipped,
       CASE WHEN NOT all_passed THEN 'failed'
            WHEN list_has_all(visited, route) THEN 'complete' ELSE 'incomplete' END AS status
FROM units
"""

END_TEST_CORRELATIONS = """
WITH firsts AS (
    SELECT * FROM station_results
    WHERE parameter_name IS NOT NULL AND recorded_at IS NOT NULL AND isfinite(measured_value)
    QUALIFY row_number() OVER (
        PARTITION BY line_name, serial_no, station_name, parameter_name
        ORDER BY recorded_at, result_id
    ) = 1
),
pairs AS (
    SELECT line_name, early.station_name, early.parameter_name,
           late.parameter_name AS end_parameter, early.measured_value AS x, late.measured_value AS y
    FROM firsts AS early JOIN firsts AS late USING (line_name, serial_no)
    WHERE early.station_name <> '210' AND late.station_name = '210'
      AND early.recorded_at < late.recorded_at
)
SELECT line_name, station_name, parameter_name, end_parameter, count(*) AS unit_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x) AND min(y) < max(y), regr_slope(y, x), NULL) AS slope
FROM pairs GROUP BY ALL HAVING unit_count >= 10
"""
