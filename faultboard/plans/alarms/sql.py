"""DuckDB reference queries for testing the alarm jobs with their default settings."""

from faultboard.sources.sql import (
    ALARM_VIEWS_CTE,
    MERGED_ALARMS_CTE,
    alarm_views_cte,
    local_hour_sql,
)

ALARM_TEMPLATE_COUNTS = r"""
WITH wordings AS (
    SELECT alarm_description AS wording, count(*) AS wording_rows,
           regexp_replace(lower(nfc_normalize(alarm_description)), '[0-9]+', '#', 'g') AS masked
    FROM scada_alarms
    WHERE alarm_priority_desc IN ('critical', 'high') AND alarm_description IS NOT NULL
    GROUP BY alarm_description
)
SELECT trim(regexp_replace(masked, '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS template,
       sum(wording_rows)::BIGINT AS fail_count, count(*) AS wordings,
       first(wording ORDER BY wording_rows DESC, wording) AS usual_wording
FROM wordings GROUP BY ALL
"""

ALARM_FLOODS = f"""
WITH {ALARM_VIEWS_CTE},
slotted AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, activated_at) AS slot FROM activations),
flooded AS (
    SELECT line_name, slot, count(*) AS in_slot,
           lag(slot) OVER (PARTITION BY line_name ORDER BY slot)
               IS DISTINCT FROM slot - INTERVAL 10 MINUTE AS opens
    FROM slotted GROUP BY line_name, slot HAVING in_slot > 10
),
floods AS (
    SELECT *, max(if(opens, slot, NULL)) OVER (PARTITION BY line_name ORDER BY slot) AS flood_start
    FROM flooded
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY line_name, flood_start, station_name) AS at_station
    FROM slotted JOIN floods USING (line_name, slot)
)
SELECT line_name, flood_start, max(slot) + INTERVAL 10 MINUTE AS flood_end,
       count(*) AS activations, max(in_slot) AS peak_slot,
       count(DISTINCT station_name) AS station_count,
       first(station_name ORDER BY at_station DESC, station_name) AS top_station
FROM members GROUP BY ALL
"""

CHATTERING_ALARMS = f"""
WITH {ALARM_VIEWS_CTE},
windowed AS (
    SELECT *, lag(activated_at) OVER fault AS previous_at,
           count(*) OVER (fault RANGE INTERVAL 60 SECOND PRECEDING) AS in_minute
    FROM activations
    WINDOW fault AS (PARTITION BY line_name, station_name, parameter_name ORDER BY activated_at)
)
SELECT line_name, station_name, parameter_name, count(*) AS activations,
       count(*) FILTER (in_minute >= 3) AS chatter_count, max(in_minute) AS peak_per_minute,
       count(*) FILTER (previous_at IS NULL OR activated_at > previous_at + INTERVAL 60 SECOND)
           AS debounced_count
FROM windowed GROUP BY ALL HAVING chatter_count > 0
"""

_CLEARED_ALARMS_CTE = f"""{ALARM_VIEWS_CTE},
cleared AS (
    SELECT DISTINCT alarm_id, line_name, station_name, activated_at, cleared_at
    FROM named_alarms WHERE is_urgent AND line_name IS NOT NULL AND cleared_at > activated_at
)"""

STATION_DOWNTIME = f"""
WITH {_CLEARED_ALARMS_CTE},
days AS (
    SELECT *, unnest(range(activated_at::DATE::TIMESTAMP, cleared_at, INTERVAL 1 DAY)) AS midnight
    FROM cleared
),
ends AS (
    SELECT line_name, station_name, midnight, greatest(activated_at, midnight) AS t, 1 AS step
    FROM days
    UNION ALL
    SELECT line_name, station_name, midnight, least(cleared_at, midnight + INTERVAL 1 DAY), -1
    FROM days
),
stretches AS (
    SELECT line_name, station_name, midnight, sum(sum(step)) OVER in_day AS active,
           date_diff('microsecond', t, lead(t) OVER in_day) AS micros
    FROM ends GROUP BY line_name, station_name, midnight, t
    WINDOW in_day AS (PARTITION BY line_name, station_name, midnight ORDER BY t)
)
SELECT line_name, station_name, midnight::DATE AS fault_date, sum(micros) / 1e6 AS down_seconds,
       max(active)::BIGINT AS peak_active
FROM stretches WHERE active > 0 GROUP BY ALL
"""

STATION_RELIABILITY = f"""
WITH {_CLEARED_ALARMS_CTE},
starts AS (
    SELECT line_name, station_name, activated_at, max(cleared_at) AS cleared_at
    FROM cleared GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(activated_at > max(cleared_at) OVER (
               PARTITION BY line_name, station_name ORDER BY activated_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM starts
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY line_name, station_name ORDER BY activated_at) AS n
    FROM marked
),
outages AS (
    SELECT line_name, station_name,
           date_diff('microsecond', min(activated_at), max(cleared_at)) / 1e6 AS down,
           date_diff(
               'microsecond', max(cleared_at),
               lead(min(activated_at)) OVER (PARTITION BY line_name, station_name ORDER BY n)
           ) / 1e6 AS up
    FROM numbered GROUP BY line_name, station_name, n
)
SELECT line_name, station_name, count(*) AS outages, avg(down) AS mttr_seconds,
       median(down) AS median_seconds, max(down) AS longest_seconds, avg(up) AS mtbf_seconds
FROM outages GROUP BY ALL
"""

STANDING_ALARMS_AT_HANDOVER = f"""
WITH {MERGED_ALARMS_CTE}, {alarm_views_cte("latest")}
SELECT run_id, line_name, count(*) AS standing_count,
       count(*) FILTER (activated_at < as_of - INTERVAL 8 HOUR) AS stale_count,
       min(activated_at) AS oldest_at,
       first(alarm_id ORDER BY activated_at, alarm_id) AS oldest_alarm_id
FROM urgent JOIN report_runs ON activated_at <= as_of AND (cleared_at IS NULL OR cleared_at > as_of)
WHERE {local_hour_sql("as_of")} IN (5, 15)
GROUP BY ALL
"""

_ORDERED_ACTIVATIONS_CTE = f"""{ALARM_VIEWS_CTE},
in_order AS (
    SELECT *, row_number() OVER raised AS place,
           activated_at - lag(activated_at) OVER raised AS pause,
           lag(station_name) OVER raised AS station_before,
           lag(parameter_name) OVER raised AS parameter_before
    FROM activations
    WINDOW raised AS (PARTITION BY line_name ORDER BY activated_at, station_name, parameter_name)
)"""

FIRST_OUT_ALARMS = f"""
WITH {_ORDERED_ACTIVATIONS_CTE},
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 SECOND)
                  OVER (PARTITION BY line_name ORDER BY place) AS n
    FROM in_order
),
led AS (
    SELECT line_name, arg_min(station_name, place) AS leader_station,
           arg_min(parameter_name, place) AS leader_parameter, count(*) AS members
    FROM numbered GROUP BY line_name, n
    HAVING count(DISTINCT (station_name, parameter_name)) >= 3
)
SELECT line_name, leader_station AS station_name, leader_parameter AS parameter_name,
       count(*) AS cascades, sum(members - 1)::BIGINT AS followers, max(members) AS largest_cascade
FROM led GROUP BY ALL
"""

# Edges of the fault transition graph used by alarm_families and alarm_root_cause_rank.
FAULT_STEPS = f"""
WITH {_ORDERED_ACTIVATIONS_CTE},
totals AS (
    SELECT line_name, station_name AS station_before, parameter_name AS parameter_before,
           count(*) AS activations_before
    FROM activations GROUP BY ALL
)
SELECT line_name, station_before, parameter_before, activations_before,
       station_name, parameter_name, count(*) AS steps
FROM in_order JOIN totals USING (line_name, station_before, parameter_before)
WHERE pause <= INTERVAL 60 SECOND
  AND (station_name <> station_before OR parameter_name <> parameter_before)
GROUP BY ALL
"""

ALARM_FAMILIES = f"""
WITH RECURSIVE linked AS (
    SELECT line_name, [station_before, parameter_before] AS a, [station_name, parameter_name] AS b
    FROM ({FAULT_STEPS}) WHERE steps >= 3 AND 5 * steps >= activations_before
),
links AS (FROM linked UNION SELECT line_name, b, a FROM linked),
related AS (
    SELECT line_name, a AS fault, a AS kin FROM links
    UNION
    SELECT related.line_name, fault, b
    FROM related JOIN links ON links.line_name = related.line_name AND a = kin
)
SELECT line_name, fault[1] AS station_name, fault[2] AS parameter_name,
       min(kin)[1] AS family_station, min(kin)[2] AS family_parameter, count(*) AS family_size
FROM related GROUP BY line_name, fault
"""

ALARM_CO_OCCURRENCE = f"""
WITH {ALARM_VIEWS_CTE},
members AS (
    SELECT DISTINCT line_name, time_bucket(INTERVAL 5 MINUTE, activated_at) AS slot, parameter_name
    FROM described
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY parameter_name) AS holding,
           (SELECT count(DISTINCT (line_name, slot)) FROM members) AS baskets
    FROM members
)
SELECT a.parameter_name AS if_parameter, b.parameter_name AS then_parameter, count(*) AS together,
       together / a.holding AS confidence, confidence / (b.holding / a.baskets) AS lift
FROM counted AS a JOIN counted AS b USING (line_name, slot)
WHERE a.parameter_name <> b.parameter_name
GROUP BY a.parameter_name, b.parameter_name, a.holding, b.holding, a.baskets
HAVING together >= 3 AND 500 * together >= a.baskets AND 2 * together >= a.holding
"""

KNOCK_ON_ALARMS = f"""
WITH {ALARM_VIEWS_CTE},
judged AS (
    SELECT line_name, station_name, EXISTS (
               SELECT 1 FROM urgent AS feeder JOIN stations USING (station_name)
               WHERE feeder.line_name = own.line_name AND next_station = own.station_name
                 AND feeder.activated_at < own.activated_at AND feeder.cleared_at > own.activated_at
           ) AS knock_on
    FROM urgent AS own
)
SELECT line_name, station_name, count(*) AS fail_count,
       count(*) FILTER (knock_on) AS knock_on_count, count(*) FILTER (NOT knock_on) AS own_count
FROM judged GROUP BY ALL
"""
