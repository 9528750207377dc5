"""Common table expressions for the DuckDB reference queries that the jobs are tested against.

Each ``sql`` module defines the expected output of the jobs in its package, favoring clarity over
scalability. The jobs themselves do not use these queries.
"""

NAMED_ALARMS_CTE = """
named_alarms AS (
    SELECT *,
           upper(string_split(alarm_source_scada_short_name, '-')[2]) AS line_name,
           string_split(alarm_source_scada_short_name, '-')[-1] AS station_name,
           alarm_description AS parameter_name,
           alarm_priority_desc IN ('critical', 'high') AS is_urgent
    FROM {alarms}
)"""

_ALARM_VIEWS_CTE = f"""{NAMED_ALARMS_CTE},
described AS (
    SELECT * FROM named_alarms
    WHERE line_name IS NOT NULL AND parameter_name IS NOT NULL AND activated_at IS NOT NULL
),
urgent AS (
    SELECT *, date_trunc('hour', activated_at - INTERVAL 1 MICROSECOND) AS window_start
    FROM described WHERE is_urgent
),
activations AS (
    SELECT DISTINCT line_name, station_name, parameter_name, activated_at FROM described
)"""


def alarm_views_cte(alarms_table: str = "scada_alarms") -> str:
    """Build the ``named_alarms``, ``described``, ``urgent`` and ``activations`` CTEs for a table."""
    return _ALARM_VIEWS_CTE.format(alarms=alarms_table)


ALARM_VIEWS_CTE = alarm_views_cte()

FAULT_EVENTS_CTE = f"""{ALARM_VIEWS_CTE},
events AS (
    SELECT *, date_trunc('hour', fault_at - INTERVAL 1 MICROSECOND) AS window_start
    FROM (
        SELECT 'alarm' AS fault_source, line_name, station_name, parameter_name,
               activated_at AS fault_at, ingested_at, alarm_description AS counted,
               NULL::VARCHAR AS serial_no
        FROM named_alarms WHERE is_urgent
        UNION ALL
        SELECT 'press', line_name, station_name, 'Short-Stab',
               last_modified_at, ingested_at, file_name, serial_no
        FROM press_files WHERE station_name = '040' AND contains(relative_path, 'NOK')
    )
    WHERE line_name IS NOT NULL AND fault_at IS NOT NULL
),
hourly AS (
    SELECT line_name, window_start, fault_source, station_name, parameter_name,
           count(counted) AS fail_count
    FROM events GROUP BY ALL
)"""

STROKES_CTE = """
strokes AS (
    SELECT DISTINCT file_id, line_name, station_name, serial_no, last_modified_at,
           contains(relative_path, 'NOK') AS rejected
    FROM press_files
    WHERE line_name IS NOT NULL AND station_name IS NOT NULL
      AND relative_path IS NOT NULL AND last_modified_at IS NOT NULL
)"""

MERGED_ALARMS_CTE = """
latest AS (
    SELECT * FROM scada_alarms
    QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY ingested_at DESC) = 1
),
deciding AS (
    SELECT * FROM alarm_changes
    WHERE alarm_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY change_id DESC) = 1
),
merged AS (
    SELECT * FROM latest ANTI JOIN deciding USING (alarm_id)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE op = 'upsert'
)"""

FAULT_ORDER = "fail_count DESC, station_name NULLS LAST, parameter_name NULLS LAST"


def local_hour_sql(time_expr: str, zone: str = "'America/Chicago'") -> str:
    """Build a SQL expression for the local hour of a UTC timestamp."""
    return f"hour(timezone({zone}, timezone('UTC', {time_expr})))"


def hour_spine_cte(table: str, time_col: str) -> str:
    """Build the ``hours`` CTE: one ``hour_at`` per UTC hour within two days of any row's date."""
    return f"""
hours AS (
    SELECT DISTINCT midnight + to_hours(later) AS hour_at
    FROM (SELECT DISTINCT {time_col}::DATE::TIMESTAMP AS midnight FROM {table}),
         range(-48, 48) AS steps(later)
)"""


def top_faults_sql(counts_table: str, keys: str, limit: int | str) -> str:
    """Build a query for the top ``limit`` faults per digest, ranked in ``row_no``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {FAULT_ORDER}) AS row_no
    FROM {counts_table} QUALIFY row_no <= {limit}"""


def digest_sections_cte(counts_table: str, keys: str, limit: int | str) -> str:
    """Build the ``digest`` CTE with the faults and stations sections of each digest."""
    return f"""
top AS ({top_faults_sql(counts_table, keys, limit)}
),
unnumbered AS (
    SELECT {keys}, 'faults' AS section, station_name, parameter_name, fail_count FROM top
    UNION ALL
    SELECT {keys}, 'stations', station_name, NULL, sum(fail_count)::BIGINT
    FROM top GROUP BY {keys}, station_name
),
digest AS (
    SELECT {keys}, section,
           row_number() OVER (PARTITION BY {keys}, section ORDER BY {FAULT_ORDER}) AS row_no,
           station_name, parameter_name, fail_count
    FROM unnumbered
)"""
