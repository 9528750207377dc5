"""Fault counts for individual source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import as_utc, timestamp_literal
from faultboard.functions.names import has_reject_marker, contains_ignore_case
from faultboard.operators.digest import sum_counts
from faultboard.operators.rows import filter_not_null
from faultboard.settings import HISTORY_START, DEFAULT_LINE, TEST_STATIONS
from faultboard.sources.alarms import SOURCE_COLUMN, STATION_KEYS, is_urgent
from faultboard.sources.faults import alarms_to_faults, failure_name, has_failed
from faultboard.sources.schemas import ALARMS, PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table, run_sql

ALARM_COUNTS_STATEMENT = """
SELECT substring_index(alarm_source_scada_short_name, '-', -1) AS station_name,
       alarm_description AS parameter_name,
       count(alarm_description) AS fail_count
FROM IDENTIFIER(:table_name)
WHERE alarm_priority_desc IN ('critical', 'high')
  AND activated_at > CAST(:since AS TIMESTAMP_NTZ)
  AND contains(lower(alarm_source_scada_short_name), lower(:line))
GROUP BY ALL
"""


def alarm_counts_by_station(
    spark: SparkSession,
    tables: str,
    *,
    line: str = DEFAULT_LINE,
    since: datetime = HISTORY_START
) -> DataFrame:
    """Count a line's urgent alarms after ``since`` by station and description, with no top-N limit.

    ``line`` is matched as a case-insensitive substring of the alarm source.
    """
    alarms = read_table(spark, tables, ALARMS).filter(
        (F.col("activated_at") > timestamp_literal(since))
        & is_urgent()
        & contains_ignore_case(F.col(SOURCE_COLUMN), line)
    )
    return sum_counts(alarms_to_faults(alarms), "station_name", "parameter_name")


def alarm_counts_in_table(
    spark: SparkSession,
    table_name: str,
    *,
    line: str = DEFAULT_LINE,
    since: datetime = HISTORY_START
) -> DataFrame:
    """Compute ``alarm_counts_by_station`` with parameterised SQL over a named table or view."""
    return run_sql(
        spark,
        ALARM_COUNTS_STATEMENT,
        table_name=table_name,
        line=line,
        since=str(as_utc(since)),
    )


def press_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the file count, reject count and reject rate per shop, line, press and UTC day."""
    files = filter_not_null(read_table(spark, tables, PRESS_FILES), "last_modified_at")
    day = F.col("last_modified_at").cast("date").alias("fault_date")
    rejected_file_name = F.when(
        has_reject_marker(F.col("relative_path")), F.col("file_name")
    )
    return (
        files.groupBy("shop_name", *STATION_KEYS, day)
        .agg(
            F.count("file_name").alias("file_count"),
            F.count(rejected_file_name).alias("fail_count"),
        )
        .withColumn("reject_rate", F.try_divide("fail_count", "file_count"))
    )


def multi_station_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily failed measurements for the seven test stations in a single scan."""
    results = filter_not_null(
        read_table(spark, tables, RESULTS), "line_name", "recorded_at"
    )
    day = F.col("recorded_at").cast("date").alias("fault_date")
    return (
        results.filter(F.col("station_name").isin(*TEST_STATIONS))
        .groupBy(*STATION_KEYS, failure_name().alias("parameter_name"), day)
        .agg(
            F.count("*").alias("result_count"),
            F.count_if(has_failed()).alias("fail_count"),
        )
        .filter(F.col("fail_count") > 0)
    )


def station_unique_units(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct failed units per station and day, deduplicating across retests and parameters.

    ``repeat_units`` counts the units that failed in more than one attempt that day.
    """
    results = read_table(spark, tables, RESULTS)
    failures = filter_not_null(results, *STATION_KEYS, "recorded_at").filter(
        has_failed()
    )
    day = F.col("recorded_at").cast("date").alias("fault_date")
    failures_per_unit = failures.groupBy(*STATION_KEYS, day, "serial_no").agg(
        F.count("*").alias("fail_rows"),
        (F.min("recorded_at") < F.max("recorded_at")).alias("failed_again"),
    )
    return failures_per_unit.groupBy(*STATION_KEYS, "fault_date").agg(
        F.sum("fail_rows").alias("fail_rows"),
        F.count("serial_no").alias("failed_units"),
        F.count(F.when(F.col("failed_again"), F.col("serial_no"))).alias(
            "repeat_units"
        ),
    )
