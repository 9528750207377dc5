"""Normalize alarms, press rejects and failed measurements to a common fault event schema.

A fault event has a ``fault_source``, ``source_id``, ``line_name``, ``station_name``,
``parameter_name``, ``fault_at``, ``ingested_at`` and ``fail_count``. The count is 0 for an alarm
without a description or a file without a name: such a row still produces a group in aggregations
but does not contribute to its total.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.names import has_reject_marker, has_line_name
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import (
    INSERT_PRESS_STATION,
    PRESS_FAULT_NAME,
    REJECTED,
    TEST_STATIONS,
)
from faultboard.sources.alarms import (
    PRIORITY_COLUMN,
    SOURCE_COLUMN,
    is_urgent,
    with_fault_names,
)
from faultboard.sources.schemas import ALARMS, PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table


def has_failed() -> Column:
    """Return a predicate for measurements with the failing verdict (case-sensitive)."""
    return F.col("verdict") == REJECTED


def failure_name() -> Column:
    """Return a measurement's fault name: the test's abort reason, or else the parameter name."""
    return F.coalesce("alarm_description", "parameter_name")


def alarms_to_faults(alarms: DataFrame) -> DataFrame:
    """Convert urgent alarms to fault events, including ``priority``."""
    return with_fault_names(alarms.filter(is_urgent())).select(
        F.lit("alarm").alias("fault_source"),
        F.col("alarm_id").alias("source_id"),
        "line_name",
        "station_name",
        "parameter_name",
        F.col("activated_at").alias("fault_at"),
        "ingested_at",
        F.col("parameter_name").isNotNull().cast("long").alias("fail_count"),
        F.col(PRIORITY_COLUMN).alias("priority"),
    )


def press_files_to_faults(press_files: DataFrame) -> DataFrame:
    """Convert insert press rejects to fault events, including ``serial_no``."""
    is_rejected = (F.col("station_name") == INSERT_PRESS_STATION) & has_reject_marker(
        F.col("relative_path")
    )
    return press_files.filter(is_rejected).select(
        F.lit("press").alias("fault_source"),
        F.col("file_id").alias("source_id"),
        "line_name",
        "station_name",
        F.lit(PRESS_FAULT_NAME).alias("parameter_name"),
        F.col("last_modified_at").alias("fault_at"),
        "ingested_at",
        F.col("file_name").isNotNull().cast("long").alias("fail_count"),
        "serial_no",
    )


def results_to_faults(results: DataFrame, name_col: Column | None = None) -> DataFrame:
    """Convert failed measurements to fault events, including ``serial_no`` and ``measured_value``.

    ``name_col`` supplies the ``parameter_name`` and defaults to ``failure_name()``.
    """
    return results.filter(has_failed()).select(
        F.lit("result").alias("fault_source"),
        F.col("result_id").alias("source_id"),
        "line_name",
        "station_name",
        (failure_name() if name_col is None else name_col).alias("parameter_name"),
        F.col("recorded_at").alias("fault_at"),
        "ingested_at",
        F.lit(1).cast("long").alias("fail_count"),
        "serial_no",
        F.nanvl("measured_value", F.lit(None)).alias("measured_value"),
    )


def build_fault_events(alarms: DataFrame, press_files: DataFrame) -> DataFrame:
    """Union urgent alarms and press rejects that have a line and a time; inputs may be streams."""
    return filter_not_null(_union_faults_with_line(alarms, press_files), "fault_at")


def read_fault_events(spark: SparkSession, tables: str) -> DataFrame:
    """Read the alarm and press file tables and apply ``build_fault_events``."""
    return build_fault_events(
        read_table(spark, tables, ALARMS), read_table(spark, tables, PRESS_FILES)
    )


def read_all_fault_events(spark: SparkSession, tables: str) -> DataFrame:
    """Read urgent alarms, press rejects and test station failures that have a line."""
    alarms = read_table(spark, tables, ALARMS)
    press_files = read_table(spark, tables, PRESS_FILES)
    return union_by_name(
        _union_faults_with_line(alarms, press_files), read_test_failures(spark, tables)
    )


def read_test_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Read test station failures that have a line, as fault events."""
    results = read_table(spark, tables, RESULTS).filter(
        F.col("station_name").isin(*TEST_STATIONS)
    )
    return results_to_faults(filter_not_null(results, "line_name"))


def _union_faults_with_line(alarms: DataFrame, press_files: DataFrame) -> DataFrame:
    # Filter on the source columns so that the predicates can be pushed down to the scans.
    return union_by_name(
        alarms_to_faults(alarms.filter(has_line_name(F.col(SOURCE_COLUMN)))),
        press_files_to_faults(filter_not_null(press_files, "line_name")),
    )
