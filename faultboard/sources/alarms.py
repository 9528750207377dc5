"""Shared views of the alarm table, ordered from least to most restrictive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.names import extract_line, has_line_name, extract_station
from faultboard.settings import URGENT_PRIORITIES
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table

SOURCE_COLUMN = "alarm_source_scada_short_name"
PRIORITY_COLUMN = "alarm_priority_desc"

STATION_KEYS = ("line_name", "station_name")
FAULT = ("line_name", "station_name", "parameter_name")


def is_urgent() -> Column:
    """Return a predicate for urgent priorities; the match is case- and whitespace-sensitive."""
    return F.col(PRIORITY_COLUMN).isin(*URGENT_PRIORITIES)


def with_fault_names(alarms: DataFrame) -> DataFrame:
    """Add the line, station and parameter columns that identify an alarm's fault in reports."""
    return alarms.withColumns(
        {
            "line_name": extract_line(F.col(SOURCE_COLUMN)),
            "station_name": extract_station(F.col(SOURCE_COLUMN)),
            "parameter_name": F.col("alarm_description"),
        }
    )


def filter_with_line_and_time(alarms: DataFrame) -> DataFrame:
    """Return alarms that have a line and an activation time, with the fault name columns added."""
    return with_fault_names(
        alarms.filter(
            has_line_name(F.col(SOURCE_COLUMN)) & F.col("activated_at").isNotNull()
        )
    )


def filter_described_alarms(alarms: DataFrame) -> DataFrame:
    """Return alarms that have a line, an activation time and a description."""
    return filter_with_line_and_time(alarms).filter(F.col("parameter_name").isNotNull())


def filter_urgent_alarms(alarms: DataFrame) -> DataFrame:
    """Return urgent alarms that have a line, a time and a description. Duplicates are kept."""
    return filter_described_alarms(alarms).filter(is_urgent())


def get_distinct_activations(alarms: DataFrame) -> DataFrame:
    """Return the distinct activation times of each fault, regardless of priority."""
    return filter_described_alarms(alarms).select(*FAULT, "activated_at").distinct()


def read_urgent_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Read the alarm table and apply ``filter_urgent_alarms``."""
    return filter_urgent_alarms(read_table(spark, tables, ALARMS))
