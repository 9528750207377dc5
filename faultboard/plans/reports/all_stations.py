"""Digests that cover the seven test stations in addition to alarms and press rejects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import with_report_hour
from faultboard.operators.digest import (
    FAULT_KEYS,
    LINE_HOUR_KEYS,
    build_sections,
    sum_counts,
    top_faults,
)
from faultboard.operators.origins import count_failures_by_origin
from faultboard.operators.periods import assign_shifts
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import (
    END_TEST_STATION,
    SHIFT_END_HOURS,
    HOURLY_REPORT,
    SHIFT_REPORT,
    PLANT_TIMEZONE,
)
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import partition_by_date, save_table
from faultboard.sources.faults import read_all_fault_events
from faultboard.sources.schemas import LINKS
from faultboard.sources.tables import read_table

LINE_SHIFT_KEYS = ("line_name", "shift_end")


def all_station_digest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Save the hourly digest for every line and hour, including the seven test stations.

    A unit that fails the end test often fails several parameters and is retested, so the station
    Pareto counts distinct failed units for that station.
    """
    events = with_report_hour(read_all_fault_events(spark, tables), "fault_at")
    sections = _build_sections(events, LINE_HOUR_KEYS, HOURLY_REPORT.limit)
    return save_table(
        sections,
        resolve_output_folder(spark, output),
        partition_by_date("report_date", "window_start"),
    )


def all_station_shift_summary(
    spark: SparkSession,
    tables: str,
    *,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Save the full handover report for every line and shift: faults, stations and origins.

    The first two sections match ``all_station_digest``, but cover eight hours and the top ten
    faults. The ``origins`` section counts units that failed at stations 40, 50 and 65, grouped by
    the station that formed their parts, so that the next crew can trace failures upstream.
    """
    faults = materialize_unit_failures(read_all_fault_events(spark, tables))
    events = assign_shifts(faults, "fault_at", zone, gate_hours)
    origins = count_failures_by_origin(
        events, read_table(spark, tables, LINKS), LINE_SHIFT_KEYS
    )
    sections = union_by_name(
        _build_sections(events, LINE_SHIFT_KEYS, SHIFT_REPORT.limit),
        origins.withColumn("section", F.lit("origins")),
    )
    return save_table(
        sections,
        resolve_output_folder(spark, output),
        partition_by_date("report_date", "shift_end"),
    )


def materialize_unit_failures(events: DataFrame) -> DataFrame:
    """Return ``events`` with the unit failures materialized for reuse across report sections.

    Few strokes and measurements fail, so storing the failures avoids repeated full table scans.
    """
    is_alarm = F.col("fault_source") == "alarm"
    return events.filter(is_alarm).unionByName(materialize(events.filter(~is_alarm)))


def count_end_test_failed_units(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct units that failed the end test per key, as that station's ``fail_count``."""
    return (
        filter_not_null(events, "serial_no")
        .filter(F.col("station_name") == END_TEST_STATION)
        .groupBy(*keys, "station_name")
        .agg(F.count_distinct("serial_no").alias("fail_count"))
    )


def _build_sections(events: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    counts = sum_counts(events.filter(F.col("fail_count") > 0), *keys, *FAULT_KEYS)
    return build_sections(
        top_faults(counts, keys, limit), keys, count_end_test_failed_units(events, keys)
    )
