"""Scheduled reports for a single line and run time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import is_shift_end_hour, timestamp_literal
from faultboard.functions.layout import (
    build_message_json,
    format_period,
    build_report_blocks,
)
from faultboard.functions.names import contains_ignore_case
from faultboard.operators.digest import (
    FAULT_KEYS,
    SECTION_COLUMNS,
    collect_section_arrays,
    build_sections,
    sum_counts,
    top_faults_by_report,
)
from faultboard.operators.periods import window_start
from faultboard.operators.rows import union_by_name
from faultboard.settings import (
    AS_OF,
    SHIFT_END_HOURS,
    HOURLY_REPORT,
    DEFAULT_LINE,
    SHIFT_REPORT,
    DEFAULT_SHOP,
    PLANT_TIMEZONE,
    ReportSpec,
)
from faultboard.sinks.outbox import post_message
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sources.alarms import SOURCE_COLUMN
from faultboard.sources.faults import alarms_to_faults, press_files_to_faults
from faultboard.sources.schemas import ALARMS, PRESS_FILES
from faultboard.sources.tables import read_table


def fault_digest_run(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    line: str = DEFAULT_LINE,
    shop: str = DEFAULT_SHOP,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Post one line's hourly digest: its top 20 faults and their station Pareto.

    Counts all events after the start of the hour before ``as_of``, with no upper bound. In a
    shift-end hour (``gate_hours``), a short summary is appended with the top 10 alarms of the same
    period, excluding press rejects; ``shift_summary_run`` covers the whole shift. The message is
    written to the outbox at ``output`` even if there are no faults, and its rows are returned.
    """
    since = window_start(timestamp_literal(as_of), HOURLY_REPORT)
    reports = (
        [HOURLY_REPORT, SHIFT_REPORT]
        if is_shift_end_hour(as_of, zone, gate_hours)
        else [HOURLY_REPORT]
    )
    counts = (
        _count_line_faults(spark, tables, since, line, shop)
        .withColumn("report", F.explode(F.lit([report.name for report in reports])))
        .filter(
            (F.col("report") == HOURLY_REPORT.name) | (F.col("fault_source") == "alarm")
        )
    )
    sections = materialize(_build_digest(counts))
    message = _build_message(
        sections, reports, format_period(since, timestamp_literal(as_of), zone)
    )
    post_message(message, resolve_output_folder(spark, output), "digest", line, as_of)
    return sections.withColumn("section", F.concat_ws("_", "report", "section")).select(
        *SECTION_COLUMNS
    )


def shift_summary_run(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    line: str = DEFAULT_LINE,
    shop: str = DEFAULT_SHOP,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Post one line's top 10 faults and station Pareto for the last eight hours.

    Press rejects are included. Outside the shift-end hours (``gate_hours``), nothing is posted and
    the result is empty.
    """
    since = window_start(timestamp_literal(as_of), SHIFT_REPORT)
    counts = _count_line_faults(spark, tables, since, line, shop).withColumn(
        "report", F.lit(SHIFT_REPORT.name)
    )
    if not is_shift_end_hour(as_of, zone, gate_hours):
        return _build_digest(counts).select(*SECTION_COLUMNS).limit(0)
    sections = materialize(_build_digest(counts))
    message = _build_message(
        sections, [SHIFT_REPORT], format_period(since, timestamp_literal(as_of), zone)
    )
    post_message(
        message, resolve_output_folder(spark, output), "shift-summary", line, as_of
    )
    return sections.select(*SECTION_COLUMNS)


def _count_line_faults(
    spark: SparkSession, tables: str, since: Column, line: str, shop: str
) -> DataFrame:
    alarms = read_table(spark, tables, ALARMS).filter(
        (F.col("activated_at") > since)
        & contains_ignore_case(F.col(SOURCE_COLUMN), line)
    )
    press_files = read_table(spark, tables, PRESS_FILES).filter(
        (F.col("last_modified_at") > since)
        & (F.col("shop_name") == shop)
        & (F.col("line_name") == line)
    )
    return sum_counts(
        union_by_name(alarms_to_faults(alarms), press_files_to_faults(press_files)),
        *FAULT_KEYS,
    )


def _build_digest(counts: DataFrame) -> DataFrame:
    return build_sections(top_faults_by_report(counts, []), ["report"])


def _build_message(
    sections: DataFrame, reports: Sequence[ReportSpec], period: Column
) -> DataFrame:
    blocks = F.concat(*(build_report_blocks(report, period) for report in reports))
    return collect_section_arrays(sections, []).select(build_message_json(blocks))
