"""Chat messages for every logged run and line."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal, in_date_range
from faultboard.functions.layout import (
    ORIGIN_FIELDS,
    build_message_json,
    format_period,
    build_report_blocks,
)
from faultboard.operators.digest import (
    FAULT_KEYS,
    collect_section_arrays,
    build_sections,
    sum_counts,
    top_faults_by_report,
)
from faultboard.operators.origins import count_failures_by_origin
from faultboard.operators.periods import (
    is_shift_end_run,
    join_covering_runs_with_totals,
    join_runs_between,
    explode_run_hours,
    window_start,
)
from faultboard.operators.rows import filter_not_null
from faultboard.plans.reports.all_stations import (
    count_end_test_failed_units,
    materialize_unit_failures,
)
from faultboard.session import get_shuffle_partitions
from faultboard.settings import (
    SHIFT_END_HOURS,
    HOURLY_REPORT,
    INSERT_PRESS_STATION,
    SHIFT_REPORT,
    PLANT_TIMEZONE,
    ReportSpec,
)
from faultboard.sinks.outbox import queue_messages
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sources.faults import read_all_fault_events, read_fault_events
from faultboard.sources.schemas import LINKS, RUNS
from faultboard.sources.tables import read_table

LINE_RUN_KEYS = ["line_name", "as_of"]
DIGEST_KEYS = [*LINE_RUN_KEYS, "report"]


def digest_messages(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Queue a ready-to-post JSON message for every logged run and every line that has faults.

    Each message contains the hourly digest, followed by the shift summary in shift-end hours
    (``gate_hours``). A run without faults still gets a message, with table headers only. Runs can
    be limited to a UTC date range. Messages already in the outbox at ``output`` are not requeued.
    """
    events = read_fault_events(spark, tables)
    in_scan_range = _in_reach(first_day, last_day)
    runs = _read_runs(
        spark, tables, first_day, last_day, is_shift_end_run(zone, gate_hours)
    )
    counts = sum_counts(
        _assign_events_to_runs(events.filter(in_scan_range), runs),
        *DIGEST_KEYS,
        *FAULT_KEYS,
    )
    sections = build_sections(top_faults_by_report(counts, LINE_RUN_KEYS), DIGEST_KEYS)
    digests = _build_due_digests(sections, events.filter(~in_scan_range), runs)
    return _enqueue_digests(
        digests, _build_blocks(zone, with_origins=False), output
    ).select(
        "run_id",
        "line_name",
        _section_total(HOURLY_REPORT, "faults").alias("hourly_total"),
        F.when(F.col("ends_shift"), _section_total(SHIFT_REPORT, "faults")).alias(
            "shift_total"
        ),
        F.size("blocks").alias("block_count"),
        build_message_json(F.col("blocks")).alias("message"),
    )


def all_station_messages(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Queue the full report as a message for every logged run and line, like ``digest_messages``.

    The report includes the seven test stations and counts distinct failed units for the end test.
    A third table groups failed units by the station that formed their parts; in the shift summary
    it excludes failures at the insert press. ``totals`` holds the sum of each table.
    """
    events = filter_not_null(read_all_fault_events(spark, tables), "fault_at")
    runs = _read_runs(
        spark, tables, first_day, last_day, is_shift_end_run(zone, gate_hours)
    )
    in_scan_range = _in_reach(first_day, last_day)
    has_failures = F.col("fail_count") > 0
    run_events = _assign_events_to_runs(
        materialize_unit_failures(events.filter(in_scan_range)), runs
    )
    matched_events = filter_not_null(run_events, "as_of")
    top_counts = top_faults_by_report(
        sum_counts(run_events.filter(has_failures), *DIGEST_KEYS, *FAULT_KEYS),
        LINE_RUN_KEYS,
    )
    sections = build_sections(
        top_counts,
        DIGEST_KEYS,
        station_totals=count_end_test_failed_units(matched_events, DIGEST_KEYS),
    )
    origins = _collect_origin_arrays(matched_events, read_table(spark, tables, LINKS))
    digests = _build_due_digests(
        sections, events.filter(has_failures & ~in_scan_range), runs
    ).join(origins, LINE_RUN_KEYS, "left")
    hourly_totals, shift_totals = (
        F.array(
            *(
                _section_total(report, section)
                for section in ("faults", "stations", "origins")
            )
        )
        for report in (HOURLY_REPORT, SHIFT_REPORT)
    )
    return _enqueue_digests(
        digests, _build_blocks(zone, with_origins=True), output
    ).select(
        "run_id",
        "line_name",
        _append_shift_blocks(hourly_totals, shift_totals).alias("totals"),
        build_message_json(F.col("blocks")).alias("message"),
    )


def _read_runs(
    spark: SparkSession,
    tables: str,
    first_day: date | None,
    last_day: date | None,
    is_shift_end: Column,
) -> DataFrame:
    runs = read_table(spark, tables, RUNS).filter(
        in_date_range(F.col("as_of"), first_day, last_day)
    )
    return runs.select("run_id", "as_of", is_shift_end.alias("ends_shift"))


def _in_reach(first_day: date | None, last_day: date | None) -> Column:
    """Return whether a run in the date range may cover an event. Every lookback is under a day."""
    if not first_day and not last_day:
        return F.lit(True)
    return in_date_range(
        F.col("fault_at"), first_day and first_day - timedelta(days=1), last_day
    )


def _assign_events_to_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Emit each event once per covering report, plus once unassigned so that its line is retained."""
    run_hours = explode_run_hours(runs, HOURLY_REPORT).unionByName(
        explode_run_hours(runs.filter("ends_shift"), SHIFT_REPORT)
    )
    return join_covering_runs_with_totals(events, "fault_at", run_hours)


def _build_due_digests(
    sections: DataFrame, other_events: DataFrame, runs: DataFrame
) -> DataFrame:
    """Pair every run with every line in ``sections`` or ``other_events``, and join its sections."""
    section_arrays = materialize(collect_section_arrays(sections, LINE_RUN_KEYS))
    lines = (
        section_arrays.select("line_name")
        .union(other_events.select("line_name"))
        .distinct()
    )
    line_runs = join_runs_between(
        lines, runs, timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    # The few lines fit in a single partition, so repartition to render their messages in parallel.
    repartitioned = line_runs.repartition(
        get_shuffle_partitions(runs.sparkSession), *LINE_RUN_KEYS
    )
    return repartitioned.join(section_arrays, LINE_RUN_KEYS, "left")


def _collect_origin_arrays(run_events: DataFrame, links: DataFrame) -> DataFrame:
    def collect_origins(report: ReportSpec) -> Column:
        row = F.when(F.col("report") == report.name, F.struct("row_no", *ORIGIN_FIELDS))
        return F.sort_array(F.collect_list(row)).alias(f"{report.name}_origins")

    is_included = (F.col("report") == HOURLY_REPORT.name) | (
        F.col("station_name") != INSERT_PRESS_STATION
    )
    counts = count_failures_by_origin(
        run_events.filter(is_included), links, DIGEST_KEYS
    )
    return counts.groupBy(*LINE_RUN_KEYS).agg(
        collect_origins(HOURLY_REPORT), collect_origins(SHIFT_REPORT)
    )


def _build_blocks(zone: str, with_origins: bool) -> Column:
    def render_report(report: ReportSpec) -> Column:
        as_of = F.col("as_of")
        period = format_period(window_start(as_of, report), as_of, zone)
        return build_report_blocks(report, period, with_origins)

    return _append_shift_blocks(
        render_report(HOURLY_REPORT), render_report(SHIFT_REPORT)
    )


def _append_shift_blocks(hourly_items: Column, shift_items: Column) -> Column:
    return F.concat(
        hourly_items, F.when(F.col("ends_shift"), shift_items).otherwise(F.array())
    )


def _section_total(report: ReportSpec, section: str) -> Column:
    counts = F.col(f"{report.name}_{section}.fail_count")
    return F.zeroifnull(
        F.aggregate(counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
    )


def _enqueue_digests(
    digests: DataFrame, blocks: Column, output: str | None
) -> DataFrame:
    """Queue the digests in the outbox and return them with a ``blocks`` column."""
    messages = materialize(digests.withColumn("blocks", blocks))
    outbox = resolve_output_folder(digests.sparkSession, output)
    queue_messages(
        messages.select("run_id", *LINE_RUN_KEYS, "blocks"),
        outbox,
        ["run_id", "line_name"],
    )
    return messages
