"""Backfill the archive with the reports that every scheduled run would have sent."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, start_of_day
from faultboard.operators.digest import (
    FAULT_KEYS,
    SECTION_SCHEMA,
    build_sections,
    sum_counts,
    top_faults,
)
from faultboard.operators.periods import (
    is_shift_end_run,
    join_covering_runs,
    explode_run_hours,
    generate_scheduled_runs,
    window_start,
)
from faultboard.settings import (
    SHIFT_END_HOURS,
    HOURLY_REPORT,
    SHIFT_REPORT,
    PLANT_TIMEZONE,
    ReportSpec,
)
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import StoredTable, partition_by_date
from faultboard.sources.faults import build_fault_events
from faultboard.sources.schemas import ALARMS, PRESS_FILES
from faultboard.sources.tables import read_table

ARCHIVE_SCHEMA = f"line_name string, as_of timestamp_ntz, window_start timestamp_ntz, {SECTION_SCHEMA}"
DAYS_PER_BATCH = 31
LINE_RUN_KEYS = ("line_name", "as_of")


def digest_replay(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Backfill each line's hourly digest for every half-past-the-hour run in a UTC date range.

    Defaults to the full history. Only the date partitions in the range are overwritten. An
    interrupted backfill resumes with its pending dates when called again with the same range.
    """
    backfill = Backfill(spark, tables, output, HOURLY_REPORT, is_due=F.lit(True))
    return backfill.run(first_day, last_day, days_per_step)


def shift_replay(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the eight-hour summary for every line and shift end, like ``digest_replay``.

    Shift ends are defined in local time, so their UTC times change with daylight saving time.
    """
    backfill = Backfill(
        spark, tables, output, SHIFT_REPORT, is_due=is_shift_end_run(zone, gate_hours)
    )
    return backfill.run(first_day, last_day, days_per_step)


class Backfill:
    """Writes one report to a date-partitioned archive for the scheduled runs matching ``is_due``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: str,
        output: str | None,
        report: ReportSpec,
        is_due: Column,
    ):
        self.spark = spark
        self.alarms = read_table(spark, tables, ALARMS)
        self.files = read_table(spark, tables, PRESS_FILES)
        self.report = report
        self.is_due = is_due
        self.reach = interval_literal(hours=report.lookback_hours + 1)
        self.archive = StoredTable(
            spark,
            resolve_output_folder(spark, output),
            ARCHIVE_SCHEMA,
            partition_by_date("report_date", "as_of"),
        )

    def run(
        self, first_day: date | None, last_day: date | None, days_per_step: int
    ) -> DataFrame:
        """Overwrite date partitions in batches, checkpointing after each, and return the archive."""
        if days_per_step < 1:
            raise ValueError("days_per_step must be at least 1")
        progress_key = f"unfinished {first_day} to {last_day}"
        pending_days = self.archive.progress.get(progress_key) or self._days(
            first_day, last_day
        )
        while pending_days:
            batch_days = pending_days[:days_per_step]
            pending_days = pending_days[days_per_step:]
            self.archive.replace(
                self.digests(batch_days),
                batch_days,
                {progress_key: pending_days or None},
            )
        return self.archive.read()

    def digests(self, days: Sequence[str]) -> DataFrame:
        """Build the archive rows for ``days``, which must be sorted, reading only their events."""
        runs = generate_scheduled_runs(self.spark, days).filter(self.is_due)
        events = build_fault_events(self.alarms, self.files).filter(
            self._in_reach(days[0], days[-1])
        )
        counts = sum_counts(
            join_covering_runs(
                events, "fault_at", explode_run_hours(runs, self.report)
            ),
            *LINE_RUN_KEYS,
            *FAULT_KEYS,
        )
        reportable_counts = counts.filter(F.col("fail_count") >= self.report.min_count)
        sections = build_sections(
            top_faults(reportable_counts, LINE_RUN_KEYS, self.report.limit),
            LINE_RUN_KEYS,
        )
        return sections.withColumn(
            "window_start", window_start(F.col("as_of"), self.report)
        )

    def _in_reach(
        self, first_day: date | str | None, last_day: date | str | None
    ) -> Column:
        """Return whether a run in the date range may cover ``fault_at``."""
        fault_at = F.col("fault_at")
        in_scan_range = fault_at.isNotNull()
        if first_day:
            in_scan_range &= fault_at > start_of_day(F.lit(str(first_day))) - self.reach
        if last_day:
            in_scan_range &= fault_at < start_of_day(
                F.lit(str(last_day))
            ) + interval_literal(days=1)
        return in_scan_range

    def _days(self, first_day: date | None, last_day: date | None) -> list[str]:
        """List the dates in the range that may produce rows or have a partition to overwrite.

        A short range is returned in full. For a longer one, only the timestamp columns are scanned,
        so a returned date may have no faults.
        """
        if (
            first_day
            and last_day
            and (span_days := (last_day - first_day).days) < DAYS_PER_BATCH
        ):
            return [
                str(first_day + timedelta(days=offset))
                for offset in range(span_days + 1)
            ]
        timestamps = self.alarms.select("activated_at").union(
            self.files.select("last_modified_at")
        )
        timestamps_in_range = timestamps.toDF("fault_at").filter(
            self._in_reach(first_day, last_day)
        )
        event_dates = timestamps_in_range.select(
            F.col("fault_at").cast("date").alias("day")
        ).distinct()
        affected_day = F.explode(
            F.array("day", F.date_add("day", 1)).cast("array<string>")
        )
        candidate_days = {
            day for (day,) in event_dates.select(affected_day).collect()
        }.union(self.archive.partitions)
        lower_bound = str(first_day or date.min)
        upper_bound = str(last_day or date.max)
        return sorted(
            day for day in candidate_days if lower_bound <= day <= upper_bound
        )
