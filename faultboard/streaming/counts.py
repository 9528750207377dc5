"""Streaming fault counts and digests over the alarm and press streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    TZ_OFFSET_GRANULARITY,
    with_report_hour,
    with_time_bucket,
)
from faultboard.operators.digest import (
    FAULT_KEYS,
    HOURLY_COUNTS_SCHEMA,
    LINE_HOUR_KEYS,
    SECTION_SCHEMA,
    build_sections,
    top_faults,
)
from faultboard.operators.periods import assign_shifts
from faultboard.settings import SHIFT_END_HOURS, PLANT_TIMEZONE
from faultboard.sinks.stored import StoredTable, partition_by_date
from faultboard.sources.alarms import STATION_KEYS
from faultboard.sources.faults import build_fault_events
from faultboard.sources.schemas import ALARMS, PRESS_FILES
from faultboard.streaming.job import (
    REPLAY_BATCHES,
    Batch,
    StreamJob,
    group_by_arrival_hour,
)


def stream_hourly_fault_counts(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the source tables into hourly fault counts, including arbitrarily late rows."""
    return HourlyCounts(spark, output).replay(tables, batches)


def stream_digest(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the source tables into an archive of hourly digests, updated when late rows arrive."""
    return DigestArchive(spark, output).replay(tables, batches)


def stream_shift_counts(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the source tables into running totals per shift and station, for shift handover."""
    return ShiftTotals(spark, output).replay(tables, batches)


def increment_counts(table: StoredTable, batch: Batch, *count_cols: str) -> None:
    """Idempotently add a batch's ``count_cols`` to the table, keyed on all other columns."""
    if batch.is_new_to(table):
        keys = [name for name in table.schema.names if name not in count_cols]
        sum_exprs = [F.sum(name).alias(name) for name in count_cols]
        affected_partitions = table.partitions_of(batch.rows)
        progress = {**batch.progress, "touched": affected_partitions}
        table.merge(
            batch.rows,
            lambda df: df.groupBy(*keys).agg(*sum_exprs),
            affected_partitions,
            progress,
        )


class FaultStreamJob(StreamJob):
    """Base class for jobs that consume fault events from the alarm and press streams."""

    sources = (ALARMS, PRESS_FILES)

    def select(self, alarms: DataFrame, press_files: DataFrame) -> DataFrame:
        return build_fault_events(alarms, press_files).drop(
            "source_id", "priority", "serial_no"
        )


class HourlyCounts(FaultStreamJob):
    """Maintains ``counts``: fault counts per line, hour, source, station and parameter."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        partition_spec = partition_by_date("fault_date", "window_start")
        self.counts = self.table("counts", HOURLY_COUNTS_SCHEMA, partition_spec)

    def reduce(self, events: DataFrame) -> DataFrame:
        grouped = group_by_arrival_hour(
            with_report_hour(events, "fault_at"), *LINE_HOUR_KEYS, *FAULT_KEYS
        )
        return grouped.agg(F.sum("fail_count").alias("fail_count"))

    def apply(self, batch: Batch) -> None:
        increment_counts(self.counts, batch, "fail_count")

    def result(self) -> DataFrame:
        return self.counts.read()


class DigestArchive(HourlyCounts):
    """Maintains ``archive``: each line's hourly top 20 and station Pareto, built on ``counts``."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        schema = f"line_name string, window_start timestamp_ntz, {SECTION_SCHEMA}"
        self.archive = self.table(
            "archive", schema, partition_by_date("report_date", "window_start")
        )

    def apply(self, batch: Batch) -> None:
        super().apply(batch)
        if batch.is_new_to(self.archive):
            affected_partitions = self.counts.progress["touched"]
            keys = list(LINE_HOUR_KEYS)
            updated_keys = batch.rows.select(*keys).distinct()
            counts = self.counts.read(affected_partitions).join(
                updated_keys, keys, "left_semi"
            )
            unchanged = self.archive.read(affected_partitions).join(
                updated_keys, keys, "left_anti"
            )
            digests = unchanged.unionByName(
                build_sections(top_faults(counts, keys), keys)
            )
            self.archive.replace(digests, affected_partitions, batch.progress)

    def result(self) -> DataFrame:
        return self.archive.read()


class ShiftTotals(FaultStreamJob):
    """Maintains ``totals``: fault counts per line, shift and station, including ongoing shifts."""

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        zone: str = PLANT_TIMEZONE,
        gate_hours: Sequence[int] = SHIFT_END_HOURS,
    ):
        super().__init__(spark, output)
        self.zone, self.gate_hours = zone, gate_hours
        schema = "line_name string, shift_end timestamp_ntz, station_name string, fail_count bigint"
        self.totals = self.table(
            "totals", schema, partition_by_date("shift_date", "shift_end")
        )

    def reduce(self, events: DataFrame) -> DataFrame:
        countable_events = events.filter(F.col("fail_count") > 0)
        bucketed = with_time_bucket(
            countable_events, "fault_at", TZ_OFFSET_GRANULARITY, end_included=True
        )
        bucket_totals = group_by_arrival_hour(bucketed, *STATION_KEYS, "slot").agg(
            F.sum("fail_count").alias("fail_count"), F.max("fault_at").alias("fault_at")
        )
        return assign_shifts(bucket_totals, "fault_at", self.zone, self.gate_hours)

    def apply(self, batch: Batch) -> None:
        increment_counts(self.totals, batch, "fail_count")

    def result(self) -> DataFrame:
        return self.totals.read()
