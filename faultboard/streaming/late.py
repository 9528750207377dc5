"""Finalized hourly alarm counts, with late arrivals routed to a separate table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultboard.functions.clock import (
    interval_literal,
    timestamp_literal,
    with_report_hour,
)
from faultboard.operators.digest import LINE_HOUR_KEYS, sum_counts
from faultboard.operators.rows import union_by_name
from faultboard.sinks.loads import BY_ARRIVAL_DATE
from faultboard.sinks.scratch import materialize
from faultboard.sinks.stored import partition_by_date
from faultboard.sources.alarms import filter_urgent_alarms
from faultboard.sources.schemas import ALARMS
from faultboard.streaming.job import REPLAY_BATCHES, Batch, StreamJob

ALLOWED_LATENESS_HOURS = 2
COUNTS_SCHEMA = "line_name string, window_start timestamp_ntz, fail_count bigint"
LATE_SCHEMA = (
    StructType([*ALARMS.schema])
    .add("line_name", "string")
    .add("window_start", "timestamp_ntz")
)


def stream_late_alarms(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None
) -> DataFrame:
    """Stream the alarms into hourly on-time and late counts, allowing two hours of lateness.

    Windows still open at the end of the input are finalized; to leave them open, use the job's
    ``follow`` method instead. Either mode can be resumed later with the same output.
    """
    job = ClosingCounts(spark, output)
    job.replay(tables, batches)
    job.close_all()
    return job.result()


def window_close_time() -> Column:
    """Return the time at which the hourly window at ``window_start`` stops accepting alarms."""
    return F.col("window_start") + interval_literal(hours=1 + ALLOWED_LATENESS_HOURS)


class ClosingCounts(StreamJob):
    """Counts urgent alarms in ``open`` windows and moves each window to ``closed`` exactly once.

    The watermark (``clock``) is the latest ``ingested_at``. An event-time watermark would not work:
    one controller with a fast clock would close every line's windows early, and late rows would be
    silently dropped. Here they are written to ``late``.

    Lateness depends only on a row's own arrival time. If an out-of-order file contains on-time
    rows for a window that is already closed, they are counted separately in ``supplements``.
    """

    sources = (ALARMS,)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.open = self.table("open", COUNTS_SCHEMA)
        self.closed = self.table(
            "closed", COUNTS_SCHEMA, partition_by_date("fault_date", "window_start")
        )
        self.supplements = self.table("supplements", COUNTS_SCHEMA)
        self.late = self.table("late", LATE_SCHEMA, BY_ARRIVAL_DATE)

    @property
    def clock(self) -> datetime:
        """The arrival-time watermark; windows that close before it have been finalized."""
        return datetime.fromisoformat(
            self.open.progress.get("clock", str(datetime.min))
        )

    def select(self, alarms: DataFrame) -> DataFrame:
        return with_report_hour(filter_urgent_alarms(alarms), "activated_at").select(
            *LATE_SCHEMA.names
        )

    def prepare(self, tables: str) -> None:
        """Finish an interrupted ``close_all`` before new rows modify the open windows."""
        commit_markers = (
            table.progress.get("closing") for table in (self.supplements, self.closed)
        )
        if [self.open.version, "all"] in commit_markers:
            self.close_all()

    def apply(self, batch: Batch) -> None:
        if not batch.is_new_to(self.open):
            return
        is_late = (F.col("ingested_at") > window_close_time()).eqNullSafe(True)
        if batch.is_new_to(self.late):
            self.late.append(batch.rows.filter(is_late), batch.progress)
        (watermark,) = batch.rows.agg(
            F.greatest(F.max("ingested_at"), timestamp_literal(self.clock))
        ).first()
        on_time = batch.rows.filter(~is_late).select(
            *LINE_HOUR_KEYS, F.lit(1).alias("fail_count")
        )
        counts = materialize(
            sum_counts(self.open.read().unionByName(on_time), *LINE_HOUR_KEYS)
        )
        is_expired = window_close_time() < timestamp_literal(watermark)
        self._close(counts.filter(is_expired), "due")
        self.open.replace(
            counts.filter(~is_expired),
            progress={**batch.progress, "clock": str(watermark)},
        )

    def close_all(self) -> None:
        """Finalize all open windows at the end of the input, without advancing the watermark."""
        if self.open.partitions:
            self._close(self.open.read(), "all")
            self.open.replace(self.open.read([]))

    def result(self) -> DataFrame:
        on_time_dfs = (
            table.read() for table in (self.closed, self.supplements, self.open)
        )
        late = self.late.read().select(*LINE_HOUR_KEYS, F.lit(True).alias("is_late"))
        on_time_count = F.zeroifnull(F.sum("fail_count")).alias("on_time_count")
        grouped = union_by_name(*on_time_dfs, late).groupBy(*LINE_HOUR_KEYS)
        return grouped.agg(on_time_count, F.count("is_late").alias("late_count"))

    def _close(self, counts: DataFrame, scope: str) -> None:
        """Write finalized windows once per version of ``open``, which the caller then replaces."""
        commit_marker = [self.open.version, scope]
        keys = list(LINE_HOUR_KEYS)
        if self.closed.progress.get("closing") == commit_marker:
            return
        already_closed = self.closed.read(self.closed.partitions_of(counts))
        supplemental_counts = counts.join(already_closed, keys, "left_semi")
        if (
            self.supplements.progress.get("closing") != commit_marker
            and not supplemental_counts.isEmpty()
        ):
            self.supplements.append(supplemental_counts, {"closing": commit_marker})
        self.closed.append(
            counts.join(already_closed, keys, "left_anti"), {"closing": commit_marker}
        )
