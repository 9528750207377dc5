"""Streaming alerts for alarm floods, where operators get more alarms than they can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import with_time_bucket
from faultboard.functions.names import has_line_name
from faultboard.settings import FLOOD_THRESHOLD, FLOOD_WINDOW_MINUTES
from faultboard.sinks.stored import partition_by_date
from faultboard.sources.alarms import SOURCE_COLUMN, is_urgent, with_fault_names
from faultboard.sources.schemas import ALARMS
from faultboard.streaming.counts import increment_counts
from faultboard.streaming.job import (
    REPLAY_BATCHES,
    Batch,
    StreamJob,
    group_by_arrival_hour,
)

SLOT_SCHEMA = (
    "line_name string, slot_start timestamp_ntz, deliveries bigint, urgent_count bigint"
)


def stream_flood_alerts(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert for each ten-minute window in which a line receives more than ten alarms.

    Unlike ``alarm_floods``, this uses arrival time and counts duplicates, to reflect what
    operators actually see.
    """
    return FloodAlerts(spark, output).replay(tables, batches)


class FloodAlerts(StreamJob):
    """Upserts a window into ``alerts`` once it exceeds the threshold and as its counts grow.

    ``slots`` retains the counts for every window, so a line with delayed files still gets alerts.
    """

    sources = (ALARMS,)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.slots = self.table(
            "slots", SLOT_SCHEMA, partition_by_date("slot_date", "slot_start")
        )
        self.alerts = self.table(
            "alerts", SLOT_SCHEMA, partition_by_date("alert_date", "slot_start")
        )

    def select(self, alarms: DataFrame) -> DataFrame:
        line_alarms = with_fault_names(
            alarms.filter(has_line_name(F.col(SOURCE_COLUMN)))
        )
        return line_alarms.select(
            "line_name", "ingested_at", is_urgent().alias("is_urgent")
        )

    def reduce(self, alarms: DataFrame) -> DataFrame:
        bucketed = with_time_bucket(
            alarms, "ingested_at", f"{FLOOD_WINDOW_MINUTES} minutes", "slot_start"
        )
        return group_by_arrival_hour(bucketed, "line_name", "slot_start").agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_urgent").alias("urgent_count"),
        )

    def apply(self, batch: Batch) -> None:
        increment_counts(self.slots, batch, "deliveries", "urgent_count")
        if batch.is_new_to(self.alerts):
            affected_partitions = self.slots.progress["touched"]
            flood_windows = self.slots.read(affected_partitions).filter(
                F.col("deliveries") > FLOOD_THRESHOLD
            )
            self.alerts.replace(flood_windows, affected_partitions, batch.progress)

    def result(self) -> DataFrame:
        return self.alerts.read()
