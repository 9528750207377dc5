"""Streaming jobs that deduplicate alarms, track open alarms and sessionize alarms into bursts."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, with_time_bucket
from faultboard.operators.changes import (
    STATE_SCHEMA,
    changes_to_states,
    deciding_states,
    alarms_to_states,
)
from faultboard.operators.intervals import with_session_start
from faultboard.operators.joins import with_same_id
from faultboard.operators.rows import first_row_per_group
from faultboard.settings import CRITICAL
from faultboard.sinks.loads import id_bucket
from faultboard.sinks.scratch import materialize
from faultboard.sinks.stored import PartitionSpec, partition_by_date
from faultboard.sources.alarms import (
    PRIORITY_COLUMN,
    STATION_KEYS,
    is_urgent,
    filter_with_line_and_time,
    filter_urgent_alarms,
)
from faultboard.sources.schemas import ALARM_CHANGES, ALARMS
from faultboard.sources.tables import read_table
from faultboard.streaming.job import (
    REPLAY_BATCHES,
    Batch,
    StreamJob,
    group_by_arrival_hour,
)

BURST_GAP_MINUTES = 5
BURST_SCHEMA = (
    "line_name string, station_name string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "fail_count bigint, critical_count bigint"
)

BY_ID_BUCKET = PartitionSpec("id_bucket", id_bucket("alarm_id"))

# Uncleared alarms share one partition, so building the board never scans cleared or deleted ones.
UNCLEARED_PARTITION = "uncleared"
BY_CLEAR_STATUS = PartitionSpec(
    "shelf",
    f"IF(NOT deleted AND cleared_at IS NULL, '{UNCLEARED_PARTITION}', string({BY_ID_BUCKET.expression}))",
)


def stream_alarm_dedup(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate the at-least-once alarm stream, keeping the first delivery of each alarm."""
    return FirstDeliveries(spark, output).replay(tables, batches)


def stream_open_alarms(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap a board of open urgent alarms from the alarm table and apply the change stream."""
    return OpenAlarmBoard(spark, output).replay(tables, batches)


def stream_alarm_bursts(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each station's urgent alarms into bursts, so an incident is reported only once."""
    return AlarmBursts(spark, output).replay(tables, batches)


class FirstDeliveries(StreamJob):
    """Appends each alarm ID to ``alarms`` once, no matter how late a duplicate arrives.

    If an out-of-order file contains an earlier delivery, that delivery replaces the stored row.
    """

    sources = (ALARMS,)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.alarms = self.table("alarms", ALARMS.schema, BY_ID_BUCKET)

    def select(self, alarms: DataFrame) -> DataFrame:
        return alarms

    def reduce(self, alarms: DataFrame) -> DataFrame:
        return first_row_per_group(alarms, ["alarm_id"], ["ingested_at"])

    def apply(self, batch: Batch) -> None:
        if not batch.is_new_to(self.alarms):
            return
        buckets = self.alarms.partitions_of(batch.rows)
        existing_alarms = with_same_id(
            self.alarms.read(buckets), batch.rows, "alarm_id"
        )
        stored_times = materialize(
            existing_alarms.select("alarm_id", F.col("ingested_at").alias("stored_at"))
        )
        joined_df = batch.rows.join(stored_times, "alarm_id", "left")
        if joined_df.filter(F.col("ingested_at") < F.col("stored_at")).isEmpty():
            self.alarms.append(
                joined_df.filter(F.col("stored_at").isNull()), batch.progress
            )
        else:
            self.alarms.merge(batch.rows, self.reduce, buckets, batch.progress)

    def result(self) -> DataFrame:
        return self.alarms.read()


class OpenAlarmBoard(StreamJob):
    """Maintains alarm ``states`` and a ``board`` summarizing open urgent alarms per station."""

    sources = (ALARM_CHANGES,)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.states = self.table("states", STATE_SCHEMA, BY_CLEAR_STATUS)
        self.board = self.table("board", self._current_board().schema)

    def prepare(self, tables: str) -> None:
        """Bootstrap the state from the alarm table on the first run.

        Each change replaces the whole alarm record, so cleared alarms do not need to be loaded.
        """
        if not self.states.version:
            states = alarms_to_states(read_table(self.spark, tables, ALARMS))
            self.states.replace(states.filter(F.col("cleared_at").isNull()))
        if not self.board.version:
            self.board.replace(self._current_board())

    def select(self, changes: DataFrame) -> DataFrame:
        return changes_to_states(changes)

    def reduce(self, states: DataFrame) -> DataFrame:
        return deciding_states(states)

    def apply(self, batch: Batch) -> None:
        if batch.is_new_to(self.states):
            changed_ids = batch.rows.select("alarm_id")
            buckets = self.states.partitions_of(
                batch.rows.withColumn("deleted", F.lit(True))
            )
            existing_states = with_same_id(
                self.states.read([UNCLEARED_PARTITION, *buckets]),
                changed_ids,
                "alarm_id",
            )
            latest_states = deciding_states(existing_states.unionByName(batch.rows))
            unchanged_states = self.states.read([UNCLEARED_PARTITION]).join(
                changed_ids, "alarm_id", "left_anti"
            )
            # Cleared and deleted states are append-only: a stale row never outranks a newer one.
            self.states.replace(
                unchanged_states.unionByName(latest_states),
                [UNCLEARED_PARTITION],
                batch.progress,
            )
        if batch.is_new_to(self.board):
            self.board.replace(self._current_board(), progress=batch.progress)

    def result(self) -> DataFrame:
        return self.board.read()

    def _current_board(self) -> DataFrame:
        return (
            filter_with_line_and_time(self.states.read([UNCLEARED_PARTITION]))
            .filter(is_urgent())
            .groupBy(*STATION_KEYS)
            .agg(
                F.count("*").alias("open_count"),
                F.count_if(F.col(PRIORITY_COLUMN) == CRITICAL).alias("critical_count"),
                F.min("activated_at").alias("oldest_at"),
            )
        )


class AlarmBursts(StreamJob):
    """Maintains ``bursts``: sessions of a station's urgent alarms with no gap over five minutes.

    A late alarm may extend a burst or merge two; the resulting burst replaces the old ones.
    """

    sources = (ALARMS,)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.bursts = self.table(
            "bursts", BURST_SCHEMA, partition_by_date("end_date", "ended_at")
        )
        self.gap = interval_literal(minutes=BURST_GAP_MINUTES)

    def select(self, alarms: DataFrame) -> DataFrame:
        return filter_urgent_alarms(alarms).select(
            *STATION_KEYS,
            F.col("activated_at").alias("started_at"),
            F.col("activated_at").alias("ended_at"),
            F.lit(1).alias("fail_count"),
            (F.col(PRIORITY_COLUMN) == CRITICAL).cast("int").alias("critical_count"),
            "ingested_at",
        )

    def reduce(self, alarms: DataFrame) -> DataFrame:
        bucketed_alarms = with_time_bucket(
            alarms, "started_at", f"{BURST_GAP_MINUTES} minutes"
        )
        return _merge_bursts(
            group_by_arrival_hour(bucketed_alarms, *STATION_KEYS, "slot")
        )

    def apply(self, batch: Batch) -> None:
        if batch.is_new_to(self.bursts):
            affected_partitions = self._dates_within_reach(batch.rows)
            self.bursts.merge(
                batch.rows, self._join_near, affected_partitions, batch.progress
            )

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _join_near(self, bursts: DataFrame) -> DataFrame:
        sessions = with_session_start(bursts, STATION_KEYS, self.gap)
        return _merge_bursts(sessions.groupBy(*STATION_KEYS, "session_start"))

    def _dates_within_reach(self, alarms: DataFrame) -> list[str]:
        """Return the date partitions that the new alarms can affect.

        These are the dates within the session gap of an alarm, plus the end dates of longer bursts
        that span those dates.
        """
        end = F.col("ended_at")
        gap_bounds = alarms.withColumn(
            "ended_at", F.explode(F.array(end - self.gap, end + self.gap))
        )
        dates = self.bursts.partitions_of(gap_bounds)
        other_dates = set(self.bursts.partitions) - set(dates)
        later_dates = [day for day in other_dates if dates and day > dates[0]]
        if not later_dates:
            return dates
        start_date = F.col("started_at").cast("date")
        end_date = end.cast("date")
        spans_any_date = F.exists(
            F.lit(dates), lambda day: day.cast("date").between(start_date, end_date)
        )
        return dates + self.bursts.partitions_of(
            self.bursts.read(later_dates).filter(spans_any_date)
        )


def _merge_bursts(grouped_bursts: GroupedData) -> DataFrame:
    return grouped_bursts.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("fail_count").alias("fail_count"),
        F.sum("critical_count").alias("critical_count"),
    )
