"""Stream-stream join of press rejects to their subsequent end-test failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, with_time_bucket
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import END_TEST_STATION
from faultboard.sinks.scratch import materialize
from faultboard.sinks.stored import partition_by_date
from faultboard.sources.faults import press_files_to_faults, results_to_faults
from faultboard.sources.schemas import PRESS_FILES, RESULTS
from faultboard.streaming.job import REPLAY_BATCHES, Batch, StreamJob

FOLLOW_UP_HOURS = 8
EVENT_KEY = ["fault_source", "source_id"]
EVENT_SCHEMA = (
    "fault_source string, source_id bigint, serial_no string, parameter_name string, "
    "fault_at timestamp_ntz"
)
MATCH_SCHEMA = (
    "file_id bigint, result_id bigint, serial_no string, rejected_at timestamp_ntz, "
    "parameter_name string, recorded_at timestamp_ntz"
)


def stream_reject_end_tests(
    spark: SparkSession,
    tables: str,
    *,
    batches: int = REPLAY_BATCHES,
    output: str | None = None
) -> DataFrame:
    """Join each streamed press reject to the unit's end-test failures in the next eight hours.

    An unmatched reject yields one row with nulls in the failure columns.
    """
    return RejectFollowUp(spark, output).replay(tables, batches)


class RejectFollowUp(StreamJob):
    """Appends a reject-failure pair to ``matches`` as soon as both of its ``events`` have arrived.

    Either side may arrive first, be duplicated or be days late.
    """

    sources = (PRESS_FILES, RESULTS)

    def __init__(self, spark: SparkSession, output: str | None = None):
        super().__init__(spark, output)
        self.events = self.table(
            "events", EVENT_SCHEMA, partition_by_date("fault_date", "fault_at")
        )
        self.matches = self.table(
            "matches", MATCH_SCHEMA, partition_by_date("reject_date", "rejected_at")
        )

    def select(self, press_files: DataFrame, results: DataFrame) -> DataFrame:
        end_tests = results.filter(F.col("station_name") == END_TEST_STATION)
        events = union_by_name(
            press_files_to_faults(press_files),
            results_to_faults(end_tests, F.col("parameter_name")),
        )
        joinable_events = filter_not_null(events, "serial_no", "fault_at")
        return joinable_events.select(*self.events.schema.names, "ingested_at")

    def reduce(self, events: DataFrame) -> DataFrame:
        grouped = events.groupBy(*self.events.schema.names)
        return grouped.agg(F.min("ingested_at").alias("ingested_at"))

    def apply(self, batch: Batch) -> None:
        if not batch.is_new_to(self.events):
            return
        fault_at = F.col("fault_at")
        max_gap = interval_literal(hours=FOLLOW_UP_HOURS)
        range_bounds = batch.rows.withColumn(
            "fault_at", F.explode(F.array(fault_at - max_gap, fault_at + max_gap))
        )
        stored_events = self.events.read(self.events.partitions_of(range_bounds))
        new_events = materialize(
            batch.rows.drop("ingested_at").join(stored_events, EVENT_KEY, "left_anti")
        )
        if batch.is_new_to(self.matches):
            new_reject_matches = _join_rejects_to_failures(
                _select_rejects(new_events),
                _select_failures(stored_events.unionByName(new_events)),
            )
            stored_reject_matches = _join_rejects_to_failures(
                _select_rejects(stored_events), _select_failures(new_events)
            )
            self.matches.append(
                new_reject_matches.unionByName(stored_reject_matches), batch.progress
            )
        self.events.append(new_events, batch.progress)

    def result(self) -> DataFrame:
        matches = self.matches.read()
        matched_file_ids = matches.select("file_id").distinct()
        return union_by_name(
            matches,
            _select_rejects(self.events.read()).join(
                matched_file_ids, "file_id", "left_anti"
            ),
        )


def _select_rejects(events: DataFrame) -> DataFrame:
    return events.filter(F.col("fault_source") == "press").select(
        F.col("source_id").alias("file_id"),
        "serial_no",
        F.col("fault_at").alias("rejected_at"),
    )


def _select_failures(events: DataFrame) -> DataFrame:
    return events.filter(F.col("fault_source") == "result").select(
        F.col("source_id").alias("result_id"),
        "serial_no",
        "parameter_name",
        F.col("fault_at").alias("recorded_at"),
    )


def _join_rejects_to_failures(rejects: DataFrame, failures: DataFrame) -> DataFrame:
    """Range-join on serial number and hour bucket to limit fan-out from placeholder serials.

    If a serial still has many rejects in one hour, the skewed key is spread across tasks.
    """
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(FOLLOW_UP_HOURS)))
    bucketed_rejects = (
        with_time_bucket(rejects, "rejected_at", "1 hour")
        .withColumn("hours_later", hour_offset)
        .withColumn(
            "slot", F.col("slot") + F.col("hours_later") * interval_literal(hours=1)
        )
    )
    elapsed = F.col("recorded_at") - F.col("rejected_at")
    bucketed_failures = with_time_bucket(failures, "recorded_at", "1 hour")
    return skew_safe_join(
        bucketed_rejects, bucketed_failures, ["serial_no", "slot"]
    ).filter(
        (elapsed > interval_literal(hours=0))
        & (elapsed <= interval_literal(hours=FOLLOW_UP_HOURS))
    )
