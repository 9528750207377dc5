"""Downtime, reliability and standing-alarm metrics for urgent alarms."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    interval_literal,
    start_of_day,
    timestamp_literal,
    interval_seconds,
)
from faultboard.operators.changes import get_latest_alarms
from faultboard.operators.intervals import merge_intervals, sweep_intervals
from faultboard.operators.ordered import count_agg, with_running_aggregates
from faultboard.operators.periods import (
    round_up_to_run,
    is_shift_end_run,
    join_runs_between,
)
from faultboard.settings import SHIFT_END_HOURS, SHIFT_HOURS, PLANT_TIMEZONE
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import (
    STATION_KEYS,
    is_urgent,
    filter_with_line_and_time,
    filter_urgent_alarms,
)
from faultboard.sources.schemas import ALARMS, RUNS
from faultboard.sources.tables import read_table


def station_downtime(spark: SparkSession, tables: str) -> DataFrame:
    """Compute urgent-alarm downtime per station and UTC day, counting overlaps once."""
    alarms = materialize(
        _read_cleared_alarms(spark, tables).distinct().drop("alarm_id")
    )
    start = F.col("previous_at")
    end = F.col("at")
    day = F.col("fault_date")
    active_intervals = sweep_intervals(
        alarms, STATION_KEYS, "activated_at", "cleared_at"
    ).filter((F.col("active_before") > 0) & (start < end))
    day_numbers = F.sequence(
        F.unix_date(start.cast("date")),
        F.unix_date((end - interval_literal(microseconds=1)).cast("date")),
    )
    duration_in_day = F.least(end, start_of_day(F.date_add(day, 1))) - F.greatest(
        start, start_of_day(day)
    )
    return (
        active_intervals.withColumn("day_number", F.explode(day_numbers))
        .withColumn("fault_date", F.date_from_unix_date("day_number"))
        .groupBy(*STATION_KEYS, "fault_date")
        .agg(
            interval_seconds(F.sum(duration_in_day)).alias("down_seconds"),
            F.max("active_before").alias("peak_active"),
        )
    )


def station_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute time to repair (MTTR) and time between failures (MTBF) for each station.

    Overlapping or adjacent urgent alarms are merged into one outage. The median is computed by
    ranking, since Spark's ``median`` would hold all of a station's outages in one task's memory.
    """
    outages = merge_intervals(
        _read_cleared_alarms(spark, tables), STATION_KEYS, "activated_at", "cleared_at"
    )
    durations = outages.select(
        *STATION_KEYS,
        (F.col("ended_at") - F.col("started_at")).alias("down"),
        (F.col("next_start") - F.col("ended_at")).alias("up"),
    )
    downtime, uptime = F.col("down"), F.col("up")
    ranked = with_running_aggregates(
        materialize(durations),
        STATION_KEYS,
        slot=F.floor(F.log2(interval_seconds(downtime))),
        order=[downtime],
        before={"shorter": count_agg()},
        overall={"outages": count_agg()},
    )
    is_median_row = (F.col("outages") - 2 * F.col("shorter")).between(0, 2)
    return ranked.groupBy(*STATION_KEYS, "outages").agg(
        (interval_seconds(F.sum(downtime)) / F.col("outages")).alias("mttr_seconds"),
        F.avg(F.when(is_median_row, interval_seconds(downtime))).alias(
            "median_seconds"
        ),
        interval_seconds(F.max(downtime)).alias("longest_seconds"),
        F.try_divide(interval_seconds(F.sum(uptime)), F.count(uptime)).alias(
            "mtbf_seconds"
        ),
    )


def _read_cleared_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Read cleared urgent alarms with a positive duration."""
    alarms = filter_with_line_and_time(read_table(spark, tables, ALARMS))
    cleared = alarms.filter(is_urgent() & (F.col("cleared_at") > F.col("activated_at")))
    return cleared.select("alarm_id", *STATION_KEYS, "activated_at", "cleared_at")


def standing_alarms_at_handover(
    spark: SparkSession,
    tables: str,
    *,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS
) -> DataFrame:
    """Count the urgent alarms still active at each logged shift-end run, per line.

    An alarm is stale if it was activated before the outgoing shift began.
    """
    runs = read_table(spark, tables, RUNS).filter(is_shift_end_run(zone, gate_hours))
    activated_at = F.col("activated_at")
    transition_times = {
        "stands_from": activated_at,
        "stale_from": activated_at
        + interval_literal(hours=SHIFT_HOURS, microseconds=1),
        "stands_until": F.coalesce("cleared_at", timestamp_literal(datetime.max)),
    }
    latest_alarms = get_latest_alarms(read_table(spark, tables, ALARMS))
    alarms = filter_urgent_alarms(latest_alarms).withColumns(transition_times)
    for time_col in transition_times:
        alarms = round_up_to_run(alarms, time_col, runs, "1 day")
    alarm_counts = (
        alarms.filter(F.col("stands_from") < F.col("stands_until"))
        .groupBy("line_name", *transition_times)
        .agg(
            F.count("*").alias("alarms"),
            F.min(F.struct(activated_at, "alarm_id")).alias("oldest"),
        )
    )
    stale_count = F.when(
        F.col("as_of") >= F.col("stale_from"), F.col("alarms")
    ).otherwise(0)
    return (
        join_runs_between(
            alarm_counts, runs, F.col("stands_from"), F.col("stands_until")
        )
        .groupBy("run_id", "line_name")
        .agg(
            F.sum("alarms").alias("standing_count"),
            F.sum(stale_count).alias("stale_count"),
            F.min("oldest")["activated_at"].alias("oldest_at"),
            F.min("oldest")["alarm_id"].alias("oldest_alarm_id"),
        )
    )
