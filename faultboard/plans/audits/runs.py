"""Audits that reconcile logged report runs with the current data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, with_report_hour
from faultboard.operators.digest import collect_ordered_rows, top_faults
from faultboard.operators.periods import (
    round_up_to_run,
    join_covering_runs,
    join_runs_between,
    explode_run_hours,
)
from faultboard.settings import HOURLY_REPORT
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import read_urgent_alarms
from faultboard.sources.schemas import RUNS
from faultboard.sources.tables import read_table

LINE_RUN_KEYS = ["line_name", "as_of"]


def digest_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Compare posted and final counts for logged hourly reports affected by late-arriving alarms.

    ``missed_top`` counts the faults in the final top 20 that were missing from the posted top 20.
    """
    runs = read_table(spark, tables, RUNS)
    alarms = join_covering_runs(
        read_urgent_alarms(spark, tables),
        "activated_at",
        explode_run_hours(runs, HOURLY_REPORT),
    )
    counts = alarms.groupBy(*LINE_RUN_KEYS, "station_name", "parameter_name").agg(
        F.count_if(F.col("ingested_at") <= F.col("as_of")).alias("posted"),
        F.count("*").alias("final"),
    )
    restated = (
        counts.groupBy(*LINE_RUN_KEYS)
        .agg(F.sum("posted").alias("posted_count"), F.sum("final").alias("final_count"))
        .filter(F.col("posted_count") != F.col("final_count"))
    )
    counts_by_version = counts.unpivot(
        [*LINE_RUN_KEYS, "station_name", "parameter_name"],
        ["posted", "final"],
        "version",
        "fail_count",
    ).filter(F.col("fail_count") > 0)
    posted_top, final_top = (
        F.transform(
            collect_ordered_rows(F.col("version") == version),
            lambda row: F.struct(row["station_name"], row["parameter_name"]),
        )
        for version in ("posted", "final")
    )
    ranking_changes = (
        top_faults(counts_by_version, [*LINE_RUN_KEYS, "version"])
        .groupBy(*LINE_RUN_KEYS)
        .agg(
            F.size(F.array_except(final_top, posted_top))
            .cast("long")
            .alias("missed_top"),
            (~F.get(final_top, 0).eqNullSafe(F.get(posted_top, 0))).alias(
                "leader_changed"
            ),
        )
    )
    per_run = restated.join(ranking_changes, LINE_RUN_KEYS).join(runs, "as_of")
    return per_run.select(
        "run_id",
        "line_name",
        "posted_count",
        "final_count",
        "missed_top",
        "leader_changed",
    )


def run_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count each line's daily urgent alarms by the number of logged runs that reported them.

    A live run has no upper time bound, so an alarm is visible to every run from its ingestion
    until the end of the hour after its report hour. Runs are counted once per such interval
    rather than once per alarm.
    """
    runs = read_table(spark, tables, RUNS).select("as_of")
    alarms = with_report_hour(read_urgent_alarms(spark, tables), "activated_at", "hour")
    interval_keys = ["ingested_at", "hour"]
    alarm_counts = materialize(
        round_up_to_run(alarms, "ingested_at", runs, "1 hour")
        .groupBy(
            "line_name",
            F.col("activated_at").cast("date").alias("fault_date"),
            *interval_keys
        )
        .agg(F.count("*").alias("alarm_rows"))
    )
    visible_until = F.col("hour") + interval_literal(
        hours=HOURLY_REPORT.lookback_hours + 1
    )
    runs_per_interval = (
        join_runs_between(
            alarm_counts.select(*interval_keys).distinct(),
            runs,
            F.col("ingested_at"),
            visible_until,
        )
        .groupBy(*interval_keys)
        .agg(F.count("*").alias("times_seen"))
    )
    return (
        alarm_counts.join(runs_per_interval, interval_keys, "left")
        .fillna({"times_seen": 0})
        .groupBy("line_name", "fault_date", "times_seen")
        .agg(F.sum("alarm_rows").alias("alarm_rows"))
    )
