"""Fault rankings: cumulative Pareto, chronic faults and hour-of-day profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    TZ_OFFSET_GRANULARITY,
    interval_literal,
    local_hour,
    with_report_hour,
    with_time_bucket,
)
from faultboard.operators.digest import (
    LINE_HOUR_KEYS,
    count_rows,
    fault_sort_order,
    top_faults,
)
from faultboard.operators.intervals import consecutive_run_id
from faultboard.operators.joins import with_reliable_size
from faultboard.operators.ordered import count_agg, with_running_aggregates, total
from faultboard.settings import PLANT_TIMEZONE
from faultboard.sources.alarms import FAULT, STATION_KEYS, read_urgent_alarms

PARETO_CUTOFF_PERCENT = 80
MIN_CHRONIC_HOURS = 3


def fault_pareto_cumulative(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a cumulative Pareto of urgent alarms per line, flagging the faults behind 80% of them.

    Descriptions embed readings and codes, so fault cardinality per line is unbounded and the
    ranking is computed in blocks.
    """
    fail_count_sum = total(F.col("fail_count"))
    ranked = with_running_aggregates(
        with_reliable_size(count_rows(read_urgent_alarms(spark, tables), *FAULT)),
        ["line_name"],
        slot=-F.col("fail_count"),
        order=fault_sort_order(),
        before={"faults_before": count_agg(), "rows_before": fail_count_sum},
        overall={"total": fail_count_sum},
    )
    return ranked.select(
        "line_name",
        (F.col("faults_before") + 1).alias("row_no"),
        "station_name",
        "parameter_name",
        "fail_count",
        ((F.col("rows_before") + F.col("fail_count")) / F.col("total")).alias(
            "cumulative_share"
        ),
        (F.col("rows_before") * 100 < F.col("total") * PARETO_CUTOFF_PERCENT).alias(
            "vital"
        ),
    )


def chronic_top_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Find faults that stay in a line's hourly top 20 for three or more consecutive hours."""
    alarms = with_report_hour(read_urgent_alarms(spark, tables), "activated_at")
    hourly_top_faults = top_faults(
        count_rows(alarms, *FAULT, "window_start"), LINE_HOUR_KEYS
    )
    return (
        hourly_top_faults.withColumn(
            "streak",
            consecutive_run_id(FAULT, "window_start", interval_literal(hours=1)),
        )
        .groupBy(*FAULT, "streak")
        .agg(
            F.min("window_start").alias("first_hour"),
            F.count("*").alias("streak_hours"),
            F.sum("fail_count").alias("fail_count"),
            F.min("row_no").alias("best_rank"),
        )
        .filter(F.col("streak_hours") >= MIN_CHRONIC_HOURS)
        .drop("streak")
    )


def fault_hour_of_day_profile(
    spark: SparkSession, tables: str, *, zone: str = PLANT_TIMEZONE
) -> DataFrame:
    """Count each station's urgent alarms by local hour to reveal start-up and handover problems."""
    alarms = with_time_bucket(
        read_urgent_alarms(spark, tables), "activated_at", TZ_OFFSET_GRANULARITY
    )
    bucket_counts = count_rows(alarms, *STATION_KEYS, "slot").withColumn(
        "hour", local_hour(F.col("slot"), zone)
    )
    hourly_sums = [
        F.sum(F.when(F.col("hour") == hour, F.col("fail_count")).otherwise(0))
        for hour in range(24)
    ]
    peak_position = F.array_position("hour_counts", F.array_max("hour_counts"))
    return (
        bucket_counts.groupBy(*STATION_KEYS)
        .agg(
            F.array(*hourly_sums).alias("hour_counts"),
            F.sum("fail_count").alias("fail_count"),
        )
        .withColumn("peak_hour", (peak_position - 1).cast("int"))
    )
