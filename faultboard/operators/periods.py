"""Assign events to the report runs and shifts that cover them, using only equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    interval_literal,
    floor_hour,
    local_hour,
    start_of_day,
    next_shift_end,
    with_report_hour,
)
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import union_by_name
from faultboard.settings import (
    SHIFT_END_HOURS,
    RUN_MINUTE,
    SHIFT_HOURS,
    PLANT_TIMEZONE,
    ReportSpec,
)


def window_start(as_of: Column, report: ReportSpec) -> Column:
    """Return a run's exclusive lower bound: ``as_of`` floored to the hour, minus the lookback."""
    return floor_hour(as_of) - interval_literal(hours=report.lookback_hours)


def is_shift_end_run(
    timezone: str = PLANT_TIMEZONE, shift_end_hours: Sequence[int] = SHIFT_END_HOURS
) -> Column:
    """Return whether a run's ``as_of`` falls in a local hour in which a shift ends."""
    return local_hour(F.col("as_of"), timezone).isin(*shift_end_hours)


def generate_scheduled_runs(spark: SparkSession, dates: Sequence[str]) -> DataFrame:
    """Return the ``as_of`` timestamp of every hourly run on the given UTC dates."""
    hours = spark.range(0, 24, 1, 1).withColumn("day", F.explode(F.lit(list(dates))))
    time_of_day = F.col("id") * interval_literal(hours=1) + interval_literal(
        minutes=RUN_MINUTE
    )
    return hours.select((start_of_day(F.col("day")) + time_of_day).alias("as_of"))


def explode_run_hours(runs: DataFrame, report: ReportSpec) -> DataFrame:
    """Return one row per distinct ``as_of`` and each ``hour`` that its report window overlaps."""
    hour_offset = F.explode(F.sequence(F.lit(0), F.lit(report.lookback_hours)))
    start = window_start(F.col("as_of"), report)
    return (
        runs.select("as_of")
        .distinct()
        .withColumn("hours_in", hour_offset)
        .select(
            "as_of",
            F.lit(report.name).alias("report"),
            (start + F.col("hours_in") * interval_literal(hours=1)).alias("hour"),
        )
    )


def join_covering_runs(
    events: DataFrame, time_col: str, run_hours: DataFrame
) -> DataFrame:
    """Join each event to every run that covers it; ``run_hours`` comes from ``explode_run_hours``."""
    candidates = skew_safe_join(
        with_report_hour(events, time_col, "hour"), run_hours, ["hour"]
    )
    return candidates.filter(F.col(time_col) <= F.col("as_of")).drop("hour")


def join_covering_runs_with_totals(
    events: DataFrame, time_col: str, run_hours: DataFrame
) -> DataFrame:
    """Like ``join_covering_runs``, plus one row per event with null ``as_of`` and ``report``."""
    hours_with_totals = union_by_name(run_hours, run_hours.select("hour").distinct())
    candidates = skew_safe_join(
        with_report_hour(events, time_col, "hour"), hours_with_totals, ["hour"], "left"
    )
    return candidates.filter(
        F.col("as_of").isNull() | (F.col(time_col) <= F.col("as_of"))
    ).drop("hour")


def round_up_to_run(
    df: DataFrame, time_col: str, runs: DataFrame, bucket_width: str
) -> DataFrame:
    """Round ``time_col`` up to the next run in its time bucket, or to the bucket end if none.

    This preserves the set of runs at or after each timestamp while reducing cardinality, so rows
    can be pre-aggregated before ``join_runs_between`` fans them out.
    """
    runs_per_bucket = runs.groupBy(
        F.window("as_of", bucket_width)["end"].alias("slot_end")
    ).agg(F.collect_set("as_of").alias("run_times"))
    next_run = F.array_min(
        F.filter("run_times", lambda as_of: as_of >= F.col(time_col))
    )
    bucketed = df.withColumn("slot_end", F.window(time_col, bucket_width)["end"])
    return (
        skew_safe_join(bucketed, runs_per_bucket, ["slot_end"], "left")
        .withColumn(time_col, F.coalesce(next_run, "slot_end"))
        .select(*df.columns)
    )


def join_runs_between(
    intervals: DataFrame, runs: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Join each interval to the runs from ``start`` (inclusive) to ``end`` (exclusive).

    The join key is the date. However long an interval is, it is exploded only to dates that have a
    run, giving at most one row per calendar day before the join.
    """
    dated_runs = runs.withColumn("run_day", F.col("as_of").cast("date"))
    run_dates = dated_runs.agg(F.collect_set("run_day")).scalar()
    dates_in_range = F.filter(
        "calendar", lambda day: day.between(start.cast("date"), end.cast("date"))
    )
    return (
        intervals.withColumn("calendar", run_dates)
        .withColumn("run_day", F.explode(dates_in_range))
        .join(dated_runs, "run_day")
        .filter((F.col("as_of") >= start) & (F.col("as_of") < end))
        .drop("calendar", "run_day")
    )


def assign_shifts(
    events: DataFrame,
    time_col: str,
    timezone: str = PLANT_TIMEZONE,
    shift_end_hours: Sequence[int] = SHIFT_END_HOURS,
) -> DataFrame:
    """Return the events that fall within a shift, adding ``shift_end`` and ``next_shift_end``.

    Both are computed per row. Time zone conversion is slow, so callers that only need counts can
    pre-aggregate to buckets of ``TZ_OFFSET_GRANULARITY``, which never span two shifts.
    """
    shift_end = next_shift_end(
        F.col(time_col) - interval_literal(microseconds=1), timezone, shift_end_hours
    )
    return (
        events.withColumn("shift_end", shift_end)
        .filter(
            F.col(time_col) > F.col("shift_end") - interval_literal(hours=SHIFT_HOURS)
        )
        .withColumn(
            "next_shift_end",
            next_shift_end(F.col("shift_end"), timezone, shift_end_hours),
        )
    )
