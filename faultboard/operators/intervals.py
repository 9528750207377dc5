"""Interval merging, trailing counts, gaps-and-islands grouping and sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, epoch_hours
from faultboard.operators.ordered import (
    max_agg,
    min_agg,
    with_running_aggregates,
    total,
)
from faultboard.sinks.scratch import materialize


def sweep_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Run a sweep line over the intervals, returning each endpoint with the active interval count.

    ``at`` is the time of a start (inclusive; ``step`` is 1) or an end (exclusive; ``step`` is -1).
    ``active_before`` is the number of intervals active since ``previous_at``, provided that is
    earlier than ``at``. The cost does not depend on how many intervals overlap.
    """
    endpoints = F.stack(F.lit(2), start_col, F.lit(1), end_col, F.lit(-1)).alias(
        "at", "step"
    )
    return with_running_aggregates(
        intervals.select(*keys, endpoints),
        keys,
        slot=epoch_hours(F.col("at")),
        order=["at"],
        before={
            "active_before": total(F.col("step")),
            "previous_at": max_agg(F.col("at")),
        },
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals. Duplicates do not affect the result.

    Each merged interval has ``started_at``, ``ended_at`` and ``next_start``, the start of the
    following merged interval (null for the last one).
    """
    started_at = F.col("started_at")
    previous_max_end = F.col("reach")
    with_max_end = with_running_aggregates(
        intervals.select(*keys, F.col(start_col).alias("started_at"), end_col),
        keys,
        slot=epoch_hours(started_at),
        order=[started_at],
        before={"reach": max_agg(F.col(end_col))},
        overall={"last_end": max_agg(F.col(end_col))},
    )
    group_starts = with_max_end.filter(
        F.coalesce(started_at > previous_max_end, F.lit(True))
    ).drop(end_col)
    # Each group's first interval holds the end of the previous group, so scan in descending order.
    merged = with_running_aggregates(
        materialize(group_starts),
        keys,
        slot=-epoch_hours(started_at),
        order=[started_at.desc()],
        before={
            "next_start": min_agg(started_at),
            "ended_at": min_agg(previous_max_end),
        },
    )
    ended_at = F.coalesce("ended_at", "last_end").alias("ended_at")
    return merged.select(*keys, started_at, ended_at, "next_start")


def with_trailing_count(
    events: DataFrame, keys: Sequence[str], time_col: str, window_seconds: int
) -> DataFrame:
    """Add ``recent``, the key's event count over the trailing ``window_seconds``, bounds inclusive.

    Timestamps must be unique within a key. Each event increments a running total and decrements it
    on leaving the window, so the work stays linear and distributed however dense the events are.
    """
    expires_at = F.col(time_col) + interval_literal(seconds=window_seconds)
    deltas = F.stack(F.lit(2), time_col, F.lit(1), expires_at, F.lit(-1)).alias(
        "at", "step"
    )
    running_counts = with_running_aggregates(
        materialize(events).select("*", deltas),
        keys,
        slot=epoch_hours(F.col("at")),
        order=["at", F.desc("step")],
        before={"in_reach": total(F.col("step"))},
    )
    trailing_count = (F.col("in_reach") + 1).alias("recent")
    return running_counts.filter(F.col("step") == 1).select(
        *events.columns, trailing_count
    )


def consecutive_run_id(
    keys: Sequence[str], bucket_col: str, bucket_width: Column
) -> Column:
    """Return a gaps-and-islands ID shared by a key's consecutive time buckets.

    Expects one row per key and bucket. The time range then bounds the rows per key, so a plain
    window is safe.
    """
    return (
        F.col(bucket_col)
        - F.row_number().over(Window.partitionBy(*keys).orderBy(bucket_col))
        * bucket_width
    )


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column
) -> DataFrame:
    """Add ``session_start``, shared by intervals at most ``max_gap`` apart, directly or transitively.

    Intervals run from ``started_at`` to ``ended_at`` and are read more than once. There is no limit
    on the number of intervals per key or session.
    """
    started_at = F.col("started_at")
    scan_kwargs = {"keys": keys, "slot": epoch_hours(started_at)}
    max_end_aggs = {"reach": max_agg(F.col("ended_at"))}
    is_new_session = F.coalesce(started_at > F.col("reach") + max_gap, F.lit(True))
    flagged = with_running_aggregates(
        intervals, **scan_kwargs, order=[started_at], before=max_end_aggs
    ).withColumn("opens", is_new_session)
    new_session_start = F.when(F.col("opens"), started_at)
    order = [started_at, F.desc("opens")]
    forward_fill_aggs = {"earlier_start": max_agg(new_session_start)}
    filled = with_running_aggregates(
        materialize(flagged), **scan_kwargs, order=order, before=forward_fill_aggs
    )
    session_start = F.coalesce(new_session_start, "earlier_start").alias(
        "session_start"
    )
    return filled.select(*intervals.columns, session_start)
