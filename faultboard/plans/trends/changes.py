"""Change detection: shift-over-shift deltas, new and returning faults, and spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, with_report_hour
from faultboard.functions.numbers import to_wide_decimal
from faultboard.operators.digest import count_rows, fault_sort_order, sum_counts
from faultboard.operators.joins import skew_safe_join, with_reliable_size
from faultboard.operators.periods import assign_shifts
from faultboard.operators.rows import top_n_per_group
from faultboard.settings import SHIFT_END_HOURS, SHIFT_REPORT, PLANT_TIMEZONE
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import FAULT, STATION_KEYS, read_urgent_alarms

QUIET_HOURS = 72
BASELINE_HOURS = 24
SPIKE_MIN_COUNT = 5
SPIKE_SIGMAS = 3


def shift_over_shift_change(
    spark: SparkSession,
    tables: str,
    *,
    zone: str = PLANT_TIMEZONE,
    gate_hours: Sequence[int] = SHIFT_END_HOURS
) -> DataFrame:
    """Return the ten faults per line and shift whose counts changed most from the previous shift."""
    alarms = assign_shifts(
        read_urgent_alarms(spark, tables), "activated_at", zone, gate_hours
    )
    counts = materialize(count_rows(alarms, *FAULT, "shift_end", "next_shift_end"))
    fail_count = F.col("fail_count")
    zero = F.lit(0).cast("long")
    # Emit each count twice: as its own shift's current count and the next shift's previous count.
    stacked_counts = F.stack(
        F.lit(2), "shift_end", fail_count, zero, "next_shift_end", zero, fail_count
    )
    shift_keys = ["line_name", "shift_end"]
    changes = (
        counts.select(
            *FAULT, stacked_counts.alias("shift_end", "fail_count", "previous_count")
        )
        .groupBy(*FAULT, "shift_end")
        .agg(
            F.sum(fail_count).alias("fail_count"),
            F.sum("previous_count").alias("previous_count"),
        )
        .withColumn("count_change", fail_count - F.col("previous_count"))
        .filter(F.col("count_change") != 0)
    )
    top_changes = top_n_per_group(
        changes, shift_keys, fault_sort_order(F.abs("count_change")), SHIFT_REPORT.limit
    )
    active_shifts = sum_counts(counts, *shift_keys).filter(fail_count > 0)
    return top_changes.join(active_shifts, shift_keys, "left_semi").select(
        *shift_keys,
        "row_no",
        "station_name",
        "parameter_name",
        "fail_count",
        "previous_count",
        "count_change",
    )


def new_and_returning_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Find faults that are new or recur after a gap of over three days, which a top 20 would miss.

    ``next_day_count`` is the number of distinct activation times in the 24 hours from the onset.
    """
    activated_at = F.col("activated_at")
    activations = read_urgent_alarms(spark, tables).select(
        *FAULT, activated_at, activated_at.cast("date").alias("day")
    )
    # A long gap can only end at a fault's first alarm of a day, so pre-aggregate by day.
    daily_bounds = activations.groupBy(*FAULT, "day").agg(
        F.min(activated_at).alias("seen_at"), F.max(activated_at).alias("last_at")
    )
    previous_at = F.lag("last_at").over(Window.partitionBy(*FAULT).orderBy("day"))
    is_new = F.col("previous_at").isNull()
    onsets = daily_bounds.withColumn("previous_at", previous_at).filter(
        is_new
        | (
            F.col("seen_at")
            > F.col("previous_at") + interval_literal(hours=QUIET_HOURS)
        )
    )
    same_and_next_day = F.explode(F.array("day", F.date_add("day", 1)))
    onset_days = with_reliable_size(
        onsets.drop("last_at").withColumn("day", same_and_next_day)
    )
    return (
        skew_safe_join(activations, onset_days, [*FAULT, "day"])
        .filter(activated_at < F.col("seen_at") + interval_literal(days=1))
        .withColumn("kind", F.when(is_new, "new").otherwise("returned"))
        .groupBy(*FAULT, "seen_at", "kind", "previous_at")
        .agg(F.count_distinct(activated_at).alias("next_day_count"))
    )


def fault_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find hours in which a station's urgent alarm count spikes above its rolling baseline.

    A spike has at least five alarms and is more than three standard deviations above the mean of
    the previous 24 hours. A line's first 24 hours have no full baseline and are excluded.
    """
    alarms = with_report_hour(read_urgent_alarms(spark, tables), "activated_at")
    counts = count_rows(alarms, *STATION_KEYS, "window_start")
    fail_count = F.col("fail_count")
    # Referencing the count keeps both ``counts`` subplans identical, so Spark scans the alarms once.
    first_hour = F.min(F.when(fail_count > 0, F.col("window_start"))).alias(
        "first_hour"
    )
    first_hours = counts.groupBy("line_name").agg(first_hour)
    hour_no = (
        (F.col("window_start") - F.col("first_hour")).cast("interval hour").cast("long")
    )
    baseline_window = (
        Window.partitionBy(*STATION_KEYS)
        .orderBy("hour_no")
        .rangeBetween(-BASELINE_HOURS, -1)
    )
    candidates = (
        counts.join(first_hours, "line_name")
        .withColumn("hour_no", hour_no)
        .withColumns(
            {
                "total": F.zeroifnull(F.sum(fail_count).over(baseline_window)),
                "squares": F.zeroifnull(
                    F.sum(
                        to_wide_decimal(fail_count) * to_wide_decimal(fail_count)
                    ).over(baseline_window)
                ),
            }
        )
        .filter((F.col("hour_no") >= BASELINE_HOURS) & (fail_count >= SPIKE_MIN_COUNT))
    )
    # Scale the deviation by BASELINE_HOURS and the variance by its square so both are integers.
    deviation = to_wide_decimal(fail_count * BASELINE_HOURS - F.col("total"))
    variance = F.col("squares") * BASELINE_HOURS - to_wide_decimal(
        "total"
    ) * to_wide_decimal("total")
    return candidates.filter(
        (deviation > 0) & (deviation * deviation > variance * SPIKE_SIGMAS**2)
    ).select(
        *STATION_KEYS,
        "window_start",
        "fail_count",
        (F.col("total") / BASELINE_HOURS).alias("baseline_mean"),
        (F.sqrt(variance) / BASELINE_HOURS).alias("baseline_sd"),
    )
