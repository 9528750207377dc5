"""Approximate plant-wide metrics computed from bounded-size sketches to avoid shuffling raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_seconds
from faultboard.functions.names import (
    build_composite_key,
    extract_station,
    split_composite_key,
)
from faultboard.operators.frequent import find_frequent_values, merge_group_id
from faultboard.operators.rows import filter_not_null
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.alarms import (
    PRIORITY_COLUMN,
    SOURCE_COLUMN,
    is_urgent,
    filter_with_line_and_time,
)
from faultboard.sources.faults import has_failed
from faultboard.sources.schemas import ALARMS, RESULTS
from faultboard.sources.tables import read_table

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
DAYS_PER_WEEK = 7
FREQUENT_SUPPORT_DENOMINATOR = 500
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A KLL sketch of this size has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 3000


def approx_unique_failed_units(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Estimate each station's distinct failed units across all lines, per day and trailing week.

    One sketch per station and day is written to ``output``. Weekly estimates are computed from
    the stored sketches alone.
    """
    sketches = build_daily_unit_sketches(read_table(spark, tables, RESULTS))
    return estimate_distinct_units(
        save_table(sketches, resolve_output_folder(spark, output))
    )


def build_daily_unit_sketches(results: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of failed serial numbers per station and UTC day."""
    failures = filter_not_null(
        results, "station_name", "serial_no", "recorded_at"
    ).filter(has_failed())
    day = F.col("recorded_at").cast("date").alias("fault_date")
    # Hash serial numbers first because the sketch ignores empty strings.
    return failures.groupBy("station_name", day).agg(
        F.count("*").alias("fail_rows"),
        F.hll_sketch_agg(F.xxhash64("serial_no"), HLL_PRECISION_BITS).alias("units"),
    )


def estimate_distinct_units(sketches: DataFrame) -> DataFrame:
    """Estimate distinct units for each day that has a sketch, and for the week ending that day."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(
            "station_name", F.date_add("fault_date", "days_later").alias("fault_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("fail_rows"))).alias("fail_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("units"))).alias(
                "day_units"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("units")).alias("week_units"),
        )
        .filter(F.col("fail_rows").isNotNull())
    )


def approx_top_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Find faults that account for at least 1 in 500 urgent alarms plant-wide, in bounded memory.

    Each task keeps a fixed number of counters, so the long tail of descriptions is never shuffled.
    The error in each count is at most 1/5,000 of the total alarm count.
    """
    alarms = filter_not_null(
        read_table(spark, tables, ALARMS), SOURCE_COLUMN, "alarm_description"
    )
    fault_key = build_composite_key(
        extract_station(F.col(SOURCE_COLUMN)), "alarm_description"
    )
    return find_frequent_values(
        alarms.filter(is_urgent()), fault_key, FREQUENT_SUPPORT_DENOMINATOR
    ).select(
        *split_composite_key("value", "station_name", "parameter_name"),
        "approx_count",
        "total_rows"
    )


def approx_clear_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the time that urgent alarms take to clear.

    Returns one row per line and priority, plus an all-lines row per priority with a null line.
    """
    cleared = filter_with_line_and_time(read_table(spark, tables, ALARMS)).filter(
        is_urgent() & (F.col("cleared_at") >= F.col("activated_at"))
    )
    group_keys = ["line_name", "priority"]
    duration_seconds = interval_seconds(
        F.col("cleared_at") - F.col("activated_at")
    ).alias("seconds")
    sketches = (
        cleared.select(
            "line_name",
            F.col(PRIORITY_COLUMN).alias("priority"),
            duration_seconds,
            merge_group_id(),
        )
        .groupBy(*group_keys, "merge_group")
        .agg(
            F.count("*").alias("alarm_rows"),
            F.kll_sketch_agg_double("seconds", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = (
        F.kll_sketch_get_quantile_double(merged_sketch, F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    grouped = sketches.groupingSets([group_keys, ["priority"]], *group_keys)
    return grouped.agg(F.sum("alarm_rows").alias("alarm_rows"), *estimates)
