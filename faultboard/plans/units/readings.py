"""Early indicators of failure in measured values: parameter drift and end-test correlations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal
from faultboard.functions.numbers import finite_or_null
from faultboard.operators.cusum import find_excursions
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import filter_not_null, first_row_per_group
from faultboard.settings import DRIFT_CUTOFF, END_TEST_STATION
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import FAULT
from faultboard.sources.schemas import RESULTS
from faultboard.sources.tables import read_table

READING_ORDER = ("recorded_at", "result_id")

# CUSUM slack (k) and alert threshold (h), both in standard deviations.
CUSUM_ALLOWANCE = 0.5
CUSUM_THRESHOLD = 5.0

MIN_CORRELATED_UNITS = 10


def parameter_drift(
    spark: SparkSession, tables: str, *, cut: datetime = DRIFT_CUTOFF
) -> DataFrame:
    """Detect periods in which a parameter drifts from its baseline, even within its limits.

    Readings before ``cut`` set each series' baseline mean and standard deviation. The remaining
    readings feed a two-sided CUSUM chart; an excursion lasts while its cumulative sum is positive.
    """
    readings_df = _read_finite_readings(spark, tables)
    value = F.col("measured_value")
    series_df = readings_df.select(*FAULT, *READING_ORDER, value).distinct()
    is_baseline = F.col("recorded_at") < timestamp_literal(cut)
    stddev = F.when(F.min(value) < F.max(value), F.stddev(value)).alias("deviation")
    stats_df = (
        series_df.filter(is_baseline)
        .groupBy(*FAULT)
        .agg(F.avg(value).alias("mean"), stddev)
    )
    baseline_df = materialize(stats_df.filter(finite_or_null(F.col("deviation")) > 0))

    z_score = (value - F.col("mean")) / F.col("deviation")
    up_step = z_score - CUSUM_ALLOWANCE
    down_step = -z_score - CUSUM_ALLOWANCE
    stacked_steps = F.stack(
        F.lit(2), F.lit("up"), up_step, F.lit("down"), down_step
    ).alias("direction", "step")
    monitored_df = skew_safe_join(
        series_df.filter(~is_baseline), baseline_df, FAULT, like=readings_df
    )
    steps_df = materialize(monitored_df).select(*FAULT, *READING_ORDER, stacked_steps)
    return find_excursions(
        steps_df, [*FAULT, "direction"], READING_ORDER, CUSUM_THRESHOLD
    ).select(
        *FAULT,
        "direction",
        F.col("first.result_id").alias("first_result_id"),
        F.col("first.recorded_at").alias("started_at"),
        F.col("alerted.recorded_at").alias("alerted_at"),
        F.col("last.recorded_at").alias("ended_at"),
        F.col("rows").alias("readings"),
        F.col("peak").alias("peak_sum"),
    )


def end_test_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Correlate each upstream parameter with each end-test parameter to guide process adjustments.

    Only a unit's first reading of a parameter is used, so retests are not double-counted and the
    join yields at most one row per unit and parameter pair. ``slope`` is the regression slope of
    the end-test value on the upstream value.
    """
    readings_df = filter_not_null(_read_finite_readings(spark, tables), "serial_no")
    first_readings_df = first_row_per_group(
        readings_df, [*FAULT, "serial_no"], READING_ORDER
    )
    is_end_test = F.col("station_name") == END_TEST_STATION
    unit_keys = ["line_name", "serial_no"]
    end_tests_df = first_readings_df.filter(is_end_test).select(
        *unit_keys,
        F.col("parameter_name").alias("end_parameter"),
        F.col("recorded_at").alias("tested_at"),
        F.col("measured_value").alias("end_value"),
    )
    x, y = F.col("measured_value"), F.col("end_value")
    covariance = F.when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), F.covar_pop(x, y)
    )
    return (
        first_readings_df.filter(~is_end_test)
        .join(end_tests_df, unit_keys)
        .filter(F.col("recorded_at") < F.col("tested_at"))
        .groupBy(*FAULT, "end_parameter")
        .agg(
            F.count("*").alias("unit_count"),
            F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y)).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(x)).alias("slope"),
        )
        .filter(F.col("unit_count") >= MIN_CORRELATED_UNITS)
    )


def _read_finite_readings(spark: SparkSession, tables: str) -> DataFrame:
    results_df = filter_not_null(
        read_table(spark, tables, RESULTS), *FAULT, "recorded_at"
    )
    return results_df.filter(finite_or_null(F.col("measured_value")).isNotNull())
