"""First-pass yield, escaped rejects and process capability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.numbers import finite_or_null
from faultboard.operators.rows import filter_not_null, first_row_per_group
from faultboard.settings import END_TEST_STATION
from faultboard.sources.alarms import FAULT, STATION_KEYS
from faultboard.sources.faults import has_failed
from faultboard.sources.presses import get_listed_strokes
from faultboard.sources.schemas import PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table


def first_pass_yield(spark: SparkSession, tables: str) -> DataFrame:
    """Count the units passing their first and final attempts, per station and first test date.

    An attempt is all of a unit's rows at one station and timestamp; it fails if any row fails.
    """
    unit_keys = [*STATION_KEYS, "serial_no"]
    recorded_at = F.col("recorded_at")
    failed_at = F.when(has_failed(), recorded_at)
    units_df = (
        filter_not_null(read_table(spark, tables, RESULTS), *unit_keys, "recorded_at")
        .groupBy(*unit_keys)
        .agg(
            F.min(recorded_at).cast("date").alias("test_date"),
            F.min(failed_at).eqNullSafe(F.min(recorded_at)).alias("failed_first"),
            F.max(failed_at).eqNullSafe(F.max(recorded_at)).alias("failed_last"),
            F.count_distinct(recorded_at).alias("attempts"),
        )
    )
    return (
        units_df.groupBy(*STATION_KEYS, "test_date")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if(~F.col("failed_first")).alias("first_pass"),
            F.count_if(~F.col("failed_last")).alias("final_pass"),
            F.sum(F.col("attempts") - 1).alias("retests"),
        )
        .withColumn("first_pass_rate", F.col("first_pass") / F.col("unit_count"))
    )


def escaped_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return units that reached the end test after their latest stroke on a press was rejected."""
    latest_strokes_df = first_row_per_group(
        filter_not_null(
            get_listed_strokes(read_table(spark, tables, PRESS_FILES)), "serial_no"
        ),
        ["serial_no", "station_name"],
        [F.desc("last_modified_at"), F.desc("file_id")],
    )
    recorded_at = F.col("recorded_at")
    latest_end_tests_df = (
        filter_not_null(read_table(spark, tables, RESULTS), "serial_no", "recorded_at")
        .filter(F.col("station_name") == END_TEST_STATION)
        .groupBy("serial_no")
        .agg(
            F.max(recorded_at).alias("end_test_at"),
            (
                ~F.max(F.when(has_failed(), recorded_at)).eqNullSafe(F.max(recorded_at))
            ).alias("passed_end_test"),
        )
    )
    return (
        latest_strokes_df.filter("rejected")
        .withColumnRenamed("last_modified_at", "rejected_at")
        .select("serial_no", "station_name", "line_name", "file_id", "rejected_at")
        .join(latest_end_tests_df, "serial_no")
        .filter(F.col("end_test_at") > F.col("rejected_at"))
    )


def parameter_capability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute process capability (Cpk) per measured parameter and set of specification limits."""
    numeric_cols = ("measured_value", "lower_limit", "upper_limit")
    value, lower, upper = map(F.col, numeric_cols)
    results_df = read_table(spark, tables, RESULTS).select(
        "result_id",
        *FAULT,
        *(finite_or_null(F.col(name)).alias(name) for name in numeric_cols)
    )
    mean, stddev = F.avg(value), F.stddev_samp(value)
    margin = F.least(upper - mean, mean - lower)
    return (
        filter_not_null(results_df, *FAULT, "measured_value")
        .distinct()
        .groupBy(*FAULT, lower, upper)
        .agg(
            F.count("*").alias("readings"),
            F.count_if((value < lower) | (value > upper)).alias("outside"),
            mean.alias("mean_value"),
            stddev.alias("sd_value"),
            F.when(F.min(value) < F.max(value), F.try_divide(margin, 3 * stddev)).alias(
                "cpk"
            ),
        )
    )
