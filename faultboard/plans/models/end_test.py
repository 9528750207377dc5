"""Predict end test failures from a unit's earlier measurements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal
from faultboard.functions.numbers import finite_or_null
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import filter_not_null
from faultboard.plans.models.training import (
    build_logistic_regression,
    sparse_vector,
    train_and_score,
)
from faultboard.settings import END_TEST_STATION, TRAINING_CUTOFF
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.faults import has_failed
from faultboard.sources.schemas import RESULTS
from faultboard.sources.tables import read_table

PARAMETER_KEYS = ["station_name", "parameter_name"]
MAX_Z_SCORE = 5.0


def end_test_failure_model(
    spark: SparkSession,
    tables: str,
    *,
    cut: datetime = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability of failing the first end test for units tested at or after ``cut``.

    A unit's features are its standardised mean readings from strictly before the test. The model
    is saved at ``output``, and the feature scaling statistics at ``output/scales``.
    """
    folder = resolve_output_folder(spark, output)
    results = filter_not_null(
        read_table(spark, tables, RESULTS), "serial_no", "recorded_at"
    )
    is_training = F.col("tested_at") < timestamp_literal(cut)
    units = materialize(_get_first_end_tests(results).withColumn("trains", is_training))
    readings = materialize(_average_prior_readings(results, units))
    scaling_stats = save_table(
        _compute_scaling_stats(readings.filter("trains")), f"{folder}/scales"
    )
    examples = materialize(_with_features(units, readings, scaling_stats))
    training = examples.filter("trains").withColumn(
        "label", F.col("failed").cast("double")
    )
    scored = train_and_score(
        [build_logistic_regression()], training, examples.filter(~is_training), folder
    )
    return scored.select("serial_no", "tested_at", "failed", "score")


def _get_first_end_tests(results: DataFrame) -> DataFrame:
    recorded_at = F.col("recorded_at")
    return (
        results.filter(F.col("station_name") == END_TEST_STATION)
        .groupBy("serial_no")
        .agg(
            F.min(recorded_at).alias("tested_at"),
            F.min(F.when(has_failed(), recorded_at))
            .eqNullSafe(F.min(recorded_at))
            .alias("failed"),
        )
    )


def _average_prior_readings(results: DataFrame, units: DataFrame) -> DataFrame:
    """Average each unit's deduplicated readings per parameter from before its end test."""
    value = finite_or_null(F.col("measured_value")).alias("value")
    raw_readings = results.select(
        "result_id", "serial_no", *PARAMETER_KEYS, "recorded_at", value
    )
    readings = filter_not_null(raw_readings, *PARAMETER_KEYS, "value").distinct()
    return (
        skew_safe_join(readings, units, ["serial_no"], like=results)
        .filter(F.col("recorded_at") < F.col("tested_at"))
        .groupBy("serial_no", "trains", *PARAMETER_KEYS)
        .agg(F.avg("value").alias("value"))
    )


def _compute_scaling_stats(readings: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and feature index (``slot``) of non-constant parameters.

    The unpartitioned window runs in one task, which is fine with only one row per model weight.
    """
    return (
        readings.groupBy(*PARAMETER_KEYS)
        .agg(F.avg("value").alias("mean"), F.stddev("value").alias("deviation"))
        .filter(finite_or_null(F.col("deviation")) > 0)
        .withColumn("slot", F.row_number().over(Window.orderBy(*PARAMETER_KEYS)) - 1)
    )


def _with_features(
    units: DataFrame, readings: DataFrame, scaling_stats: DataFrame
) -> DataFrame:
    """Add a sparse ``features`` vector of clipped z-scores, imputing the mean for missing values."""
    z_score = (F.col("value") - F.col("mean")) / F.col("deviation")
    clipped = F.greatest(F.lit(-MAX_Z_SCORE), F.least(F.lit(MAX_Z_SCORE), z_score))
    scaled = skew_safe_join(readings, scaling_stats, PARAMETER_KEYS).withColumn(
        "value", clipped
    )
    entries = scaled.groupBy("serial_no").agg(
        F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("entries")
    )
    entries_or_empty = F.coalesce("entries", F.array())
    features = sparse_vector(
        max(scaling_stats.count(), 1),
        entries_or_empty["slot"],
        entries_or_empty["value"],
    )
    return (
        units.join(entries, "serial_no", "left")
        .withColumn("features", features)
        .drop("entries")
    )
