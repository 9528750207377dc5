"""Reject classification and anomaly detection on press force curves."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal
from faultboard.functions.names import has_reject_marker
from faultboard.functions.numbers import finite_or_null
from faultboard.operators.curves import ZONE_COLUMNS, compute_curve_metrics
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import filter_not_null
from faultboard.plans.models.training import (
    SCORE_DECIMALS,
    build_logistic_regression,
    train_and_score,
)
from faultboard.settings import TRAINING_CUTOFF
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.alarms import STATION_KEYS
from faultboard.sources.presses import get_listed_strokes
from faultboard.sources.schemas import PRESS_CURVES, PRESS_FILES
from faultboard.sources.tables import read_table

NUM_STATION_FEATURES = 64
SHAPE_FEATURES = ("travel_mm", "peak_kn", *ZONE_COLUMNS)
ANOMALY_THRESHOLD = 5.0

# Curve count at which a press's statistics get the same weight as its station's across all lines.
PRIOR_WEIGHT_CURVES = 30

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

# Lower bound on a feature's deviation, as a fraction of the median travel or peak force.
MIN_SPREAD = 0.02


def press_reject_classifier(
    spark: SparkSession,
    tables: str,
    *,
    cut: datetime = TRAINING_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Train a reject classifier on strokes before ``cut`` and score the remaining strokes.

    Features come from the curve and the station, never the file path, so the model can detect
    misfiled rejects. The model is saved to ``output``.
    """
    is_step_missing = F.col("step_mm").isNull()
    features = {
        "travel": F.col("travel_mm"),
        "peak": F.col("peak_kn"),
        "mean_force": F.try_divide("area", "last_step"),
        "peak_place": F.try_divide("peak_step", "last_step"),
        "no_step": is_step_missing.cast("double"),
        "unscaled_travel": F.when(is_step_missing, F.col("last_step")),
    }
    # asinh dampens outliers like a log transform, but also accepts zero and negative values.
    curve_features = (
        compute_curve_metrics(read_table(spark, tables, PRESS_CURVES))
        .filter(F.col("valid_samples") >= 2)
        .select(
            "file_id",
            *(
                F.zeroifnull(finite_or_null(F.asinh(value))).alias(name)
                for name, value in features.items()
            ),
        )
    )
    press_files = read_table(spark, tables, PRESS_FILES)
    labeled_files = filter_not_null(
        press_files, "relative_path", "last_modified_at"
    ).select(
        "file_id",
        "station_name",
        has_reject_marker(F.col("relative_path")).alias("rejected"),
        (F.col("last_modified_at") < timestamp_literal(cut)).alias("trains"),
    )
    examples = materialize(
        labeled_files.dropDuplicates(["file_id"]).join(curve_features, "file_id")
    )
    stages = [
        FeatureHasher(
            inputCols=["station_name"],
            outputCol="station",
            numFeatures=NUM_STATION_FEATURES,
        ),
        VectorAssembler(inputCols=[*features, "station"], outputCol="features"),
        build_logistic_regression(),
    ]
    training_df = examples.filter("trains").withColumn(
        "label", F.col("rejected").cast("double")
    )
    scoring_df = examples.filter(~F.col("trains"))
    scored_df = train_and_score(
        stages, training_df, scoring_df, resolve_output_folder(spark, output)
    )
    return scored_df.select("file_id", "rejected", "score")


def press_curve_anomalies(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Score each accepted stroke against its press's baseline curve, as an early warning.

    The features are travel, peak force and the mean force in each sixth of the curve; short curves
    are scored on the features available. ``score`` is the largest absolute robust z-score, and
    ``oddest_figure`` names that feature. Baselines use medians and quartiles, so a defect remains
    anomalous until it affects a quarter of all strokes. The baselines are saved to ``output``. A
    stroke with no comparable feature has a null score and flag.
    """
    metrics = compute_curve_metrics(read_table(spark, tables, PRESS_CURVES))
    stroke_columns = ["file_id", *STATION_KEYS, "last_modified_at"]
    accepted_strokes = get_listed_strokes(
        read_table(spark, tables, PRESS_FILES)
    ).filter(~F.col("rejected"))
    feature_columns = (
        finite_or_null(F.col(feature)).alias(feature) for feature in SHAPE_FEATURES
    )
    stroke_features = materialize(
        accepted_strokes.dropDuplicates(["file_id"])
        .join(metrics, "file_id")
        .select(*stroke_columns, *feature_columns)
    )
    baselines = save_table(
        compute_curve_baselines(stroke_features), resolve_output_folder(spark, output)
    )

    def abs_z_score(feature: str) -> Column:
        baseline = F.col("usual")
        full_scale = baseline["travel_mm" if feature == "travel_mm" else "peak_kn"][
            "median"
        ]
        spread = F.greatest(
            baseline[feature]["deviation"], MIN_SPREAD * F.abs(full_scale)
        )
        return F.try_divide(F.abs(F.col(feature) - baseline[feature]["median"]), spread)

    max_z_score = F.array_max("distances")
    max_position = F.array_position("distances", max_z_score).cast("int")
    return (
        skew_safe_join(stroke_features, baselines, STATION_KEYS, "left")
        .withColumn("distances", F.array(*map(abs_z_score, SHAPE_FEATURES)))
        .select(
            *stroke_columns,
            F.round(max_z_score, SCORE_DECIMALS).alias("score"),
            (max_z_score > ANOMALY_THRESHOLD).alias("anomalous"),
            F.get(F.lit(list(SHAPE_FEATURES)), max_position - 1).alias("oddest_figure"),
        )
    )


def compute_curve_baselines(stroke_features: DataFrame) -> DataFrame:
    """Compute each feature's median and robust deviation per press, in the ``usual`` column.

    The statistics are shrunk toward those of the same station pooled across all lines. Presses
    with fewer curves are shrunk more.
    """

    def robust_stats(feature: str) -> Column:
        q1, median, q3 = (
            F.percentile_approx(feature, [0.25, 0.5, 0.75])[i] for i in range(3)
        )
        deviation = ((q3 - q1) / IQR_PER_STDDEV).alias("deviation")
        return F.struct(
            F.count(feature).alias("curves"), median.alias("median"), deviation
        )

    def shrink_to_pooled(feature: str) -> Column:
        per_press = F.col("own")[feature]
        pooled = F.col("pooled")[feature]
        weight = per_press["curves"] / (per_press["curves"] + PRIOR_WEIGHT_CURVES)
        weighted_stats = (
            (
                weight * F.zeroifnull(per_press[name]) + (1 - weight) * pooled[name]
            ).alias(name)
            for name in ("median", "deviation")
        )
        return F.struct(*weighted_stats).alias(feature)

    feature_stats = F.struct(
        *(robust_stats(feature).alias(feature) for feature in SHAPE_FEATURES)
    )
    press_stats = stroke_features.groupBy(*STATION_KEYS).agg(
        F.count("*").alias("curves"), feature_stats.alias("own")
    )
    station_stats = stroke_features.groupBy("station_name").agg(
        feature_stats.alias("pooled")
    )
    baseline = F.struct(*map(shrink_to_pooled, SHAPE_FEATURES)).alias("usual")
    return press_stats.join(station_stats, "station_name").select(
        *STATION_KEYS, "curves", baseline
    )
