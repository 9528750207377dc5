"""Force curve metrics for press strokes. Sample i is taken at a travel of i steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.functions.numbers import finite_or_null

ZONE_COLUMNS = tuple(f"zone_{number}_kn" for number in range(1, 7))


def compute_curve_metrics(curves_df: DataFrame) -> DataFrame:
    """Compute ``valid_samples``, ``peak_kn``, ``peak_mm``, ``travel_mm`` and ``work_j`` per file.

    Null, NaN and infinite samples are gaps: they keep their index, and work is not integrated
    across them. Unless ``step_mm`` is finite and positive, it becomes null along with all metrics
    derived from it. The result also includes those metrics in steps (``peak_step``, ``last_step``,
    ``area``) and the mean force in each equal-length zone of the curve (``ZONE_COLUMNS``).

    Aggregating exploded samples benefits from code generation, unlike higher-order array functions.
    Each curve is aggregated within its task, so no samples are shuffled.
    """
    sample_index = F.col("place")
    step_mm = F.col("step_mm")
    force = finite_or_null(F.col("force"))
    next_force = finite_or_null(F.get("force_kn", sample_index + 1))
    zone = (sample_index * len(ZONE_COLUMNS) / F.array_size("force_kn")).cast("int")
    samples_df = curves_df.withColumn(
        "peak_step", _peak_index(F.col("force_kn"))
    ).select("*", F.posexplode_outer("force_kn").alias("place", "force"))
    metrics_df = samples_df.groupBy("file_id").agg(
        F.max(F.when(step_mm > 0, finite_or_null(step_mm))).alias("step_mm"),
        F.count(force).cast("int").alias("valid_samples"),
        F.max(force).alias("peak_kn"),
        F.max("peak_step").alias("peak_step"),
        F.max(F.when(force.isNotNull(), sample_index)).alias("last_step"),
        F.sum(F.when(force.isNotNull(), F.zeroifnull((force + next_force) / 2))).alias(
            "area"
        ),
        *(
            F.avg(F.when(zone == i, force)).alias(name)
            for i, name in enumerate(ZONE_COLUMNS)
        ),
    )
    return metrics_df.withColumns(
        {
            "peak_mm": F.col("peak_step") * step_mm,
            "travel_mm": F.col("last_step") * step_mm,
            "work_j": F.col("area") * step_mm,
        }
    )


def _peak_index(samples: Column) -> Column:
    """Return the zero-based index of the first occurrence of the largest finite sample."""
    candidates = F.array_remove(F.array_remove(samples, float("nan")), float("inf"))
    return F.array_position(samples, finite_or_null(F.array_max(candidates))) - 1
