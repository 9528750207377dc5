"""Feature extraction from press force curves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.names import has_reject_marker
from faultboard.operators.curves import compute_curve_metrics
from faultboard.sources.schemas import PRESS_CURVES, PRESS_FILES
from faultboard.sources.tables import read_table


def press_curve_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stroke's travel, peak force, work and reject flag, to show how rejects differ."""
    metrics = compute_curve_metrics(read_table(spark, tables, PRESS_CURVES)).select(
        "file_id", "valid_samples", "peak_kn", "peak_mm", "travel_mm", "work_j"
    )
    reject_flags = (
        read_table(spark, tables, PRESS_FILES)
        .groupBy("file_id")
        .agg(F.max(has_reject_marker(F.col("relative_path"))).alias("rejected"))
    )
    return metrics.join(reject_flags, "file_id", "left")
