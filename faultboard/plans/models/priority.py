"""Predict alarm priority from the description text."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal
from faultboard.operators.rows import filter_not_null
from faultboard.plans.models.training import train_and_score
from faultboard.settings import ROUTINE_PRIORITIES, TRAINING_CUTOFF
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sources.alarms import PRIORITY_COLUMN, is_urgent
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table

NUM_TEXT_FEATURES = 2**15


def alarm_priority_model(
    spark: SparkSession,
    tables: str,
    *,
    cut: datetime = TRAINING_CUTOFF,
    output: str | None = None
) -> DataFrame:
    """Train a text classifier on alarms before ``cut`` and score later descriptions for urgency.

    This covers alarms that reports miss because they have no valid priority. Alarms are aggregated
    by description first, with the counts used as sample weights. The model is saved at ``output``.
    """
    alarms = filter_not_null(
        read_table(spark, tables, ALARMS), "alarm_description", "activated_at"
    )
    urgent_count = F.count_if(is_urgent())
    routine_count = F.count_if(F.col(PRIORITY_COLUMN).isin(*ROUTINE_PRIORITIES))
    is_training = (F.col("activated_at") < timestamp_literal(cut)).alias("trains")
    description_counts = materialize(
        alarms.groupBy("alarm_description", is_training).agg(
            urgent_count.alias("urgent_rows"),
            routine_count.alias("routine_rows"),
            (F.count("*") - urgent_count - routine_count).alias("unrated_rows"),
        )
    )
    label_weights = F.posexplode(F.array("routine_rows", "urgent_rows")).alias(
        "label", "weight"
    )
    training = (
        description_counts.filter("trains")
        .select("alarm_description", label_weights)
        .filter("weight > 0")
    )
    stages = [
        RegexTokenizer(
            inputCol="alarm_description",
            outputCol="words",
            pattern=r"[\p{L}\p{M}]+",
            gaps=False,
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_TEXT_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight"),
    ]
    scoring = description_counts.filter(~F.col("trains")).drop("trains")
    return train_and_score(
        stages, training, scoring, resolve_output_folder(spark, output)
    )
