"""Helpers for training, persisting and applying classifiers."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultboard.sinks.files import HadoopFolder, generate_unique_name

DEFAULT_SCORE = 0.5

# Floating-point sums vary slightly with task completion order; rounding keeps scores reproducible.
SCORE_DECIMALS = 6


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending ``indices``, via JSON as the only way to avoid a UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]


def build_logistic_regression() -> LogisticRegression:
    """Build a lightly regularised model. Its loss is convex, so partitioning cannot change the fit."""
    return LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4)


def train_and_score(
    stages: Sequence[Estimator | Transformer],
    training_df: DataFrame,
    scoring_df: DataFrame,
    folder: str,
) -> DataFrame:
    """Fit on ``training_df``, save the model to ``folder``, then reload it to score ``scoring_df``.

    ``training_df`` must have a binary ``label`` column. If either class is missing, no model is
    trained or saved and every score is 0.5.
    """
    if training_df.select("label").distinct().count() < 2:
        return scoring_df.withColumn("score", F.lit(DEFAULT_SCORE))
    spark = training_df.sparkSession
    save_model(spark, Pipeline(stages=list(stages)).fit(training_df), folder)
    return with_score(scoring_df, load_model(spark, folder))


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a new model version to ``folder``, then mark it as current. Older versions are kept."""
    model_folder = HadoopFolder(spark, folder)
    model_name = f"model-{generate_unique_name()}"
    model.save(model_folder / model_name)
    model_folder.write_text("current", model_name, replace=True)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the most recently saved model from ``folder``."""
    model_folder = HadoopFolder(spark, folder)
    return PipelineModel.load(model_folder / model_folder.read_text("current"))


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1."""
    score = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return model.transform(df).select(*df.columns, score.alias("score"))
