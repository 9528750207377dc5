"""Normalisation and fuzzy matching of alarm descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.names import extract_template
from faultboard.operators.digest import count_rows
from faultboard.operators.rows import filter_not_null
from faultboard.operators.similarity import find_best_fuzzy_matches
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import is_urgent
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table

MIN_DESCRIPTION_LENGTH = 8
DOMINANCE_FACTOR = 10


def alarm_template_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count urgent alarms by description template, with each template's most common description.

    Templates mask numbers and normalise case and whitespace. Each distinct description is
    normalised once, regardless of how many alarms share it.
    """
    alarms = filter_not_null(
        read_table(spark, tables, ALARMS), "alarm_description"
    ).filter(is_urgent())
    description = F.col("alarm_description")
    return (
        count_rows(alarms, "alarm_description")
        .withColumn("template", extract_template(description))
        .groupBy("template")
        .agg(
            F.sum("fail_count").alias("fail_count"),
            F.count("*").alias("wordings"),
            F.min_by(description, F.struct(-F.col("fail_count"), description)).alias(
                "usual_wording"
            ),
        )
    )


def alarm_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map each rare description to one at least ten times as frequent within edit distance 2.

    Case and leading or trailing spaces are ignored. Short descriptions and those containing a
    digit are excluded, since small differences in them distinguish separate alarms.
    """
    text = F.col("text")
    is_eligible = (F.length(text) >= MIN_DESCRIPTION_LENGTH) & ~text.rlike("[0-9]")
    # Inside the sum the predicate runs once per description; as a filter it would run per alarm.
    description_counts = materialize(
        count_rows(read_table(spark, tables, ALARMS), "alarm_description")
        .withColumn("text", F.trim(F.lower("alarm_description")))
        .groupBy("text")
        .agg(F.sum(F.when(is_eligible, F.col("fail_count"))).alias("uses"))
        .filter(F.col("uses") > 0)
    )
    best_matches = find_best_fuzzy_matches(description_counts, DOMINANCE_FACTOR)
    return best_matches.toDF(
        "wording", "alarm_rows", "usual_wording", "usual_rows", "edits"
    )
