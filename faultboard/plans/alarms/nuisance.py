"""Nuisance alarm detection: alarm floods and chattering alarms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, with_time_bucket
from faultboard.operators.intervals import consecutive_run_id, with_trailing_count
from faultboard.settings import FLOOD_THRESHOLD, FLOOD_WINDOW_MINUTES
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import FAULT, STATION_KEYS, get_distinct_activations
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table

CHATTER_WINDOW_SECONDS = 60
MIN_CHATTER_ACTIVATIONS = 3


def alarm_floods(spark: SparkSession, tables: str) -> DataFrame:
    """Find floods: consecutive ten-minute buckets that each have more than ten alarms on a line."""
    activations = get_distinct_activations(read_table(spark, tables, ALARMS))
    station_counts = materialize(
        with_time_bucket(activations, "activated_at", f"{FLOOD_WINDOW_MINUTES} minutes")
        .groupBy(*STATION_KEYS, "slot")
        .agg(F.count("*").alias("activations"))
    )
    bucket_width = interval_literal(minutes=FLOOD_WINDOW_MINUTES)
    flood_buckets = (
        station_counts.groupBy("line_name", "slot")
        .agg(F.sum("activations").alias("peak_slot"))
        .filter(F.col("peak_slot") > FLOOD_THRESHOLD)
        .withColumn("flood", consecutive_run_id(["line_name"], "slot", bucket_width))
        .withColumns(
            {"flood_start": F.col("slot"), "flood_end": F.col("slot") + bucket_width}
        )
    )
    flood_aggs = (
        F.min("flood_start").alias("flood_start"),
        F.max("flood_end").alias("flood_end"),
        F.sum("activations").alias("activations"),
        F.max("peak_slot").alias("peak_slot"),
    )
    top_station = F.min_by(
        "station_name", F.struct(-F.col("activations"), "station_name")
    )
    return (
        station_counts.join(flood_buckets, ["line_name", "slot"])
        .groupBy(*STATION_KEYS, "flood")
        .agg(*flood_aggs)
        .groupBy("line_name", "flood")
        .agg(
            *flood_aggs,
            F.count("*").alias("station_count"),
            top_station.alias("top_station"),
        )
        .drop("flood")
    )


def chattering_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Find faults that fire three or more times within a minute, inflating the alarm counts.

    ``debounced_count`` is the count that would remain if repeats within a minute were suppressed.
    """
    activations = get_distinct_activations(read_table(spark, tables, ALARMS))
    trailing_count = F.col("recent")
    return (
        with_trailing_count(activations, FAULT, "activated_at", CHATTER_WINDOW_SECONDS)
        .groupBy(*FAULT)
        .agg(
            F.count("*").alias("activations"),
            F.count_if(trailing_count >= MIN_CHATTER_ACTIVATIONS).alias(
                "chatter_count"
            ),
            F.max(trailing_count).alias("peak_per_minute"),
            F.count_if(trailing_count == 1).alias("debounced_count"),
        )
        .filter(F.col("chatter_count") > 0)
    )
