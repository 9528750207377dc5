"""Fault digests per line and clock hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.layout import FAULT_FIELDS, format_text_table
from faultboard.operators.digest import (
    LINE_HOUR_KEYS,
    count_hourly_faults,
    collect_ordered_rows,
    sum_counts,
    top_faults,
)
from faultboard.operators.rows import position, union_by_name
from faultboard.sources.faults import read_fault_events


def top_faults_per_line_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 faults per line and hour, each with its source table."""
    return top_faults(
        count_hourly_faults(read_fault_events(spark, tables)), LINE_HOUR_KEYS
    )


def station_pareto_per_line_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Return station counts and ranks per line and hour, for the top 20 faults and for all faults."""
    counts = count_hourly_faults(read_fault_events(spark, tables)).filter(
        F.col("fail_count") > 0
    )
    group_keys = [*LINE_HOUR_KEYS, "station_name"]
    shown_counts = sum_counts(top_faults(counts, LINE_HOUR_KEYS), *group_keys)
    totals = (
        union_by_name(
            shown_counts.withColumnRenamed("fail_count", "shown_count"),
            counts.withColumnRenamed("fail_count", "full_count"),
        )
        .groupBy(*group_keys)
        .agg(
            F.zeroifnull(F.sum("shown_count")).alias("shown_count"),
            F.sum("full_count").alias("full_count"),
        )
    )
    return totals.withColumns(
        {
            "shown_rank": position(
                LINE_HOUR_KEYS, [F.desc("shown_count"), "station_name"]
            ),
            "full_rank": position(
                LINE_HOUR_KEYS, [F.desc("full_count"), "station_name"]
            ),
        }
    )


def digest_text_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Render the top 20 faults per line and hour as fixed-width text rows; row 0 is the header."""
    fault_arrays = (
        top_faults_per_line_hour(spark, tables)
        .groupBy(*LINE_HOUR_KEYS)
        .agg(collect_ordered_rows().alias("faults"))
    )
    text_rows = F.posexplode(format_text_table(F.col("faults"), FAULT_FIELDS)).alias(
        "row_no", "row_text"
    )
    return fault_arrays.select(*LINE_HOUR_KEYS, text_rows).withColumn(
        "row_no", F.col("row_no").cast("long")
    )
