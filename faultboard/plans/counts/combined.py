"""Fault counts over the union of alarms and rejects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.operators.digest import FAULT_KEYS, count_hourly_faults, sum_counts
from faultboard.operators.rows import position, union_by_name
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import partition_by_date, save_table
from faultboard.sources.alarms import FAULT, STATION_KEYS
from faultboard.sources.faults import (
    alarms_to_faults,
    press_files_to_faults,
    read_fault_events,
    results_to_faults,
)
from faultboard.sources.schemas import ALARMS, PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table

# Indexed by the number of grouping columns (line, station, parameter) that are rolled up.
ROLLUP_LEVEL_NAMES = ["parameter", "station", "line", "all"]


def combined_faults_aligned(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write all urgent alarms, press rejects and failed measurements to one drill-down table.

    Rows with a null line or timestamp are kept, and columns missing from a source are null.
    """
    faults = union_by_name(
        alarms_to_faults(read_table(spark, tables, ALARMS)),
        press_files_to_faults(read_table(spark, tables, PRESS_FILES)),
        results_to_faults(read_table(spark, tables, RESULTS)),
    ).drop("ingested_at", "fail_count")
    return save_table(
        faults,
        resolve_output_folder(spark, output),
        partition_by_date("fault_date", "fault_at"),
    )


def hourly_fault_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count faults by line, hour, source, station and parameter for reports and dashboards."""
    return count_hourly_faults(read_fault_events(spark, tables))


def station_totals_full(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each line's stations by all-time fault count, using all faults, not just the top 20."""
    fault_counts = sum_counts(
        read_fault_events(spark, tables), "line_name", *FAULT_KEYS
    )
    station_totals = fault_counts.groupBy(*STATION_KEYS).agg(
        F.sum("fail_count").alias("fail_count"),
        F.count_if(F.col("fail_count") > 0).alias("fault_kinds"),
    )
    return station_totals.withColumn(
        "row_no", position(["line_name"], [F.desc("fail_count"), "station_name"])
    )


def fault_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily fault counts with subtotals per station, per line and across all lines."""
    day = F.col("fault_at").cast("date")
    events = read_fault_events(spark, tables).withColumn("fault_date", day)
    rollup_level = F.get(F.lit(ROLLUP_LEVEL_NAMES), F.bit_count(F.grouping_id()))
    # Pre-aggregate at the finest grain so the grouping sets expand aggregated rows, not raw events.
    return (
        sum_counts(events, "fault_date", *FAULT)
        .groupingSets(
            [["fault_date", *FAULT[:num_keys]] for num_keys in range(len(FAULT) + 1)],
            "fault_date",
            *FAULT
        )
        .agg(
            rollup_level.alias("rollup_level"), F.sum("fail_count").alias("fail_count")
        )
        .select("fault_date", "rollup_level", *FAULT, "fail_count")
    )
