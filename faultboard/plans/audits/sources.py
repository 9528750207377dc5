"""Data quality checks for invalid, late-arriving and missing rows in the source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    interval_literal,
    interval_seconds,
    with_time_bucket,
)
from faultboard.functions.names import (
    extract_line,
    has_reject_marker,
    contains_ignore_case,
    extract_station,
)
from faultboard.operators.joins import skew_safe_join, with_reliable_size
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import REJECTED, ROUTINE_PRIORITIES, URGENT_PRIORITIES
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.alarms import PRIORITY_COLUMN, SOURCE_COLUMN
from faultboard.sources.schemas import ALARMS, PRESS_FILES, RESULTS, STATIONS
from faultboard.sources.tables import read_table

SILENCE_THRESHOLD_HOURS = 2
DELAY_THRESHOLDS_MINUTES = {
    "over_a_minute": 1,
    "over_half_an_hour": 30,
    "over_two_hours": 2 * 60,
    "over_a_day": 24 * 60,
}


def source_quality_report(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Count the alarms and press files that a report would drop, misattribute or double-count.

    Invalid rows are written to ``output/<table name>`` with a ``broken_rules`` column.
    """
    folder = resolve_output_folder(spark, output)
    alarms = read_table(spark, tables, ALARMS)
    files = read_table(spark, tables, PRESS_FILES)
    stations = read_table(spark, tables, STATIONS)
    reports = []
    for table_name, df, key, station, rules in (
        (
            ALARMS.name,
            alarms,
            "alarm_id",
            extract_station(F.col(SOURCE_COLUMN)),
            _alarm_quality_rules(),
        ),
        (
            PRESS_FILES.name,
            files,
            "file_id",
            F.col("station_name"),
            _press_quality_rules(),
        ),
    ):
        invalid_rows = save_table(
            _find_invalid_rows(df, key, station, stations, rules),
            f"{folder}/{table_name}",
        )
        reports.append(
            _count_rule_violations(
                invalid_rows, key, [*rules, "unknown_station"]
            ).select(
                F.lit(table_name).alias("table_name"),
                "*",
                df.agg(F.count("*")).scalar().alias("total_rows"),
            )
        )
    return union_by_name(*reports)


def _alarm_quality_rules() -> dict[str, Column]:
    is_known_priority = F.col(PRIORITY_COLUMN).isin(
        *URGENT_PRIORITIES, *ROUTINE_PRIORITIES
    )
    return {
        "no_time": F.col("activated_at").isNull(),
        "future_time": F.col("activated_at") > F.col("ingested_at"),
        "no_description": F.col("alarm_description").isNull(),
        "unknown_priority": F.col(PRIORITY_COLUMN).isNull() | ~is_known_priority,
    }


def _press_quality_rules() -> dict[str, Column]:
    path = F.col("relative_path")
    return {
        "no_time": F.col("last_modified_at").isNull(),
        "no_file_name": F.col("file_name").isNull(),
        "no_place": F.col("shop_name").isNull() | F.col("line_name").isNull(),
        "hidden_reject": contains_ignore_case(path, REJECTED)
        & ~has_reject_marker(path),
    }


def _find_invalid_rows(
    df: DataFrame,
    key: str,
    station: Column,
    stations: DataFrame,
    rules: Mapping[str, Column],
) -> DataFrame:
    """Return rows that violate any of ``rules`` or have an unknown station or duplicate ``key``."""
    known_stations = stations.select(F.col("station_name").alias("known_station"))
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )
    with_station = df.join(known_stations, station == F.col("known_station"), "left")
    checks = {
        **rules,
        "unknown_station": F.col("known_station").isNull(),
        "repeated_id": F.col("copies").isNotNull(),
    }
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        skew_safe_join(
            with_station, with_reliable_size(duplicate_keys), [key], "left", like=df
        )
        .filter(F.greatest(*checks.values()))
        .select(*df.columns, violated_rules.alias("broken_rules"))
    )


def _count_rule_violations(
    invalid_rows: DataFrame, key: str, row_rules: list[str]
) -> DataFrame:
    """Count violations per rule. Of the rows that share a key, all but one count as duplicates."""

    def violates(rule: str) -> Column:
        return F.array_contains("broken_rules", rule)

    duplicate_key = F.when(violates("repeated_id"), F.col(key))
    counts = invalid_rows.agg(
        *(F.count_if(violates(rule)).alias(rule) for rule in row_rules),
        (F.count(duplicate_key) - F.count_distinct(duplicate_key)).alias("repeated_id"),
    )
    return counts.unpivot([], counts.columns, "rule_name", "bad_rows")


def silent_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of over two hours in each line's data, which an empty report would hide.

    ``silent_until`` is null for a gap still open at the latest ingestion time across all tables.
    """
    events = _read_line_activity(spark, tables)
    # A gap over the threshold cannot fit in one bucket, so only its first and last events matter.
    buckets = (
        with_time_bucket(
            filter_not_null(events, "line_name"),
            "seen_at",
            f"{SILENCE_THRESHOLD_HOURS} hours",
        )
        .groupBy("line_name", "slot")
        .agg(F.min("seen_at").alias("first_at"), F.max("seen_at").alias("silent_from"))
    )
    next_event_at = F.lead("first_at").over(
        Window.partitionBy("line_name").orderBy("slot")
    )
    gap = F.coalesce("silent_until", "newest_arrival") - F.col("silent_from")
    return (
        buckets.withColumn("silent_until", next_event_at)
        .withColumn("newest_arrival", events.agg(F.max("ingested_at")).scalar())
        .filter(gap > interval_literal(hours=SILENCE_THRESHOLD_HOURS))
        .select(
            "line_name",
            "silent_from",
            "silent_until",
            interval_seconds(gap).alias("silent_seconds"),
        )
    )


def arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise ingestion latency per table and line, to gauge how complete a recent report is.

    ``ahead_of_time`` counts rows ingested before their event time, indicating controller clock skew.
    """
    delay = F.col("ingested_at") - F.col("seen_at")
    late_conditions = {
        name: delay > interval_literal(minutes=minutes)
        for name, minutes in DELAY_THRESHOLDS_MINUTES.items()
    }
    return (
        filter_not_null(_read_line_activity(spark, tables), "line_name", "seen_at")
        .groupBy("table_name", "line_name")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count_if(delay < interval_literal(minutes=0)).alias("ahead_of_time"),
            *(
                F.count_if(is_late).alias(name)
                for name, is_late in late_conditions.items()
            ),
            interval_seconds(F.max(delay)).alias("longest_seconds"),
        )
    )


def _read_line_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Read the uppercase line, event time and ingestion time of alarms, press files and results."""
    upper_line = F.upper("line_name")
    return union_by_name(
        *(
            read_table(spark, tables, table)
            .select(F.lit(table.name), line_name, time_col, "ingested_at")
            .toDF("table_name", "line_name", "seen_at", "ingested_at")
            for table, line_name, time_col in (
                (ALARMS, extract_line(F.col(SOURCE_COLUMN)), "activated_at"),
                (PRESS_FILES, upper_line, "last_modified_at"),
                (RESULTS, upper_line, "recorded_at"),
            )
        )
    )
