"""Config-driven alarm reports, computed for all teams in a single pass over the alarms."""

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, local_hour, with_report_hour
from faultboard.operators.digest import SECTION_COLUMNS, sum_counts, top_faults
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import filter_not_null
from faultboard.settings import (
    SHIFT_END_HOURS,
    HOURLY_REPORT,
    RUN_MINUTE,
    SHIFT_REPORT,
    URGENT_PRIORITIES,
    PLANT_TIMEZONE,
)
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import PartitionSpec, save_table
from faultboard.sources.alarms import PRIORITY_COLUMN, SOURCE_COLUMN, with_fault_names
from faultboard.sources.schemas import ALARMS, CONFIGS
from faultboard.sources.tables import read_table

DIGEST_KEYS = ("config_id", "as_of", "section")


def configured_digests(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write each team's hourly and shift fault tables for every run (at half past the hour).

    A config sets the sources, priorities, time zone, shift-end hours and row limits. Results go to
    ``output/digests``, partitioned by config; invalid configs are listed in ``output/skipped``.
    """
    output_dir = resolve_output_folder(spark, output)
    alarms = read_table(spark, tables, ALARMS)
    configs = validate_configs(read_table(spark, tables, CONFIGS))
    save_table(
        filter_not_null(configs, "problem").select("config_id", "problem"),
        f"{output_dir}/skipped",
    )
    digests = build_team_digests(alarms, configs.filter(F.col("problem").isNull()))
    return save_table(
        digests, f"{output_dir}/digests", PartitionSpec("config", "config_id")
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    """Fill in config defaults and add a ``problem`` column describing any validation error."""
    zone = F.coalesce("zone_name", F.lit(PLANT_TIMEZONE))
    validation_error = F.when(
        F.col("source_pattern").isNull(), "no source pattern"
    ).when(~_is_valid_timezone(zone), F.concat(F.lit("unknown time zone "), zone))
    return configs.select(
        "config_id",
        F.lower("source_pattern").alias("pattern"),
        F.coalesce("priorities", F.lit(list(URGENT_PRIORITIES))).alias("priorities"),
        F.when(validation_error.isNull(), zone).alias("zone_name"),
        F.coalesce("gate_hours", F.lit(list(SHIFT_END_HOURS))).alias("gate_hours"),
        F.coalesce("row_limits.hourly", F.lit(HOURLY_REPORT.limit)).alias(
            "hourly_limit"
        ),
        F.coalesce("row_limits.shift", F.lit(SHIFT_REPORT.limit)).alias("shift_limit"),
        validation_error.alias("problem"),
    )


def build_team_digests(alarms: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the ranked faults for each valid config, run and section."""
    subscriptions = materialize(_match_subscriptions(alarms, configs))
    matched = skew_safe_join(
        filter_not_null(alarms, "activated_at"),
        subscriptions,
        [SOURCE_COLUMN, PRIORITY_COLUMN],
    )
    bucket_keys = ["config_id", "hour", "after_run"]
    is_after_run = F.col("activated_at") > F.col("hour") + interval_literal(
        minutes=RUN_MINUTE
    )
    bucket_counts = materialize(
        with_report_hour(with_fault_names(matched), "activated_at", "hour")
        .withColumn("after_run", is_after_run)
        .groupBy(*bucket_keys, "station_name", "parameter_name")
        .agg(F.count("parameter_name").alias("fail_count"))
    )
    with_runs = bucket_counts.join(
        _find_covering_runs(bucket_counts.select(*bucket_keys).distinct(), configs),
        bucket_keys,
    )
    counts = sum_counts(
        with_runs, *DIGEST_KEYS, "row_limit", "station_name", "parameter_name"
    ).filter(
        (F.col("section") == HOURLY_REPORT.name)
        | (F.col("fail_count") >= SHIFT_REPORT.min_count)
    )
    # Spark only pushes a constant group limit below the shuffle, so apply the largest limit first.
    (max_limit,) = configs.agg(F.max(F.greatest("hourly_limit", "shift_limit"))).first()
    ranked = top_faults(counts, DIGEST_KEYS, max_limit or 0)
    return ranked.filter(F.col("row_no") <= F.col("row_limit")).select(
        "config_id", "as_of", *SECTION_COLUMNS
    )


def _match_subscriptions(alarms: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the (source, priority) pairs that each config subscribes to.

    To avoid a cross join of patterns and sources, each distinct source is exploded into its
    substrings of every pattern length, which are then equi-joined to the patterns.
    """
    pattern_lengths = configs.agg(F.collect_set(F.length("pattern"))).scalar()
    sources = (
        alarms.select(SOURCE_COLUMN)
        .distinct()
        .withColumn("text", F.lower(SOURCE_COLUMN))
    )
    last_start = F.length("text") - F.col("length") + 1
    substrings = (
        sources.withColumn("lengths", pattern_lengths)
        .withColumn("length", F.explode("lengths"))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("pattern", F.substring("text", "start", "length"))
    )
    matched = skew_safe_join(substrings, configs, ["pattern"])
    return matched.select(
        "config_id", SOURCE_COLUMN, F.explode("priorities").alias(PRIORITY_COLUMN)
    ).distinct()


def _find_covering_runs(buckets: DataFrame, configs: DataFrame) -> DataFrame:
    """Map each half-hour bucket (before or after a run) to the runs and sections that cover it."""
    run_offsets = F.array(
        *(
            F.struct(
                F.lit(report.name).alias("section"), F.lit(hours).alias("hours_later")
            )
            for report in (HOURLY_REPORT, SHIFT_REPORT)
            for hours in range(report.lookback_hours + 1)
        )
    )
    as_of = (
        F.col("hour")
        + F.col("hours_later") * interval_literal(hours=1)
        + interval_literal(minutes=RUN_MINUTE)
    )
    is_hourly = F.col("section") == HOURLY_REPORT.name
    is_shift_end = F.array_contains("gate_hours", local_hour(as_of, F.col("zone_name")))
    row_limit = F.when(is_hourly, F.col("hourly_limit")).otherwise(F.col("shift_limit"))
    return (
        buckets.join(configs, "config_id")
        .select("*", F.inline(run_offsets))
        .filter(
            (~F.col("after_run") | (F.col("hours_later") > 0))
            & (is_hourly | is_shift_end)
        )
        .select(
            *buckets.columns,
            as_of.alias("as_of"),
            "section",
            row_limit.alias("row_limit"),
        )
    )


def _is_valid_timezone(zone: Column) -> Column:
    """Check that ``zone`` is an IANA name that Spark supports, not an offset or abbreviation."""
    iana_names = F.split(F.lit(" ".join(sorted(zoneinfo.available_timezones()))), " ")
    timestamp_parts = map(F.lit, (2000, 1, 1, 0, 0, 0))
    return (
        F.array_contains(iana_names, zone)
        & F.try_make_timestamp(*timestamp_parts, zone).isNotNull()
    )
