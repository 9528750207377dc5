"""Digest transformations: count faults, select the top N, and aggregate those per station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.functions.clock import with_report_hour
from faultboard.operators.rows import position, top_n_per_group
from faultboard.settings import HOURLY_REPORT, SHIFT_REPORT

LINE_HOUR_KEYS = ("line_name", "window_start")
FAULT_KEYS = ("fault_source", "station_name", "parameter_name")
SECTION_COLUMNS = ("section", "row_no", "station_name", "parameter_name", "fail_count")
SECTION_SCHEMA = "section string, row_no bigint, station_name string, parameter_name string, fail_count bigint"
HOURLY_COUNTS_SCHEMA = (
    "line_name string, window_start timestamp_ntz, fault_source string, station_name string, "
    "parameter_name string, fail_count bigint"
)


def fault_sort_order(count_col: Column | str = "fail_count") -> list[Column]:
    """Order by descending count, breaking ties by name so that top-N results are deterministic."""
    return [
        F.desc(count_col),
        F.asc_nulls_last("station_name"),
        F.asc_nulls_last("parameter_name"),
    ]


def count_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``fail_count``."""
    return df.groupBy(*keys).agg(F.count("*").alias("fail_count"))


def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``fail_count`` per key. Accepts both events and pre-aggregated counts."""
    return df.groupBy(*keys).agg(F.sum("fail_count").alias("fail_count"))


def count_hourly_faults(events_df: DataFrame) -> DataFrame:
    """Count faults per line, hour, source table, station and parameter."""
    return sum_counts(
        with_report_hour(events_df, "fault_at"), *LINE_HOUR_KEYS, *FAULT_KEYS
    )


def top_faults(
    counts_df: DataFrame, keys: Sequence[str], limit: int = HOURLY_REPORT.limit
) -> DataFrame:
    """Return the most frequent faults of each digest, ranked in ``row_no``."""
    tiebreakers = ["fault_source"] if "fault_source" in counts_df.columns else []
    return top_n_per_group(counts_df, keys, [*fault_sort_order(), *tiebreakers], limit)


def top_faults_by_report(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``top_faults`` to a mix of hourly and shift digests, distinguished by ``report``.

    No minimum count applies to rows with a null ``report``.
    """
    is_shift = F.col("report") == SHIFT_REPORT.name
    min_count = (
        F.when(is_shift, SHIFT_REPORT.min_count)
        .when(~is_shift, HOURLY_REPORT.min_count)
        .otherwise(0)
    )
    eligible_df = counts_df.filter(F.col("fail_count") >= min_count)
    ranked_df = top_faults(
        eligible_df, [*keys, "report"], max(HOURLY_REPORT.limit, SHIFT_REPORT.limit)
    )
    return ranked_df.filter(
        F.col("row_no")
        <= F.when(is_shift, SHIFT_REPORT.limit).otherwise(HOURLY_REPORT.limit)
    )


def build_sections(
    top_faults_df: DataFrame,
    keys: Sequence[str],
    station_totals: DataFrame | None = None,
) -> DataFrame:
    """Build each digest's ``faults`` section and the ``stations`` section that aggregates it.

    A ``fail_count`` in ``station_totals`` overrides the sum for that digest and station.
    Both sections are computed in one pass over ``top_faults_df``, without shuffling it again.
    """
    is_fault = F.col("section") == "faults"
    exploded_df = top_faults_df.withColumn(
        "section", F.explode(F.lit(["faults", "stations"]))
    ).withColumns(
        {name: F.when(is_fault, F.col(name)) for name in ("row_no", "parameter_name")}
    )
    sections_df = sum_counts(
        exploded_df, *keys, "section", "row_no", "station_name", "parameter_name"
    )
    if station_totals is not None:
        totals_df = station_totals.withColumnRenamed("fail_count", "station_total")
        sections_df = sections_df.join(
            totals_df, [*keys, "station_name"], "left"
        ).withColumn(
            "fail_count",
            F.coalesce(F.when(~is_fault, F.col("station_total")), "fail_count"),
        )
    ranked_df = sections_df.withColumn(
        "row_no", position([*keys, "section"], fault_sort_order())
    )
    return ranked_df.select(*keys, *SECTION_COLUMNS)


def collect_ordered_rows(condition: Column | None = None) -> Column:
    """Collect a digest's rows into an array sorted by ``row_no``; the report limit keeps it small."""
    row = F.struct("row_no", "fail_count", "station_name", "parameter_name")
    return F.sort_array(
        F.collect_list(row if condition is None else F.when(condition, row))
    )


def collect_section_arrays(sections_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with an array per report and section, such as ``hourly_faults``."""
    return sections_df.groupBy(*keys).agg(
        *(
            collect_ordered_rows(
                (F.col("report") == report) & (F.col("section") == section)
            ).alias(f"{report}_{section}")
            for report in (HOURLY_REPORT.name, SHIFT_REPORT.name)
            for section in ("faults", "stations")
        )
    )
