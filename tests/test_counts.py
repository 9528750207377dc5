"""Tests for exact fault counts and the error bounds of approximate aggregations."""

import math
from datetime import timedelta

import pytest

from faultboard.plans.counts import sql
from faultboard.plans.counts.by_source import (
    alarm_counts_by_station,
    alarm_counts_in_table,
    multi_station_rejects,
    press_reject_counts,
    station_unique_units,
)
from faultboard.plans.counts.combined import (
    combined_faults_aligned,
    fault_rollup,
    hourly_fault_counts,
    station_totals_full,
)
from faultboard.plans.counts.estimates import (
    approx_clear_time_quantiles,
    approx_top_faults,
    approx_unique_failed_units,
    estimate_distinct_units,
)
from faultboard.sinks.stored import NULL_PARTITION, load_table
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    parametrize_jobs,
    run_query,
    collect_sorted_rows,
)
from tests.plant import alarm, at, press_file, result, write_tables


@pytest.fixture(params=["large_sample", "awkward"])
def estimated(request) -> str:
    return request.getfixturevalue(request.param)


@parametrize_jobs(
    {
        alarm_counts_by_station: sql.ALARM_COUNTS_BY_STATION,
        press_reject_counts: sql.PRESS_REJECT_COUNTS,
        multi_station_rejects: sql.MULTI_STATION_REJECTS,
        station_unique_units: sql.STATION_UNIQUE_UNITS,
        combined_faults_aligned: sql.COMBINED_FAULTS_ALIGNED,
        hourly_fault_counts: sql.HOURLY_FAULT_COUNTS,
        station_totals_full: sql.STATION_TOTALS_FULL,
        fault_rollup: sql.FAULT_ROLLUP,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


@pytest.mark.parametrize(
    "line, found", [("gear06", True), ("%", False), ("' OR ''='", False)]
)
def test_alarm_counts_sql_uses_bound_parameters(spark, awkward, line, found):
    alarms_df = read_table(spark, awkward, ALARMS)
    alarms_df.toDF(*map(str.upper, alarms_df.columns)).createOrReplaceTempView(
        "plant_alarms"
    )
    options = {"line": line, "since": at("2024-03-10 00:00")}
    sql_df = alarm_counts_in_table(spark, "plant_alarms", **options)
    assert sql_df.columns == ["station_name", "parameter_name", "fail_count"]
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        alarm_counts_by_station(spark, awkward, **options)
    )
    assert sql_df.isEmpty() != found


def test_fault_table_is_partitioned_by_date_and_retains_null_dates(
    spark, tmp_path, output
):
    tables = write_tables(
        tmp_path, scada_alarms=[alarm(None)], press_files=[press_file("08:00")]
    )
    assert combined_faults_aligned(spark, tables, output=output).count() == 2
    partitions = sorted(path.name for path in output.glob("fault_date=*"))
    assert partitions == ["fault_date=2024-03-14", f"fault_date={NULL_PARTITION}"]


def test_failed_unit_estimates_are_within_five_percent(spark, estimated):
    approx_rows = collect_sorted_rows(approx_unique_failed_units(spark, estimated))
    exact_rows = collect_sorted_rows(run_query(estimated, sql.EXACT_FAILED_UNITS))
    for estimate, exact in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)
        assert min(estimate[3:]) >= 1


def test_weekly_distinct_counts_are_estimated_from_compact_persisted_sketches(
    spark, tmp_path, output
):
    failures = [
        result(at("12:00") + timedelta(days=day), f"SN{unit + 10_000 * day}")
        for day in range(2)
        for unit in range(30_000)
    ]
    tables = write_tables(tmp_path, station_results=failures)
    approx_unique_failed_units(spark, tables, output=output)
    sketches_df = load_table(spark, output)
    assert all(
        len(sketch) < 20_000 for (sketch,) in collect_sorted_rows(sketches_df, "units")
    )
    weekly_counts = [
        count
        for (count,) in collect_sorted_rows(
            estimate_distinct_units(sketches_df), "week_units"
        )
    ]
    assert weekly_counts == pytest.approx([30_000, 40_000], rel=0.05)


def test_approx_top_faults_include_heavy_hitters_and_exclude_rare_faults(
    spark, estimated
):
    exact_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_query(estimated, sql.EXACT_FAULT_ROWS))
    }
    top_faults = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_top_faults(spark, estimated))
    }
    total = sum(exact_counts.values())
    assert {
        fault for fault, count in exact_counts.items() if count >= total / 500
    } <= set(top_faults)
    for fault, (approx_count, total_rows) in top_faults.items():
        assert exact_counts[fault] >= total / 1000
        assert abs(approx_count - exact_counts[fault]) <= total / 1000
        assert total_rows == total


def test_clear_time_quantile_rank_error_is_within_half_a_percent(spark, estimated):
    approx_rows = collect_sorted_rows(approx_clear_time_quantiles(spark, estimated))
    exact_rows = collect_sorted_rows(run_query(estimated, sql.SORTED_CLEAR_TIMES))
    for estimate, (line, priority, durations) in zip(
        approx_rows, exact_rows, strict=True
    ):
        count = len(durations)
        assert estimate[:3] == (line, priority, count)
        for value, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert durations[min_rank - 1] <= value <= durations[max_rank - 1]
