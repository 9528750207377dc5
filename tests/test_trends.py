"""Tests for fault rankings and trends over time."""

from faultboard.plans.trends import sql
from faultboard.plans.trends.changes import (
    fault_spikes,
    new_and_returning_faults,
    shift_over_shift_change,
)
from faultboard.plans.trends.ranking import (
    chronic_top_faults,
    fault_hour_of_day_profile,
    fault_pareto_cumulative,
)
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import alarm, at, write_tables


@parametrize_jobs(
    {
        fault_pareto_cumulative: sql.FAULT_PARETO_CUMULATIVE,
        chronic_top_faults: sql.CHRONIC_TOP_FAULTS,
        fault_hour_of_day_profile: sql.FAULT_HOUR_OF_DAY_PROFILE,
        shift_over_shift_change: sql.SHIFT_OVER_SHIFT_CHANGE,
        new_and_returning_faults: sql.NEW_AND_RETURNING_FAULTS,
        fault_spikes: sql.FAULT_SPIKES,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_hourly_count_equal_to_threshold_is_not_a_spike(spark, tmp_path):
    def make_station_alarms(station_name: str, last_hour_count: int) -> list[dict]:
        """Build a baseline alternating 4 and 0 alarms per hour (mean 2, stddev 2, threshold 8)."""
        times = [f"2024-03-13 {hour:02}:30" for hour in range(0, 24, 2)] * 4 + [
            "00:30"
        ] * last_hour_count
        return [alarm(time, source=f"DU02-ROTR01-{station_name}") for time in times]

    tables = write_tables(
        tmp_path,
        scada_alarms=make_station_alarms("050", 8) + make_station_alarms("060", 9),
    )
    assert collect_sorted_rows(fault_spikes(spark, tables)) == [
        ("ROTR01", "060", at("00:00"), 9, 2.0, 2.0)
    ]
