"""Tests for the press reject and force curve jobs."""

import math

from faultboard.plans.presses import sql
from faultboard.plans.presses.curves import press_curve_features
from faultboard.plans.presses.rejects import (
    press_reject_control_chart,
    press_reject_preceding_alarm,
    press_reject_streaks,
)
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import press_file, write_tables


@parametrize_jobs(
    {
        press_reject_preceding_alarm: sql.PRESS_REJECT_PRECEDING_ALARM,
        press_reject_streaks: sql.PRESS_REJECT_STREAKS,
        press_reject_control_chart: sql.PRESS_REJECT_CONTROL_CHART,
        press_curve_features: sql.PRESS_CURVE_FEATURES,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_missing_samples_keep_their_position_and_are_excluded_from_work_integral(
    spark, tmp_path
):
    samples = [0.0, 2.0, math.nan, 4.0, 4.0, None]
    curves = [
        {"file_id": 1, "step_mm": 0.5, "force_kn": samples},
        {"file_id": 2, "step_mm": 0.0, "force_kn": samples},
        {"file_id": 3, "step_mm": 0.5, "force_kn": None},
    ]
    tables = write_tables(
        tmp_path, press_curves=curves, press_files=[press_file(None, file_id=1)]
    )
    assert collect_sorted_rows(press_curve_features(spark, tables)) == [
        (1, 4, 4.0, 1.5, 2.0, 2.5, True),
        (2, 4, 4.0, None, None, None, None),
        (3, 0, None, None, None, None, None),
    ]
