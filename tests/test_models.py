"""Model tests: holdout accuracy, data leakage and edge-case input."""

import math
from datetime import datetime, timedelta
from random import Random
from statistics import mean

import pandas as pd
import pytest

from faultboard.plans.models.end_test import end_test_failure_model
from faultboard.plans.models.forecast import fault_count_forecast
from faultboard.plans.models.priority import alarm_priority_model
from faultboard.plans.models.profiles import station_fault_profiles
from faultboard.plans.models.strokes import (
    press_curve_anomalies,
    press_reject_classifier,
)
from faultboard.plans.models.training import load_model, with_score
from faultboard.sinks.stored import load_table
from faultboard.sources.alarms import FAULT
from faultboard.sources.sql import ALARM_VIEWS_CTE
from tests.comparing import assert_same_rows, run_query, collect_sorted_rows
from tests.plainly import area_under_roc
from tests.plant import alarm, press_file, result, write_tables

BEFORE_CUT = datetime(2024, 3, 5, 12)
AFTER_CUT = datetime(2024, 3, 12, 12)


def compute_auc(scored_df, label_col: str) -> float:
    rows = collect_sorted_rows(scored_df, "score", label_col)
    return area_under_roc(
        (score, is_positive, not is_positive) for score, is_positive in rows
    )


def count_urgent_alarms(tables: str, *keys: str) -> pd.Series:
    rows = run_query(
        tables, f"WITH {ALARM_VIEWS_CTE} SELECT {', '.join(keys)} FROM urgent"
    )
    return rows.to_pandas().value_counts()


def generate_noisy_ramp(rng: Random, num_samples: int = 24) -> list[float]:
    return [i / 2 + rng.gauss(0, 0.1) for i in range(num_samples + rng.randint(-1, 1))]


@pytest.mark.parametrize(
    "job", [alarm_priority_model, press_reject_classifier, end_test_failure_model]
)
def test_scores_on_edge_case_rows_are_valid_probabilities(spark, awkward, job):
    scores = collect_sorted_rows(job(spark, awkward, cut=datetime(2024, 3, 2)), "score")
    assert scores and all(0 <= score <= 1 for (score,) in scores)


def test_priority_model_auc_on_seen_and_unseen_descriptions(spark, large_sample):
    rows = alarm_priority_model(spark, large_sample).collect()
    training_sql = (
        "SELECT alarm_description FROM scada_alarms WHERE activated_at < '2024-03-11'"
    )
    seen = {
        text for (text,) in collect_sorted_rows(run_query(large_sample, training_sql))
    }
    scored = {
        row.alarm_description: (row.score, row.urgent_rows, row.routine_rows)
        for row in rows
    }
    assert area_under_roc(scored.values()) >= 0.9
    assert area_under_roc(scored[text] for text in scored.keys() - seen) >= 0.8


def test_priority_model_trains_only_on_alarms_before_cutoff(spark, tmp_path, output):
    alarms = [
        *[alarm(BEFORE_CUT, "Motor overload", priority="critical")] * 20,
        *[alarm(BEFORE_CUT, "Filter reminder", priority="low")] * 20,
        *[alarm(AFTER_CUT, "Pump 7 OVERLOAD", priority="low")] * 90,
        *(
            alarm(AFTER_CUT, "Oil reminder", priority=name)
            for name in ("high", "High", None)
        ),
        *(alarm(AFTER_CUT, ""), alarm(AFTER_CUT, None), alarm(None, "Motor overload")),
    ]
    scored_df = alarm_priority_model(
        spark, write_tables(tmp_path, scada_alarms=alarms), output=output
    )
    blank, reminder, overload = collect_sorted_rows(scored_df)
    assert blank == ("", 1, 0, 0, 0.5)
    assert reminder[:4] == ("Oil reminder", 1, 0, 2) and reminder[4] < 0.1
    assert overload[:4] == ("Pump 7 OVERLOAD", 0, 90, 0) and overload[4] > 0.9
    assert collect_sorted_rows(
        with_score(scored_df.drop("score"), load_model(spark, output))
    ) == collect_sorted_rows(scored_df)


@pytest.mark.parametrize("priority, verdict", [("high", "NOK"), ("low", "OK")])
def test_single_class_training_data_still_produces_scores(
    spark, tmp_path, priority, verdict
):
    times = (BEFORE_CUT, AFTER_CUT)
    tables = write_tables(
        tmp_path,
        scada_alarms=[alarm(time, priority=priority) for time in times],
        station_results=[
            result(time, f"SN{time.day}", verdict=verdict) for time in times
        ],
    )
    for job in (alarm_priority_model, end_test_failure_model):
        ((score,),) = collect_sorted_rows(job(spark, tables), "score")
        assert 0 <= score <= 1


def test_reject_classifier_holdout_auc(spark, large_sample):
    assert compute_auc(press_reject_classifier(spark, large_sample), "rejected") >= 0.85


def test_reject_classifier_uses_curve_features_not_file_path(spark, tmp_path):
    rng = Random(1)
    short_curve = generate_noisy_ramp(rng, 14)
    strokes = [
        *((BEFORE_CUT, "OK", 0.5, generate_noisy_ramp(rng)) for _ in range(40)),
        *((BEFORE_CUT, "NOK", 0.5, generate_noisy_ramp(rng, 14)) for _ in range(40)),
        (AFTER_CUT, "OK", 0.5, short_curve),
        (AFTER_CUT, "NOK", 0.5, short_curve),
        (AFTER_CUT, "OK", 0.5, generate_noisy_ramp(rng)),
        (AFTER_CUT, "OK", None, [1.0, None, math.nan, 1e300]),
        (AFTER_CUT, "OK", 0.5, [1.0, math.inf]),
    ]
    files = [press_file(time, verdict) for time, verdict, *_ in strokes]
    curves = [
        {"file_id": file["file_id"], "step_mm": step, "force_kn": samples}
        for file, (*_, step, samples) in zip(files, strokes, strict=True)
    ]
    tables = write_tables(tmp_path, press_files=files * 2, press_curves=curves)
    mislabeled, rejected, normal, malformed = (
        row[2] for row in collect_sorted_rows(press_reject_classifier(spark, tables))
    )
    assert mislabeled == rejected > 0.9 and normal < 0.1 and 0 <= malformed <= 1


def test_end_test_model_holdout_auc(spark, large_sample):
    assert compute_auc(end_test_failure_model(spark, large_sample), "failed") >= 0.7


def test_end_test_model_ignores_duplicates_and_post_test_results(spark, tmp_path):
    def make_reading(serial: str, time: datetime, value: float | None) -> dict:
        return result(
            time, serial, station_name="050", measured_value=value, verdict="OK"
        )

    def make_unit_results(
        serial: str, time: datetime, value: float | None, verdict: str
    ) -> list[dict]:
        reading_time = time - timedelta(hours=1)
        return [
            make_reading(serial, reading_time, value),
            result(time, serial, verdict=verdict),
        ]

    results = [
        *(
            row
            for n in range(40)
            for row in make_unit_results(
                f"SN{n}", BEFORE_CUT, n, ("OK", "NOK")[n >= 20]
            )
        ),
        *make_unit_results("A", AFTER_CUT, 35, "OK"),
        *make_unit_results("B", AFTER_CUT, 35, "NOK") * 3,
        *(
            make_reading("B", AFTER_CUT, -900),
            result(AFTER_CUT + timedelta(hours=1), "B", verdict="OK"),
        ),
        *make_unit_results("C", AFTER_CUT, math.nan, "nok"),
        *make_unit_results("D", AFTER_CUT, 5, "OK"),
    ]
    scored_df = end_test_failure_model(
        spark, write_tables(tmp_path, station_results=results)
    )
    serials, times, failed, scores = zip(*collect_sorted_rows(scored_df), strict=True)
    assert (serials, set(times)) == (tuple("ABCD"), {AFTER_CUT})
    assert failed == (False, True, False, False)
    assert scores[0] == scores[1] > scores[2] > scores[3]


def test_forecast_outperforms_mean_baseline(spark, large_sample, output):
    counts = count_urgent_alarms(large_sample, "line_name", "window_start")
    hours = counts.index.get_level_values("window_start")
    means = (
        counts[(hours >= "2024-03-01") & (hours < "2024-03-12")].groupby(level=0).sum()
        / 264
    )
    rows = collect_sorted_rows(fault_count_forecast(spark, large_sample, output=output))
    assert len(rows) == 48 * len(means)
    assert all(actual == counts.get((line, hour), 0) for line, hour, actual, _ in rows)
    forecast_mae = mean(abs(actual - predicted) for *_, actual, predicted in rows)
    baseline_mae = mean(abs(actual - means[line]) for line, _, actual, _ in rows)
    assert forecast_mae <= 0.95 * baseline_mae
    assert collect_sorted_rows(load_table(spark, output))[0] == pytest.approx(
        (forecast_mae, baseline_mae)
    )


def test_forecast_ignores_alarm_floods_and_future_data(spark, tmp_path):
    daily_alarms = [alarm(datetime(2024, 3, day, 9, 30)) for day in range(1, 12)]
    outliers = [
        *[alarm("2024-03-05 14:30"), alarm("2024-03-12 03:30")] * 50,
        alarm(None),
    ]
    unseen_line_alarm = alarm("2024-03-13 03:30", source="DU02-STTR02-050")
    tables = write_tables(
        tmp_path, scada_alarms=[*daily_alarms * 3, *outliers, unseen_line_alarm]
    )
    rows = collect_sorted_rows(fault_count_forecast(spark, tables, zone="UTC"))
    assert [predicted for *_, predicted in rows] == [
        3.0 * (hour % 24 == 9) for hour in range(48)
    ]


@pytest.mark.parametrize("plant", ["large_sample", "awkward"])
def test_clusters_are_compact_and_deterministic_with_correct_distances(
    spark, request, plant, output
):
    tables = request.getfixturevalue(plant)
    counts = count_urgent_alarms(tables, *FAULT).unstack(fill_value=0).sort_index()
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    rows = collect_sorted_rows(station_fault_profiles(spark, tables, output=output))
    assert [row[:3] for row in rows] == [
        (*key, n) for key, n in counts.sum(axis=1).items()
    ]
    clusters = [row[3] for row in rows]
    centroids = profiles.groupby(pd.Index(clusters)).mean()
    squared_distances = (
        (profiles.to_numpy() - centroids.loc[clusters].to_numpy()) ** 2
    ).sum(axis=1)
    assert set(clusters) <= set(range(6))
    assert [row[4] for row in rows] == pytest.approx(squared_distances**0.5, abs=1e-6)
    assert (
        squared_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    for cluster, parameter, share in collect_sorted_rows(load_table(spark, output)):
        assert math.isclose(share, centroids.at[cluster, parameter])
    assert_same_rows(collect_sorted_rows(station_fault_profiles(spark, tables)), rows)


@pytest.mark.parametrize("dents, sound", [(1, 300), (10, 290), (1, 39), (50, 250)])
def test_anomaly_detection_flags_force_drops_but_not_normal_curves(
    spark, tmp_path, dents, sound
):
    rng = Random(2)
    force_series = [
        None,
        [math.nan] * 9,
        [0.1, 0.2],
        *(generate_noisy_ramp(rng) for _ in range(dents + sound)),
    ]
    for samples in force_series[3 : 3 + dents]:
        samples[8:12] = [0.0] * 4
    files = [
        press_file("10:00", "OK", file_id=file_id)
        for file_id in range(len(force_series))
    ]
    curves = [
        {"file_id": n, "step_mm": 0.5, "force_kn": samples}
        for n, samples in enumerate(force_series)
    ]
    tables = write_tables(tmp_path, press_files=files * 2, press_curves=curves)
    scored = collect_sorted_rows(
        press_curve_anomalies(spark, tables), "file_id", "anomalous", "oddest_figure"
    )
    assert [row[1] for row in scored] == [
        None,
        None,
        True,
        *[True] * dents,
        *[False] * sound,
    ]
    assert {row[2] for row in scored[3 : 3 + dents]} == {"zone_3_kn"}


def test_end_test_model_finds_single_predictive_feature_among_hundreds(spark, tmp_path):
    rng, rows = Random(5), []
    for unit in range(700):
        failed = unit % 2
        tested_at = AFTER_CUT if unit < 150 else BEFORE_CUT
        rows.append(result(tested_at, f"SN{unit}", verdict="NOK" if failed else "OK"))
        for feature_index in range(320):
            value = rng.gauss(3 * failed * (feature_index == 319), 1)
            reading = {
                "parameter_name": f"P{feature_index:03}",
                "measured_value": value,
            }
            rows.append(
                result(
                    tested_at.replace(hour=1),
                    f"SN{unit}",
                    station_name="050",
                    **reading,
                )
            )
    tables = write_tables(tmp_path, station_results=rows)
    assert compute_auc(end_test_failure_model(spark, tables), "failed") > 0.85
