"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import date

import pytest

from faultboard.jobs import JOBS
from tests.comparing import collect_sorted_rows
from tests.plant import alarm, at, make_component_link, press_file, result, write_tables

LINE = "ROTR01"


@pytest.fixture
def run(spark, tmp_path, configure):
    """Run a job with whole-stage codegen, as in production, and collect columns (default: all)."""
    configure({"spark.sql.codegen.wholeStage": "true"})

    def run_job(job_name: str, *columns: str, **table_rows: list[dict]) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](spark, write_tables(tmp_path, **table_rows)), *columns
        )

    return run_job


@pytest.mark.parametrize("name", ["all_station_digest", "all_station_shift_summary"])
def test_end_test_counts_rows_in_fault_ranking_and_distinct_units_in_pareto(run, name):
    failures = [
        *[result("15:10", "SN1")] * 3,
        result("15:20", "SN1"),
        result("15:30", None),
    ]
    columns = "section", "row_no", "station_name", "fail_count"
    assert run(
        name, *columns, station_results=failures, scada_alarms=[alarm("15:40")] * 2
    ) == [
        ("faults", 1, "210", 5),
        ("faults", 2, "050", 2),
        ("stations", 1, "050", 2),
        ("stations", 2, "210", 1),
    ]


def test_retests_and_parameters_do_not_inflate_failed_units(run):
    retested = [result("10:00", "SN1"), result("11:00", "SN1")]
    multi_parameter = [
        result("10:00", "SN2"),
        result("10:00", "SN2", parameter_name="Noise"),
    ]
    others = [result("10:00", None), result("10:00", "SN3", verdict="nok")]
    actual = run(
        "station_unique_units", station_results=[*retested, *multi_parameter, *others]
    )
    assert actual == [(LINE, "210", date(2024, 3, 14), 5, 2, 1)]


def test_top_twenty_limit_can_exclude_station_with_most_faults(run):
    frequent = [alarm("10:30", f"Loud {i}") for i in range(20)] * 2
    long_tail = [alarm("10:30", f"Rare {i}", "DU02-ROTR01-060") for i in range(41)]
    actual = run("station_pareto_per_line_hour", scada_alarms=frequent + long_tail)
    assert [row[2:] for row in actual] == [("050", 40, 40, 1, 2), ("060", 0, 41, 2, 1)]


def test_alarm_and_press_fault_with_same_name_are_grouped_separately(run):
    table_rows = {
        "scada_alarms": [alarm("11:00", "Short-Stab", "DU02-ROTR01-040")],
        "press_files": [press_file("10:01")],
    }
    actual = run(
        "top_faults_per_line_hour",
        "window_start",
        "row_no",
        "fault_source",
        **table_rows,
    )
    assert actual == [(at("10:00"), 1, "alarm"), (at("10:00"), 2, "press")]


def test_late_arriving_alarms_change_top_fault_of_restated_run(run):
    runs = [{"run_id": 1, "as_of": at("10:30")}, {"run_id": 2, "as_of": at("11:30")}]
    alarms = [alarm("10:10"), *[alarm("10:20", "Belt slip", arrived="10:31")] * 2]
    actual = run("digest_restatement", scada_alarms=alarms, report_runs=runs)
    assert actual == [(1, LINE, 1, 3, 1, True)]


def test_cascade_requires_three_distinct_faults_and_no_gap_over_thirty_seconds(run):
    cascade = {"10:00:00": "B", "10:00:30": "A", "10:01:00": "B", "10:01:30": "C"}
    too_few_faults = {"10:02:01": "D", "10:02:02": "E", "10:02:03": "D"}
    alarms = [
        alarm(time, name) for time, name in (cascade | too_few_faults).items()
    ] * 2
    assert run("first_out_alarms", scada_alarms=alarms) == [(LINE, "050", "B", 1, 3, 4)]


def test_blended_lot_counts_distinct_units_and_root_lots_use_shortest_path(run):
    edges = "SN1 CS1, SN1 CS2, CS1 LT1, CS2 LT2, SN2 CS3, CS3 LT2, LT1 LT2, LT2 LT3, LT4 LT3"
    table_rows = {
        "component_links": [
            make_component_link(*edge.split()) for edge in edges.split(",")
        ],
        "station_results": [result("10:00", "SN1"), result("10:00", "SN9")],
    }
    assert run("failed_unit_root_lots", **table_rows) == [
        ("SN1", "LT3", 3),
        ("SN9", None, None),
    ]
    assert run("lot_containment", **table_rows) == [
        ("LT1", 1, 1, 1.0),
        ("LT2", 2, 1, 0.5),
        ("LT3", 2, 1, 0.5),
        ("LT4", 0, 0, None),
    ]


def test_unit_is_counted_once_per_origin_and_hour(run):
    table_rows = {
        "press_files": [
            press_file(time, serial_no="SN1") for time in ("10:30", "11:00", "11:01")
        ],
        "component_links": [
            make_component_link("SN1", "CS1", "032"),
            make_component_link("SN1", "CS2", "31"),
        ],
    }
    actual = run(
        "hourly_fault_origins",
        "window_start",
        "row_no",
        "origin_no",
        "fail_count",
        **table_rows,
    )
    assert actual == [
        (at(hour), n, 30 + n, 1) for hour in ("10:00", "11:00") for n in (1, 2)
    ]


def test_fault_rate_is_normalized_by_distinct_units_per_shift(run):
    alarms = [
        alarm("12:00"),
        alarm("12:01"),
        alarm("20:00"),
        alarm("20:00"),
        alarm("20:01"),
    ]
    results = [
        result("13:00", serial, verdict="OK") for serial in ("SN1", "SN1", "SN2")
    ]
    actual = run("shift_fault_rates", scada_alarms=alarms, station_results=results)
    assert actual == [(LINE, at("20:00"), 3, 2, 150.0)]


def test_recovery_requires_pass_after_last_failure(run):
    verdicts_by_serial = {
        "SN1": "NOK OK",
        "SN2": "NOK OK NOK",
        "SN3": "OK NOK",
        "SN4": "OK",
    }
    results = [
        result(f"1{hour}:00", serial, verdict=verdict)
        for serial, verdicts in verdicts_by_serial.items()
        for hour, verdict in enumerate(verdicts.split())
    ]
    actual = run("retest_recoveries", station_results=results)
    assert actual == [(LINE, "210", "Vibration", 3, 2, 1, 0.5)]


def test_arrival_delays_report_late_and_future_dated_rows(run):
    alarms = [alarm("10:00", arrived=time) for time in ("09:59", "10:00", "12:30")]
    columns = "timed_rows", "ahead_of_time", "longest_seconds"
    assert run("arrival_delays", *columns, scada_alarms=[*alarms, alarm(None)]) == [
        (3, 1, 9000.0)
    ]


def test_simultaneous_queue_exit_and_entry_do_not_increase_peak_length(run):
    waits = [
        ("10:00", "10:10"),
        ("10:10", "10:30"),
        ("10:20", "10:21"),
        ("10:25", "10:25"),
    ]
    table_rows = {
        "press_files": [
            press_file(start, serial_no=f"SN{n}") for n, (start, _) in enumerate(waits)
        ],
        "station_results": [result(end, f"SN{n}") for n, (_, end) in enumerate(waits)]
        * 2,
    }
    assert run("line_bottlenecks", **table_rows) == [
        (LINE, "040", "210", 4, 1860.0, 330.0, 2, 1)
    ]


def test_drift_alerts_when_cusum_exceeds_five_and_ends_when_it_resets(run):
    baseline = [
        result("2024-03-01 10:00", None, measured_value=value)
        for value in (9.0, 10.0, 11.0)
    ]
    monitored = [
        result(f"1{hour}:00", None, measured_value=value, result_id=hour)
        for hour, value in enumerate([10.5, 13.0, 13.0, 11.5, 4.5, 11.0])
    ]
    (row,) = run("parameter_drift", station_results=(baseline + monitored) * 2)
    assert row[3:] == ("up", 1, at("11:00"), at("13:00"), at("13:00"), 3, 6.0)


def test_correlation_uses_first_readings_and_is_stable_with_large_offset(run):
    results = []
    for i in range(10):
        upstream = {"serial": f"SN{i}", "station_name": "050"}
        results += [
            result("10:00", **upstream, parameter_name="Gap", measured_value=1e9 + i),
            result("10:30", **upstream, parameter_name="Gap", measured_value=0.0),
            result("10:00", **upstream, parameter_name="Steady", measured_value=0.1),
            result(
                f"{i + 2:02}:00", **upstream, parameter_name="Nine", measured_value=i
            ),
            result("11:00", f"SN{i}", measured_value=-2.0 * i),
        ]
    columns = "parameter_name", "unit_count", "correlation", "slope"
    assert run("end_test_correlations", *columns, station_results=results) == [
        ("Gap", 10, pytest.approx(-1), pytest.approx(-2)),
        ("Steady", 10, None, None),
    ]


def test_association_rules_are_directional(run):
    gate_alarms = [alarm(f"1{hour}:00", "Gate") for hour in range(7)]
    belt_alarms = [alarm(f"1{hour}:04", "Belt") for hour in (0, 1, 2, 9)]
    actual = run("alarm_co_occurrence", scada_alarms=gate_alarms + belt_alarms)
    assert actual == [("Belt", "Gate", 3, 0.75, pytest.approx(0.75 / (7 / 8)))]


def test_faults_linked_by_three_transitions_form_a_family(run):
    sequences = [
        alarm(f"1{hour}:0{n}", name)
        for hour in range(3)
        for n, name in enumerate("BCA")
    ]
    columns = "parameter_name", "family_parameter", "family_size"
    actual = run(
        "alarm_families", *columns, scada_alarms=[*sequences, alarm("12:03", "D")]
    )
    assert actual == [(name, "A", 3) for name in "ABC"]


def test_flood_ends_at_first_window_with_at_most_ten_alarms(run):
    window_counts = {"10:00": 11, "10:10": 12, "10:20": 10}
    alarms = [
        alarm(time, f"Fault {n}")
        for time, count in window_counts.items()
        for n in range(count)
    ]
    actual = run("alarm_floods", scada_alarms=alarms * 2)
    assert actual == [(LINE, at("10:00"), at("10:20"), 23, 12, 1, "050")]


def test_templates_normalize_numbers_case_and_whitespace(run):
    alarms = [
        alarm("10:00", text) for text in ("Axis 12 lag", " AXIS\t3  lag", "Axis 12 lag")
    ]
    actual = run("alarm_template_counts", scada_alarms=alarms)
    assert actual == [("axis # lag", 3, 2, "Axis 12 lag")]


def test_hour_without_faults_ends_top_twenty_streak(run):
    alarms = [alarm(f"1{hour}:30") for hour in (0, 1, 1, 2, 4, 5)]
    actual = run("chronic_top_faults", scada_alarms=alarms)
    assert actual == [(LINE, "050", "Gate open", at("10:00"), 3, 4, 1)]


def test_escaped_rejects_exclude_reworked_units(run):
    rejects = [
        press_file("10:00", serial_no=serial) for serial in ("SN1", "SN2", "SN3")
    ]
    table_rows = {
        "press_files": [*rejects, press_file("10:05", "OK", serial_no="SN2")],
        "station_results": [
            result("11:00", serial, verdict="OK") for serial in ("SN1", "SN2")
        ],
    }
    actual = run(
        "escaped_rejects", "serial_no", "end_test_at", "passed_end_test", **table_rows
    )
    assert actual == [("SN1", at("11:00"), True)]


def test_hour_of_day_accounts_for_daylight_saving_time(run):
    alarms = [alarm("2024-03-09 11:00"), alarm("10:00"), alarm("09:59")]
    (row,) = run("fault_hour_of_day_profile", scada_alarms=alarms)
    assert row[2:] == ([0, 0, 0, 0, 1, 2, *[0] * 18], 3, 5)


def test_fault_after_exactly_eighty_percent_cumulative_share_is_not_vital(run):
    alarms = [alarm("10:00", name) for name in "AAAAABBBCD"]
    actual = run(
        "fault_pareto_cumulative", "cumulative_share", "vital", scada_alarms=alarms
    )
    assert actual == [(0.5, True), (0.8, True), (0.9, False), (1.0, False)]


def test_totals_rollup_and_text_table_retain_zero_count_groups(run):
    table_rows = {
        "scada_alarms": [alarm("10:30", None)],
        "press_files": [press_file("10:30")] * 2,
    }
    assert run("station_totals_full", **table_rows) == [
        (LINE, "040", 2, 1, 1),
        (LINE, "050", 0, 0, 2),
    ]
    assert run(
        "fault_rollup", "rollup_level", "station_name", "fail_count", **table_rows
    ) == [
        *(("all", None, 2), ("line", None, 2)),
        *(("parameter", "040", 2), ("parameter", "050", 0)),
        *(("station", "040", 2), ("station", "050", 0)),
    ]
    assert run("digest_text_tables", "row_no", "row_text", **table_rows) == [
        (0, " COUNT STATION_NAME PARAMETER_NAME"),
        (1, "     2          040     Short-Stab"),
        (2, "     0          050           None"),
    ]


def test_first_pass_yield_attributes_unit_to_date_of_first_attempt(run):
    first_attempt = [
        result("2024-03-13 23:00", "SN1", verdict=verdict) for verdict in ("OK", "NOK")
    ]
    others = [
        result("01:00", "SN1", verdict="OK"),
        result("2024-03-13 08:00", "SN2", verdict=None),
    ]
    actual = run("first_pass_yield", station_results=first_attempt + others)
    assert actual == [(LINE, "210", date(2024, 3, 13), 2, 1, 2, 1, 0.5)]


def test_knock_on_alarm_starts_strictly_within_upstream_alarm_interval(run):
    upstream_alarm = alarm("10:00", source="DU02-ROTR01-040", cleared="10:10")
    alarms = [
        upstream_alarm,
        upstream_alarm,
        *(alarm(time) for time in ("10:00", "10:05", "10:10")),
    ]
    stations = [{"station_name": "040", "next_station": "050"}]
    actual = run("knock_on_alarms", scada_alarms=alarms, stations=stations)
    assert actual == [(LINE, "040", 2, 0, 2), (LINE, "050", 3, 1, 2)]


def test_aborted_test_is_reported_under_its_alarm_description(run):
    completed = [
        result("10:00", "SN1", verdict=verdict) for verdict in ("OK", "NOK", "nok")
    ]
    results = [*completed, result("10:00", "SN2", alarm_description="Probe lost")]
    actual = run("multi_station_rejects", station_results=results)
    assert [(row[2], *row[4:]) for row in actual] == [
        ("Probe lost", 1, 1),
        ("Vibration", 3, 1),
    ]


def test_returning_fault_requires_gap_over_three_days(run):
    times = (
        "2024-03-01 10:00",
        "2024-03-02 10:00",
        "2024-03-05 10:00",
        "10:00",
        "23:00",
    )
    actual = run("new_and_returning_faults", scada_alarms=list(map(alarm, times)))
    assert [row[3:] for row in actual] == [
        (at(times[0]), "new", None, 1),
        (at("10:00"), "returned", at(times[2]), 2),
    ]


def test_cpk_uses_nearest_spec_limit(run):
    spec_limits = {"lower_limit": 0.0, "upper_limit": 13.0}
    results = [
        result("10:00", None, measured_value=value, **spec_limits)
        for value in (8, 10, 12)
    ]
    (row,) = run("parameter_capability", station_results=results * 2)
    assert row[5:] == (3, 0, 10.0, 2.0, 0.5)


def test_press_reject_metrics_for_all_reject_day_after_baseline_day(run):
    baseline = [
        press_file("2024-03-13 10:00", verdict)
        for verdict in ("NOK", "OK", "OK", "OK", "OK")
    ]
    rejects = [
        press_file(f"10:0{n}", serial_no=f"SN{n // 2}", file_id=n) for n in range(4)
    ]
    table_rows = {"press_files": baseline + rejects}
    assert run("press_reject_counts", "fail_count", "reject_rate", **table_rows) == [
        (1, 0.2),
        (4, 1.0),
    ]
    assert [row[3:] for row in run("press_reject_control_chart", **table_rows)] == [
        (5, 1, None, None, None),
        (4, 4, 0.2, pytest.approx(0.8), True),
    ]
    (streak,) = run("press_reject_streaks", **table_rows)
    assert streak[2:] == (0, at("10:00"), at("10:03"), 4, 2, True)


def test_reject_joins_latest_preceding_alarm_within_ten_minutes(run):
    table_rows = {
        "scada_alarms": [
            alarm(time, time, "DU02-ROTR01-040") for time in ("09:59", "10:00")
        ],
        "press_files": [press_file(time) for time in ("10:00", "10:10", "10:10:01")],
    }
    actual = run(
        "press_reject_preceding_alarm",
        "alarm_description",
        "lead_seconds",
        **table_rows,
    )
    assert actual == [(None, None), ("10:00", 0.0), ("10:00", 600.0)]


def test_fault_absent_from_next_shift_has_negative_change(run):
    alarms = [
        *(alarm("09:00", name) for name in "AAB"),
        *(alarm("13:00", name) for name in "BC"),
    ]
    actual = run("shift_over_shift_change", scada_alarms=alarms)
    assert [row[4:] for row in actual if row[1] == at("20:00")] == [
        ("A", 0, 2, -2),
        ("C", 1, 0, 1),
    ]


def test_event_from_any_source_table_ends_inactivity_gap(run):
    table_rows = {
        "scada_alarms": [alarm("01:00"), alarm("06:00", arrived="09:00")],
        "press_files": [press_file("03:00", line_name="rotr01")],
    }
    assert run("silent_lines", **table_rows) == [
        (LINE, at("03:00"), at("06:00"), 10800.0),
        (LINE, at("06:00"), None, 10800.0),
    ]


def test_standing_alarms_at_handover_use_latest_ingested_record(run):
    original = alarm("09:00")
    cleared = [
        original,
        {**original, "cleared_at": at("20:30"), "ingested_at": at("21:00")},
    ]
    standing = [alarm("10:00", alarm_id=2), alarm("20:30", cleared="20:31")]
    runs = [{"run_id": 1, "as_of": at("20:30")}, {"run_id": 2, "as_of": at("19:30")}]
    actual = run(
        "standing_alarms_at_handover", scada_alarms=cleared + standing, report_runs=runs
    )
    assert actual == [(1, LINE, 2, 1, at("10:00"), 2)]
