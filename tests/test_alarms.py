"""Tests for alarm analytics against reference SQL queries and pure Python implementations."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from faultboard.plans.alarms import sql
from faultboard.plans.alarms.causes import (
    alarm_co_occurrence,
    first_out_alarms,
    knock_on_alarms,
)
from faultboard.plans.alarms.chains import alarm_families, alarm_root_cause_rank
from faultboard.plans.alarms.nuisance import alarm_floods, chattering_alarms
from faultboard.plans.alarms.outages import (
    standing_alarms_at_handover,
    station_downtime,
    station_reliability,
)
from faultboard.plans.alarms.wording import (
    alarm_spelling_variants,
    alarm_template_counts,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    query_records,
    collect_sorted_rows,
)
from tests.plainly import edit_distance, reference_page_rank
from tests.plant import alarm, at, read_rows, write_tables


@parametrize_jobs(
    {
        alarm_template_counts: sql.ALARM_TEMPLATE_COUNTS,
        alarm_floods: sql.ALARM_FLOODS,
        chattering_alarms: sql.CHATTERING_ALARMS,
        station_downtime: sql.STATION_DOWNTIME,
        station_reliability: sql.STATION_RELIABILITY,
        standing_alarms_at_handover: sql.STANDING_ALARMS_AT_HANDOVER,
        first_out_alarms: sql.FIRST_OUT_ALARMS,
        alarm_co_occurrence: sql.ALARM_CO_OCCURRENCE,
        knock_on_alarms: sql.KNOCK_ON_ALARMS,
        alarm_families: sql.ALARM_FAMILIES,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_cascades_span_hours_and_ignore_duplicate_and_incomplete_alarms(
    spark, tmp_path
):
    cross_hour = {"09:59:10": "B", "09:59:30": "A", "10:00:00": "C"}
    at_max_gap = {"10:59:59.999999": "C", "11:00:29.999999": "", "11:00:40": "A"}
    too_few_faults = {
        "11:59:50": "A",
        "11:59:55": "B",
        "12:00:05": "A",
        "12:00:10": "B",
        "12:00:11": None,
    }
    over_max_gap = {"12:59:40": "A", "12:59:50": "B", "13:00:20.000001": "C"}
    names_by_time = cross_hour | at_max_gap | too_few_faults | over_max_gap
    alarms = [alarm(time, name) for time, name in names_by_time.items()]
    tied = [alarm("14:30", name) for name in "GEFD"]
    incomplete = [
        alarm(None, "C"),
        *(alarm("12:00", "C", source) for source in (None, "ROTR01")),
    ]
    tables = write_tables(tmp_path, scada_alarms=(alarms + tied + incomplete) * 2)
    assert collect_sorted_rows(
        first_out_alarms(spark, tables).drop("line_name", "station_name")
    ) == [
        ("B", 1, 2, 3),
        ("C", 1, 2, 3),
        ("D", 1, 3, 4),
    ]


def test_split_cascades_in_high_volume_hours_are_merged(spark, tmp_path, as_if_large):
    rng = Random(3)
    times = (at("09:55") + timedelta(seconds=rng.randrange(8000)) for _ in range(500))
    alarms = [alarm(time, rng.choice("AAABBCD")) for time in times]
    tables = write_tables(tmp_path, scada_alarms=alarms)
    assert_matches_sql(first_out_alarms(spark, tables), tables, sql.FIRST_OUT_ALARMS)


def test_cascades_within_one_hour_are_resolved_in_two_shuffles(spark, tmp_path, writes):
    cascade = [alarm(f"10:30:{second}", str(second)) for second in (10, 30, 50)]
    first_out_alarms(
        spark, write_tables(tmp_path, scada_alarms=[*cascade, alarm("10:40")])
    )
    _, (runs_path, plan), *later_writes = writes.items()
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)
    assert spark.read.parquet(runs_path).count() == 1
    assert all(spark.read.parquet(path).isEmpty() for path, _ in later_writes)


def test_root_cause_rank_matches_reference_page_rank(spark, tables):
    weights_by_line = defaultdict(dict)
    for transition in query_records(tables, sql.FAULT_STEPS):
        successor = transition["station_name"], transition["parameter_name"]
        predecessor = transition["station_before"], transition["parameter_before"]
        weights_by_line[transition["line_name"]][successor, predecessor] = transition[
            "steps"
        ]
    expected = [
        (line, *fault, score)
        for line, weights in weights_by_line.items()
        for fault, score in reference_page_rank(
            weights, iterations=20, damping=0.85
        ).items()
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(alarm_root_cause_rank(spark, tables)), sorted(expected)
    )


def test_spelling_variants_match_brute_force_comparison(spark, tables):
    descriptions = (
        row["alarm_description"] or "" for row in read_rows(tables, "scada_alarms")
    )
    normalized = (text.lower().strip(" ") for text in descriptions)
    counts = Counter(
        text for text in normalized if len(text) >= 8 and not re.search("[0-9]", text)
    )
    expected = []
    for text, count in counts.items():
        candidates = [
            (edit_distance(text, canonical), -canonical_count, canonical)
            for canonical, canonical_count in counts.items()
            if canonical_count >= 10 * count
        ]
        distance, _, canonical = min(candidates, default=(3, 0, ""))
        if distance <= 2:
            expected.append((text, count, canonical, counts[canonical], distance))
    assert expected
    assert collect_sorted_rows(alarm_spelling_variants(spark, tables)) == sorted(
        expected
    )


def test_overlapping_alarms_merge_into_one_outage_across_midnight(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        scada_alarms=[
            *[alarm("2024-03-13 23:00", cleared="01:00")] * 2,
            alarm("00:30", cleared="00:40"),
            alarm("01:00", cleared="02:00"),
            alarm("05:00", cleared="06:00"),
            alarm("07:00", cleared="06:30"),
        ],
    )
    daily_downtime = collect_sorted_rows(
        station_downtime(spark, tables), "down_seconds", "peak_active"
    )
    assert daily_downtime == [(3600.0, 1), (3 * 3600.0, 2)]
    (metrics,) = collect_sorted_rows(station_reliability(spark, tables))
    assert metrics == (
        "ROTR01",
        "050",
        2,
        2 * 3600.0,
        2 * 3600.0,
        3 * 3600.0,
        3 * 3600.0,
    )


def test_chatter_window_bounds_are_inclusive(spark, tmp_path):
    times = [
        at("10:00:10") + timedelta(seconds=offset)
        for offset in (0, 30, 30, 60, 120, 180.000001)
    ]
    tables = write_tables(tmp_path, scada_alarms=map(alarm, times))
    assert collect_sorted_rows(chattering_alarms(spark, tables)) == [
        ("ROTR01", "050", "Gate open", 5, 1, 3, 2)
    ]
