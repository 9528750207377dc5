"""Ingest and merge tests: results are the same when loads are split, replayed or interrupted."""

import json
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from faultboard.functions.clock import timestamp_literal
from faultboard.plans.ingest import sql
from faultboard.plans.ingest.alarm_feed import alarm_feed_ingest
from faultboard.plans.ingest.alarm_table import alarm_changes_merge, merge_changes
from faultboard.plans.ingest.end_to_end import raw_to_report_run
from faultboard.plans.ingest.hourly_table import (
    apply_corrections,
    hourly_counts_corrections,
    hourly_counts_incremental,
)
from faultboard.plans.ingest.press_listing import load_listing, press_file_ingest
from faultboard.sinks.stored import StoredTable, load_table
from faultboard.sources.schemas import ALARM_CHANGES, ALARMS, PRESS_FILES
from faultboard.sources.tables import SchemaError, read_table
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import (
    append_table_files,
    alarm,
    at,
    press_file,
    read_rows,
    write_tables,
)
from tests.stopping import Stopped, run_with_restarts, stopping

TIME = "2024-03-14T12:00:00Z"
TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
STATEMENTS = {
    press_file_ingest: sql.PRESS_FILE_INGEST,
    alarm_changes_merge: sql.ALARM_CHANGES_MERGE,
    hourly_counts_incremental: sql.HOURLY_COUNTS_INCREMENTAL,
    hourly_counts_corrections: sql.HOURLY_COUNTS_CORRECTIONS,
}


def payload(**fields: object) -> str:
    return json.dumps(
        {"alarm_id": 7, "source": "A-B-C", "activated_at": TIME, **fields}
    )


# Synthetic payloads, most of them intentionally invalid.
PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{payload()}]",
        payload()[:-1],
    ),
    *(
        payload() + suffix
        for suffix in (" \n", "x", "]", ",", payload(), f",{payload()}")
    ),
    *(payload().replace('"', "'"), payload().replace("alarm_id", "Alarm_Id")),
    *(
        payload(alarm_id=alarm_id)
        for alarm_id in ("7", 7.0, 1e30, True, None, -(2**63), 2**63)
    ),
    *(payload(source=source) for source in ("", " ", 5, None, ["A"])),
    *(
        payload(description=text, priority=text)
        for text in ('Tür "2"\t\U0001f527', "", 5, {})
    ),
    payload(seal="mine", extra=[1, {"alarm_id": 8}]),
    *(
        payload(activated_at=time)
        for time in (
            *(
                "2024-03-14T23:59:59.999999-05:30",
                "2024-02-29T00:00:00.5+14:00",
                1710417600,
            ),
            *(
                "2024-03-14T12:00:00",
                "2024-03-14 12:00:00Z",
                "2024-03-14T12:00:00.1234567Z",
            ),
            *("2023-02-29T12:00:00Z", "2024-03-14T25:00:00Z", "2024-03-14T12:00:60Z"),
            *("2024-03-14T12:00:00+0100", "2024-03-14T12:00:00+01:60", f"{TIME}\n"),
        )
    ),
]


def reference_parse_payload(text: str | None) -> tuple:
    """Return a payload's expected status and parsed fields, using only the standard library."""
    null_fields = (None,) * 5
    try:
        body = dict(json.loads(text).items())
    except (AttributeError, TypeError, ValueError):
        return "malformed", *null_fields
    alarm_id = body.get("alarm_id")
    source, description, priority, time = (
        body[name] if isinstance(body.get(name), str) else None
        for name in ("source", "description", "priority", "activated_at")
    )
    if type(alarm_id) is not int or not -(2**63) <= alarm_id < 2**63:
        return "bad_id", *null_fields
    if not source:
        return "no_source", *null_fields
    try:
        utc_time = datetime.fromisoformat(
            re.fullmatch(TIME_PATTERN, time)[0]
        ).astimezone(UTC)
    except (TypeError, ValueError):
        return "bad_time", *null_fields
    return "ok", alarm_id, source, description, priority, utc_time.replace(tzinfo=None)


def get_expected_outcomes(tables: str) -> list[tuple]:
    feed = read_rows(tables, "alarm_feed")
    return sorted(
        {(row["message_id"], *reference_parse_payload(row["payload"])) for row in feed}
    )


@parametrize_jobs(STATEMENTS)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


@parametrize_jobs(
    {
        job: query
        for job, query in STATEMENTS.items()
        if job is not hourly_counts_incremental
    }
)
def test_rerun_completes_interrupted_load(spark, sample, output, job, statement):
    assert_matches_sql(
        run_with_restarts(lambda: job(spark, sample, output=output)), sample, statement
    )


def test_feed_parsing_matches_reference_parser(spark, sample):
    assert collect_sorted_rows(
        alarm_feed_ingest(spark, sample)
    ) == get_expected_outcomes(sample)


def test_edge_case_messages_are_loaded_or_quarantined_exactly_once(
    spark, tmp_path, output
):
    feed = [
        {"message_id": message_id, "payload": text, "ingested_at": at("12:00")}
        for message_id, text in enumerate(PAYLOADS)
    ]
    alarm_feed_ingest(
        spark, write_tables(tmp_path, alarm_feed=feed[::2]), output=output
    )
    tables = write_tables(tmp_path, alarm_feed=feed * 2)
    assert collect_sorted_rows(
        alarm_feed_ingest(spark, tables, output=output)
    ) == get_expected_outcomes(tables)

    quarantined = collect_sorted_rows(
        load_table(spark, output / "quarantine"), "message_id", "payload", "status"
    )
    statuses = [
        (message_id, text, reference_parse_payload(text)[0])
        for message_id, text in enumerate(PAYLOADS)
    ]
    assert quarantined == [row for row in statuses if row[2] != "ok"]
    partition_dates = StoredTable.open(spark, output / "alarms").partitions
    assert partition_dates == ["2024-02-28", "2024-03-14", "2024-03-15"]


def test_listing_load_handles_out_of_order_and_overlapping_batches(
    spark, awkward, output
):
    listing_df = read_table(spark, awkward, PRESS_FILES)
    in_first_batch = F.col("last_modified_at") > timestamp_literal(
        at("2024-03-10 12:00")
    )
    in_second_batch = ~in_first_batch.eqNullSafe(True) | (listing_df.file_id % 3 == 0)
    load_listing(listing_df.filter(in_first_batch), output)
    files_df = load_listing(listing_df.filter(in_second_batch), output)
    assert_matches_sql(files_df, awkward, sql.PRESS_FILE_INGEST)
    null_path_sql = "SELECT DISTINCT * FROM press_files WHERE relative_path IS NULL"
    assert_matches_sql(load_table(spark, output / "quarantine"), awkward, null_path_sql)


def test_merge_handles_out_of_order_and_overlapping_batches(spark, awkward, output):
    alarms_df, changes_df = (
        read_table(spark, awkward, table) for table in (ALARMS, ALARM_CHANGES)
    )
    merge_changes(alarms_df, changes_df.filter("change_id > 100"), output)
    merged_df = merge_changes(alarms_df, changes_df.filter("change_id < 200"), output)
    assert_matches_sql(merged_df, awkward, sql.ALARM_CHANGES_MERGE)
    invalid_changes_sql = """
        SELECT DISTINCT *, if(alarm_id IS NULL, 'no_alarm_id', 'unknown_op') AS reason
        FROM alarm_changes WHERE alarm_id IS NULL OR coalesce(op, '') NOT IN ('upsert', 'delete')
    """
    assert_matches_sql(
        load_table(spark, output / "quarantine"), awkward, invalid_changes_sql
    )


def test_late_row_updates_its_hour_without_rewriting_other_partitions(
    spark, tmp_path, output
):
    on_time_alarms = [alarm("2024-03-01 10:30"), alarm("2024-03-02 10:30")]
    tables = append_table_files(
        tmp_path,
        scada_alarms=[*on_time_alarms, alarm("2024-03-01 10:45", arrived="08:00")],
    )
    initial_df = hourly_counts_incremental(
        spark, tables, last_day=date(2024, 3, 2), output=output
    )
    assert collect_sorted_rows(initial_df, "fail_count") == [(1,), (1,)]
    hourly_counts_incremental(spark, tables, output=output)
    # More rows arrive for a load date that has already been processed.
    append_table_files(
        tmp_path, scada_alarms=[alarm("2024-03-01 11:00", arrived="09:00")]
    )
    for _ in range(2):
        counts_df = hourly_counts_incremental(spark, tables, output=output)
        assert collect_sorted_rows(
            counts_df, "first_load", "last_load", "fail_count"
        ) == [
            (date(2024, 3, 1), date(2024, 3, 14), 3),
            (date(2024, 3, 2), date(2024, 3, 2), 1),
        ]
    assert len(list(output.glob("fault_date=2024-03-02/write=*"))) == 1
    loads = StoredTable.open(spark, output).progress
    assert list(loads) == ["load 2024-03-01", "load 2024-03-02", "load 2024-03-14"]


def test_rows_appended_after_a_run_are_counted_regardless_of_arrival_timestamp(
    spark, tmp_path, output
):
    tables = append_table_files(tmp_path, scada_alarms=[alarm("10:30")])
    hourly_counts_incremental(spark, tables, output=output)
    late_files = [
        press_file("09:10"),
        press_file("2024-03-12 09:10"),
        press_file("2024-03-15 00:00"),
    ]
    append_table_files(tmp_path, scada_alarms=[alarm("10:30")], press_files=late_files)
    counts_df = run_with_restarts(
        lambda: hourly_counts_incremental(spark, tables, output=output)
    )
    assert collect_sorted_rows(counts_df, "fail_count") == [(1,), (1,), (1,), (2,)]
    assert_matches_sql(counts_df, tables, sql.HOURLY_COUNTS_INCREMENTAL)


def test_loads_are_applied_without_shuffling_the_stored_counts(
    spark, tmp_path, output, writes
):
    late_alarms = [
        alarm("2024-03-01 10:30", arrived=f"2024-03-0{day} 12:00") for day in (1, 2, 3)
    ]
    tables = write_tables(tmp_path, scada_alarms=late_alarms)
    assert collect_sorted_rows(
        hourly_counts_incremental(spark, tables, output=output), "fail_count"
    ) == [(3,)]
    update_plans = [
        plan for path, plan in writes.items() if path.startswith(str(output))
    ]
    assert [plan.count("Exchange") for plan in update_plans] == [0, 0, 0]
    assert sum(plan.count("Exchange") for plan in writes.values()) == 2


def test_interruption_between_updated_loads_leaves_later_loads_unchanged(
    spark, tmp_path, output
):
    def make_alarm(arrival_day: int, description: str | None = "Gate open") -> dict:
        return alarm(
            "2024-03-01 10:30", description, arrived=f"2024-03-0{arrival_day} 12:00"
        )

    def read_stored_counts() -> list[tuple]:
        columns = (
            "parameter_name",
            "fail_count",
            F.day("first_load"),
            F.day("last_load"),
        )
        return collect_sorted_rows(load_table(spark, output).select(*columns))

    incomplete_alarms = [alarm(None), alarm("10:30", source=None)]
    tables = append_table_files(
        tmp_path,
        scada_alarms=[
            *[make_alarm(2)] * 2,
            make_alarm(3),
            make_alarm(3, None),
            *incomplete_alarms,
        ],
    )
    hourly_counts_incremental(spark, tables, output=output)
    assert read_stored_counts() == [(None, 0, 3, 3), ("Gate open", 3, 2, 3)]

    append_table_files(
        tmp_path,
        scada_alarms=[
            make_alarm(1),
            make_alarm(1, None),
            make_alarm(3),
            make_alarm(3, ""),
        ],
    )
    with stopping(
        lambda version_path: version_path == f"{output}/_versions/0000000005.json"
    ):
        with pytest.raises(Stopped):
            hourly_counts_incremental(spark, tables, output=output)
    assert read_stored_counts() == [(None, 0, 1, 3), ("Gate open", 4, 1, 3)]
    hourly_counts_incremental(spark, tables, output=output)
    assert read_stored_counts() == [
        (None, 0, 1, 3),
        ("", 1, 3, 3),
        ("Gate open", 5, 1, 3),
    ]


def test_pipeline_archives_report_and_reconciles_row_counts(spark, tmp_path, output):
    def make_message(message_id: int, alarm_id: object, description: object) -> dict:
        text = payload(alarm_id=alarm_id, description=description, priority="high")
        return {"message_id": message_id, "payload": text, "ingested_at": at("13:00")}

    alarm_fields = {"source": "A-B-C", "time": "11:30"}
    reject_fields = {"line_name": "B", "file_name": None}
    tables = append_table_files(
        tmp_path,
        scada_alarms=[
            alarm(description="Outdated", alarm_id=1, **alarm_fields),
            *[alarm(description="Stored", alarm_id=1, arrived="11:40", **alarm_fields)]
            * 2,
            alarm(description="Withdrawn", alarm_id=2, **alarm_fields),
            alarm("2024-03-01 11:30"),
        ],
        alarm_feed=[
            *(
                make_message(1, 1, "Outranked"),
                make_message(2, 3, "Outdated"),
                make_message(3, 3, "Fed"),
            ),
            *(make_message(4, 4, 17), make_message(5, "five", "Invalid")),
        ],
        alarm_changes=[
            alarm(None, alarm_id=2, change_id=1, op="delete"),
            alarm(None, alarm_id=1, change_id=2, op="ping"),
        ],
        press_files=[
            press_file("10:10", relative_path="NOK\\a", **reject_fields),
            press_file("11:10", relative_path="NOK/a", **reject_fields),
            press_file("11:10", relative_path=None),
        ],
    )
    archive_df = run_with_restarts(
        lambda: raw_to_report_run(spark, tables, output=output)
    )
    assert collect_sorted_rows(
        archive_df.filter("line_name = 'B'").drop("line_name", "window_start")
    ) == [
        ("faults", 1, "040", "Short-Stab", 1),
        ("faults", 2, "C", "Fed", 1),
        ("faults", 3, "C", "Stored", 1),
        ("stations", 1, "C", None, 2),
        ("stations", 2, "040", None, 1),
    ]
    assert collect_sorted_rows(load_table(spark, output / "account")) == [
        ("alarm_changes", 2, 1, 0, 1),
        ("alarm_feed", 5, 2, 2, 1),
        ("press_files", 3, 1, 1, 1),
        ("scada_alarms", 5, 2, 3, 0),
    ]
    reasons = collect_sorted_rows(
        load_table(spark, output / "quarantine/alarms"), "reason"
    )
    assert reasons == [("bad_id",), ("unknown_op",)]

    change = alarm(
        description="Fed", alarm_id=1, change_id=3, op="upsert", **alarm_fields
    )
    revised_df = raw_to_report_run(
        spark, append_table_files(tmp_path, alarm_changes=[change]), output=output
    )
    assert ("Fed", 2) in collect_sorted_rows(revised_df, "parameter_name", "fail_count")
    superseded = [folder.name for folder in (output / "archive/_superseded").iterdir()]
    assert superseded == ["report_date=2024-03-14"]
    assert StoredTable.open(spark, output / "press_files").version == 1


def test_first_run_writes_each_result_once_and_counts_rows_without_rescanning(
    spark, tmp_path, output, writes
):
    rows_by_table = {
        "scada_alarms": [alarm("10:30")],
        "press_files": [press_file("10:30")],
    }
    raw_to_report_run(spark, write_tables(tmp_path, **rows_by_table), output=output)
    windowed_paths = [
        path.partition("/_staged")[0]
        for path, plan in writes.items()
        if "Window" in plan
    ]
    assert windowed_paths == [
        str(output / name) for name in ("alarms", "press_files", "archive")
    ]
    reconciliation_plans = [
        plan
        for path, plan in writes.items()
        if path.startswith(str(output / "account"))
    ]
    assert ["FileScan" in plan for plan in reconciliation_plans] == [False, False]


def test_reconciliation_covers_duplicates_null_keys_and_empty_inputs(
    spark, tmp_path, output
):
    tables = write_tables(
        tmp_path,
        scada_alarms=[
            *[alarm(None)] * 3,
            *(alarm(t, alarm_id=None) for t in ("10:30", "10:40")),
        ],
        alarm_changes=[alarm(None, alarm_id=None, change_id=1, op="delete")] * 2,
        press_files=[press_file("10:30", relative_path=None)] * 2,
    )
    assert collect_sorted_rows(
        raw_to_report_run(spark, tables, output=output), "fail_count"
    ) == [(1,), (1,)]
    assert collect_sorted_rows(load_table(spark, output / "account")) == [
        ("alarm_changes", 2, 0, 0, 2),
        ("alarm_feed", 0, 0, 0, 0),
        ("press_files", 2, 0, 0, 2),
        ("scada_alarms", 5, 2, 3, 0),
    ]
    alarms_df = load_table(spark, output / "alarms")
    assert collect_sorted_rows(alarms_df, "activated_at") == [(None,), (at("10:40"),)]
    assert collect_sorted_rows(
        load_table(spark, output / "quarantine/alarms"), "reason"
    ) == [("no_alarm_id",)]


def test_rerun_adds_replaces_and_drops_only_affected_partitions(
    spark, tmp_path, output
):
    unchanged, changed, removed, added = (
        alarm(f"2024-03-0{day} 10:30") for day in (1, 2, 3, 4)
    )
    tables = write_tables(tmp_path, scada_alarms=[unchanged, changed, removed])
    raw_to_report_run(spark, tables, output=output)
    write_tables(
        tmp_path,
        scada_alarms=[unchanged, changed | {"alarm_description": "Belt slip"}, added],
    )
    faults_df = raw_to_report_run(spark, tables, output=output).filter(
        "section = 'faults'"
    )
    assert collect_sorted_rows(
        faults_df.select(F.day("window_start"), "parameter_name")
    ) == [
        (1, "Gate open"),
        (2, "Belt slip"),
        (4, "Gate open"),
    ]
    superseded = sorted(
        folder.name for folder in (output / "archive/_superseded").iterdir()
    )
    assert superseded == ["report_date=2024-03-02", "report_date=2024-03-03"]


def test_value_moved_to_null_column_is_detected_as_changed_input(
    spark, tmp_path, output
):
    original = alarm("10:30")
    moved = original | {"activated_at": None, "cleared_at": at("10:30")}
    for row, expected_count in ((original, 2), (moved, 0)):
        tables = write_tables(tmp_path, scada_alarms=[row])
        assert raw_to_report_run(spark, tables, output=output).count() == expected_count


def test_no_report_is_published_if_a_stage_fails(spark, tmp_path, output):
    tables = write_tables(tmp_path, scada_alarms=[alarm("10:00")])
    (tmp_path / "press_files.parquet").write_bytes(
        (tmp_path / "stations.parquet").read_bytes()
    )
    with pytest.raises(SchemaError):
        raw_to_report_run(spark, tables, output=output)
    assert not (output / "archive").exists()


def test_corrections_are_applied_idempotently(spark, awkward, output):
    corrections_df = hourly_counts_corrections(spark, awkward, output=output)
    assert_matches_sql(load_table(spark, output), awkward, sql.CORRECTED_HOURLY_COUNTS)
    apply_corrections(StoredTable.open(spark, output), corrections_df)
    assert_matches_sql(load_table(spark, output), awkward, sql.CORRECTED_HOURLY_COUNTS)


def test_reverted_correction_restores_original_count(spark, tmp_path, output):
    original = alarm("10:30")
    change_log = [
        {**original, "change_id": 1, "op": "delete"},
        {**original, "change_id": 2, "op": "upsert"},
    ]
    for changes, expected in ((change_log[:1], []), (change_log, [(1,)])):
        tables = write_tables(tmp_path, scada_alarms=[original], alarm_changes=changes)
        hourly_counts_corrections(spark, tables, output=output)
        assert collect_sorted_rows(load_table(spark, output), "fail_count") == expected
