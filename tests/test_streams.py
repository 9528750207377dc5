"""Tests that streams match batch results regardless of input splits, ordering or restarts."""

import os

import pytest

from faultboard.jobs import STREAMS
from faultboard.streaming import sql
from faultboard.streaming.alarms import (
    AlarmBursts,
    FirstDeliveries,
    OpenAlarmBoard,
    stream_alarm_bursts,
    stream_alarm_dedup,
    stream_open_alarms,
)
from faultboard.streaming.counts import (
    HourlyCounts,
    stream_digest,
    stream_hourly_fault_counts,
    stream_shift_counts,
)
from faultboard.streaming.floods import FloodAlerts, stream_flood_alerts
from faultboard.streaming.job import StreamJob
from faultboard.streaming.late import ClosingCounts, stream_late_alarms
from faultboard.streaming.rejects import RejectFollowUp, stream_reject_end_tests
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import (
    append_table_files,
    alarm,
    at,
    press_file,
    read_rows,
    result,
    split_tables_randomly,
)
from tests.stopping import run_with_restarts, stopping

STATEMENTS = {
    stream_hourly_fault_counts: sql.STREAM_HOURLY_FAULT_COUNTS,
    stream_digest: sql.STREAM_DIGEST,
    stream_shift_counts: sql.STREAM_SHIFT_COUNTS,
    stream_open_alarms: sql.STREAM_OPEN_ALARMS,
    stream_alarm_bursts: sql.STREAM_ALARM_BURSTS,
    stream_reject_end_tests: sql.STREAM_REJECT_END_TESTS,
    stream_late_alarms: sql.STREAM_LATE_ALARMS,
    stream_alarm_dedup: sql.STREAM_ALARM_DEDUP,
    stream_flood_alerts: sql.STREAM_FLOOD_ALERTS,
}


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Provide a helper that appends rows, restarts a stream and returns the job once caught up."""

    def append_and_run(
        stream_cls: type[StreamJob], **rows_by_table: list[dict]
    ) -> StreamJob:
        job = stream_cls(spark, output)
        job.follow(append_table_files(tmp_path, **rows_by_table)).awaitTermination()
        return job

    return append_and_run


@parametrize_jobs(STATEMENTS)
def test_matches_reference_sql_with_restart_at_every_step(
    spark, sample, output, job, statement
):
    assert_matches_sql(
        run_with_restarts(lambda: job(spark, sample, output=output)), sample, statement
    )
    assert list(output.glob("*/_versions/0000000003.json"))


@pytest.mark.usefixtures("as_if_large")
@parametrize_jobs(STATEMENTS)
def test_randomly_split_files_are_streamed_in_place(
    spark, awkward, tmp_path, job, statement
):
    tables = split_tables_randomly(awkward, tmp_path / "tables", files=6)
    stream = STREAMS[job.__name__](spark, tmp_path)
    query = stream.follow(tables, files_per_read=2)
    query.awaitTermination()
    assert_matches_sql(stream.result(), tables, statement)
    input_row_counts = [progress.numInputRows for progress in query.recentProgress]
    assert len(input_row_counts) == 3
    assert sum(input_row_counts) <= sum(
        len(read_rows(tables, table.name)) for table in stream.sources
    )


@pytest.mark.parametrize("files", [1, 2, 3])
def test_rerun_reads_new_file_with_old_modification_time(
    spark, tmp_path, output, files
):
    for hour in range(files):
        tables = append_table_files(
            tmp_path, scada_alarms=[alarm("10:30", arrived=f"1{hour}:40")]
        )
    assert (
        collect_sorted_rows(stream_digest(spark, tables, output=output), "fail_count")
        == [(files,)] * 2
    )
    append_table_files(tmp_path, scada_alarms=[alarm("10:30")])
    os.utime(max((tmp_path / "scada_alarms.parquet").iterdir()), (0, 10**9))
    stream_digest(spark, tables, output=output)
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/archive"), "fail_count")
        == [(files + 1,)] * 2
    )


def test_live_stream_resumes_after_replay_and_keeps_earliest_duplicate(
    spark, deliver, tmp_path, output
):
    first = alarm("10:00", alarm_id=1)
    second = alarm("11:00", alarm_id=-(2**40))
    stream_alarm_dedup(
        spark, append_table_files(tmp_path, scada_alarms=[first, second]), output=output
    )
    duplicates = [{**row, "ingested_at": at("10:30")} for row in (first, second)]
    job = deliver(
        FirstDeliveries, scada_alarms=[*duplicates, alarm("12:00", alarm_id=3)]
    )
    expected = [(-(2**40), at("10:30")), (1, at("10:00")), (3, at("12:00"))]
    assert collect_sorted_rows(job.result(), "alarm_id", "ingested_at") == expected


def test_restart_with_different_batch_count_keeps_original_boundaries(
    spark, tmp_path, output
):
    alarms = [alarm("00:30", arrived=f"1{hour}:00") for hour in range(9)]
    tables = append_table_files(tmp_path, scada_alarms=alarms)
    with stopping(lambda path: path.endswith("2.json")), pytest.raises(
        Exception, match="Stopped"
    ):
        stream_hourly_fault_counts(spark, tables, batches=4, output=output)
    counts_df = stream_hourly_fault_counts(spark, tables, batches=2, output=output)
    assert collect_sorted_rows(counts_df, "fail_count") == [(9,)]


def test_end_of_input_closes_windows_without_marking_later_rows_late(
    spark, tmp_path, output
):
    tables = append_table_files(tmp_path, scada_alarms=[alarm("10:30")])
    stream_late_alarms(spark, tables, output=output)
    new_alarms = [alarm("10:40"), alarm("10:50", arrived="14:00"), alarm("15:30")]
    append_table_files(tmp_path, scada_alarms=new_alarms)
    rows = collect_sorted_rows(stream_late_alarms(spark, tables, output=output))
    assert rows == [("ROTR01", at("10:00"), 2, 1), ("ROTR01", at("15:00"), 1, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/closed"), "fail_count"
    ) == [(1,), (1,)]


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    job = HourlyCounts(spark, output)
    query = job.follow(append_table_files(tmp_path), every="100 milliseconds")
    try:
        for expected in (1, 2):
            append_table_files(tmp_path, scada_alarms=[alarm("10:00")])
            query.processAllAvailable()
            assert collect_sorted_rows(job.result(), "window_start", "fail_count") == [
                (at("09:00"), expected)
            ]
    finally:
        query.stop()


def test_rejects_reusing_output_with_different_source(spark, deliver, tmp_path, output):
    deliver(HourlyCounts, scada_alarms=[alarm("10:00")])
    with pytest.raises(ValueError, match="choose another output"):
        HourlyCounts(spark, output).follow(append_table_files(tmp_path / "copy"))


def test_late_alarm_merges_two_bursts_across_midnight(deliver):
    job = deliver(AlarmBursts, scada_alarms=[alarm("2024-03-13 23:57"), alarm("00:07")])
    assert job.result().count() == 2
    job = deliver(AlarmBursts, scada_alarms=[alarm("00:02", priority="critical")])
    assert collect_sorted_rows(job.result()) == [
        ("ROTR01", "050", at("2024-03-13 23:57"), at("00:07"), 3, 1)
    ]


def test_finalized_window_is_never_updated(deliver):
    future_dated_alarm = alarm("23:00", arrived="11:00")
    job = deliver(ClosingCounts, scada_alarms=[alarm("10:30"), future_dated_alarm])
    assert job.closed.read().isEmpty()
    deliver(
        ClosingCounts, scada_alarms=[alarm("10:30", arrived="13:00"), alarm("13:01")]
    )
    job = deliver(
        ClosingCounts, scada_alarms=[alarm("10:30", arrived="13:02", alarm_id=9)]
    )
    assert collect_sorted_rows(job.closed.read()) == [("ROTR01", at("10:00"), 2)]
    assert collect_sorted_rows(job.late.read(), "alarm_id") == [(9,)]


def test_flood_counts_accumulate_across_restarts(deliver):
    assert deliver(FloodAlerts, scada_alarms=[alarm("10:00")] * 10).result().isEmpty()
    for total in (11, 12):
        job = deliver(
            FloodAlerts, scada_alarms=[alarm(None, priority="low", arrived="10:09")]
        )
        assert collect_sorted_rows(job.result()) == [("ROTR01", at("10:00"), total, 10)]


def test_flood_arriving_two_hours_late_still_alerts(deliver):
    deliver(FloodAlerts, scada_alarms=[alarm("12:00", source="DU02-STTR02-050")])
    job = deliver(FloodAlerts, scada_alarms=[alarm("10:00")] * 30)
    assert collect_sorted_rows(job.result()) == [("ROTR01", at("10:00"), 30, 30)]


def test_board_removes_cleared_station_and_ignores_stale_upsert(deliver):
    open_alarm = alarm("10:00")
    assert deliver(OpenAlarmBoard, scada_alarms=[open_alarm]).result().count() == 1
    clearing_change = {
        **open_alarm,
        "change_id": 5,
        "op": "upsert",
        "cleared_at": at("10:05"),
    }
    assert deliver(OpenAlarmBoard, alarm_changes=[clearing_change]).result().isEmpty()
    stale_change = {**open_alarm, "change_id": 4, "op": "upsert"}
    assert deliver(OpenAlarmBoard, alarm_changes=[stale_change]).result().isEmpty()


def test_out_of_order_and_redelivered_failure_matches_reject_once(deliver):
    failure = result("06:00", "SN1", result_id=2)
    deliver(RejectFollowUp, station_results=[failure, result("06:00:00.000001", "SN1")])
    reject = press_file("2024-03-13 22:00", serial_no="SN1", file_id=1)
    job = deliver(RejectFollowUp, press_files=[reject], station_results=[failure])
    assert collect_sorted_rows(job.matches.read(), "file_id", "result_id") == [(1, 2)]
