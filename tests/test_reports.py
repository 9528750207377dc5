"""Tests for digest report metrics, messages and archives."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from faultboard.plans.reports import sql
from faultboard.plans.reports.all_stations import (
    all_station_digest,
    all_station_shift_summary,
)
from faultboard.plans.reports.hourly import (
    digest_text_tables,
    station_pareto_per_line_hour,
    top_faults_per_line_hour,
)
from faultboard.plans.reports.live import fault_digest_run, shift_summary_run
from faultboard.plans.reports.messages import all_station_messages, digest_messages
from faultboard.plans.reports.replay import digest_replay, shift_replay
from faultboard.plans.reports.teams import validate_configs, configured_digests
from faultboard.sinks.stored import StoredTable, load_table
from faultboard.sources import schemas
from faultboard.sources.tables import SchemaError, read_table
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import alarm, at, make_component_link, press_file, result, write_tables
from tests.stopping import Stopped, stopping

FAIL_COUNT_COLUMNS = ("station_name", "parameter_name", "fail_count")


def section(df, name: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            df.where(df.section == name), "row_no", *FAIL_COUNT_COLUMNS
        )
    ]


def read_outbox_texts(outbox: Path) -> list[str | None]:
    """Return the block texts of the only message in the outbox, with None for dividers."""
    (file,) = outbox.glob("*.json")
    return extract_block_texts(file.read_text())


def extract_block_texts(message: str) -> list[str | None]:
    blocks = json.loads(message)["blocks"]
    texts = [block.get("text", {}).get("text") for block in blocks]
    for block, text in zip(blocks, texts, strict=True):
        section_block = {"type": "section", "text": {"type": "mrkdwn", "text": text}}
        assert block == (section_block if text else {"type": "divider"})
    return texts


def printed_total(table: str) -> int:
    return sum(int(line.split()[0]) for line in table.strip("`").split("\n")[1:])


@parametrize_jobs(
    {
        fault_digest_run: sql.FAULT_DIGEST_RUN,
        shift_summary_run: sql.SHIFT_SUMMARY_RUN,
        all_station_digest: sql.ALL_STATION_DIGEST,
        all_station_shift_summary: sql.ALL_STATION_SHIFT_SUMMARY,
        top_faults_per_line_hour: sql.TOP_FAULTS_PER_LINE_HOUR,
        station_pareto_per_line_hour: sql.STATION_PARETO_PER_LINE_HOUR,
        digest_text_tables: sql.DIGEST_TEXT_TABLES,
        digest_replay: sql.DIGEST_REPLAY,
        shift_replay: sql.SHIFT_REPLAY,
        configured_digests: sql.CONFIGURED_DIGESTS,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_digest_filters_input_rows(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        scada_alarms=[
            alarm("19:00", "On the bound"),
            alarm("19:00:00.000001", "Just inside"),
            alarm("23:00", "After the run"),
            alarm("20:00", "Lower case", "du02-rotr01-060"),
            alarm("20:00", "No dash", "ROTR01"),
            alarm("20:00", "Final dash", "DU02-ROTR01-"),
            alarm("20:00", "Other line", "DU02-STTR02-050"),
            alarm("20:00", "No source", None),
            alarm("20:00", "Other case", priority="Critical"),
            alarm("20:00", None),
        ],
        press_files=[
            *[press_file("20:00")] * 2,
            press_file("20:00", "nok"),
            press_file("20:00", file_name=None),
            press_file("20:00", shop_name="PILOT"),
            press_file("20:00", station_name="40"),
        ],
    )
    digest_df = fault_digest_run(spark, tables)
    expected_alarms = [
        ("", "Final dash", 1),
        ("050", "After the run", 1),
        ("050", "Just inside", 1),
        ("060", "Lower case", 1),
        ("ROTR01", "No dash", 1),
    ]
    assert section(digest_df, "hourly_faults") == [
        ("040", "Short-Stab", 2),
        *expected_alarms,
        ("050", None, 0),
    ]
    assert section(digest_df, "shift_faults") == expected_alarms
    shift_faults = section(shift_summary_run(spark, tables), "faults")
    assert set(shift_faults) == {
        ("040", "Short-Stab", 2),
        ("050", "On the bound", 1),
        *expected_alarms,
    }


def test_station_totals_include_only_top_n_faults(spark, tmp_path):
    tied_alarms = [
        alarm("20:00", f"Fault {number:02}") for number in reversed(range(25))
    ]
    digest_df = fault_digest_run(
        spark, write_tables(tmp_path, scada_alarms=tied_alarms)
    )
    assert section(digest_df, "hourly_faults")[-1] == ("050", "Fault 19", 1)
    assert section(digest_df, "hourly_stations") == [("050", None, 20)]
    assert section(digest_df, "shift_stations") == [("050", None, 10)]


def test_message_tables_match_pandas_formatting(spark, tmp_path, output):
    alarms = [
        *[alarm("18:00", "Gate open")] * 12,
        alarm("18:00", "Tür\toffen", "A-ROTR01-CONV"),
    ]
    as_of = datetime(2024, 3, 14, 13, 30, tzinfo=ZoneInfo("America/Chicago"))
    fault_digest_run(
        spark, write_tables(tmp_path, scada_alarms=alarms), as_of=as_of, output=output
    )
    faults_pdf = pd.DataFrame(
        [(12, "050", "Gate open"), (1, "CONV", "Tür\toffen")],
        columns=["COUNT", "STATION_NAME", "PARAMETER_NAME"],
    )
    assert read_outbox_texts(output) == [
        None,
        "*Fail Count by Parameter:* 2024-03-14 12:00 to 2024-03-14 13:30 (America/Chicago)",
        f"```{faults_pdf.to_string(index=False)}```",
        "*Fails by Station Pareto:*",
        f"```{faults_pdf.iloc[:, :2].to_string(index=False)}```",
        None,
    ]


def test_empty_digest_is_posted_and_overwritten_on_rerun(spark, empty, sample, output):
    assert fault_digest_run(spark, empty, output=output).isEmpty()
    assert read_outbox_texts(output)[2] == "``` COUNT STATION_NAME PARAMETER_NAME```"
    assert read_outbox_texts(output)[7] == "*Shift Summary (Last Shift)*"
    digest_df = fault_digest_run(spark, sample, output=output)
    assert printed_total(read_outbox_texts(output)[2]) == sum(
        row[2] for row in section(digest_df, "hourly_faults")
    )


def test_shift_summary_is_skipped_outside_gate_hours(spark, sample, output):
    assert shift_summary_run(spark, sample, gate_hours=[6, 18], output=output).isEmpty()
    assert not output.exists()
    shift_summary_run(
        spark, sample, zone="Europe/Berlin", gate_hours=[21], output=output
    )
    assert read_outbox_texts(output)[2].endswith(
        "2024-03-14 13:00 to 2024-03-14 21:30 (Europe/Berlin)"
    )


def test_failed_run_posts_nothing(spark, tmp_path, output):
    tables = write_tables(tmp_path)
    pd.DataFrame({"file_id": [1]}).to_parquet(tmp_path / "press_files.parquet")
    with pytest.raises(SchemaError, match="press_files lacks"):
        fault_digest_run(spark, tables, output=output)
    assert not output.exists()


def test_digest_messages_parse_and_match_totals(spark, tables):
    messages_df = digest_messages(spark, tables)
    assert_matches_sql(messages_df.drop("message"), tables, sql.DIGEST_MESSAGE_TOTALS)
    for row in messages_df.collect():
        blocks = extract_block_texts(row.message)
        totals = [
            printed_total(text) for text in blocks if text and text.startswith("```")
        ]
        assert len(blocks) == row.block_count
        assert totals[:2] == [row.hourly_total] * 2
        assert totals[2:] == ([] if row.shift_total is None else [row.shift_total] * 2)


def test_outbox_writes_are_idempotent(spark, tmp_path, output):
    runs = [{"run_id": day, "as_of": at(f"2024-03-{day} 20:30")} for day in (13, 14)]
    for logged_runs in (runs[:1], runs, runs):
        tables = write_tables(
            tmp_path, scada_alarms=[alarm("20:00")], report_runs=logged_runs
        )
        digest_messages(spark, tables, output=output)
    queued_messages = [
        (file.parts[-3], json.loads(line)["run_id"], len(extract_block_texts(line)))
        for file in sorted(output.rglob("*.json"))
        for line in file.read_text().splitlines()
    ]
    assert queued_messages == [
        ("report_date=2024-03-13", 13, 13),
        ("report_date=2024-03-14", 14, 13),
    ]


def test_date_range_prunes_outbox_partitions(spark, tmp_path, output):
    runs = [{"run_id": day, "as_of": at(f"2024-03-{day} 00:30")} for day in (13, 14)]
    tables = write_tables(
        tmp_path, scada_alarms=[alarm("2024-03-13 23:30")], report_runs=runs
    )
    # If this partition were read, its misplaced message would suppress the real one as a duplicate.
    (wrong_partition_dir := output / "report_date=2024-03-01/batch=0").mkdir(
        parents=True
    )
    (wrong_partition_dir / "part.json").write_text(
        '{"run_id": 14, "line_name": "ROTR01"}'
    )
    messages_df = digest_messages(
        spark, tables, first_day=date(2024, 3, 14), output=output
    )
    assert collect_sorted_rows(messages_df, "run_id", "hourly_total") == [(14, 1)]
    assert list(output.glob("report_date=2024-03-14/*/*.json"))


@pytest.mark.parametrize(
    "job, lines", [(digest_messages, "ABCD"), (all_station_messages, "ABCE")]
)
def test_line_without_reportable_faults_still_gets_message(spark, tmp_path, job, lines):
    before_date_range = "2024-03-01 10:00"
    before_run = "02:00"
    after_run = "20:45"
    tables = write_tables(
        tmp_path,
        report_runs=[{"run_id": 1, "as_of": at("20:30")}],
        scada_alarms=[
            alarm(before_date_range, source="S-A-050"),
            alarm(before_run, source="S-B-050"),
            alarm(after_run, source="S-C-050"),
            alarm("15:00", description=None, source="S-D-050"),
        ],
        station_results=[result(before_run, "SN1", line_name="E")],
    )
    messages = job(spark, tables, first_day=date(2024, 3, 14)).collect()
    assert sorted(row.line_name for row in messages) == list(lines)
    assert len({row.message for row in messages}) == 1


@pytest.mark.parametrize(
    "job", [digest_messages, all_station_messages, all_station_shift_summary]
)
def test_report_scans_each_fact_table_at_most_once(
    spark, sample, job, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    job(spark, sample).explain("formatted")
    plans = capsys.readouterr().out
    fact_tables = schemas.ALARMS, schemas.PRESS_FILES, schemas.RESULTS, schemas.LINKS
    assert max(plans.count(f"{table.name}.parquet") for table in fact_tables) == 1


def test_all_station_messages_parse_and_match_totals(spark, tables):
    messages_df = all_station_messages(spark, tables)
    assert_matches_sql(
        messages_df.drop("message"), tables, sql.ALL_STATION_MESSAGE_TOTALS
    )
    for row in messages_df.collect():
        text_tables = [
            text
            for text in extract_block_texts(row.message)
            if text and text.startswith("```")
        ]
        assert list(map(printed_total, text_tables)) == row.totals


def test_all_station_message_matches_expected_text(spark, tmp_path, output):
    tables = write_tables(
        tmp_path,
        report_runs=[{"run_id": 1, "as_of": at("20:30")}],
        press_files=[press_file("20:00", serial_no="SN1")] * 2,
        station_results=[
            *[result("20:10", "SN2")] * 3,
            result("13:00", "SN3", station_name="050"),
        ],
        component_links=[
            make_component_link("SN1", "CS1", " 031 "),
            make_component_link("SN1", "CS2", "manual"),
        ],
    )
    for _ in range(2):
        (row,) = all_station_messages(spark, tables, output=output).collect()
    fault_table = [
        "``` COUNT STATION_NAME PARAMETER_NAME",
        "     3          210      Vibration",
        "     2          040     Short-Stab",
    ]
    station_table = [
        "``` COUNT STATION_NAME",
        "     2          040",
        "     1          210",
    ]
    origin_header = "``` COUNT STATION_NAME ORIGIN_STATION"
    assert row.totals == [5, 3, 2, 6, 4, 1]
    assert [
        text and text.removesuffix("```").split("\n")
        for text in extract_block_texts(row.message)
    ] == [
        None,
        [
            "*Fail Count by Parameter:* 2024-03-14 14:00 to 2024-03-14 15:30 (America/Chicago)"
        ],
        fault_table,
        ["*Fails by Station Pareto:*"],
        station_table,
        ["*Fails by Hairpin Station:*"],
        [
            origin_header,
            "     1          040             31",
            "     1          040           None",
        ],
        None,
        None,
        ["*Shift Summary (Last Shift)*"],
        [
            "*Fail Count by Parameter:* 2024-03-14 07:00 to 2024-03-14 15:30 (America/Chicago)"
        ],
        [*fault_table, "     1          050      Vibration"],
        ["*Fails by Station Pareto:*"],
        [*station_table[:2], "     1          050", station_table[2]],
        ["*Fails by Hairpin Station:*"],
        [origin_header, "     1          050           None"],
        None,
    ]
    (outbox_file,) = output.glob("report_date=2024-03-14/*/*.json")
    assert extract_block_texts(outbox_file.read_text()) == extract_block_texts(
        row.message
    )


def make_daily_alarms(description: str, days: range) -> list[dict]:
    return [alarm(datetime(2024, 3, day, 20), description) for day in days]


@pytest.mark.parametrize("job", [digest_replay, shift_replay])
def test_backfill_overwrites_only_requested_dates(spark, tmp_path, output, job):
    job(
        spark,
        write_tables(tmp_path, scada_alarms=make_daily_alarms("Old", range(1, 5))),
        output=output,
    )
    updated_tables = write_tables(
        tmp_path, scada_alarms=make_daily_alarms("New", range(1, 3))
    )
    archive_df = job(
        spark,
        updated_tables,
        first_day=date(2024, 3, 2),
        last_day=date(2024, 3, 3),
        output=output,
    )
    faults = collect_sorted_rows(
        archive_df.where("section = 'faults'"), "as_of", "parameter_name"
    )
    assert {(as_of.day, name) for as_of, name in faults} == {
        (1, "Old"),
        (2, "New"),
        (4, "Old"),
    }
    assert collect_sorted_rows(
        spark.read.parquet(str(output)), *archive_df.columns
    ) == collect_sorted_rows(archive_df)


def test_interrupted_backfill_resumes_with_remaining_dates(spark, tmp_path, output):
    tables = write_tables(
        tmp_path, scada_alarms=make_daily_alarms("Gate open", range(1, 5))
    )
    with stopping(lambda path: path.endswith("2.json")), pytest.raises(Stopped):
        digest_replay(spark, tables, days_per_step=2, output=output)
    assert StoredTable.open(spark, output).partitions == ["2024-03-01", "2024-03-02"]

    archive_df = digest_replay(spark, tables, days_per_step=2, output=output)
    assert_matches_sql(archive_df, tables, sql.DIGEST_REPLAY)
    assert len(list(output.glob("report_date=2024-03-01/write=*"))) == 1


def test_shift_end_times_follow_daylight_saving(spark, tmp_path):
    tables = write_tables(
        tmp_path, scada_alarms=make_daily_alarms("Gate open", range(9, 11))
    )
    runs = set(
        collect_sorted_rows(shift_replay(spark, tables), "as_of", "window_start")
    )
    shift_ends = (at("2024-03-09 21:30"), at("2024-03-10 20:30"))
    assert runs == {(as_of, as_of - timedelta(minutes=510)) for as_of in shift_ends}


def test_time_zone_must_be_iana_name_supported_by_spark(spark, tmp_path):
    zones = [
        "US/Central",
        "Asia/Kathmandu",
        None,
        "PST",
        "Factory",
        "america/chicago",
        "",
    ]
    configs = [
        {"config_id": config_id, "source_pattern": "A", "zone_name": zone}
        for config_id, zone in enumerate(zones)
    ]
    tables = write_tables(tmp_path, report_configs=configs)
    valid_df = validate_configs(read_table(spark, tables, schemas.CONFIGS)).where(
        "problem IS NULL"
    )
    assert collect_sorted_rows(valid_df, "config_id") == [(0,), (1,), (2,)]


def test_digests_are_partitioned_by_config_and_invalid_configs_reported(
    spark, awkward, output
):
    config_ids = set(
        collect_sorted_rows(
            configured_digests(spark, awkward, output=output), "config_id"
        )
    )
    partition_dirs = {folder.name for folder in output.glob("digests/config=*")}
    assert partition_dirs == {f"config={config_id}" for (config_id,) in config_ids}
    assert collect_sorted_rows(load_table(spark, output / "skipped")) == [
        (7, "unknown time zone Plant/North"),
        (8, "unknown time zone +01:00"),
        (9, "no source pattern"),
    ]
