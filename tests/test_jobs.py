"""Tests for behavior shared by all jobs and for the CLI."""

import json
from pathlib import Path

import pandas as pd
import pytest

from faultboard.cli import build_parser, main
from faultboard.jobs import JOBS, STREAMS
from tests.plant import append_table_files, alarm, write_tables


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_an_empty_result(spark, empty, name):
    expected_count = 12 if name == "source_quality_report" else 0
    assert len(JOBS[name](spark, empty).collect()) == expected_count


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert all(name in help_text and f"`{name}`" in readme for name in JOBS)
    assert set(STREAMS) == {name for name in JOBS if name.startswith("stream_")}


def test_cli_passes_options_to_job(spark, tmp_path, output, capsys):
    tables = write_tables(
        tmp_path, scada_alarms=[alarm("06:00", "Belt slip", "AX01-GEAR06-020")]
    )
    command = f"""
        fault_digest_run --tables {tables} --output {output} --line GEAR06
        --as-of 2024-03-14T07:30+01:00 --zone Europe/Berlin --gate-hours 7 19
    """
    assert main(command.split()) == 0
    assert "Belt slip" in capsys.readouterr().out
    message = json.loads((output / "digest-GEAR06-20240314T063000.json").read_text())
    assert len(message["blocks"]) == 13


def test_cli_runs_stream_and_exports_its_table(spark, tmp_path, output):
    tables = append_table_files(tmp_path, scada_alarms=[alarm("10:00", alarm_id=1)] * 2)
    main(
        f"follow --stream stream_alarm_dedup --tables {tables} --output {output}".split()
    )
    main(f"read --path {output}/alarms --save {tmp_path}/export".split())
    assert pd.read_parquet(tmp_path / "export").alarm_id.tolist() == [1]


def test_cli_exits_with_error_message_on_missing_or_invalid_table(
    spark, tmp_path, capsys
):
    assert main(["alarm_floods", "--tables", str(tmp_path)]) == 1
    assert "scada_alarms.parquet" in capsys.readouterr().err
    pd.DataFrame({"alarm_id": [1]}).to_parquet(tmp_path / "scada_alarms.parquet")
    assert main(["alarm_floods", "--tables", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("faultboard: scada_alarms lacks")
