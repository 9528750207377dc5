"""Tests for audits of the source tables and the report run log."""

from faultboard.plans.audits import sql
from faultboard.plans.audits.runs import digest_restatement, run_coverage_audit
from faultboard.plans.audits.sources import (
    arrival_delays,
    silent_lines,
    source_quality_report,
)
from faultboard.sinks.stored import load_table
from tests.comparing import assert_matches_sql, parametrize_jobs, collect_sorted_rows
from tests.plant import alarm, at, press_file, write_tables


@parametrize_jobs(
    {
        source_quality_report: sql.SOURCE_QUALITY_REPORT,
        silent_lines: sql.SILENT_LINES,
        arrival_delays: sql.ARRIVAL_DELAYS,
        digest_restatement: sql.DIGEST_RESTATEMENT,
        run_coverage_audit: sql.RUN_COVERAGE_AUDIT,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_invalid_rows_are_quarantined_with_all_violated_rules(spark, tmp_path, output):
    tables = write_tables(
        tmp_path,
        stations=[{"station_name": "040"}, {"station_name": "050"}],
        scada_alarms=[
            alarm("10:00", alarm_id=1),
            alarm("10:00", None, arrived="09:00", alarm_id=2),
            *[alarm("10:00", alarm_id=3)] * 2,
        ],
        press_files=[press_file("10:00"), press_file(None, "Nok", file_id=4)],
    )
    assert source_quality_report(spark, tables, output=output).count() == 12
    assert collect_sorted_rows(
        load_table(spark, output / "scada_alarms"), "alarm_id", "broken_rules"
    ) == [
        (2, ["future_time", "no_description"]),
        *[(3, ["repeated_id"])] * 2,
    ]
    assert collect_sorted_rows(
        load_table(spark, output / "press_files"), "file_id", "broken_rules"
    ) == [(4, ["no_time", "hidden_reject"])]


def test_coverage_audit_detects_double_counted_and_missed_late_alarms(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        report_runs=[
            {"run_id": hour, "as_of": at(f"{hour}:30")} for hour in range(10, 15)
        ],
        scada_alarms=[
            alarm("10:15"),
            *[alarm("10:45")] * 2,
            alarm("10:45", arrived="11:31"),
        ],
    )
    coverage = collect_sorted_rows(
        run_coverage_audit(spark, tables), "times_seen", "alarm_rows"
    )
    assert coverage == [(0, 1), (1, 2), (2, 1)]
