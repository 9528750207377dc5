"""Tests for source table reads, schema validation and predicate pushdown."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from faultboard.plans.counts.by_source import alarm_counts_by_station
from faultboard.plans.counts.combined import hourly_fault_counts
from faultboard.plans.reports.hourly import digest_text_tables
from faultboard.sources.schemas import ALARMS, PRESS_FILES, RUNS
from faultboard.sources.tables import SchemaError, read_table
from faultboard.streaming.alarms import stream_alarm_bursts
from faultboard.streaming.counts import HourlyCounts
from faultboard.streaming.sql import STREAM_ALARM_BURSTS
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.plant import at


def write_runs(folder, **columns: pa.Array) -> str:
    pq.write_table(pa.table(columns), folder / "report_runs.parquet")
    return str(folder)


def test_read_normalizes_column_case_order_type_width_and_time_zone(spark, tmp_path):
    tables = write_runs(
        tmp_path,
        LAUNCHED_BY=pa.array(["retry"]),
        extra=pa.array([True]),
        As_Of=pa.array([at("20:30")], pa.timestamp("us", "UTC")),
        run_id=pa.array([7], pa.int32()),
    )
    runs_df = read_table(spark, tables, RUNS)
    assert runs_df.schema == RUNS.schema
    assert collect_sorted_rows(runs_df) == [(7, at("20:30"), "retry")]


def test_schema_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="report_runs lacks .* as_of, launched_by"):
        read_table(spark, write_runs(tmp_path, run_id=[7]), RUNS)


def test_rejects_timestamp_stored_as_string(spark, tmp_path):
    tables = write_runs(
        tmp_path, run_id=[7], as_of=["2024-03-14T20:30"], launched_by=["retry"]
    )
    with pytest.raises(SchemaError, match="as_of must be timestamp_ntz, but is string"):
        read_table(spark, tables, RUNS)


def test_jobs_and_streams_read_from_catalog(spark, sample):
    spark.sql("CREATE SCHEMA plant")
    for table in (ALARMS, PRESS_FILES):
        read_table(spark, sample, table).write.saveAsTable(f"plant.{table.name}")
    tables = "catalog:spark_catalog.plant"
    expected = collect_sorted_rows(hourly_fault_counts(spark, sample))
    assert collect_sorted_rows(hourly_fault_counts(spark, tables)) == expected
    stream = HourlyCounts(spark)
    stream.follow(tables).awaitTermination()
    assert collect_sorted_rows(stream.result()) == expected


def test_streams_read_partition_columns(spark, sample, tmp_path):
    alarms_df = read_table(spark, sample, ALARMS)
    alarms_df.write.parquet(
        f"{tmp_path}/scada_alarms.parquet", partitionBy="alarm_priority_desc"
    )
    assert_matches_sql(
        stream_alarm_bursts(spark, tmp_path), sample, STREAM_ALARM_BURSTS
    )


def test_time_and_priority_filters_are_pushed_down(spark, sample, capsys):
    alarm_counts_by_station(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(activated_at,2024-03-01T00:00)" in plan
    assert "In(alarm_priority_desc, [critical,high])" in plan
    assert "cleared_at" not in plan


def test_hourly_top_n_limits_before_shuffle_and_avoids_python_udfs(
    spark, sample, capsys
):
    digest_text_tables(spark, sample).explain("formatted")
    plan = capsys.readouterr().out
    assert "StringContains(relative_path,NOK)" in plan
    assert "row_number(), 20, Partial" in plan
    assert "SinglePartition" not in plan and "Python" not in plan
