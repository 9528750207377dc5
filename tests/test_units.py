"""Tests for yield, process capability and unit genealogy."""

from datetime import date

import pytest

from faultboard.operators import graphs
from faultboard.plans.units import sql
from faultboard.plans.units.flow import line_bottlenecks, unit_build_records
from faultboard.plans.units.genealogy import (
    failed_unit_root_lots,
    fault_origin_counts,
    hourly_fault_origins,
    lot_containment,
)
from faultboard.plans.units.quality import (
    escaped_rejects,
    first_pass_yield,
    parameter_capability,
)
from faultboard.plans.units.rates import retest_recoveries, shift_fault_rates
from faultboard.plans.units.readings import end_test_correlations, parameter_drift
from faultboard.sinks.scratch import materialize
from faultboard.sinks.stored import StoredTable, load_table
from faultboard.sources.alarms import FAULT
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    parametrize_jobs,
    run_query,
    collect_sorted_rows,
)
from tests.plainly import reference_cusum_excursions
from tests.plant import (
    append_table_files,
    at,
    make_component_link,
    press_file,
    result,
    write_tables,
)
from tests.stopping import Stopped, run_with_restarts, stopping


@parametrize_jobs(
    {
        first_pass_yield: sql.FIRST_PASS_YIELD,
        escaped_rejects: sql.ESCAPED_REJECTS,
        parameter_capability: sql.PARAMETER_CAPABILITY,
        retest_recoveries: sql.RETEST_RECOVERIES,
        shift_fault_rates: sql.SHIFT_FAULT_RATES,
        fault_origin_counts: sql.FAULT_ORIGIN_COUNTS,
        failed_unit_root_lots: sql.FAILED_UNIT_ROOT_LOTS,
        lot_containment: sql.LOT_CONTAINMENT,
        hourly_fault_origins: sql.HOURLY_FAULT_ORIGINS,
        line_bottlenecks: sql.LINE_BOTTLENECKS,
        unit_build_records: sql.UNIT_BUILD_RECORDS,
    }
)
def test_matches_reference_sql(spark, tables, job, statement):
    assert_matches_sql(job(spark, tables), tables, statement)


def test_correlations_match_reference_sql_for_small_samples(spark, tables, monkeypatch):
    monkeypatch.setattr("faultboard.plans.units.readings.MIN_CORRELATED_UNITS", 1)
    statement = sql.END_TEST_CORRELATIONS.replace("unit_count >= 10", "unit_count >= 1")
    assert_matches_sql(end_test_correlations(spark, tables), tables, statement)


def test_fault_rates_scan_each_source_table_once(spark, sample, capsys):
    shift_fault_rates(spark, sample).explain()
    assert capsys.readouterr().out.count("FileScan") == 3


def test_non_numeric_origins_are_reported(spark, tmp_path, output):
    origins = ["031", " 31 ", "manual", "manual", "", None]
    tables = write_tables(
        tmp_path,
        component_links=[
            make_component_link("SN1", "CS1", origin) for origin in origins
        ],
        station_results=[result(None, "SN1", station_name="065")] * 2,
    )
    counts_df = fault_origin_counts(spark, tables, output=output)
    assert collect_sorted_rows(counts_df, "row_no", "origin_no", "fail_count") == [
        (1, 31, 1),
        (2, None, 1),
    ]
    assert collect_sorted_rows(load_table(spark, output)) == [("", 1), ("manual", 2)]


def test_drift_matches_reference_cusum(spark, large_sample):
    statement = """
        SELECT DISTINCT * FROM station_results
        WHERE isfinite(measured_value) AND recorded_at IS NOT NULL ORDER BY recorded_at, result_id
    """
    readings = run_query(large_sample, statement)
    expected = []
    for series_key, series_pdf in readings.to_pandas().groupby(list(FAULT)):
        is_baseline = series_pdf.recorded_at < "2024-03-08"
        baseline = series_pdf.measured_value[is_baseline]
        monitored_pdf = series_pdf[~is_baseline]
        z_scores = (monitored_pdf.measured_value - baseline.mean()) / baseline.std()
        for direction, sign in (
            {"up": 1, "down": -1}.items() if baseline.nunique() > 1 else ()
        ):
            for *indices, size, peak in reference_cusum_excursions(
                sign * z_scores - 0.5, limit=5
            ):
                first_id = monitored_pdf.result_id.iloc[indices[0]]
                times = monitored_pdf.recorded_at.iloc[indices]
                expected.append((*series_key, direction, first_id, *times, size, peak))
    assert expected
    assert_same_rows(
        collect_sorted_rows(parameter_drift(spark, large_sample)), sorted(expected)
    )


def test_late_row_updates_build_record(spark, tmp_path, output):
    press_files = [
        press_file("2024-03-01 08:00", "OK", serial_no=serial)
        for serial in ("SN1", "SN2")
    ]
    failure = result("2024-03-02 08:00", "SN1", station_name="060")
    tables = append_table_files(
        tmp_path, press_files=press_files, station_results=[failure]
    )
    records_df = run_with_restarts(
        lambda: unit_build_records(spark, tables, output=output)
    )
    assert collect_sorted_rows(records_df, "status", "skipped") == [
        ("failed", ["020", "050"]),
        ("incomplete", ["020"]),
    ]
    retest = result("2024-03-02 09:00", "SN1", station_name="060", verdict=None)
    append_table_files(
        tmp_path, station_results=[{**retest, "ingested_at": at("2024-02-28 00:00")}]
    )
    for _ in range(2):
        records_df = unit_build_records(spark, tables, output=output)
        assert collect_sorted_rows(records_df, "status") == [("incomplete",)] * 2
        assert_matches_sql(records_df, tables, sql.UNIT_BUILD_RECORDS)


def test_build_records_scale_linearly_with_late_rows(spark, tmp_path, monkeypatch):
    days = range(1, 6)
    results = [
        result(f"2024-03-0{day} 08:00", f"SN{day}-{unit_no}")
        for day in days
        for unit_no in range(20)
    ]
    results += [
        result(
            f"2024-03-0{day} 09:00",
            f"SN{day}-{ingest_day}",
            ingested_at=at(f"2024-03-0{ingest_day} 08:00"),
        )
        for day in days
        for ingest_day in days[day:]
    ]
    tables = write_tables(tmp_path, station_results=results)
    write_counts = []
    read_counts = []
    original_replace = StoredTable.replace
    original_read = StoredTable.read

    def count_and_replace(table, df, *args):
        write_counts.append(df.count())
        original_replace(table, df, *args)

    def read_and_count(table, *partitions):
        read_counts.append((df := original_read(table, *partitions)).count())
        return df

    monkeypatch.setattr(StoredTable, "replace", count_and_replace)
    monkeypatch.setattr(StoredTable, "read", read_and_count)
    assert_matches_sql(
        unit_build_records(spark, tables), tables, sql.UNIT_BUILD_RECORDS
    )
    # Each input row writes one attempt and upserts one build record.
    assert sum(write_counts) == 2 * len(results)
    assert sum(read_counts) <= 3 * len(results)


def test_interrupted_build_records_contain_only_committed_loads(
    spark, tmp_path, output
):
    results = [
        result("2024-03-01 08:00", "SN1", verdict="OK"),
        result("2024-03-01 08:00", "SN1", ingested_at=at("2024-03-02 08:00")),
        result("2024-03-02 08:00", "SN2"),
        result("2024-03-03 08:00", "SN1", station_name="060", verdict="OK"),
    ]
    tables = write_tables(tmp_path, station_results=results)

    def read_stored_records() -> list[tuple]:
        records_df = spark.read.parquet(f"{output}/records")
        return collect_sorted_rows(
            records_df.select("serial_no", "status", "visits.station_name")
        )

    with stopping(lambda path: path.endswith("records/_versions/0000000002.json")):
        with pytest.raises(Stopped):
            unit_build_records(spark, tables, output=output)
    assert read_stored_records() == [("SN1", "incomplete", ["210"])]
    unit_build_records(spark, tables, first_day=date(2024, 3, 3), output=output)
    assert read_stored_records() == [("SN1", "incomplete", ["210", "060"])]
    assert_matches_sql(
        unit_build_records(spark, tables, output=output), tables, sql.UNIT_BUILD_RECORDS
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/records"), "serial_no", "first_load"
    ) == [
        ("SN1", date(2024, 3, 1)),
        ("SN2", date(2024, 3, 2)),
    ]


def make_lot_chain(name: str, link_count: int) -> list[dict]:
    return [
        make_component_link(f"LT{name}{number}", f"LT{name}{number + 1}")
        for number in range(link_count)
    ]


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame materialized during graph traversal."""
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    return row_counts


def test_traversal_scales_linearly_with_disconnected_lot_chain(
    spark, tmp_path, stored_rows
):
    links = [
        make_component_link("SN1", "CS1"),
        make_component_link("CS1", "LT1"),
        *make_lot_chain("X", 2000),
    ]
    tables = write_tables(
        tmp_path, component_links=links, station_results=[result("10:00", "SN1")]
    )
    assert collect_sorted_rows(failed_unit_root_lots(spark, tables)) == [
        ("SN1", "LT1", 2)
    ]
    assert collect_sorted_rows(
        lot_containment(spark, tables).where("unit_count > 0")
    ) == [("LT1", 1, 1, 1.0)]
    assert sum(stored_rows) < 3 * len(links)


def test_deep_chain_with_cycle_is_traversed_in_few_iterations(
    spark, tmp_path, stored_rows
):
    links = [
        make_component_link("SN1", "LTA0"),
        make_component_link("SN2", "LTA0"),
        *make_lot_chain("A", 100),
        make_component_link("LTA60", "LTA10"),
    ]
    tables = write_tables(
        tmp_path, component_links=links, station_results=[result("10:00", "SN1")]
    )
    assert collect_sorted_rows(failed_unit_root_lots(spark, tables)) == [
        ("SN1", "LTA100", 101)
    ]
    assert (
        collect_sorted_rows(lot_containment(spark, tables), "unit_count", "fail_rate")
        == [(2, 0.5)] * 101
    )
    assert len(stored_rows) < 50
