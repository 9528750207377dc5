"""Unit flow through a production line: bottlenecks and per-unit build records."""

from collections import ChainMap
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import epoch_hours
from faultboard.functions.names import has_reject_marker
from faultboard.operators.intervals import sweep_intervals
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.ordered import max_agg, count_agg, with_running_aggregates
from faultboard.operators.rows import filter_not_null, position, union_by_name
from faultboard.settings import STATION_ROUTE
from faultboard.sinks.loads import is_in_loads, find_pending_loads
from faultboard.sinks.scratch import materialize, resolve_output_folder, scratch_scope
from faultboard.sinks.stored import PartitionSpec, StoredTable
from faultboard.sources.faults import has_failed
from faultboard.sources.schemas import PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table

LEG_KEYS = ["line_name", "from_station", "to_station"]
ATTEMPT_KEYS = ["serial_no", "station_name", "seen_at"]
ATTEMPT_SCHEMA = "serial_no string, station_name string, seen_at timestamp_ntz, failed boolean, load date"
REVISION_KEYS = ["serial_no", "revised_by", "loads", "next_load"]
RECORD_SCHEMA = (
    "serial_no string, visits array<struct<station_name: string, first_at: timestamp_ntz, "
    "last_at: timestamp_ntz, attempts: bigint, passed: boolean>>, skipped array<string>, "
    "status string, loads array<date>, next_load date"
)

# A record that a pending load will update is staged in that load's partition. The load can then
# append the final record to the earlier partition instead of rewriting it for a few late rows.
BY_FIRST_LOAD = PartitionSpec("first_load", "coalesce(next_load, array_min(loads))")


def line_bottlenecks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each line's station pairs by total wait time, with median wait and peak queue length.

    A wait is the time between a unit's consecutive observations at different stations. The exact
    median and the peak both come from an ordered scan, so they tolerate skew across station pairs.
    """
    unit_keys = ["line_name", "serial_no"]
    seen_at = F.col("seen_at")
    observations = filter_not_null(
        union_by_name(*_read_unit_observations(spark, tables).values()), "line_name"
    )
    with_previous = with_running_aggregates(
        observations.select(*unit_keys, "station_name", seen_at),
        unit_keys,
        slot=F.floor(epoch_hours(seen_at) / 24),
        order=[seen_at, "station_name"],
        before={"previous": max_agg(F.struct(seen_at, "station_name"))},
    )
    transitions = materialize(
        with_previous.filter(
            F.col("previous.station_name") != F.col("station_name")
        ).select(
            "line_name",
            F.col("previous.station_name").alias("from_station"),
            F.col("station_name").alias("to_station"),
            F.col("previous.seen_at").alias("left_at"),
            seen_at,
            (seen_at - F.col("previous.seen_at")).cast("decimal(18,6)").alias("wait"),
        )
    )
    totals = transitions.groupBy(*LEG_KEYS).agg(
        F.count("*").alias("moves"), F.sum("wait").alias("total")
    )
    leg_stats = totals.join(_compute_median_waits(transitions), LEG_KEYS).join(
        _compute_peak_queue_lengths(transitions), LEG_KEYS
    )
    return leg_stats.select(
        *LEG_KEYS,
        "moves",
        F.col("total").cast("double").alias("total_seconds"),
        "median_seconds",
        "peak_waiting",
        position(["line_name"], [F.desc("total"), "from_station", "to_station"]).alias(
            "row_no"
        ),
    )


def _compute_median_waits(transitions: DataFrame) -> DataFrame:
    ranked = with_running_aggregates(
        transitions.select(*LEG_KEYS, "wait"),
        LEG_KEYS,
        slot=F.floor(F.log1p("wait") * 100),
        order=["wait"],
        before={"shorter": count_agg()},
        overall={"moves": count_agg()},
    )
    median_rows = ranked.filter(F.abs(2 * F.col("shorter") + 1 - F.col("moves")) <= 1)
    return median_rows.groupBy(*LEG_KEYS).agg(
        F.avg("wait").cast("double").alias("median_seconds")
    )


def _compute_peak_queue_lengths(transitions: DataFrame) -> DataFrame:
    queue_length = F.when(F.col("previous_at") < F.col("at"), F.col("active_before"))
    endpoints = sweep_intervals(transitions, LEG_KEYS, "left_at", "seen_at")
    return endpoints.groupBy(*LEG_KEYS).agg(
        F.zeroifnull(F.max(queue_length)).alias("peak_waiting")
    )


def unit_build_records(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update each unit's build record: the stations it passed, failed or skipped.

    A load is all rows ingested on one UTC date; its attempts are stored in ``output/attempts``.
    Each load's units are rebuilt from only the loads they appear in and upserted into
    ``output/records``. A load that has received new rows is reapplied idempotently. A run scans
    the stored attempts and records once, regardless of how many loads it applies.
    """
    output_dir = resolve_output_folder(spark, output)
    attempts_table = StoredTable(
        spark,
        f"{output_dir}/attempts",
        ATTEMPT_SCHEMA,
        PartitionSpec("load_date", "load"),
    )
    records_table = StoredTable(
        spark, f"{output_dir}/records", RECORD_SCHEMA, BY_FIRST_LOAD
    )
    sources = _read_unit_observations(spark, tables)
    pending_loads = find_pending_loads(records_table, sources, first_day, last_day)
    if days_to_ingest := [
        day
        for day, progress in pending_loads.items()
        if not attempts_table.has_made(progress)
    ]:
        observations = union_by_name(*sources.values()).filter(
            is_in_loads(days_to_ingest)
        )
        attempts = observations.groupBy(
            *ATTEMPT_KEYS, F.col("ingested_at").cast("date").alias("load")
        )
        progress = ChainMap(*pending_loads.values())
        attempts_table.replace(
            attempts.agg(F.max("failed").alias("failed")), days_to_ingest, progress
        )
    if pending_loads:
        with scratch_scope():
            _rebuild_records(records_table, attempts_table, pending_loads)
    return records_table.read().drop("loads", "next_load")


def _rebuild_records(
    records_table: StoredTable,
    attempts_table: StoredTable,
    pending_loads: Mapping[str, dict],
) -> None:
    partitions_by_load, applied_loads = _locate_existing_units(
        records_table, attempts_table.read(pending_loads)
    )
    attempts = attempts_table.read({*pending_loads, *applied_loads})
    with_revisions = skew_safe_join(
        attempts,
        _compute_revisions(attempts, pending_loads, applied_loads),
        ["serial_no"],
    )
    cumulative_attempts = with_revisions.filter(
        F.array_contains("loads", F.col("load"))
    )
    revised_records = materialize(
        _build_unit_records(cumulative_attempts), folder_per="revised_by"
    )
    for day, progress in pending_loads.items():
        updates = revised_records.filter(
            F.col("revised_by") == date.fromisoformat(day)
        ).drop("revised_by")
        affected_partitions = {day, *partitions_by_load.get(day, [])}
        unchanged = records_table.read(affected_partitions).join(
            updates.select("serial_no"), "serial_no", "left_anti"
        )
        records_table.replace(
            unchanged.unionByName(updates), affected_partitions, progress
        )


def _locate_existing_units(
    records_table: StoredTable, new_attempts: DataFrame
) -> tuple[dict[str, list[str]], set[str]]:
    """Look up the stored records of the units in ``new_attempts``.

    Return their partitions, keyed by the first pending load that updates each record, and the set
    of loads already applied to those records.
    """
    first_pending_loads = new_attempts.groupBy("serial_no").agg(
        F.min("load").alias("load")
    )
    rows = (
        records_table.read()
        .join(first_pending_loads, "serial_no")
        .select(
            "load", records_table.layout.value(), F.explode("loads").alias("applied")
        )
        .groupBy(F.col("load").cast("string"))
        .agg(
            *(
                F.collect_set(name).cast("array<string>")
                for name in ("first_load", "applied")
            )
        )
        .collect()
    )
    return {day: partitions for day, partitions, _ in rows}, {
        day for *_, days in rows for day in days
    }


def _compute_revisions(
    attempts: DataFrame, pending_loads: Collection[str], applied_loads: Collection[str]
) -> DataFrame:
    """Return each unit's cumulative ``loads`` and ``next_load`` per pending load it appears in."""

    def is_in_days(load: Column, days: Collection[str]) -> Column:
        return load.isin([date.fromisoformat(day) for day in days])

    unit_loads = attempts.select("serial_no", "load").distinct()
    revised_by = F.col("revised_by")
    return (
        unit_loads.groupBy("serial_no")
        .agg(F.sort_array(F.collect_list("load")).alias("loads"))
        .withColumn(
            "due", F.filter("loads", lambda load: is_in_days(load, pending_loads))
        )
        .select("*", F.posexplode("due").alias("place", "revised_by"))
        .withColumns(
            {
                "loads": F.filter(
                    "loads",
                    lambda day: (day <= revised_by) | is_in_days(day, applied_loads),
                ),
                "next_load": F.get("due", F.col("place") + 1),
            }
        )
        .select(*REVISION_KEYS)
    )


def _build_unit_records(attempts: DataFrame) -> DataFrame:
    seen_at = F.col("seen_at")
    visit = F.struct("station_name", "first_at", "last_at", "attempts", "passed")
    sorted_visits = F.sort_array(
        F.collect_list(F.struct("first_at", visit.alias("visit")))
    )["visit"]
    units = (
        attempts.groupBy(*REVISION_KEYS, "station_name", seen_at)
        .agg(F.max("failed").alias("failed"))
        .groupBy(*REVISION_KEYS, "station_name")
        .agg(
            F.min(seen_at).alias("first_at"),
            F.max(seen_at).alias("last_at"),
            F.count("*").alias("attempts"),
            (~F.max_by("failed", seen_at)).alias("passed"),
        )
        .groupBy(*REVISION_KEYS)
        .agg(sorted_visits.alias("visits"), F.min("passed").alias("passed"))
    )
    route = F.lit(list(STATION_ROUTE))
    visited = F.col("visits.station_name")
    max_route_position = F.array_max(
        F.transform(visited, lambda station: F.array_position(route, station))
    )
    status = (
        F.when(~F.col("passed"), "failed")
        .when(F.size(F.array_except(route, visited)) == 0, "complete")
        .otherwise("incomplete")
    )
    skipped = F.array_except(F.slice(route, 1, max_route_position), visited).alias(
        "skipped"
    )
    return units.select(*REVISION_KEYS, "visits", skipped, status.alias("status"))


def _read_unit_observations(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Read observations of units at stations, with a ``failed`` flag, keyed by source table name."""
    sources = (
        (PRESS_FILES, "last_modified_at", has_reject_marker(F.col("relative_path"))),
        (RESULTS, "recorded_at", has_failed()),
    )
    return {
        table.name: filter_not_null(
            read_table(spark, tables, table), "serial_no", "station_name", time_col
        )
        .withColumns(
            {"seen_at": F.col(time_col), "failed": is_failure.eqNullSafe(True)}
        )
        .select("line_name", *ATTEMPT_KEYS, "failed", "ingested_at")
        for table, time_col, is_failure in sources
    }
