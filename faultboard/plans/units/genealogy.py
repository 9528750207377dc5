"""Trace failed units back to their components and lots, and lots forward to their units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import with_report_hour
from faultboard.functions.names import parse_station_number
from faultboard.operators.digest import LINE_HOUR_KEYS
from faultboard.operators.graphs import extend_paths, find_reachable
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.origins import count_failures_by_origin
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.settings import END_TEST_STATION, LOT_PREFIX, UNIT_PREFIX
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.faults import (
    press_files_to_faults,
    read_test_failures,
    results_to_faults,
)
from faultboard.sources.schemas import LINKS, PRESS_FILES, RESULTS
from faultboard.sources.tables import read_table


def fault_origin_counts(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Count units that failed at stations 40, 50 and 65 by their components' origin station.

    A unit is counted once per origin, with unknown origins grouped under null. Origin values that
    cannot be parsed as a station number are written to ``output``.
    """
    links = read_table(spark, tables, LINKS)
    invalid_origins = (
        filter_not_null(links, "origin_station")
        .filter(parse_station_number(F.col("origin_station")).isNull())
        .groupBy("origin_station")
        .agg(F.count("*").alias("link_rows"))
    )
    save_table(invalid_origins, resolve_output_folder(spark, output))
    return count_failures_by_origin(_read_failures(spark, tables), links, ["line_name"])


def hourly_fault_origins(spark: SparkSession, tables: str) -> DataFrame:
    """Count failed units per hour at stations 40, 50 and 65 by their components' origin station.

    A unit is counted in every hour in which it fails, using the rules of ``fault_origin_counts``.
    """
    failures = with_report_hour(_read_failures(spark, tables), "fault_at")
    counts = count_failures_by_origin(
        failures, read_table(spark, tables, LINKS), LINE_HOUR_KEYS
    )
    return counts.select(
        *LINE_HOUR_KEYS, "row_no", "station_name", "origin_no", "fail_count"
    )


def failed_unit_root_lots(spark: SparkSession, tables: str) -> DataFrame:
    """Trace each unit that failed the end test back to its purchased root lots.

    A root is an item with no components. A unit with no reachable root gets one row of nulls.

    A multi-source traversal from all failed units finds the relevant subgraph. A second traversal
    follows its reversed edges from the roots, which avoids pairing units with intermediate lots.
    """
    edges = _read_component_edges(spark, tables)
    failed_units = materialize(_read_failed_units(spark, tables))
    seed_paths = failed_units.select(
        F.lit(0).alias("source"), F.col("source").alias("target")
    )
    reachable_nodes = extend_paths(seed_paths, edges).select(
        F.col("target").alias("source")
    )
    subgraph_edges = skew_safe_join(edges, reachable_nodes, ["source"], "left_semi")
    reversed_edges = materialize(
        subgraph_edges.select("target", "source").toDF("source", "target")
    )
    non_root_nodes = reversed_edges.select(F.col("target").alias("source")).distinct()
    roots = materialize(reachable_nodes.join(non_root_nodes, "source", "left_anti"))
    root_paths = find_reachable(roots, reversed_edges).toDF(
        "root_serial", "serial_no", "hops"
    )
    return failed_units.toDF("serial_no").join(root_paths, "serial_no", "left")


def lot_containment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each lot's recall scope: how many units contain it and how many failed the end test.

    Units built from the same lots are grouped and traversed once, carrying the group's counts.
    """
    edges = _read_component_edges(spark, tables)
    is_lot = F.col("target").startswith(LOT_PREFIX)
    # Component sets are unique to a unit, so go one hop further to find the inputs that units share.
    unit_edges = edges.filter(F.col("source").startswith(UNIT_PREFIX))
    two_hop_edges = skew_safe_join(
        unit_edges.filter(~is_lot), edges.toDF("target", "below"), ["target"]
    )
    unit_inputs = materialize(
        unit_edges.filter(is_lot)
        .union(two_hop_edges.select("source", "below"))
        .distinct()
    )
    unit_groups = materialize(
        _group_equivalent_units(unit_inputs, _read_failed_units(spark, tables))
    )
    seed_paths = skew_safe_join(
        unit_inputs, unit_groups.select("source"), ["source"], "left_semi"
    )
    lot_usage = skew_safe_join(
        extend_paths(seed_paths, edges).filter(is_lot), unit_groups, ["source"]
    )
    all_lots = edges.select(
        F.explode(F.array("source", "target")).alias("target")
    ).filter(is_lot)
    return (
        union_by_name(lot_usage, all_lots)
        .groupBy(F.col("target").alias("lot_serial"))
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("unit_count", "failed_units")
            )
        )
        .withColumn("fail_rate", F.try_divide("failed_units", "unit_count"))
    )


def _group_equivalent_units(
    unit_inputs: DataFrame, failed_units: DataFrame
) -> DataFrame:
    """Group units by a 128-bit hash of their target set, keeping one representative ``source``."""
    hash_exprs = {
        name: F.bit_xor(F.xxhash64(F.lit(name), "target")) for name in ("high", "low")
    }
    unit_hashes = unit_inputs.groupBy("source").agg(
        *(expr.alias(name) for name, expr in hash_exprs.items())
    )
    return (
        unit_hashes.join(
            failed_units.withColumn("failed", F.lit(True)), "source", "left"
        )
        .groupBy(*hash_exprs)
        .agg(
            F.min("source").alias("source"),
            F.count("*").alias("unit_count"),
            F.count("failed").alias("failed_units"),
        )
    )


def _read_failures(spark: SparkSession, tables: str) -> DataFrame:
    rejects = press_files_to_faults(
        filter_not_null(read_table(spark, tables, PRESS_FILES), "line_name")
    )
    return union_by_name(rejects, read_test_failures(spark, tables))


def _read_component_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct parent-to-child component edges, excluding self-loops."""
    links = read_table(spark, tables, LINKS).filter(
        F.col("parent_serial") != F.col("child_serial")
    )
    edges = links.select("parent_serial", "child_serial").toDF("source", "target")
    return materialize(edges.distinct())


def _read_failed_units(spark: SparkSession, tables: str) -> DataFrame:
    end_tests = read_table(spark, tables, RESULTS).filter(
        F.col("station_name") == END_TEST_STATION
    )
    failures = filter_not_null(results_to_faults(end_tests), "serial_no")
    return failures.select(F.col("serial_no").alias("source")).distinct()
