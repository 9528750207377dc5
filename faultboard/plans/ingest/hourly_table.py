"""Maintain stored hourly counts incrementally, without recomputing the full history."""

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import with_report_hour
from faultboard.operators.changes import (
    changes_to_states,
    deciding_states,
    get_latest_alarms,
)
from faultboard.operators.digest import (
    FAULT_KEYS,
    HOURLY_COUNTS_SCHEMA,
    LINE_HOUR_KEYS,
    sum_counts,
)
from faultboard.operators.rows import union_by_name
from faultboard.sinks.loads import is_in_loads, find_pending_loads
from faultboard.sinks.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)
from faultboard.sinks.stored import StoredTable, partition_by_date, write_clustered
from faultboard.sources.alarms import filter_urgent_alarms
from faultboard.sources.faults import build_fault_events
from faultboard.sources.schemas import ALARM_CHANGES, ALARMS, PRESS_FILES
from faultboard.sources.tables import read_table

BY_WINDOW_DATE = partition_by_date("fault_date", "window_start")
INCREMENTAL_COUNTS_SCHEMA = (
    f"{HOURLY_COUNTS_SCHEMA}, first_load date, last_load date, "
    "by_load array<struct<load: date, fail_count: bigint>>"
)
ALARM_GROUP_KEYS = [*LINE_HOUR_KEYS, "station_name", "parameter_name"]


def hourly_counts_incremental(
    spark: SparkSession,
    tables: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Add daily loads to the stored hourly counts, updating past hours for late-arriving rows.

    A load is all rows ingested on one UTC date. Loads from ``first_day`` to ``last_day`` (all by
    default) are applied in turn, each rewriting only the date partitions it affects. Counts track
    each load's contribution, so reapplying a load that has grown replaces its previous one.
    """
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        INCREMENTAL_COUNTS_SCHEMA,
        BY_WINDOW_DATE,
    )
    sources = {
        source.name: read_table(spark, tables, source)
        for source in (ALARMS, PRESS_FILES)
    }
    if loads := find_pending_loads(table, sources, first_day, last_day):
        events = with_report_hour(
            build_fault_events(*sources.values()).filter(is_in_loads(loads)), "fault_at"
        )
        events_with_load = events.withColumn("load", F.col("ingested_at").cast("date"))
        counts = materialize(
            sum_counts(events_with_load, *LINE_HOUR_KEYS, *FAULT_KEYS, "load")
        )
        partition_dates = F.collect_set(BY_WINDOW_DATE.value()).cast("array<string>")
        partitions_by_load = dict(
            counts.groupBy(F.col("load").cast("string")).agg(partition_dates).collect()
        )
        contributions = _stage_load_contributions(
            table.read(chain(*partitions_by_load.values())), counts
        )
        applied_loads = []
        for load_date, progress in loads.items():
            applied_loads.append(date.fromisoformat(load_date))
            affected_partitions = partitions_by_load.get(load_date, [])
            updated = _apply_load_contributions(
                contributions.filter(F.col("fault_date").isin(affected_partitions)),
                applied_loads,
            )
            table.publish(table.stage_arranged(updated), affected_partitions, progress)
    return table.read().drop("by_load")


def _stage_load_contributions(
    stored_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Stage each count's ``stored`` and ``arrived`` contributions, partitioned by ``fault_date``.

    One staged row is enough to derive a count after any load, so applying a load needs no shuffle.
    Range partitioning keeps a date's rows together but spreads a skewed date or hour across tasks.
    """
    spark = new_counts.sparkSession
    keys = ["window_start", "line_name", *FAULT_KEYS]
    incoming = new_counts.select(*keys, F.struct("load", "fail_count").alias("share"))
    contributions = (
        union_by_name(stored_counts.select(*keys, "by_load"), incoming)
        .repartitionByRange(*keys)
        .groupBy(*keys)
        .agg(
            F.flatten(F.collect_list("by_load")).alias("stored"),
            F.collect_list("share").alias("arrived"),
        )
        .withColumn("fault_date", BY_WINDOW_DATE.value().cast("string"))
    )
    path = f"{create_scratch_folder(spark)}/rows"
    write_clustered(contributions, path, "fault_date")
    return spark.read.schema(contributions.schema).parquet(path)


def _apply_load_contributions(
    contributions: DataFrame, applied_loads: list[date]
) -> DataFrame:
    """Recompute the counts, replacing stored contributions of ``applied_loads`` with new ones."""
    by_load = F.concat(
        F.filter("stored", lambda entry: ~entry["load"].isin(applied_loads)),
        F.filter("arrived", lambda entry: entry["load"].isin(applied_loads)),
    )
    total = F.aggregate(
        "by_load.fail_count", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    non_empty = contributions.withColumn("by_load", by_load).filter(
        F.size("by_load") > 0
    )
    return non_empty.withColumns(
        {
            "fail_count": total,
            "first_load": F.array_min("by_load.load"),
            "last_load": F.array_max("by_load.load"),
        }
    )


def hourly_counts_corrections(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Return the change log's corrections to the hourly alarm counts and apply them to a table.

    The first run stores the pre-change counts at ``output`` and then corrects them. Later runs
    update only the counts that still differ, so the job is idempotent.
    """
    alarms = read_table(spark, tables, ALARMS)
    changes = read_table(spark, tables, ALARM_CHANGES)
    counts = materialize(count_before_and_after_changes(alarms, changes))
    old_count = F.col("old_count")
    new_count = F.col("new_count")
    action = (
        F.when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
    )
    corrections = counts.filter(old_count != new_count).withColumn("action", action)

    initial_counts = counts.filter(old_count > 0).select(
        *ALARM_GROUP_KEYS, old_count.alias("fail_count")
    )
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        initial_counts.schema,
        BY_WINDOW_DATE,
    )
    if table.version:
        joined = table.read().join(counts, ALARM_GROUP_KEYS, "full").fillna(0)
        apply_corrections(
            table, materialize(joined.filter(F.col("fail_count") != new_count))
        )
    else:
        table.replace(initial_counts)
        apply_corrections(table, corrections)
    return corrections


def count_before_and_after_changes(alarms: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each group's urgent alarms before and after the changes in a single aggregation."""
    states = changes_to_states(changes)
    changed_ids = states.select("alarm_id", F.lit(True).alias("changed")).distinct()
    existing = (
        filter_urgent_alarms(get_latest_alarms(alarms))
        .join(changed_ids, "alarm_id", "left")
        .withColumns({"was": F.lit(True), "stays": F.col("changed").isNull()})
    )
    upserts = filter_urgent_alarms(deciding_states(states).filter(~F.col("deleted")))
    return (
        with_report_hour(
            union_by_name(existing, upserts.withColumn("stays", F.lit(True))),
            "activated_at",
        )
        .groupBy(*ALARM_GROUP_KEYS)
        .agg(
            F.count_if("was").alias("old_count"), F.count_if("stays").alias("new_count")
        )
    )


def apply_corrections(table: StoredTable, corrections: DataFrame) -> None:
    """Idempotently set each listed group to its ``new_count``, deleting groups that reach zero."""
    affected_partitions = table.partitions_of(corrections)
    unchanged = table.read(affected_partitions).join(
        corrections, ALARM_GROUP_KEYS, "left_anti"
    )
    corrected = corrections.select(
        *ALARM_GROUP_KEYS, F.col("new_count").alias("fail_count")
    )
    table.replace(
        unchanged.unionByName(corrected.filter(F.col("fail_count") > 0)),
        affected_partitions,
    )
