"""Merge the change log into the stored alarm table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.operators.changes import (
    STATE_SCHEMA,
    change_rejection_reason,
    changes_to_states,
    deciding_states,
    alarms_to_states,
)
from faultboard.operators.rows import filter_not_null
from faultboard.sinks.loads import BY_ARRIVAL_DATE, quarantine, upsert_by_id
from faultboard.sinks.scratch import resolve_output_folder
from faultboard.sinks.stored import StoredTable
from faultboard.sources.schemas import ALARM_CHANGES, ALARMS
from faultboard.sources.tables import read_table


def alarm_changes_merge(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to ``output/alarms`` and return the current alarms.

    Changes with no alarm ID or an unknown operation go to ``output/quarantine``.
    """
    return merge_changes(
        read_table(spark, tables, ALARMS),
        read_table(spark, tables, ALARM_CHANGES),
        resolve_output_folder(spark, output),
    )


def merge_changes(alarms: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Merge one batch of changes, initialising the table from ``alarms`` if it does not exist.

    The highest ``change_id`` per alarm wins, so batches can be replayed or arrive out of order.
    """
    table = StoredTable(
        changes.sparkSession, f"{folder}/alarms", STATE_SCHEMA, BY_ARRIVAL_DATE
    )
    if not table.version:
        table.replace(alarms_to_states(alarms))
    invalid = filter_not_null(
        changes.withColumn("reason", change_rejection_reason()), "reason"
    )
    quarantine(invalid, f"{folder}/quarantine", "change_id")
    upsert_by_id(table, changes_to_states(changes), "alarm_id", deciding_states)
    return table.read().filter(~F.col("deleted")).drop("ingested_at", "deleted")
