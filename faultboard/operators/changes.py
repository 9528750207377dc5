"""Derive current alarm state from redeliveries and CDC upserts and deletes.

A state row holds an alarm's values, the ``last_change_id`` that set them and a ``deleted`` flag.
Deleted rows are kept as tombstones, so a late-arriving older change cannot restore the alarm.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultboard.operators.rows import first_row_per_group
from faultboard.sources.schemas import ALARMS

STATE_SCHEMA = (
    StructType([*ALARMS.schema]).add("last_change_id", "long").add("deleted", "boolean")
)


def get_latest_alarms(alarms_df: DataFrame) -> DataFrame:
    """Deduplicate alarms, keeping the most recently ingested row for each ``alarm_id``."""
    return first_row_per_group(alarms_df, ["alarm_id"], [F.desc("ingested_at")])


def change_rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    is_known_op = F.coalesce(F.col("op").isin("upsert", "delete"), F.lit(False))
    return F.when(F.col("alarm_id").isNull(), "no_alarm_id").when(
        ~is_known_op, "unknown_op"
    )


def alarms_to_states(alarms_df: DataFrame) -> DataFrame:
    """Build the initial state row for each alarm, before any changes are applied."""
    return get_latest_alarms(alarms_df).withColumns(
        {"last_change_id": F.lit(None).cast("long"), "deleted": F.lit(False)}
    )


def changes_to_states(changes_df: DataFrame) -> DataFrame:
    """Convert each valid change to a state row."""
    return changes_df.filter(change_rejection_reason().isNull()).select(
        *ALARMS.schema.names,
        F.col("change_id").alias("last_change_id"),
        (F.col("op") == "delete").alias("deleted"),
    )


def deciding_states(states: DataFrame) -> DataFrame:
    """Return each alarm's state with the highest change id, regardless of arrival order."""
    return first_row_per_group(
        states, ["alarm_id"], [F.desc_nulls_last("last_change_id")]
    )
