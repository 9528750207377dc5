"""Ingest gateway messages into the typed alarm table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.operators.rows import union_by_name
from faultboard.sinks.loads import append_new_rows, quarantine
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import StoredTable, partition_by_date
from faultboard.sources.feed import ALARM_COLUMNS, VALID_STATUS, parse_messages
from faultboard.sources.schemas import ALARM_FEED, ALARMS
from faultboard.sources.tables import read_table


def alarm_feed_ingest(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Load the raw alarm feed, quarantine invalid messages and return each message's status.

    Valid messages go to ``output/alarms`` with the alarm table's schema. Invalid ones go to
    ``output/quarantine`` with their payload and status. Loading a message is idempotent.
    """
    return load_messages(
        read_table(spark, tables, ALARM_FEED), resolve_output_folder(spark, output)
    )


def load_messages(feed: DataFrame, folder: str) -> DataFrame:
    """Store one batch of messages and return the status of every message loaded so far."""
    is_valid = F.col("status") == VALID_STATUS
    parsed = materialize(
        parse_messages(feed.distinct()).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
    )
    valid = (
        parsed.filter(is_valid)
        .withColumn("cleared_at", F.lit(None).cast("timestamp_ntz"))
        .select("message_id", *ALARMS.schema.names)
    )
    partition_spec = partition_by_date("alarm_date", "activated_at")
    alarm_table = StoredTable(
        feed.sparkSession, f"{folder}/alarms", valid.schema, partition_spec
    )
    append_new_rows(alarm_table, valid, "message_id")
    invalid = parsed.filter(~is_valid).select(*feed.columns, "status")
    quarantined = quarantine(invalid, f"{folder}/quarantine", "message_id")
    statuses = union_by_name(
        alarm_table.read().withColumn("status", F.lit(VALID_STATUS)), quarantined
    )
    return statuses.select("message_id", "status", *ALARM_COLUMNS)
