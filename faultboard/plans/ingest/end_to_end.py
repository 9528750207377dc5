"""End-to-end pipeline from raw messages, change log and press listing to the report archive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.numbers import to_wide_decimal
from faultboard.operators.changes import change_rejection_reason
from faultboard.operators.digest import (
    LINE_HOUR_KEYS,
    count_hourly_faults,
    build_sections,
    top_faults,
)
from faultboard.operators.rows import first_row_per_group, union_by_name
from faultboard.sinks.scratch import materialize, resolve_output_folder, scratch_scope
from faultboard.sinks.stored import (
    PartitionSpec,
    StoredTable,
    partition_by_date,
    save_table,
)
from faultboard.sources.faults import build_fault_events
from faultboard.sources.feed import VALID_STATUS, parse_messages
from faultboard.sources.schemas import (
    ALARM_CHANGES,
    ALARM_FEED,
    ALARMS,
    PRESS_FILES,
    SourceTable,
)
from faultboard.sources.tables import read_table

RECONCILIATION_SCHEMA = "input_table string, rows_read bigint, kept bigint, superseded bigint, quarantined bigint"


def raw_to_report_run(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Clean the raw alarms and press listing into tables, then archive their hourly digests.

    ``output`` holds the current ``alarms`` and ``press_files``, a ``quarantine`` for each, the
    row count reconciliation in ``account``, and the ``archive``. Each stage is published with a
    checksum of its input and skipped while that is unchanged. An interrupted job therefore resumes
    at its unfinished stages, and a rerun overwrites the dates whose reports have changed.
    """
    folder = resolve_output_folder(spark, output)
    alarm_table, press_table = (
        stage.run(spark, tables, folder) for stage in (ALARM_STAGE, PRESS_STAGE)
    )
    # Count every current path, even if its listing entry has no file name.
    press_files = press_table.read().withColumn("file_name", F.col("relative_path"))
    events = build_fault_events(alarm_table.read(), press_files).filter(
        F.col("fail_count") > 0
    )
    digests = build_sections(
        top_faults(count_hourly_faults(events), LINE_HOUR_KEYS), LINE_HOUR_KEYS
    )

    partition_spec = partition_by_date("report_date", "window_start")
    archive = StoredTable(spark, f"{folder}/archive", digests.schema, partition_spec)
    checksums = alarm_table.progress["input"] | press_table.progress["input"]
    if archive.progress.get("input") != checksums:
        with scratch_scope():
            _update_archive(archive, digests, {"input": checksums})
    return archive.read()


def _update_archive(archive: StoredTable, digests: DataFrame, progress: dict) -> None:
    """Add missing date partitions to the archive and overwrite those whose reports changed."""
    report_date = archive.layout.value().cast("string")
    archived_dates = archive.partitions
    # Only archived dates are compared, so the first run evaluates the digests just once.
    incoming = materialize(digests) if archived_dates else digests
    combined = union_by_name(
        incoming.filter(report_date.isin(archived_dates)).withColumn(
            "surplus", F.lit(1)
        ),
        archive.read().withColumn("surplus", F.lit(-1)),
    )
    diff = combined.groupBy(*digests.columns).agg(F.sum("surplus").alias("surplus"))
    changed_dates = archive.partitions_of(diff.filter(F.col("surplus") != 0))
    archive.replace(
        incoming.filter(
            report_date.isin(changed_dates) | ~report_date.isin(archived_dates)
        ),
        changed_dates,
        progress,
    )


@dataclass(frozen=True)
class CleaningStage:
    """Deduplicates input tables to one current row per ``key``, using the first input's schema.

    ``candidates`` unions the inputs, which carry their ``input_table``, and adds a ``reason`` for
    invalid rows and a ``withdraws`` flag for deletes. The highest ``precedence`` values win.
    """

    name: str
    inputs: Sequence[SourceTable]
    candidates: Callable[..., DataFrame]
    key: str
    precedence: Sequence[str]
    layout: PartitionSpec

    def run(self, spark: SparkSession, tables: str, folder: str) -> StoredTable:
        """Bring the stage's tables up to date; the current rows are published last."""
        inputs = {table.name: read_table(spark, tables, table) for table in self.inputs}
        checksums = {name: _compute_checksum(df) for name, df in inputs.items()}
        target = StoredTable(
            spark, f"{folder}/{self.name}", self.inputs[0].schema, self.layout
        )
        if target.progress.get("input") == checksums:
            return target
        with scratch_scope():
            tagged_inputs = (
                df.withColumn("input_table", F.lit(name)) for name, df in inputs.items()
            )
            candidates = self.candidates(*tagged_inputs)
            is_valid = F.col("reason").isNull()
            invalid, quarantined_counts = self._tallied(candidates.filter(~is_valid))
            invalid = materialize(invalid)
            deduplicated, kept_counts = self._tallied(
                self._deciding_rows(candidates.filter(is_valid))
            )
            staged = target.stage_arranged(deduplicated.filter(~F.col("withdraws")))
            save_table(
                invalid.distinct().drop("withdraws"), f"{folder}/quarantine/{self.name}"
            )

            partition_spec = PartitionSpec("input", "input_table")
            reconciliation = StoredTable(
                spark, f"{folder}/account", RECONCILIATION_SCHEMA, partition_spec
            )
            reconciliation_rows = (
                _build_reconciliation_row(
                    spark,
                    name,
                    row_count,
                    kept_counts.get[name],
                    quarantined_counts.get[name],
                )
                for name, (row_count, _) in checksums.items()
            )
            reconciliation.replace(union_by_name(*reconciliation_rows), inputs)
            target.publish(staged, target.partitions, {"input": checksums})
        return target

    def _deciding_rows(self, valid: DataFrame) -> DataFrame:
        """Return the highest-precedence row per key, deletes included, rebalanced by partition."""
        order = [F.desc_nulls_last(name) for name in self.precedence]
        deduplicated = first_row_per_group(valid, [self.key], order)
        return deduplicated.select("*", self.layout.value()).hint(
            "rebalance", self.layout.name
        )

    def _tallied(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Return ``df`` and an observation of its row count per input table, available after a write.

        Write the result without another shuffle: retried tasks are counted exactly once only in
        the final stage of a Spark job.
        """
        observation = Observation()
        input_table = F.col("input_table")
        counts = (
            F.count_if(input_table == table.name).alias(table.name)
            for table in self.inputs
        )
        return df.observe(observation, *counts), observation


def _compute_checksum(df: DataFrame) -> list[int]:
    """Return the row count and the sum of the row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(F.count("*"), F.sum(to_wide_decimal(row_hash))).first()
    return [row_count, int(hash_sum or 0)]


def _build_reconciliation_row(
    spark: SparkSession, table_name: str, rows_read: int, kept: int, quarantined: int
) -> DataFrame:
    """Build one input's row counts. Winning deletes count as kept, duplicates as superseded."""
    return spark.range(1, numPartitions=1).select(
        F.lit(table_name).alias("input_table"),
        F.lit(rows_read).alias("rows_read"),
        F.lit(kept).alias("kept"),
        F.lit(rows_read - kept - quarantined).alias("superseded"),
        F.lit(quarantined).alias("quarantined"),
    )


def _build_alarm_candidates(
    alarms: DataFrame, feed: DataFrame, changes: DataFrame
) -> DataFrame:
    reason = F.nullif(F.col("status"), F.lit(VALID_STATUS))
    invalid_payload = F.when(reason.isNotNull(), F.col("payload"))
    messages = parse_messages(feed).withColumns(
        {"reason": reason, "payload": invalid_payload}
    )
    candidates = union_by_name(
        alarms.withColumn("stored_at", F.col("ingested_at")),
        materialize(messages.drop("status")),
        changes.withColumn("reason", change_rejection_reason()),
    )
    return candidates.withColumn("withdraws", F.col("op").eqNullSafe("delete"))


def _build_press_candidates(listing: DataFrame) -> DataFrame:
    path = F.col("relative_path")
    return listing.withColumns(
        {
            "relative_path": F.replace(path, F.lit("\\"), F.lit("/")),
            "reason": F.when(path.isNull(), "no_path"),
            "withdraws": F.lit(False),
        }
    )


# Precedence, highest first: change log entry, stored alarm, feed message.
ALARM_STAGE = CleaningStage(
    name="alarms",
    inputs=(ALARMS, ALARM_FEED, ALARM_CHANGES),
    candidates=_build_alarm_candidates,
    key="alarm_id",
    precedence=("change_id", "stored_at", "message_id"),
    layout=partition_by_date("alarm_date", "activated_at"),
)
PRESS_STAGE = CleaningStage(
    name="press_files",
    inputs=(PRESS_FILES,),
    candidates=_build_press_candidates,
    key="relative_path",
    precedence=("last_modified_at", "file_id"),
    layout=partition_by_date("file_date", "last_modified_at"),
)
