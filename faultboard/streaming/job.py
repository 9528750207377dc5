"""Base class and helpers for starting, resuming and replaying streaming jobs."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faultboard.functions.clock import (
    EPOCH,
    interval_literal,
    epoch_hours,
    timestamp_literal,
)
from faultboard.sinks.files import HadoopFolder
from faultboard.sinks.scratch import materialize, resolve_output_folder, scratch_scope
from faultboard.sinks.stored import UNPARTITIONED, PartitionSpec, StoredTable
from faultboard.sources.schemas import SourceTable
from faultboard.sources.tables import read_stream, read_table

SOURCE_METADATA_FILE = "source.txt"
BATCH_BOUNDARIES_FILE = "cuts.json"

# These limit the work lost to an interruption: the maximum number of files per micro-batch, and
# the default number of batches that a replay splits each micro-batch into.
MAX_FILES_PER_TRIGGER = 1000
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Batch:
    """An arrival-time slice of a micro-batch, identified by (micro-batch ID, slice index).

    After a restart, the batches of the last micro-batch are redelivered with the same positions.
    """

    rows: DataFrame
    position: tuple[int, int]

    @property
    def progress(self) -> dict:
        """The progress metadata to commit with a table's update for this batch."""
        return {"position": list(self.position)}

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has not yet been committed to ``table``."""
        return tuple(table.progress.get("position", ())) < self.position


def group_by_arrival_hour(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and the hour of ``ingested_at``, which is needed to split batches."""
    arrival_hour = timestamp_literal(EPOCH) + epoch_hours(
        F.col("ingested_at")
    ) * interval_literal(hours=1)
    return df.groupBy(*keys, arrival_hour.alias("ingested_at"))


class StreamJob(ABC):
    """An exactly-once streaming job from the plant tables to stored tables under ``output``.

    Source tables are read in place, and only Spark's checkpoint determines which files are new.
    To recover safely from a failure between table commits, a job with several tables must either
    commit last the table it computes the others' changes from, or derive the others entirely
    from that table.
    """

    sources: Sequence[SourceTable]

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = HadoopFolder(spark, resolve_output_folder(spark, output))

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Combine the source streams into a single stream with an ``ingested_at`` column."""

    def reduce(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate a micro-batch, keeping ``ingested_at``. Its files are scanned only here."""
        return df

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Apply a batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def prepare(self, tables: str) -> None:
        """Hook called before the stream starts or resumes."""

    def table(
        self,
        name: str,
        schema: StructType | str,
        partition_spec: PartitionSpec = UNPARTITIONED,
    ) -> StoredTable:
        """Return the stored table ``name`` under the job's output folder."""
        return StoredTable(self.spark, self.output / name, schema, partition_spec)

    def follow(
        self,
        tables: str,
        every: str | None = None,
        files_per_read: int = MAX_FILES_PER_TRIGGER,
        batches: int = 1,
    ) -> StreamingQuery:
        """Start or resume the query on append-only source tables, reading the oldest files first.

        Each micro-batch is split into at most ``batches`` batches, applied in arrival order. If
        ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running; otherwise
        it stops once all available data is processed.
        """
        if batches < 1:
            raise ValueError("a stream needs at least one batch")
        # Validate the schemas first, because a stream would read a missing column as nulls.
        for source in self.sources:
            read_table(self.spark, tables, source)
        self._bind_to(str(tables))
        self.prepare(tables)
        streams = (
            read_stream(self.spark, tables, source_table, files_per_read)
            for source_table in self.sources
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.select(*streams)
            .writeStream.foreachBatch(
                lambda df, batch_id: self._take(df, batch_id, batches)
            )
            .option("checkpointLocation", self.output / "checkpoint")
            .trigger(**trigger)
            .start()
        )

    def replay(self, tables: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Process all source data that has not been processed yet and return the result."""
        self.follow(tables, batches=batches).awaitTermination()
        return self.result()

    def _bind_to(self, tables: str) -> None:
        """Record the source path on the first run and reject a different one afterwards.

        The checkpoint tracks files by path, so it would reprocess the same rows from another path.
        """
        if not self.output.has(SOURCE_METADATA_FILE):
            self.output.write_text(SOURCE_METADATA_FILE, tables)
        elif (recorded_source := self.output.read_text(SOURCE_METADATA_FILE)) != tables:
            raise ValueError(
                f"{self.output.path} is fed from {recorded_source}; choose another output"
            )

    def _take(self, df: DataFrame, batch_id: int, batches: int) -> None:
        with scratch_scope():
            reduced = materialize(self.reduce(df))
            time_ranges = pairwise(
                [None, *self._cuts(reduced, batch_id, batches), None]
            )
            for index, time_range in enumerate(time_ranges):
                self.apply(
                    Batch(
                        reduced.filter(_arrived_between(*time_range)), (batch_id, index)
                    )
                )

    def _cuts(self, df: DataFrame, batch_id: int, batches: int) -> list[datetime]:
        """Return a micro-batch's split boundaries, persisted so that a restart reuses them."""
        saved_state = (
            json.loads(self.output.read_text(BATCH_BOUNDARIES_FILE))
            if self.output.has(BATCH_BOUNDARIES_FILE)
            else {}
        )
        if saved_state.get("number") == batch_id:
            return list(map(datetime.fromisoformat, saved_state["cuts"]))
        boundaries = []
        if batches > 1:
            earliest, latest = df.agg(
                F.min("ingested_at"), F.max("ingested_at")
            ).first()
            if earliest != latest:
                boundaries = [
                    earliest + (latest - earliest) / batches * step
                    for step in range(1, batches)
                ]
        new_state = {"number": batch_id, "cuts": list(map(str, boundaries))}
        self.output.write_text(
            BATCH_BOUNDARIES_FILE, json.dumps(new_state), replace=True
        )
        return boundaries


def _arrived_between(start: datetime | None, end: datetime | None) -> Column:
    """Match rows with ``ingested_at`` in ``(start, end]``; the first range also includes nulls."""
    ingested_at = F.col("ingested_at")
    within_upper_bound = ingested_at <= timestamp_literal(end) if end else F.lit(True)
    return (
        within_upper_bound & (ingested_at > timestamp_literal(start))
        if start
        else within_upper_bound | ingested_at.isNull()
    )
