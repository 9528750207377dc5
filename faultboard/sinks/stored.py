"""Parquet tables with atomic, idempotent updates.

Spark cannot overwrite Parquet that it is reading, and an interrupted partition overwrite leaves a
mix of old and new data. Every write therefore goes to a staging directory and is committed by a
small version file that records the current directories and the job's progress. Only then are the
new directories moved in and the superseded ones moved out, so any Parquet reader sees each row
once::

    archive/report_date=2024-03-05/write=7f3a.../part-0000.parquet
    archive/_versions/0000000002.json
    archive/_superseded/report_date=2024-03-05/write=19c4.../part-0000.parquet

If a job stops during those moves, they are completed the next time the table is opened.
A table supports one writer at a time; a concurrent writer fails when it tries to commit.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultboard.sinks.files import HadoopFolder, generate_unique_name

STAGING_DIR = "_staged"
SUPERSEDED_DIR = "_superseded"

# Number of its own previous versions that a writer retains before deleting the oldest.
VERSIONS_KEPT = 20

# A partition is compacted once appends have spread it over more than this many directories.
MAX_APPENDS = 50

# Maximum concurrent partition writers per task; beyond this, Spark falls back to sorting.
MAX_OPEN_FILES = 16
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column name and the SQL expression that computes its value."""

    name: str
    expression: str

    def value(self) -> Column:
        """Return the partition expression, aliased to the partition column name."""
        return F.expr(self.expression).alias(self.name)


UNPARTITIONED = PartitionSpec("part", "'all'")


def partition_by_date(name: str, time: str) -> PartitionSpec:
    """Partition by the UTC date of a timestamp column, with a separate partition for nulls."""
    return PartitionSpec(name, f"CAST({time} AS DATE)")


class StoredTable:
    """A partitioned table that also checkpoints the progress of the job maintaining it.

    Every update accepts ``progress``, a mapping of entries committed atomically with the data.
    Setting an entry to ``None`` removes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: PartitionSpec = UNPARTITIONED,
    ):
        self.spark = spark
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.layout = layout
        self._folder = HadoopFolder(spark, path)
        state = _read_current_state(self._folder)
        self.version: int = state.get("version", 0)
        self.progress: dict = state.get("progress", {})
        self._current: dict[str, list[str]] = state.get("partitions", {})
        self._written_here: set[str] = set()
        self._retired: deque[set[str]] = deque()
        if "stage" in state and self._folder.has(state["stage"]):
            self._show(state)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using its stored schema and partition spec."""
        state = _read_current_state(HadoopFolder(spark, path))
        if not state:
            raise FileNotFoundError(f"no stored table at {path}")
        return cls(
            spark,
            path,
            StructType.fromJson(state["schema"]),
            PartitionSpec(*state["layout"]),
        )

    @property
    def partitions(self) -> list[str]:
        """The sorted values of the non-empty partitions."""
        return sorted(self._current)

    def has_made(self, progress: Mapping) -> bool:
        """Return whether all the given progress entries have been committed."""
        return all(self.progress.get(key) == value for key, value in progress.items())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as sorted strings."""
        values_df = df.select(self.layout.value()).distinct()
        names_df = values_df.select(F.col(self.layout.name).cast("string")).fillna(
            NULL_PARTITION
        )
        return sorted(name for (name,) in names_df.collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table or the given partitions; consume the result before they are replaced."""
        selected = self.partitions if partitions is None else sorted(set(partitions))
        paths = [
            self._folder / name
            for value in selected
            for name in self._current.get(value, [])
        ]
        if paths:
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_columns).limit(0)

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace(df, [], progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``.

        Rows that belong to other partitions are appended. A partition is compacted once it has
        more than ``MAX_APPENDS`` directories.
        """
        replaced = set(self._current if partitions is None else partitions)
        retained = {
            value: names
            for value, names in self._current.items()
            if value not in replaced
        }
        self._publish(retained, self._stage(df), progress)
        fragmented = [
            value for value, names in self._current.items() if len(names) > MAX_APPENDS
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partitions: Sequence[str] | None = None,
        progress: Mapping | None = None,
    ) -> None:
        """Upsert ``df``, using ``combine`` to reduce existing and new rows to one per key.

        Only ``partitions`` are read and rewritten; the default is the partitions of ``df``.
        """
        affected_partitions = (
            self.partitions_of(df) if partitions is None else partitions
        )
        union_df = self.read(affected_partitions).unionByName(
            df.select(*self.schema.names)
        )
        self.replace(combine(union_df), affected_partitions, progress)

    def stage_arranged(self, df: DataFrame) -> str:
        """Stage rows that are already clustered by partition, without another shuffle or sort.

        The rows are not visible to readers until the returned path is passed to ``publish``.
        """
        stage = f"{STAGING_DIR}/write={generate_unique_name()}"
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        typed_df = df.select(*columns, self.layout.value())
        write_clustered(typed_df, self._folder / stage, self.layout.name)
        return stage

    def publish(
        self, stage: str, partitions: Iterable[str], progress: Mapping | None = None
    ) -> None:
        """Commit a staged write, overwriting the given partitions."""
        replaced = set(partitions)
        retained = {
            value: names
            for value, names in self._current.items()
            if value not in replaced
        }
        self._publish(retained, stage, progress)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions or interrupted runs, for a retention policy."""
        patterns = f"{SUPERSEDED_DIR}/*/*", f"{STAGING_DIR}/*"
        return [
            self._folder / name
            for pattern in patterns
            for name in self._folder.find(pattern)
        ]

    def _stage(self, df: DataFrame) -> str:
        stage = f"{STAGING_DIR}/write={generate_unique_name()}"
        columns = (F.col(field.name).cast(field.dataType) for field in self.schema)
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        partition_cols = () if self.layout == UNPARTITIONED else (self.layout.name,)
        rebalanced_df = df.select(*columns, self.layout.value()).hint(
            "rebalance", *partition_cols
        )
        rebalanced_df.write.parquet(self._folder / stage, partitionBy=self.layout.name)
        return stage

    def _staged_folders(self, stage: str) -> dict[str, str]:
        """Map each staged partition directory to its destination path in the table."""
        staged_dirs = self._folder.find(f"{stage}/{self.layout.name}=*")
        return {name: "{2}/{1}".format(*name.split("/")) for name in staged_dirs}

    def _publish(
        self, retained: Mapping[str, list[str]], stage: str, progress: Mapping | None
    ) -> None:
        partitions = {value: list(names) for value, names in retained.items()}
        new_dirs = self._staged_folders(stage).values()
        for name in new_dirs:
            value = name.split("/")[0].removeprefix(f"{self.layout.name}=")
            partitions.setdefault(value, []).append(name)
        merged_progress = {**self.progress, **(progress or {})}
        superseded = _get_referenced_names(self._current) - _get_referenced_names(
            partitions
        )
        state = {
            "version": self.version + 1,
            "schema": self.schema.jsonValue(),
            "layout": [self.layout.name, self.layout.expression],
            "partitions": partitions,
            "stage": stage,
            "superseded": sorted(superseded),
            "progress": {
                key: value
                for key, value in merged_progress.items()
                if value is not None
            },
        }
        if _get_latest_version(self._folder) != self.version:
            raise RuntimeError(f"another writer has changed {self._folder.path}")
        self._folder.write_text(_version_file_path(self.version + 1), json.dumps(state))
        self._show(state)
        self._folder.discard(stage)

        owned_version_files = {_version_file_path(self.version)} & self._written_here
        owned_dirs = superseded & self._written_here
        self._written_here -= owned_version_files | owned_dirs
        self._written_here |= {_version_file_path(self.version + 1), *new_dirs}
        self.version += 1
        self.progress, self._current = state["progress"], partitions
        self._retire(
            owned_version_files | {f"{SUPERSEDED_DIR}/{name}" for name in owned_dirs}
        )

    def _show(self, state: Mapping) -> None:
        """Move directories to match a committed version, skipping moves already completed."""
        superseded_moves = {
            name: f"{SUPERSEDED_DIR}/{name}" for name in state["superseded"]
        }
        for source, destination in (
            superseded_moves | self._staged_folders(state["stage"])
        ).items():
            try:
                self._folder.move(source, destination)
            except (OSError, Py4JJavaError):
                if self._folder.has(source):
                    raise

    def _retire(self, owned_paths: set[str]) -> None:
        """Expire this writer's own old versions so they do not accumulate in a long-running job."""
        self._retired.append(owned_paths)
        if len(self._retired) > VERSIONS_KEPT:
            for name in self._retired.popleft():
                self._folder.discard(name)


def write_clustered(df: DataFrame, path: str, folder_per: str) -> None:
    """Write rows already clustered by ``folder_per``, partitioned by it and without a sort."""
    conf = df.sparkSession.conf
    previous_limit = conf.get(MAX_OPEN_FILES_KEY)
    conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)
    try:
        df.write.parquet(path, partitionBy=folder_per)
    finally:
        conf.set(MAX_OPEN_FILES_KEY, previous_limit)


def save_table(
    df: DataFrame, path: str, layout: PartitionSpec = UNPARTITIONED
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from it."""
    table = StoredTable(df.sparkSession, path, df.schema, layout)
    table.replace(df)
    return table.read()


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the stored table at ``path``."""
    return StoredTable.open(spark, path).read()


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _get_latest_version(folder: HadoopFolder) -> int:
    name = folder.find_last("_versions/[0-9]*.json")
    return int(name.removesuffix(".json")) if name else 0


def _read_current_state(folder: HadoopFolder) -> dict:
    latest_version = _get_latest_version(folder)
    return (
        json.loads(folder.read_text(_version_file_path(latest_version)))
        if latest_version
        else {}
    )


def _get_referenced_names(partitions: Mapping[str, list[str]]) -> set[str]:
    return {name for names in partitions.values() for name in names}
