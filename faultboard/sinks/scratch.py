"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faultboard.sinks.files import HadoopFolder, generate_unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultboard-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when its ``scratch_scope`` (or else the application) exits."""
    root = HadoopFolder(spark, get_checkpoint_folder(spark))
    name = f"faultboard-{generate_unique_name()}"
    root.create(name)
    if scope := _current_scope.get():
        scope.callback(root.discard, name)
    else:
        root.discard_on_exit(name)
    return root / name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit, so that streaming jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if given, otherwise a new scratch folder."""
    return str(output_path) if output_path else create_scratch_folder(spark)


def materialize(rows: DataFrame, folder_per: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, truncating the lineage.

    Unlike a cache or an RDD checkpoint, Parquet allows column pruning and gives the planner
    accurate size statistics, so a join broadcasts the result only if it really is small. If set,
    ``folder_per`` is the partition column, and filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    output_df = rows.hint("rebalance", folder_per) if folder_per else rows
    output_df.write.parquet(path, partitionBy=folder_per)
    return spark.read.schema(rows.schema).parquet(path)
