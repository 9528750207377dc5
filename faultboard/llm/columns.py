"""Helpers for adding computed columns to a text DataFrame while preserving its existing columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BatchFunction = Callable[[pa.Array], pa.Array]

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 1 << 21


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes. This does not affect results.

    By default a batch holds tens of megabytes of text. Together with its results, it takes up
    several times that much off-heap memory, which is scarce on executors.
    """
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > MAX_ARROW_BATCH_BYTES
    ):
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_ARROW_BATCH_BYTES)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def map_batches_with_init(
    init_fn: Callable[[], BatchFunction], column: Column, return_type: str
) -> Column:
    """Apply a function, created once per task by ``init_fn``, to Arrow batches of ``column``."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or init_fn()
            yield batch_fn(batch)
        # The worker outlives the task and may sit idle, so release the memory Arrow would retain.
        del batch_fn
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops Spark from inlining it into a
    # downstream filter, which would evaluate it twice.
    return F.arrow_udf(map_batches, return_type).asNondeterministic()(column)


def by_batch(batch_fn: BatchFunction, column: Column, return_type: str) -> Column:
    """Apply a function that needs no initialization to Arrow batches of ``column``."""
    return map_batches_with_init(lambda: batch_fn, column, return_type)


def unique_column_name(df: DataFrame, *reserved_names: str) -> str:
    """Return a column name that is not in ``df`` or ``reserved_names``, ignoring case."""
    used_names = {column.lower() for column in (*df.columns, *reserved_names)}
    name = "_spare"
    while name in used_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` to ``df`` as columns, replacing any with the same names."""
    temp_col = unique_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)
