"""Helpers for unions, null filtering and ranking rows within groups."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def with_hashed_window(df: DataFrame, *keys: str) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with a hash of ``keys``, and a window partitioned by the hash, then ``keys``.

    A sort compares its first column much faster than the others, and line names have low
    cardinality. With many small groups, leading with the hash makes the window's sort much cheaper.
    """
    return df.withColumn("_hash", F.hash(*keys)), Window.partitionBy("_hash", *keys)


def position(keys: Sequence[str], order: SortOrder) -> Column:
    """Return the 1-based row number per group. Each group goes to one task, so it must be small."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``row_no``.

    Spark also applies the limit before the shuffle, so groups can be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)
    return top_rows.withColumn("row_no", F.col("row_no").cast("long"))


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. Groups can be of any size."""
    return top_n_per_group(df, keys, order, 1).drop("row_no")
