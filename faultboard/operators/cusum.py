"""Cumulative sum (CUSUM) control charts (Page, 1954) over series of any length.

A sum that resets at zero is sequential, but any sequence of steps composes into a single update
that maps s to max(floor, s + total). Each series is therefore range-partitioned into blocks, each
block is reduced to those two values, and a prefix scan over them gives each block's initial sum.
"""

from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultboard.sinks.scratch import materialize


def find_excursions(
    steps_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], limit: float
) -> DataFrame:
    """Find runs of rows where a key's CUSUM of ``step`` stays positive and peaks above ``limit``.

    The sum starts at 0 and never falls below it. Each run reports the ``order_cols`` values of its
    ``first`` row, its first row above the limit (``alerted``) and its ``last`` row, plus its row
    count (``rows``) and ``peak``. ``keys`` must be non-null, and ``order_cols`` must uniquely
    identify a row within each key.
    """
    cusum_df = _with_cusum(steps_df, keys, order_cols)
    sort_key = F.struct(*order_cols)
    level = F.col("level")
    block_keys = [*keys, "block"]
    segments_df = (
        cusum_df.where(level > 0)
        .groupBy(*block_keys, "resets")
        .agg(
            F.min(sort_key).alias("first"),
            F.min(F.when(level > limit, sort_key)).alias("alerted"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("rows"),
            F.max(level).alias("peak"),
            F.max((F.col("resets") == 0) & (F.col("carried") > 0)).alias("goes_on"),
            F.max("ends_block").alias("ends_block"),
        )
    )
    # Only segments that exceed the limit or touch a block boundary need to be merged per key.
    candidates_df = segments_df.where(
        (F.col("peak") > limit) | F.col("goes_on") | F.col("ends_block")
    )
    segment_window = Window.partitionBy(*keys).orderBy("block", "resets")
    return (
        candidates_df.withColumn(
            "run", F.count_if(~F.col("goes_on")).over(segment_window)
        )
        .groupBy(*keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.min("alerted").alias("alerted"),
            F.max("last").alias("last"),
            F.sum("rows").alias("rows"),
            F.max("peak").alias("peak"),
        )
        .where(F.col("peak") > limit)
        .drop("run")
    )


def _with_cusum(
    steps_df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's CUSUM (``level``) and the running count of ``resets`` within its ``block``."""
    block_keys = [*keys, "block"]
    # Range boundaries are sampled, so materialize the blocks to keep both passes consistent.
    partitioned_df = steps_df.select(*keys, *order_cols, "step").repartitionByRange(
        *keys, *order_cols
    )
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))

    # Nested so that they are pickled by value and executors do not need this package installed.
    def compute_levels(pdf: pd.DataFrame, initial: float) -> list[float]:
        sums = accumulate(
            pdf["step"].tolist(),
            lambda acc, step: max(0.0, acc + step),
            initial=initial,
        )
        return list(sums)[1:]

    def summarise_block(pdf: pd.DataFrame) -> pd.DataFrame:
        floor = compute_levels(pdf.sort_values(list(order_cols)), 0.0)[-1]
        return pdf[block_keys].head(1).assign(floor=floor, total=pdf["step"].sum())

    def compute_initial_levels(summaries_pdf: pd.DataFrame) -> pd.DataFrame:
        summaries_pdf = summaries_pdf.sort_values("block")
        updates = zip(summaries_pdf["floor"], summaries_pdf["total"])
        initial_levels = accumulate(
            updates, lambda acc, update: max(update[0], acc + update[1]), initial=0.0
        )
        return summaries_pdf[block_keys].assign(carried=list(initial_levels)[:-1])

    def compute_block_cusum(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(list(order_cols), ignore_index=True)
        level = pd.Series(compute_levels(pdf, pdf["carried"][0]))
        is_last = pdf.index == len(pdf) - 1
        return pdf.assign(level=level, resets=(level == 0).cumsum(), ends_block=is_last)

    key_ddl = blocks_df.select(*block_keys).schema.toDDL()
    summary_ddl = "floor double, total double"
    summaries_df = blocks_df.groupBy(*block_keys).applyInPandas(
        summarise_block, f"{key_ddl}, {summary_ddl}"
    )
    initial_levels_df = summaries_df.groupBy(*keys).applyInPandas(
        compute_initial_levels, f"{key_ddl}, carried double"
    )
    seeded_df = blocks_df.join(materialize(initial_levels_df), block_keys)
    cusum_ddl = "level double, resets long, ends_block boolean"
    return seeded_df.groupBy(*block_keys).applyInPandas(
        compute_block_cusum, f"{seeded_df.schema.toDDL()}, {cusum_ddl}"
    )
