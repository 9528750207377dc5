"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch with c counters has an error of at most 2/c of the rows: here 10% of the threshold.
COUNTERS_PER_VALUE = 20

# Per-task sketches are first merged in this many groups, so that no single task merges them all.
NUM_MERGE_GROUPS = 256


def merge_group_id() -> Column:
    """Return the group id used for the first stage of merging a task's sketches."""
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")


def find_frequent_values(df: DataFrame, value_col: Column, one_in: int) -> DataFrame:
    """Find each ``value`` in at least 1/``one_in`` of rows, with ``approx_count`` and ``total_rows``.

    Slightly rarer values may be included, but none below half that frequency. Only sketches are
    shuffled, regardless of cardinality.
    """
    num_counters = F.lit(COUNTERS_PER_VALUE * one_in)
    sketch = F.call_function("approx_top_k_accumulate", "value", num_counters)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", num_counters)
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * one_in))
    return (
        df.select(value_col.alias("value"), merge_group_id())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(F.inline(top_k).alias("value", "approx_count"), "total_rows")
        .filter(F.col("approx_count") * one_in * 3 >= F.col("total_rows") * 2)
    )
