"""Running totals and other cumulative aggregates over groups of any size.

A window partitioned by line or station sends the whole group to one task. This module splits each
group into blocks instead, typically by hour, and range-partitions any block that is skewed by an
alarm flood or by duplicates. Each block is scanned independently, starting from a seed row that
aggregates the group's other blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultboard.operators.rows import SortOrder, with_hashed_window, union_by_name
from faultboard.session import is_broadcastable, get_split_count, get_shuffle_partitions
from faultboard.sinks.scratch import materialize

BLOCK_KEYS = ("_slot", "_part")

# A block is skewed if it exceeds both half the rows of an average task and a minimum row count.
BLOCKS_PER_TASK = 2
MIN_CROWDED_ROWS = 20_000

# Extra hash buckets cost almost nothing and balance the load across tasks more evenly.
HASH_SPLIT_FACTOR = 8


class MergeableAggregate(NamedTuple):
    """An aggregate that can merge its own partial results, with its default for empty input."""

    aggregate: Callable[[str], Column]
    value: Column
    empty: int | None = None


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``."""
    return MergeableAggregate(F.sum, value, empty=0)


def count_agg() -> MergeableAggregate:
    """Return a mergeable row count."""
    return total(F.lit(1))


def max_agg(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum; over preceding rows ordered by ``value``, it acts as ``lag``."""
    return MergeableAggregate(F.max, value)


def min_agg(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``."""
    return MergeableAggregate(F.min, value)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order: SortOrder,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add per-key aggregates over the preceding rows (``before``) or over all rows (``overall``).

    ``slot`` is a coarse bucket that must be non-decreasing along ``order``, such as the hour of a
    timestamp. Ties are ordered arbitrarily. ``df`` is read more than once, so it should come
    directly from a table.
    """
    overall = overall or {}
    aggs = {**before, **overall}
    agg_inputs = {name: agg.value for name, agg in aggs.items()}
    blocks = df.withColumns({"_slot": slot, "_part": F.lit(0), **agg_inputs})
    summaries = _summarize_blocks(blocks, keys, aggs)
    if not is_broadcastable(df):
        summaries = materialize(summaries)
        block_hash = F.xxhash64(*keys, "_slot")
        if skewed_shares := _find_skewed_blocks(summaries, block_hash):
            is_skewed = block_hash.isin(list(skewed_shares))
            split_blocks = _split_into_ranges(
                blocks.filter(is_skewed), [*keys, *order], sum(skewed_shares.values())
            )
            blocks = union_by_name(blocks.filter(~is_skewed), split_blocks)
            summaries = union_by_name(
                summaries.filter(~is_skewed),
                _summarize_blocks(split_blocks, keys, aggs),
            )

    key_window = Window.partitionBy(*keys)
    seed_rows = summaries.drop("_rows").withColumns(
        {
            **_aggregate_over_window(
                before, _preceding_rows_window(key_window, *BLOCK_KEYS)
            ),
            **_aggregate_over_window(overall, key_window),
            "_own": F.lit(False),
        }
    )
    data_rows = blocks.drop(*overall).withColumn("_own", F.lit(True))
    seeded, block_window = with_hashed_window(
        union_by_name(data_rows, seed_rows), *keys, *BLOCK_KEYS
    )
    aggregated = seeded.withColumns(
        _aggregate_over_window(
            aggs, _preceding_rows_window(block_window, "_own", *order)
        )
    )
    return aggregated.filter("_own").select(*df.columns, *aggs)


def hot_key_salt(df: DataFrame, keys: Sequence[str], like: DataFrame) -> Column:
    """Return a salt that spreads each hot key's distinct rows across buckets; null for other keys.

    Hot keys are detected in ``like``, which has the same skew as ``df`` but is cheaper to read.
    """
    key_hash = F.xxhash64(*keys)
    skewed_shares = _find_skewed_blocks(
        materialize(like.groupBy(*keys).agg(F.count("*").alias("_rows"))), key_hash
    )
    salt_counts = [
        HASH_SPLIT_FACTOR * get_split_count(df.sparkSession, share)
        for share in skewed_shares.values()
    ]
    salt_count_map = F.map_from_arrays(
        F.lit(list(skewed_shares)), F.lit(salt_counts)
    ).cast("map<bigint, int>")
    return F.pmod(F.xxhash64(*df.columns), F.try_element_at(salt_count_map, key_hash))


def _summarize_blocks(
    blocks: DataFrame, keys: Sequence[str], aggs: Mapping[str, MergeableAggregate]
) -> DataFrame:
    agg_exprs = (agg.aggregate(name).alias(name) for name, agg in aggs.items())
    return blocks.groupBy(*keys, *BLOCK_KEYS).agg(
        F.count("*").alias("_rows"), *agg_exprs
    )


def _find_skewed_blocks(summaries: DataFrame, block_hash: Column) -> dict[int, float]:
    """Map each skewed block's hash to its share of all rows. Only a few blocks can be skewed."""
    total_rows, max_block_rows = (
        summaries.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    max_skewed_blocks = BLOCKS_PER_TASK * get_shuffle_partitions(summaries.sparkSession)
    skew_threshold = max(total_rows / max_skewed_blocks, MIN_CROWDED_ROWS)
    if max_block_rows <= skew_threshold:
        return {}
    skewed_blocks = summaries.filter(F.col("_rows") > skew_threshold)
    return dict(skewed_blocks.select(block_hash, F.col("_rows") / total_rows).collect())


def _split_into_ranges(df: DataFrame, order: SortOrder, row_share: float) -> DataFrame:
    """Range-partition ``df`` into similarly sized parts, numbered in ``_part``.

    The source partition ID breaks ties, so even duplicates can be split. Range boundaries are
    sampled, so the result is materialized to give all readers the same partitioning.
    """
    with_partition_id = df.withColumn("_part", F.spark_partition_id())
    repartitioned = with_partition_id.repartitionByRange(
        get_split_count(df.sparkSession, row_share), *order, "_part"
    )
    return materialize(repartitioned.withColumn("_part", F.spark_partition_id()))


def _preceding_rows_window(window: WindowSpec, *order: Column | str) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_over_window(
    aggs: Mapping[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: F.coalesce(agg.aggregate(name).over(window), F.lit(agg.empty))
        for name, agg in aggs.items()
    }
