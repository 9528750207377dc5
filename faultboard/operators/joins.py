"""Joins that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.operators.frequent import find_frequent_values
from faultboard.session import is_broadcastable, get_split_count, get_shuffle_partitions
from faultboard.sinks.scratch import materialize

# A key is hot if it has more rows than an average task, or more than 1 in 20 of all rows. Keys
# rarer than 1 in 1,000 are left to adaptive query execution, which keeps the hot key list short.
HOT_KEY_ONE_IN = (20, 1000)


def with_reliable_size(df: DataFrame) -> DataFrame:
    """Return ``df`` in a form that is cheap to reread and has a size estimate a join can rely on.

    Spark estimates an aggregate to be as large as its input. Unless that is small, materializing
    the aggregate exposes its true size before the other side of the join is needlessly shuffled.
    """
    return df if is_broadcastable(df) else materialize(df)


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which no key of ``df`` can overload a task.

    ``lookup`` is broadcast if it is within the session's broadcast threshold. Otherwise hot keys
    are salted across many tasks, and only their ``lookup`` rows are replicated. If given, ``like``
    is used to detect hot keys; it should have the same skew as ``df`` but be cheaper to read.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(
        df, lookup, keys, how, find_hot_keys(df if like is None else like, keys)
    )


def make_reusable_join(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that performs a skew-safe inner join with the materialized ``df``.

    Intended for loops in which only the lookup changes. Within one query, Spark then broadcasts or
    shuffles ``df`` once for all iterations.
    """
    if is_broadcastable(df):
        return lambda lookup: F.broadcast(df).join(lookup, list(keys))
    hot_keys = find_hot_keys(df, keys)
    return lambda lookup: _salted_join(df, lookup, keys, "inner", hot_keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets."""
    spark = df.sparkSession
    share_denominator = min(
        max(get_shuffle_partitions(spark), min(HOT_KEY_ONE_IN)), max(HOT_KEY_ONE_IN)
    )
    frequent_keys = find_frequent_values(
        df, F.xxhash64(*keys), share_denominator
    ).collect()
    return {
        key_hash: get_split_count(spark, count / total)
        for key_hash, count, total in frequent_keys
    }


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    if not hot_keys:
        return df.join(lookup, list(keys), how)
    key_hash = F.xxhash64(*keys)
    salt_count_map = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<bigint>"), F.lit(list(hot_keys.values()))
    )
    salt_count = F.when(
        key_hash.isin(list(hot_keys)), salt_count_map[key_hash]
    ).otherwise(1)
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        df.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_same_id(stored: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Return the ``stored`` rows whose numeric ``key`` occurs in ``load``."""
    return _filter_to_id_range(stored, load, key).join(
        load.select(key).distinct(), key, "left_semi"
    )


def get_existing_ids(stored: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Return a superset of the stored IDs that reappear in ``load``, for use in an anti join.

    A small load narrows the IDs with a semi join that needs no shuffle. A large load gets only a
    range filter, since the semi join would shuffle the IDs a second time.
    """
    filter_fn = (
        with_same_id if is_broadcastable(load.select(key)) else _filter_to_id_range
    )
    return filter_fn(stored.select(key), load, key)


def _filter_to_id_range(stored: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """Filter ``stored`` to the ID range of ``load``.

    IDs mostly increase over time, so this lets the scan skip most of the history.
    """
    min_id, max_id = load.agg(F.min(key), F.max(key)).first()
    return stored.filter(F.col(key).between(min_id, max_id))
