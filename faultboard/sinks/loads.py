"""Idempotent incremental loads into stored tables."""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.functions.clock import in_date_range
from faultboard.operators.joins import get_existing_ids, with_same_id
from faultboard.operators.rows import union_by_name
from faultboard.session import is_broadcastable
from faultboard.sinks.stored import StoredTable, partition_by_date

BY_ARRIVAL_DATE = partition_by_date("arrival_date", "ingested_at")

# Contiguous ID ranges share a bucket. Ranges are assigned round-robin to bound the bucket count.
ID_RANGE_BITS = 20
NUM_ID_BUCKETS = 256


def id_bucket(key: str) -> str:
    """Return a SQL partition expression that buckets ``key`` by ID range.

    A load of recent IDs touches only a few partitions, however much history the table holds.
    """
    return f"pmod(shiftright({key}, {ID_RANGE_BITS}), {NUM_ID_BUCKETS})"


def find_pending_loads(
    table: StoredTable,
    sources: Mapping[str, DataFrame],
    start_date: date | None = None,
    end_date: date | None = None,
) -> dict[str, dict]:
    """Return the loads not fully applied to ``table``, in date order, with their progress markers.

    A load is all rows with the same UTC date of ``ingested_at``. Its progress marker holds the row
    count per source, so a load that gains rows becomes pending again, even if those rows are
    backdated. Only the ``ingested_at`` column is read.
    """
    arrival_dfs = (
        df.select(F.lit(name).alias("source"), "ingested_at")
        for name, df in sources.items()
    )
    in_range_df = union_by_name(*arrival_dfs).filter(
        in_date_range(F.col("ingested_at"), start_date, end_date)
    )
    counts_df = in_range_df.groupBy(BY_ARRIVAL_DATE.value(), "source").count()
    counts_by_day: dict[str, dict] = {}
    for day, source, row_count in sorted(counts_df.collect()):
        counts_by_day.setdefault(str(day), {})[source] = row_count
    progress_by_day = {
        day: {f"load {day}": counts} for day, counts in counts_by_day.items()
    }
    return {
        day: progress
        for day, progress in progress_by_day.items()
        if not table.has_made(progress)
    }


def is_in_loads(load_dates: Collection[str]) -> Column:
    """Return a predicate for rows in the given loads, with a range filter for data skipping."""
    ingested_at = F.col("ingested_at")
    is_load_date = ingested_at.cast("date").isin(
        [date.fromisoformat(day) for day in load_dates]
    )
    return in_date_range(ingested_at, min(load_dates), max(load_dates)) & is_load_date


def append_new_rows(table: StoredTable, df: DataFrame, key: str) -> None:
    """Append rows whose numeric ``key`` is not yet in the table. Keys must be unique in ``df``.

    Rows with the same key are exact duplicates and share a partition, so only the partitions that
    ``df`` maps to are scanned.
    """
    if table.partitions:
        existing_df = table.read(table.partitions_of(df))
        df = df.join(get_existing_ids(existing_df, df, key), key, "left_anti")
    table.append(df)


def quarantine(df: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows to a quarantine table, deduplicated by ``key``, and return the full table."""
    table = StoredTable(df.sparkSession, path, df.schema, BY_ARRIVAL_DATE)
    append_new_rows(table, df.distinct(), key)
    return table.read()


def upsert_by_id(
    table: StoredTable,
    updates_df: DataFrame,
    key: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Mapping | None = None,
) -> None:
    """Upsert rows into a table where an update may move a ``key`` to another partition.

    A scan of the key column finds the partitions that currently hold the keys; only those and the
    destination partitions are rewritten. If the keys are small enough to broadcast, ``merge_fn``
    is applied only to rows with those keys.
    """
    affected_df = with_same_id(table.read(), updates_df, key).unionByName(updates_df)
    affected_partitions = table.partitions_of(affected_df)
    keys_df = updates_df.select(key)
    if is_broadcastable(keys_df):
        unchanged_df = table.read(affected_partitions).join(
            F.broadcast(keys_df), key, "left_anti"
        )
        table.replace(
            unchanged_df.unionByName(merge_fn(affected_df)),
            affected_partitions,
            progress,
        )
    else:
        table.merge(updates_df, merge_fn, affected_partitions, progress)
