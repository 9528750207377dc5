"""Trace failed units to the stations that produced their parts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.functions.names import parse_station_number
from faultboard.operators.digest import count_rows
from faultboard.operators.rows import filter_not_null, position
from faultboard.settings import TRACED_STATIONS


def count_failures_by_origin(
    events: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count distinct failed units per key, traced station and ``origin_no``, ranked highest first.

    A unit counts once for each of its origins, and under null if an origin is unknown. Both sides
    are deduplicated first, so repeated scans and retests cannot fan out in the join.
    """
    station_keys = [*keys, "station_name"]
    failures = filter_not_null(events, "serial_no").filter(
        F.col("station_name").isin(*TRACED_STATIONS)
    )
    failed_units = failures.select(*station_keys, "serial_no").distinct()
    origins = links.select(
        F.col("parent_serial").alias("serial_no"),
        parse_station_number(F.col("origin_station")).alias("origin_no"),
    )
    counts = count_rows(
        failed_units.join(origins.distinct(), "serial_no", "left"),
        *station_keys,
        "origin_no"
    )
    order = [F.desc("fail_count"), "station_name", F.asc_nulls_last("origin_no")]
    return counts.withColumn("row_no", position(keys, order))
