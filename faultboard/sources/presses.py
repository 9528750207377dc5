"""Derive press strokes from the press file listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.functions.names import has_reject_marker
from faultboard.operators.rows import filter_not_null


def get_distinct_strokes(press_files: DataFrame) -> DataFrame:
    """Return the deduplicated result of ``get_listed_strokes``."""
    return get_listed_strokes(press_files).distinct()


def get_listed_strokes(press_files: DataFrame) -> DataFrame:
    """Return files that have a line, station, path and timestamp, with a ``rejected`` flag."""
    valid_files = filter_not_null(
        press_files, "line_name", "station_name", "relative_path", "last_modified_at"
    )
    return valid_files.select(
        "file_id",
        "line_name",
        "station_name",
        "serial_no",
        "last_modified_at",
        has_reject_marker(F.col("relative_path")).alias("rejected"),
    )
