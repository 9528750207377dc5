"""Numeric expressions that safely handle missing, infinite and very large values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to ``decimal(38,0)`` so that products can be compared exactly."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(38,0)")
