"""Timestamp, time zone and shift helpers.

All timestamps are stored as naive UTC (``timestamp_ntz``). Several Spark functions, including
``date_trunc``, convert such values through the session time zone. These helpers avoid that, so
their results are independent of the session time zone.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# UTC offsets are multiples of this, so a bucket of this size never spans two local hours.
TZ_OFFSET_GRANULARITY = "15 minutes"


def as_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def is_shift_end_hour(value: datetime, tz: str, shift_end_hours: Sequence[int]) -> bool:
    """Return whether a shift ends in the local hour of ``value``."""
    return (
        as_utc(value).replace(tzinfo=UTC).astimezone(ZoneInfo(tz)).hour
        in shift_end_hours
    )


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which Parquet scans can use to skip row groups."""
    return F.lit(as_utc(value).isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(**kwargs: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments."""
    return F.expr(f"INTERVAL '{timedelta(**kwargs).total_seconds():.6f}' SECOND")


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return timestamp_literal(EPOCH) + F.unix_micros(ts) * interval_literal(
        microseconds=1
    )


def start_of_day(day: Column) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return day.cast("date").cast("timestamp_ntz")


def in_date_range(
    ts: Column, start_date: date | str | None, end_date: date | str | None
) -> Column:
    """Check whether ``ts`` is within an inclusive date range. Either bound may be ``None``."""
    condition = ts.isNotNull()
    if start_date:
        condition &= ts >= start_of_day(F.lit(str(start_date)))
    if end_date:
        condition &= ts < start_of_day(F.lit(str(end_date))) + interval_literal(days=1)
    return condition


def floor_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(ts) + F.hour(ts) * interval_literal(hours=1)


def epoch_hours(ts: Column) -> Column:
    """Return whole hours since the Unix epoch, which is cheap to compute and monotonic in ``ts``."""
    return (ts - timestamp_literal(EPOCH)).cast("interval hour").cast("long")


def to_local(ts: Column, tz: str | Column) -> Column:
    """Convert a UTC timestamp to local time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def local_hour(ts: Column, tz: str | Column) -> Column:
    """Return the hour of day in ``tz``, accounting for daylight saving time."""
    return F.hour(to_local(ts, tz))


def next_shift_end(ts: Column, tz: str, shift_end_hours: Sequence[int]) -> Column:
    """Return the first shift end strictly after ``ts``, in UTC. ``shift_end_hours`` are local."""
    end_hours = [*sorted(shift_end_hours), min(shift_end_hours) + 24]
    next_end_by_hour = F.lit(
        [next(end for end in end_hours if end > hour) for hour in range(24)]
    )
    local_ts = to_local(ts, tz)
    local_end = start_of_day(local_ts) + F.get(
        next_end_by_hour, F.hour(local_ts)
    ) * interval_literal(hours=1)
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), local_end)


def with_time_bucket(
    df: DataFrame,
    time_col: str,
    duration: str,
    output_col: str = "slot",
    end_included: bool = False,
) -> DataFrame:
    """Add the start of the time bucket containing ``time_col``, dropping rows where it is null.

    Spark's tumbling windows use integer arithmetic, which is several times cheaper per row than
    calendar functions. They are start-inclusive; a one-microsecond offset makes them end-inclusive.
    """
    if end_included:
        df = df.withColumn(
            output_col, F.window(time_col, duration, duration, "1 microsecond")["start"]
        )
        time_col = output_col
    return df.withColumn(output_col, F.window(time_col, duration)["start"])


def with_report_hour(
    df: DataFrame, time_col: str, output_col: str = "window_start"
) -> DataFrame:
    """Add the end-inclusive report hour: exactly 10:00 belongs to the 09:00 window."""
    return with_time_bucket(df, time_col, "1 hour", output_col, end_included=True)
