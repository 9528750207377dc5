"""Forecast urgent alarm counts for display alongside the report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import (
    as_utc,
    interval_literal,
    timestamp_literal,
    to_local,
    with_report_hour,
)
from faultboard.operators.digest import LINE_HOUR_KEYS, count_rows, sum_counts
from faultboard.settings import FORECAST_CUTOFF, HISTORY_START, PLANT_TIMEZONE
from faultboard.sinks.scratch import materialize, resolve_output_folder
from faultboard.sinks.stored import save_table
from faultboard.sources.alarms import read_urgent_alarms

HORIZON_HOURS = 48
SEASONAL_KEYS = ["day_kind", "local_hour"]
FRIDAY = 4


def fault_count_forecast(
    spark: SparkSession,
    tables: str,
    *,
    since: datetime = HISTORY_START,
    cut: datetime = FORECAST_CUTOFF,
    zone: str = PLANT_TIMEZONE,
    output: str | None = None,
) -> DataFrame:
    """Return each line's predicted and actual urgent alarm counts for the 48 hours after ``cut``.

    Lines share one shift pattern, so the forecast is the plant's median count for the local hour
    and day type (weekday, Saturday or Sunday), times the line's share of all alarms between
    ``since`` and ``cut``. Medians are robust to alarm floods and stoppages. The mean absolute
    errors of the forecast and of a baseline that predicts the line's mean are saved at ``output``.
    """
    since, cut = (
        as_utc(ts).replace(minute=0, second=0, microsecond=0) for ts in (since, cut)
    )
    training_hours = (cut - since) // timedelta(hours=1)
    if training_hours < 1:
        raise ValueError("cut must lie at least an hour after since")
    activated_at = F.col("activated_at")
    alarms = read_urgent_alarms(spark, tables).filter(
        (activated_at > timestamp_literal(since))
        & (activated_at <= timestamp_literal(cut + timedelta(hours=HORIZON_HOURS)))
    )
    counts = materialize(
        count_rows(with_report_hour(alarms, "activated_at"), *LINE_HOUR_KEYS)
    )
    history = counts.filter(F.col("window_start") < timestamp_literal(cut))

    hourly_mean = F.col("line_total") / training_hours
    line_share = F.col("line_total") / history.agg(F.sum("fail_count")).scalar()
    line_totals = history.groupBy("line_name").agg(
        F.sum("fail_count").alias("line_total")
    )
    forecast = materialize(
        _expand_to_hours(line_totals, cut, HORIZON_HOURS, zone)
        .join(
            _compute_plant_seasonality(history, since, training_hours, zone),
            SEASONAL_KEYS,
            "left",
        )
        .join(counts, list(LINE_HOUR_KEYS), "left")
        .select(
            *LINE_HOUR_KEYS,
            F.zeroifnull("fail_count").alias("actual_count"),
            F.coalesce(F.col("plant_count") * line_share, hourly_mean).alias(
                "predicted_count"
            ),
            hourly_mean.alias("mean_count"),
        )
    )
    errors = forecast.agg(
        F.avg(F.abs(F.col("predicted_count") - F.col("actual_count"))).alias(
            "forecast_error"
        ),
        F.avg(F.abs(F.col("mean_count") - F.col("actual_count"))).alias("mean_error"),
    )
    save_table(errors, resolve_output_folder(spark, output))
    return forecast.drop("mean_count")


def _compute_plant_seasonality(
    history: DataFrame, since: datetime, num_hours: int, zone: str
) -> DataFrame:
    """Return the median ``plant_count`` per day type and local hour, counting empty hours as 0."""
    return (
        _expand_to_hours(history.sparkSession.range(0, 1, 1, 1), since, num_hours, zone)
        .join(sum_counts(history, "window_start"), "window_start", "left")
        .groupBy(*SEASONAL_KEYS)
        .agg(F.median(F.zeroifnull("fail_count")).alias("plant_count"))
    )


def _expand_to_hours(
    df: DataFrame, start: datetime, num_hours: int, zone: str
) -> DataFrame:
    """Explode each row into ``num_hours`` hourly rows from ``start`` and add the seasonal keys."""
    local_time = to_local(F.col("window_start"), zone)
    return (
        df.withColumn("hour_no", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1))))
        .withColumn(
            "window_start",
            timestamp_literal(start) + F.col("hour_no") * interval_literal(hours=1),
        )
        .withColumns(
            {
                "day_kind": F.greatest(F.weekday(local_time), F.lit(FRIDAY)),
                "local_hour": F.hour(local_time),
            }
        )
    )
