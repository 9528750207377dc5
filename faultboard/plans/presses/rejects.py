"""Time-series analysis of press rejects: preceding alarms, streaks and reject rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, epoch_hours, interval_seconds
from faultboard.functions.numbers import to_wide_decimal
from faultboard.operators.joins import with_reliable_size
from faultboard.operators.ordered import max_agg, with_running_aggregates, total
from faultboard.operators.rows import union_by_name
from faultboard.session import is_broadcastable
from faultboard.sources.alarms import STATION_KEYS, read_urgent_alarms
from faultboard.sources.presses import get_listed_strokes, get_distinct_strokes
from faultboard.sources.schemas import PRESS_FILES
from faultboard.sources.tables import read_table

STROKE_ORDER = ("last_modified_at", "file_id")
ALARM_LOOKBACK_MINUTES = 10
MIN_STREAK_LENGTH = 3
BASELINE_DAYS = 7
CONTROL_SIGMAS = 3


def press_reject_preceding_alarm(spark: SparkSession, tables: str) -> DataFrame:
    """Match each press reject to its station's latest urgent alarm in the preceding ten minutes.

    The as-of join unions rejects and alarms into one timeline and forward-fills the latest alarm,
    so an alarm flood cannot cause join fan-out.
    """
    rejects = with_reliable_size(
        get_distinct_strokes(read_table(spark, tables, PRESS_FILES)).filter("rejected")
    )
    alarms = read_urgent_alarms(spark, tables)
    # Most stations are not presses, so drop their alarms early if the press keys can be broadcast.
    press_keys = with_reliable_size(rejects.select(*STATION_KEYS).distinct())
    if is_broadcastable(press_keys):
        alarms = alarms.join(press_keys, list(STATION_KEYS), "left_semi")
    alarm_struct = F.struct(
        "activated_at", "alarm_id", "ingested_at", "alarm_description"
    )
    alarm_events = alarms.withColumns(
        {"last_modified_at": F.col("activated_at"), "alarm": alarm_struct}
    )
    timeline = union_by_name(
        rejects.select(*STATION_KEYS, *STROKE_ORDER),
        alarm_events.select(*STATION_KEYS, "last_modified_at", "alarm"),
    )
    # Alarms have a null file_id, so they sort before a reject with the same timestamp.
    filled_timeline = with_running_aggregates(
        timeline,
        STATION_KEYS,
        slot=epoch_hours(F.col("last_modified_at")),
        order=STROKE_ORDER,
        before={"latest": max_agg(F.col("alarm"))},
    )
    lead_time = F.col("last_modified_at") - F.col("latest.activated_at")
    return (
        filled_timeline.filter(F.col("file_id").isNotNull())
        .withColumn(
            "latest",
            F.when(
                lead_time <= interval_literal(minutes=ALARM_LOOKBACK_MINUTES),
                F.col("latest"),
            ),
        )
        .select(
            "file_id",
            *STATION_KEYS,
            "last_modified_at",
            "latest.alarm_id",
            "latest.alarm_description",
            interval_seconds(lead_time).alias("lead_seconds"),
        )
    )


def press_reject_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find streaks of three or more consecutive rejects per press, a common sign of tool problems."""
    accepted_count = total((~F.col("rejected")).cast("int"))
    strokes_with_counts = with_running_aggregates(
        get_listed_strokes(read_table(spark, tables, PRESS_FILES)),
        STATION_KEYS,
        slot=epoch_hours(F.col("last_modified_at")),
        order=STROKE_ORDER,
        before={"accepted_before": accepted_count},
        overall={"accepted": accepted_count},
    )
    # Gaps and islands: all rejects in a streak are followed by the same number of accepted strokes.
    accepted_after = (F.col("accepted") - F.col("accepted_before")).alias(
        "accepted_after"
    )
    return (
        strokes_with_counts.filter("rejected")
        .distinct()
        .groupBy(*STATION_KEYS, accepted_after)
        .agg(
            F.min_by("file_id", F.struct(*STROKE_ORDER)).alias("first_file_id"),
            F.min("last_modified_at").alias("started_at"),
            F.max("last_modified_at").alias("ended_at"),
            F.count("*").alias("rejects"),
            F.count_distinct("serial_no").alias("unit_count"),
        )
        .filter(F.col("rejects") >= MIN_STREAK_LENGTH)
        .withColumn("ongoing", F.col("accepted_after") == 0)
        .drop("accepted_after")
    )


def press_reject_control_chart(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a daily p-chart of each press's reject rate, using its preceding week as baseline."""
    fault_date = F.col("last_modified_at").cast("date").alias("fault_date")
    baseline_window = (
        Window.partitionBy(*STATION_KEYS)
        .orderBy(F.unix_date("fault_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_counts = (
        get_distinct_strokes(read_table(spark, tables, PRESS_FILES))
        .groupBy(*STATION_KEYS, fault_date)
        .agg(F.count("*").alias("strokes"), F.count_if("rejected").alias("rejects"))
        .withColumns(
            {
                f"week_{name}": F.sum(name).over(baseline_window)
                for name in ("strokes", "rejects")
            }
        )
    )
    baseline_rate = F.col("week_rejects") / F.col("week_strokes")
    upper_limit = baseline_rate + CONTROL_SIGMAS * F.sqrt(
        baseline_rate * (1 - baseline_rate) / F.col("strokes")
    )
    # Test the limit in exact integer arithmetic, so that a day exactly on it is not flagged.
    excess = to_wide_decimal("rejects") * to_wide_decimal(
        "week_strokes"
    ) - to_wide_decimal("week_rejects") * to_wide_decimal("strokes")
    week_accepted = to_wide_decimal("week_strokes") - to_wide_decimal("week_rejects")
    variance = (
        to_wide_decimal("week_rejects") * week_accepted * to_wide_decimal("strokes")
    )
    return daily_counts.select(
        *STATION_KEYS,
        "fault_date",
        "strokes",
        "rejects",
        baseline_rate.alias("baseline_rate"),
        F.when(upper_limit > 1, 1.0).otherwise(upper_limit).alias("upper_rate"),
        ((excess > 0) & (excess * excess > variance * CONTROL_SIGMAS**2)).alias(
            "out_of_control"
        ),
    )
