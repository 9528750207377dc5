"""Alarm cause analysis: first-out alarms, co-occurrence and knock-on alarms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, epoch_hours, with_time_bucket
from faultboard.operators.baskets import count_cooccurrences
from faultboard.operators.intervals import with_session_start
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.ordered import max_agg, hot_key_salt, with_running_aggregates
from faultboard.operators.rows import filter_not_null, union_by_name
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import (
    FAULT,
    STATION_KEYS,
    get_distinct_activations,
    filter_described_alarms,
    filter_urgent_alarms,
)
from faultboard.sources.schemas import ALARMS, STATIONS
from faultboard.sources.tables import read_table

CASCADE_GAP_SECONDS = 30
MIN_CASCADE_FAULTS = 3
BASKET_WINDOW = "5 minutes"
MIN_CO_OCCURRENCES = 3
MIN_SUPPORT_DENOMINATOR = 500
MIN_CONFIDENCE = 0.5


def first_out_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Count how often each fault starts a cascade and how many alarms follow it.

    A cascade is three or more distinct faults on a line with no gap over 30 seconds. Most are
    resolved within their hourly bucket. Only sessions that may continue in another hour, or in
    another salt bucket of a skewed hour, are merged in a second pass.
    """
    alarms = read_table(spark, tables, ALARMS)
    described_alarms, activations = (
        with_time_bucket(df, "activated_at", "1 hour", "hour")
        for df in (filter_described_alarms(alarms), get_distinct_activations(alarms))
    )
    salt = hot_key_salt(activations, ["hour", "line_name"], like=described_alarms)
    max_gap = interval_literal(seconds=CASCADE_GAP_SECONDS)
    hour = F.col("hour")
    is_complete = (
        F.col("piece").isNull()
        & (F.col("started_at") - max_gap >= hour)
        & (F.col("ended_at") + max_gap < hour + interval_literal(hours=1))
    )
    is_cascade = F.col("fault_count") >= MIN_CASCADE_FAULTS
    sessions = _sessionize_activations(activations.withColumn("piece", salt), max_gap)
    sessions = materialize(sessions.filter(is_cascade | ~is_complete))
    cascades = union_by_name(
        sessions.filter(is_complete),
        _merge_sessions(sessions.filter(~is_complete), max_gap).filter(is_cascade),
    )
    return cascades.groupBy(
        "line_name", "leader.station_name", "leader.parameter_name"
    ).agg(
        F.count("*").alias("cascades"),
        F.sum(F.col("activations") - 1).alias("followers"),
        F.max("activations").alias("largest_cascade"),
    )


def _sessionize_activations(activations: DataFrame, max_gap: Column) -> DataFrame:
    """Group activations into sessions with no gap over ``max_gap``, per hour, line and salt bucket.

    Each session keeps just enough distinct ``faults`` to tell whether it forms a cascade once
    merged with others. All steps group within a salt bucket, so they share one shuffle. Activations
    known to be isolated are dropped before the second sort.
    """
    partition_keys = ["hour", "line_name", "piece"]
    activated_at = F.col("activated_at")
    fault = F.struct("station_name", "parameter_name")
    time_window = Window.partitionBy(*partition_keys).orderBy(activated_at)
    is_session_start = activated_at > F.lag(activated_at).over(time_window) + max_gap
    is_session_end = F.lead(activated_at).over(time_window) > activated_at + max_gap
    is_isolated = (
        is_session_start & is_session_end & F.col("piece").isNull()
    ).eqNullSafe(True)
    fault_window = Window.partitionBy(*partition_keys, "run").orderBy(
        "station_name", "parameter_name"
    )
    first_n_faults = (
        F.max(F.when(F.col("fault_no") == n + 1, fault))
        for n in range(MIN_CASCADE_FAULTS)
    )
    return (
        activations.withColumns({"opens": is_session_start, "alone": is_isolated})
        .filter(~F.col("alone"))
        .withColumn("run", F.count_if("opens").over(time_window))
        .withColumn("fault_no", F.dense_rank().over(fault_window))
        .groupBy(*partition_keys, "run")
        .agg(
            F.min(F.struct(activated_at, "station_name", "parameter_name")).alias(
                "leader"
            ),
            F.min(activated_at).alias("started_at"),
            F.max(activated_at).alias("ended_at"),
            F.count("*").alias("activations"),
            F.max("fault_no").alias("fault_count"),
            F.array(*first_n_faults).alias("faults"),
        )
    )


def _merge_sessions(sessions: DataFrame, max_gap: Column) -> DataFrame:
    """Merge a line's sessions that are at most ``max_gap`` apart and count their distinct ``faults``."""
    return (
        with_session_start(sessions, ["line_name"], max_gap)
        .select("*", F.posexplode("faults").alias("place", "fault"))
        .groupBy("line_name", "session_start")
        .agg(
            F.min("leader").alias("leader"),
            F.sum(F.when(F.col("place") == 0, F.col("activations"))).alias(
                "activations"
            ),
            F.count_distinct("fault").alias("fault_count"),
        )
    )


def alarm_co_occurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Mine association rules between descriptions that share a line and five-minute bucket.

    A pair cannot be more frequent than its rarer item (the Apriori principle), so infrequent
    descriptions are pruned first without losing any rules. This also bounds the basket size.
    """
    basket_keys = ["line_name", "slot"]
    alarms = with_time_bucket(
        filter_described_alarms(read_table(spark, tables, ALARMS)),
        "activated_at",
        BASKET_WINDOW,
    )
    basket_items = materialize(alarms.select(*basket_keys, "parameter_name").distinct())
    basket_count = basket_items.select(*basket_keys).distinct().count()
    min_support = max(MIN_CO_OCCURRENCES, -(-basket_count // MIN_SUPPORT_DENOMINATOR))
    support_counts = basket_items.groupBy("parameter_name").count()
    frequent_items = materialize(support_counts.filter(F.col("count") >= min_support))
    pruned_items = skew_safe_join(
        basket_items, frequent_items, ["parameter_name"], "left_semi"
    )
    confidence = F.col("together") / F.col("first_baskets")
    return (
        count_cooccurrences(pruned_items, basket_keys, "parameter_name")
        .filter(F.col("together") >= min_support)
        .join(frequent_items.toDF("first", "first_baskets"), "first")
        .filter(confidence >= MIN_CONFIDENCE)
        .join(frequent_items.toDF("second", "second_baskets"), "second")
        .select(
            F.col("first").alias("if_parameter"),
            F.col("second").alias("then_parameter"),
            "together",
            confidence.alias("confidence"),
            (confidence * basket_count / F.col("second_baskets")).alias("lift"),
        )
    )


def knock_on_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Split each station's urgent alarm count into its own alarms and knock-on alarms.

    A knock-on alarm is raised while an upstream station is down. Instead of joining alarms to open
    upstream alarms, a single time-ordered scan tracks the running maximum of upstream clear times.
    """
    alarms = filter_urgent_alarms(read_table(spark, tables, ALARMS))
    station_links = filter_not_null(read_table(spark, tables, STATIONS), "next_station")
    # Emit each alarm at its own station with a null end, and downstream with its clear time.
    activated_at = F.col("activated_at")
    upstream_end = F.col("feeder_end")
    downstream_station = F.when(
        F.col("cleared_at") > activated_at, F.col("next_station")
    )
    station_events = F.stack(
        F.lit(2), "station_name", F.lit(None), downstream_station, "cleared_at"
    )
    timeline = skew_safe_join(alarms, station_links, ["station_name"], "left").select(
        "line_name", activated_at, station_events.alias("station_name", "feeder_end")
    )
    with_starved_until = with_running_aggregates(
        filter_not_null(timeline, "station_name"),
        STATION_KEYS,
        slot=epoch_hours(activated_at),
        order=[activated_at, upstream_end.asc_nulls_first()],
        before={"starved_until": max_agg(upstream_end)},
    )
    knock_on_count = F.count_if(F.col("starved_until") > activated_at)
    return (
        with_starved_until.filter(upstream_end.isNull())
        .groupBy(*STATION_KEYS)
        .agg(F.count("*").alias("fail_count"), knock_on_count.alias("knock_on_count"))
        .withColumn("own_count", F.col("fail_count") - F.col("knock_on_count"))
    )
