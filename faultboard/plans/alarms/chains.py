"""Graph analysis of transitions between consecutive faults on a line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultboard.functions.clock import interval_literal, epoch_hours
from faultboard.functions.names import build_composite_key, split_composite_key
from faultboard.operators.graphs import connected_components, page_rank
from faultboard.operators.joins import skew_safe_join, with_reliable_size
from faultboard.operators.ordered import max_agg, with_running_aggregates
from faultboard.operators.rows import filter_not_null, top_n_per_group
from faultboard.sinks.scratch import materialize
from faultboard.sources.alarms import FAULT, filter_described_alarms
from faultboard.sources.schemas import ALARMS
from faultboard.sources.tables import read_table

ACTIVATION_ORDER = ("activated_at", "station_name", "parameter_name")
MAX_TRANSITION_SECONDS = 60
LINK_MIN_TRANSITIONS = 3
LINK_MIN_SHARE_DENOMINATOR = 5
PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def alarm_families(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster faults that regularly follow one another into families, to report as one problem.

    Fault A is linked to fault B if B follows A at least three times and after at least a fifth of
    A's activations. Each family is a connected component, named after the member that sorts first.
    """
    transitions = materialize(_count_transitions(read_table(spark, tables, ALARMS)))
    activation_counts = transitions.groupBy(F.col("follower").alias("fault")).agg(
        F.sum("steps").alias("raised")
    )
    frequent_transitions = filter_not_null(transitions, "fault").filter(
        F.col("steps") >= LINK_MIN_TRANSITIONS
    )
    # At most five successors can each have a one-fifth share, so the join below has no hot key.
    edges = (
        top_n_per_group(
            frequent_transitions,
            ["fault"],
            [F.desc("steps")],
            LINK_MIN_SHARE_DENOMINATOR,
        )
        .join(activation_counts, "fault")
        .filter(F.col("steps") * LINK_MIN_SHARE_DENOMINATOR >= F.col("raised"))
        .select(F.col("fault").alias("source"), F.col("follower").alias("target"))
    )
    members = connected_components(edges).select(
        *split_composite_key("node", *FAULT), "component"
    )
    representative = F.min(F.struct("station_name", "parameter_name"))
    families = members.groupBy("component").agg(
        representative["station_name"].alias("family_station"),
        representative["parameter_name"].alias("family_parameter"),
        F.count("*").alias("family_size"),
    )
    return skew_safe_join(members, with_reliable_size(families), ["component"]).drop(
        "component"
    )


def alarm_root_cause_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score faults as likely root causes by running PageRank on the reversed transition graph.

    Scores flow from each fault to its immediate predecessors; ``blame`` sums to 1 on each line.
    """
    edges = filter_not_null(
        _count_transitions(read_table(spark, tables, ALARMS)), "fault"
    ).select(
        F.col("follower").alias("source"),
        F.col("fault").alias("target"),
        F.col("steps").alias("weight"),
    )
    line_name = F.substring_index("node", "-", 1)
    scores = page_rank(edges, line_name, PAGERANK_ITERATIONS, PAGERANK_DAMPING)
    return scores.select(
        *split_composite_key("node", *FAULT), F.col("score").alias("blame")
    )


def _count_transitions(alarms: DataFrame) -> DataFrame:
    """Count how often each ``follower`` directly follows a different ``fault`` within a minute.

    Both columns hold keys from ``build_composite_key``. A follower's remaining activations are
    counted under a null ``fault``.
    """
    activation = F.struct(*ACTIVATION_ORDER)
    with_previous = with_running_aggregates(
        filter_described_alarms(alarms).select("line_name", *ACTIVATION_ORDER),
        ["line_name"],
        slot=epoch_hours(F.col("activated_at")),
        order=ACTIVATION_ORDER,
        before={"previous": max_agg(activation)},
    )
    deduplicated = with_previous.filter(~activation.eqNullSafe(F.col("previous")))
    gap = F.col("activated_at") - F.col("previous.activated_at")
    previous_fault = build_composite_key(
        "line_name", "previous.station_name", "previous.parameter_name"
    )
    current_fault = build_composite_key(*FAULT)
    is_transition = (gap <= interval_literal(seconds=MAX_TRANSITION_SECONDS)) & (
        previous_fault != current_fault
    )
    pairs = deduplicated.select(
        F.when(is_transition, previous_fault).alias("fault"),
        current_fault.alias("follower"),
    )
    return pairs.groupBy("fault", "follower").agg(F.count("*").alias("steps"))
