"""Convert chat logs to training texts using only built-in Spark functions.

Services often log the full history with every request, so one conversation appears as many
snapshots, each a prefix of the next. Training on all of them would overrepresent the early turns.
A rolling hash identifies every prefix of every conversation. An anti join then keeps the
conversations that are not a prefix of a longer one, and only those are rendered.
"""

import re
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultboard.llm.columns import sanitize_text
from faultboard.operators.joins import skew_safe_join, with_reliable_size
from faultboard.sinks.scratch import materialize

UNKNOWN_ROLE = "unknown"

# Longer conversations are split into parts so that no task has to hold one entirely in memory.
TURNS_PER_PART = 1024

# The 128-bit rolling hash is stored as two long columns.
_HASH_COLUMNS = ["high", "low"]
_TURN_KEYS = ["conv_id", "turn", "digest"]
_RUN_KEYS = ["conv_id", "block"]


class ChatTemplate(NamedTuple):
    """Format of a turn: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the maximal conversations in ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is dropped if its sequence of roles and texts is a prefix of a longer one.
    Identical conversations are deduplicated to the smallest id and counted in ``n_copies``. The
    result has one row per ``part`` of ``n_turns`` turns, with its ``text`` and the
    ``trained_spans`` to compute the loss on, as zero-based character offsets. Template markers
    inside a turn are escaped by inserting a space, so that they cannot inject another turn.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by
    digest, and null turn numbers sort last. Null roles become ``unknown``, null texts become empty,
    and texts are never truncated. Rows with a null ``conv_id`` are dropped. Other columns are
    ignored, and empty input gives empty output.
    """
    normalized_df = _normalize_turns(turns_df)
    sorted_df = _sort_into_blocks(normalized_df.select(*_TURN_KEYS))
    runs_df = _compute_run_offsets(sorted_df)
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    last_part = F.floor((F.col("length") - 1) / turns_per_part)
    maximal_parts_df = _find_maximal_conversations(
        _assign_turn_positions(sorted_df, runs_df)
    ).select(
        "conv_id", F.explode(F.sequence(F.lit(0), last_part)).alias("part"), "n_copies"
    )
    # Nearly all turns are in a first part, so this lookup is small and texts are shuffled only once.
    long_runs_df = _assign_turn_positions(
        sorted_df, with_reliable_size(runs_df.filter(F.col("last") > turns_per_part))
    )
    part_lookup_df = materialize(
        long_runs_df.filter(F.col("position") > turns_per_part).select(
            *_TURN_KEYS, part
        )
    )
    assigned_df = skew_safe_join(
        normalized_df, part_lookup_df, _TURN_KEYS, "left"
    ).fillna(0, ["part"])
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    parts_df = assigned_df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))
    return _render_parts(parts_df.join(maximal_parts_df, ["conv_id", "part"]), template)


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE))
    content = F.concat_ws(":", F.length(role), role, sanitize_text("text"))
    return turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        F.unhex(F.substring(F.sha2(content, 256), 1, 32)).alias("digest"),
        role.alias("role"),
        sanitize_text("text").alias("text"),
    )


def _sort_into_blocks(turns_df: DataFrame) -> DataFrame:
    """Deduplicate and sort turns into balanced range partitions, identified by ``block``.

    ``serial`` is consecutive within a block. A long conversation spans several blocks, so grouping
    by conversation and block avoids skew.
    """
    sorted_df = (
        turns_df.distinct()
        .repartitionByRange(*_TURN_KEYS)
        .sortWithinPartitions(*_TURN_KEYS)
    )
    index_cols = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(index_cols))


def _compute_run_offsets(sorted_df: DataFrame) -> DataFrame:
    """Compute the serial-to-position ``shift`` and ``last`` position per conversation and block."""
    runs_df = sorted_df.groupBy(*_RUN_KEYS).agg(
        F.min("serial").alias("first"), F.count("*").alias("size")
    )
    preceding_count = _aggregate_preceding_runs(F.sum("size"))
    offset = preceding_count + 1 - F.col("first")
    last_position = preceding_count + F.col("size")
    return materialize(
        runs_df.select(*_RUN_KEYS, offset.alias("shift"), last_position.alias("last"))
    )


def _aggregate_preceding_runs(agg_expr: Column) -> Column:
    window = Window.partitionBy("conv_id").orderBy("block")
    return F.coalesce(
        agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _assign_turn_positions(sorted_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the turns in ``runs_df`` with their 1-based ``position`` in the conversation."""
    position = (F.col("serial") + F.col("shift")).alias("position")
    return sorted_df.join(runs_df, _RUN_KEYS).select(*_TURN_KEYS, "block", position)


def _find_maximal_conversations(positions_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``length`` and ``n_copies`` of conversations that no longer one extends.

    The hash of k turns is the hash of the first k - 1 XORed with a hash of k and the k-th turn. It
    can therefore be computed as a running XOR within each run, seeded with the preceding runs' XOR.
    """
    turn_hashes = {
        hash_col: F.xxhash64(F.lit(hash_col), "position", "digest")
        for hash_col in _HASH_COLUMNS
    }

    def map_hash_cols(expr_fn: Callable[[str], Column]) -> list[Column]:
        return [expr_fn(hash_col).alias(hash_col) for hash_col in _HASH_COLUMNS]

    def hash_preceding_turns(hash_col: str) -> Column:
        running_xor = F.bit_xor(turn_hashes[hash_col]).over(
            Window.partitionBy(*_RUN_KEYS).orderBy("position")
        )
        return F.col(hash_col).bitwiseXOR(running_xor).bitwiseXOR(turn_hashes[hash_col])

    run_totals_df = positions_df.groupBy(*_RUN_KEYS).agg(
        F.count("*").alias("length"),
        *map_hash_cols(lambda hash_col: F.bit_xor(turn_hashes[hash_col])),
    )
    seeds_df = run_totals_df.select(
        *_RUN_KEYS,
        *map_hash_cols(lambda hash_col: _aggregate_preceding_runs(F.bit_xor(hash_col))),
    )
    prefixes_df = positions_df.join(seeds_df, _RUN_KEYS).select(
        *map_hash_cols(hash_preceding_turns)
    )
    conversations_df = run_totals_df.groupBy("conv_id").agg(
        F.sum("length").alias("length"), *map_hash_cols(F.bit_xor)
    )
    deduplicated_df = conversations_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("length").alias("length"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated_df.join(prefixes_df.distinct(), _HASH_COLUMNS, "left_anti")


def _render_parts(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    markers = [
        marker for marker in (template.opening, template.closing) if len(marker) > 1
    ]
    marker_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )

    def escape_markers(text: Column) -> Column:
        return F.regexp_replace(text, marker_pattern, "$0 ") if markers else text

    def apply_template(turn: Column) -> Column:
        head = F.concat(
            F.lit(template.opening),
            escape_markers(turn["role"]),
            F.lit(template.after_role),
        )
        body = F.concat(escape_markers(turn["text"]), F.lit(template.closing))
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            head.alias("head"), body.alias("body"), is_trained.alias("trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["trained"], F.concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.after_turn)).alias("chars"), spans.alias("spans")
        )

    def render_turn(turn: Column) -> Column:
        return F.concat(turn["head"], turn["body"], F.lit(template.after_turn))

    state_schema = "struct<chars: long, spans: array<struct<start: long, end: long>>>"
    final_state = F.aggregate(
        "turns", F.struct(F.lit(0), F.array()).cast(state_schema), accumulate_spans
    )
    return parts_df.withColumn("turns", F.transform("turns", apply_template)).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        final_state["spans"].alias("trained_spans"),
    )
