"""Find each text's best match within edit distance 2, exactly and without a cross join.

Both sides are mapped to blocking keys such that any two texts within that distance share a key,
and only texts that share one are compared. The number of candidates per key is bounded by text
length alone, however many similar texts there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.operators.rows import (
    first_row_per_group,
    union_by_name,
    top_n_per_group,
)
from faultboard.session import is_broadcastable, get_shuffle_partitions
from faultboard.sinks.scratch import materialize

MAX_EDIT_DISTANCE = 2
CHUNK_SIZE = 16
LONG_TEXT_MIN_LENGTH = CHUNK_SIZE * (MAX_EDIT_DISTANCE + 1)
LENGTH_BUCKET_WIDTH = 16

# A text of n code points has about DELETION_COST * n * n deletion keys.
DELETION_COST = 0.5


def find_best_fuzzy_matches(texts: DataFrame, factor: int) -> DataFrame:
    """Match each ``text`` to its best ``partner`` with at least ``factor`` times as many uses.

    ``texts`` must have unique ``text`` values and positive ``uses``, and ``factor`` must exceed 1.
    Matches are ranked by fewest ``edits`` (Levenshtein distance in code points), then highest
    ``partner_uses``, then sort order. Texts without a match are omitted.
    """
    length = F.length("text")
    match_targets = texts.filter(F.col("uses") >= factor)
    chunk_probes = _build_blocking_keys(
        texts.filter(length >= LONG_TEXT_MIN_LENGTH - MAX_EDIT_DISTANCE),
        MAX_EDIT_DISTANCE,
    )
    chunk_entries = materialize(
        _select_rarest_keys(
            _build_blocking_keys(
                match_targets.filter(length >= LONG_TEXT_MIN_LENGTH), 0
            )
        )
    )

    # Use deletion keys for short texts, and for long texts with a chunk key that is too frequent.
    is_hot_key = F.col("sharers") > DELETION_COST * length * length
    hot_key_probes = chunk_probes.join(
        chunk_entries.filter(is_hot_key).select("key").distinct(), "key", "semi"
    )
    deletion_probes = _deletions(
        texts.filter(length < LONG_TEXT_MIN_LENGTH + MAX_EDIT_DISTANCE), hot_key_probes
    )
    deletion_entries = _deletions(
        match_targets.filter(length < LONG_TEXT_MIN_LENGTH),
        chunk_entries.filter(is_hot_key),
    )
    # Targets that differ only at the deleted positions are equally close via that key, so keep one.
    dedup_keys = ["key", "rest", "first", "second", "length"]
    best_entries = first_row_per_group(
        deletion_entries.withColumn("length", length),
        dedup_keys,
        [F.desc("uses"), "text"],
    )

    # Spark's size estimates miss the key fan-out, so only the materialized side may be broadcast.
    index_entries = union_by_name(
        best_entries, chunk_entries.filter(~is_hot_key)
    ).select("key", "text", "uses")
    index = materialize(index_entries.toDF("key", "partner", "partner_uses"))
    edit_distance = F.levenshtein("text", "partner", MAX_EDIT_DISTANCE).alias("edits")
    candidates = (
        union_by_name(deletion_probes, chunk_probes)
        .join(index.hint("broadcast" if is_broadcastable(index) else "merge"), "key")
        .filter(F.col("partner_uses") >= factor * F.col("uses"))
        .select("text", "uses", "partner", "partner_uses", edit_distance)
        .filter(F.col("edits") > 0)
    )
    return first_row_per_group(
        candidates, ["text"], ["edits", F.desc("partner_uses"), "partner"]
    )


def _deletions(*frames: DataFrame) -> DataFrame:
    """Generate every variant (``rest``) of each text with up to two code points deleted.

    Texts within two edits of each other share a variant. ``first`` and ``second`` are the deleted
    positions; a position past the end deletes nothing.
    """
    text = F.col("text")
    first_pos = F.col("first")
    second_pos = F.col("second")
    variant = F.concat(
        F.left(text, first_pos - 1),
        F.substr(text, first_pos + 1, second_pos - first_pos - 1),
        F.substr(text, second_pos + 1),
    )
    end_pos = F.length(text) + 1
    # Each text explodes into hundreds of rows, so repartition even a single small input file.
    texts = union_by_name(*frames).select("text", "uses")
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "text")
        .distinct()
        .withColumn("first", F.explode(F.sequence(F.lit(1), end_pos)))
        .withColumn(
            "second",
            F.explode(F.sequence(first_pos + 1, F.greatest(end_pos, first_pos + 1))),
        )
        .withColumn("rest", variant)
        .withColumn("key", F.xxhash64("rest"))
    )


def _build_blocking_keys(texts: DataFrame, max_shift: int) -> DataFrame:
    """Build keys from each text's numbered chunks, shifted up to ``max_shift`` positions either way.

    Two edits alter at most two of any three chunks and shift the third by at most two positions.
    They also change the length by at most two, so each key includes a length bucket. This keeps a
    very long text from being compared with the many short texts that share its prefix.
    """
    last_chunk = F.floor((F.length("text") + max_shift) / CHUNK_SIZE).cast("int") - 1
    chunk_start = F.col("chunk") * CHUNK_SIZE + F.col("shift") + 1
    length_bucket_bounds = (
        F.floor((F.length("text") + delta) / LENGTH_BUCKET_WIDTH)
        for delta in (-max_shift, max_shift)
    )
    blocking_key = F.xxhash64(
        "band", "chunk", F.substr("text", chunk_start, F.lit(CHUNK_SIZE))
    ).alias("key")
    return (
        texts.withColumn("band", F.explode(F.sequence(*length_bucket_bounds)))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift))))
        .filter(chunk_start >= 1)
        .select("text", "uses", blocking_key)
    )


def _select_rarest_keys(keys: DataFrame) -> DataFrame:
    """Keep each text's three least frequent keys, to avoid joining texts on shared boilerplate."""
    key_counts = keys.groupBy("key").agg(F.count("*").alias("sharers"))
    return top_n_per_group(
        keys.join(key_counts, "key"),
        ["text"],
        ["sharers", "key"],
        MAX_EDIT_DISTANCE + 1,
    )
