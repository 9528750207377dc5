"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Similar texts have fingerprints (Charikar, 2002) with a small Hamming distance. Fingerprints are
bucketed in several hash tables, each keyed by the bits under one mask. The masks follow Pagh
("Locality-sensitive Hashing without False Negatives", 2016), so every pair within the radius is
guaranteed to collide in some table. Grouping reads texts once and shuffles only ids and
fingerprints.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultboard.llm.columns import by_batch, unique_column_name, sanitize_text
from faultboard.operators.graphs import connected_components
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import union_by_name
from faultboard.sinks.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
SEED = 42

# Buckets with more distinct fingerprints than this are split using additional masks.
MAX_BUCKET_SIZE = 256

# Matches up to 1 MiB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``key`` as ``doc_id`` and its 64-bit SimHash ``fingerprint`` as a long.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every shingle, including
    duplicates, is hashed with XXH64. A bit is set if it is set in over half of the hashes, so a tie
    gives 0. A text with too few words is a single shingle; null, empty and blank texts have
    fingerprint 0. Long texts are hashed in chunks.
    """
    batch_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    fingerprint = by_batch(batch_fn, sanitize_text(text).cast("binary"), "long")
    return docs.select(F.col(key).alias("doc_id"), fingerprint.alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are linked, and each connected component is
    labeled with its smallest id. Texts without words form an ordinary component. Duplicate rows are
    preserved, and different texts that share an id are evaluated independently. Rows with a null id
    are linked as usual, and a component with only such rows has a null ``component_id``. Other
    columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words, key, text))
    return group_fingerprints(fingerprints_df, radius)


def group_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the shuffle, so exact duplicates add no cost. The graph's
    nodes are fingerprints; ids only label its components, so they may be of any type.
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    edges_df = materialize(
        _find_similarity_edges(distinct_df.select("fingerprint"), radius, bucket_limit)
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    linked_df = materialize(distinct_df.join(components_df, "fingerprint"))
    labels_df = linked_df.groupBy("component").agg(F.min("first").alias("name"))
    labeled_df = skew_safe_join(linked_df.drop("first"), labels_df, ["component"])
    lookup_df = distinct_df.join(labeled_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("name", "first").alias("component_id")
    )
    grouped_df = skew_safe_join(
        fingerprints_df, materialize(lookup_df), ["fingerprint"]
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the row with the smallest integer id in each near-duplicate group, unchanged.

    Duplicate rows are reduced to one. A row with a null id is kept only if every id in its group is
    null. Different texts that share an id are evaluated independently. Other columns may have any
    name.
    """
    # Build a row key that sorts by id, nulls last, and then by a hash of the text.
    sortable_id = F.lpad(F.hex(F.col(key).cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
    row_key = F.concat(
        F.coalesce(sortable_id, F.lit("~")), F.hex(F.xxhash64(sanitize_text(text)))
    )
    row_key_col = unique_column_name(docs)
    keyed_df = docs.withColumn(row_key_col, row_key)
    groups_df = find_near_duplicate_groups(
        keyed_df, shingle_words, radius, row_key_col, text
    )
    canonical_keys_df = groups_df.select(
        F.col("component_id").alias(row_key_col)
    ).distinct()
    # Spark also deduplicates these rows before the shuffle, and the join reuses that shuffle.
    window = Window.partitionBy(row_key_col).orderBy(
        F.to_json(F.struct("*").dropFields(text))
    )
    rank_col = unique_column_name(keyed_df)
    deduped_df = keyed_df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return deduped_df.join(canonical_keys_df, row_key_col, "left_semi").drop(
        row_key_col, rank_col
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return covering LSH masks as signed longs.

    For any ``radius`` bits outside ``fixed_mask``, at least one mask excludes them all. The free
    bits are labeled round-robin with the non-zero binary vectors of length radius + 1. Mask v
    contains ``fixed_mask`` and the bits whose label has an odd dot product with v. The labels of
    ``radius`` bits cannot span the space, so some v is orthogonal to all of them and its mask
    excludes those bits.
    """
    # Put unit vectors first so that radius + 1 free bits are enough to span the space.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    masks = (
        fixed_mask % 2**FINGERPRINT_BITS
        | sum(1 << bit for bit in free_bits if (labels[bit] & vector).bit_count() % 2)
        for vector in vectors
    )
    return sorted(
        {mask - 2**FINGERPRINT_BITS * (mask >> FINGERPRINT_BITS - 1) for mask in masks}
    )


def _find_similarity_edges(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within the radius.

    Members of an oversized bucket are equal under its mask and differ only in the remaining bits,
    so covering those bits splits the bucket without losing a pair. Each level fixes about half of
    the remaining bits, and a bucket with f free bits has at most 2^f members.
    """
    # Ensures an oversized bucket has enough free bits for every mask to fix at least one more.
    max_size = max(bucket_limit, 2**radius)
    bucket_cols = ["mask", "masked"]
    entries_df = distinct_df.withColumn("mask", F.lit(0).cast("long"))
    masks = [0]
    bucket_dfs = []
    while masks:
        entries_df = _assign_buckets(entries_df, masks, radius)
        sizes_df = entries_df.groupBy(*bucket_cols).count()
        oversized_df = materialize(
            sizes_df.filter(F.col("count") > max_size).select(*bucket_cols)
        )
        members = skew_safe_join(
            entries_df, oversized_df, bucket_cols, "left_anti"
        ).groupBy(*bucket_cols)
        bucket_dfs.append(members.agg(F.collect_list("fingerprint").alias("of")))
        if masks := [
            mask for (mask,) in oversized_df.select("mask").distinct().collect()
        ]:
            entries_df = materialize(
                skew_safe_join(entries_df, oversized_df, bucket_cols, "left_semi")
            )
    candidates_df = union_by_name(*bucket_dfs).filter(F.size("of") > 1).select("of")
    return candidates_df.mapInArrow(
        partial(_link_buckets, radius=radius), "source long, target long"
    )


def _assign_buckets(entries_df: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each entry to one bucket for every mask that refines its current mask."""
    refinements = F.array(
        *(
            F.lit(build_covering_masks(radius, mask)).cast("array<long>")
            for mask in masks
        )
    )
    child_masks = F.map_from_arrays(F.lit(masks).cast("array<long>"), refinements)[
        F.col("mask")
    ]
    exploded_df = entries_df.select("fingerprint", F.explode(child_masks).alias("mask"))
    # Deduplicate because two masks can share a refinement.
    deduped_df = exploded_df.distinct() if len(masks) > 1 else exploded_df
    return deduped_df.withColumn(
        "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints in each bucket and yield a spanning forest of pairs within ``radius``."""
    for batch in batches:
        nodes = batch["of"].flatten()
        fingerprints = nodes.to_numpy().view(np.uint64)
        bucket_sizes = batch["of"].value_lengths().to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = np.arange(len(fingerprints))
        left = roots.copy()
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= radius
            ]
            roots = _union_components(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"source": nodes.take(non_roots), "target": nodes.take(roots[non_roots])}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_scores = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
    for row_scores, text in zip(bit_scores, texts):
        for shingles in _iter_shingles(text.as_py(), shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
            row_scores += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_scores > 0, bitorder="little").view("<i8"))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text, one iterator per chunk."""
    words: list[bytes] = []
    found_any = False
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, found_any = words[len(words) - size + 1 :], True
    if words and not found_any:
        yield iter([b" ".join(words)])
