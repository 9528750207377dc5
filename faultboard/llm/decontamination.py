"""Seed-and-extend detection of benchmark items, including edited copies, in training texts.

All of an item's word n-grams are used as seeds, regardless of frequency, so the result for a text
does not depend on the rest of the corpus. A single pass joins passages to the items whose seeds
they contain and scores each candidate pair by word-level local alignment (Smith and Waterman,
1981), skipping pairs whose upper bound is too low. The seed index is broadcast one bounded block of
items at a time, so the search shuffles no text and a passage in a million texts causes no skew.

Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation.
An n-gram may skip one word, in both the item and the text, so a copy still shares seeds even with a
substitution, deletion or insertion at every third word.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.llm.columns import by_batch, unique_column_name, sanitize_text
from faultboard.llm.stretches import (
    to_lowercase_code_points,
    splitmix64,
    iter_chunk_batches,
    iter_strings,
)
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.rows import union_by_name
from faultboard.sinks.scratch import materialize

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1

# Maximum bytes of item text that a task holds at once. Larger benchmarks take multiple passes.
BLOCK_BYTES = 1 << 24

# Overlap between the chunks of a long text, as a multiple of the longest item's length.
OVERLAP_ITEMS = 4

# Maximum size of the n-gram prefilter. A saturated filter only causes more index lookups.
PREFILTER_BYTES = 1 << 26

_LEAKS_SCHEMA = "array<struct<item_id: long, score: long, similarity: double, start: long, end: long>>"
_LEAK_DTYPES = {
    "item_id": "i8",
    "score": "i8",
    "similarity": "f8",
    "start": "i8",
    "end": "i8",
}
_HASH_BASE = 0x9E3779B97F4A7C15
_CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)


class LeakThresholds(NamedTuple):
    """Thresholds for selecting alignment candidates and reporting leaks.

    A passage is aligned with an item if it has at least ``min_seeds`` occurrences of the item's
    n-grams, each ``seed_words`` long.

    A leak must reach either ``min_similarity`` times the score of an exact copy or the score of
    ``sure_words`` consecutive matches, which catches excerpts of long items. It must also reach the
    score of ``min_words`` consecutive matches, since shorter phrases are common in unrelated text.
    An item shorter than that leaks only if it is copied verbatim in full. An item with fewer than
    ``seed_words`` words has no n-grams and never matches.
    """

    seed_words: int = 3
    min_seeds: int = 2
    min_similarity: float = 0.5
    sure_words: int = 13
    min_words: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    text: str = "text",
    into: str = "leaks",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each full text.

    Each leak has the ``item_id``, the alignment ``score``, a ``similarity`` from 0 to 1, and the
    zero-based ``start`` and ``end`` character offsets of the match. An item is listed once per text
    with its best match, or the first on a tie. The list is sorted by item.

    Null and empty texts have no leaks, and null and empty items never match. Items are
    deduplicated, and an item without an id is reported with a null id. Duplicate rows in ``docs``
    are preserved, empty input gives empty output, and an empty benchmark yields no leaks. An
    existing column named by ``into`` is replaced.

    A benchmark larger than ``block_bytes`` is searched one block at a time. Between passes only the
    leaks are materialized, keyed by text digest, and a single join adds them back to ``docs``.
    """
    clean_text = sanitize_text(text)
    block_leaks = F.array().cast(_LEAKS_SCHEMA)
    stored_dfs = []
    digest = F.unhex(F.sha2(clean_text, 256)).alias("digest")
    for block_idx, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            leaks_df = docs.select(digest, block_leaks.alias("leaks")).filter(
                F.size("leaks") > 0
            )
            stored_dfs.append(materialize(leaks_df.distinct()))
        block_leaks = by_batch(
            _BenchmarkIndex(block, thresholds).leaks_in, clean_text, _LEAKS_SCHEMA
        )
    stored_col = unique_column_name(docs, into)
    joined_df = _join_stored_leaks(docs, digest, stored_dfs, stored_col)
    return joined_df.withColumn(
        into, F.sort_array(F.concat(stored_col, block_leaks))
    ).drop(stored_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a leak, preserving all columns regardless of name."""
    leaks_col = unique_column_name(docs)
    annotated_df = find_leaks(docs, benchmark, thresholds, text, into=leaks_col)
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end positions in ``item`` and ``passage``.

    Only one row of the scoring matrix is stored. The gap penalty is linear, so gaps within a row
    are vectorized as a running maximum.
    """
    gap_scores = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_pos, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
            row[1:] + GAP_SCORE,
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_scores) + gap_scores
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), item_pos, int(end)
    return best


def _score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score without computing the scoring matrix.

    Only words in the item can match, and two adjacent matches incur a gap penalty unless that
    bigram also occurs in the item.
    """
    in_item = _isin(passage, item)
    needs_gap = (
        in_item[:-1]
        & in_item[1:]
        & ~_isin(_hash_ngrams(passage, [0, 1]), _hash_ngrams(item, [0, 1]))
    )
    word_scores = np.where(in_item, MATCH_SCORE, max(MISMATCH_SCORE, GAP_SCORE))
    prefix_sums = np.cumsum(word_scores + GAP_SCORE * np.append(False, needs_gap))
    return int(
        (prefix_sums - np.minimum.accumulate(prefix_sums - word_scores)).max(initial=0)
    )


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but faster on short arrays."""
    sorted_values = np.sort(test_values)
    return sorted_values.searchsorted(values) < sorted_values.searchsorted(
        values, "right"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items as Arrow tables, each with at most ``block_bytes`` of text."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    items_df, size = items_df.filter(F.col("text") != "").distinct(), F.octet_length(
        "text"
    )
    total_bytes, max_item_bytes = items_df.agg(F.sum(size), F.max(size)).first()
    if not total_bytes:
        return
    if max_item_bytes > block_bytes:
        raise ValueError(
            f"an item has {max_item_bytes} bytes; raise block_bytes or split it"
        )
    num_blocks, largest_block_bytes, block_id = (
        math.ceil(total_bytes / block_bytes),
        total_bytes,
        F.lit(0),
    )
    while largest_block_bytes > block_bytes:
        num_blocks += math.ceil(num_blocks / 4)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        (largest_block_bytes,) = (
            items_df.groupBy(block_id)
            .agg(F.sum(size).alias("size"))
            .agg(F.max("size"))
            .first()
        )
    yield from filter(
        len, (items_df.filter(block_id == i).toArrow() for i in range(num_blocks))
    )


def _join_stored_leaks(
    docs: DataFrame, digest: Column, stored_dfs: Sequence[DataFrame], into: str
) -> DataFrame:
    """Left-join the ``leaks`` from ``stored_dfs`` to ``docs``. Each must be unique on ``digest``."""
    empty_leaks = F.array().cast(_LEAKS_SCHEMA)
    if not stored_dfs:
        return docs.withColumn(into, empty_leaks)
    merged_leaks = F.flatten(F.collect_list("leaks")).alias("leaks")
    leaks_df = materialize(
        union_by_name(*stored_dfs).groupBy("digest").agg(merged_leaks)
    )
    packed_df = docs.select(F.struct("*").alias("row"), digest)
    joined_df = skew_safe_join(packed_df, leaks_df, ["digest"], "left")
    return joined_df.select("row.*", F.coalesce("leaks", empty_leaks).alias(into))


class _HashedWords(NamedTuple):
    """The hash and character span of each word in a text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _WordHasher:
    """Splits texts into words and hashes them with a vectorized polynomial hash."""

    def __init__(self):
        self._powers = self._inverses = np.ones(0, np.uint64)

    def __call__(self, text: str) -> _HashedWords:
        (codes,) = to_lowercase_code_points(f" {text} ", "LMN")
        if len(codes) > len(self._powers):
            bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
            base_arrays = (np.full(2 * len(codes), base, np.uint64) for base in bases)
            self._powers, self._inverses = map(np.cumprod, base_arrays)
        is_word_char = codes > 0
        # CJK text has no spaces between words, so treat each character as a word.
        is_joinable = is_word_char & (
            (codes < _CJK_CODE_POINT_RANGE[0]) | (codes > _CJK_CODE_POINT_RANGE[1])
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        starts = np.flatnonzero(is_boundary & is_word_char[1:])
        ends = np.flatnonzero(is_boundary & is_word_char[:-1])
        prefix_sums = np.cumsum(codes.view(np.uint64) * self._powers[: len(codes)])
        return _HashedWords(
            splitmix64(
                (prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts]
            ),
            starts,
            ends,
        )


def _skipgram_patterns(size: int) -> list[list[int]]:
    """Return the offset patterns for n-grams of ``size`` words that skip at most one inner word."""
    return [
        [offset + (offset >= skip_pos) for offset in range(size)]
        for skip_pos in range(1, size + 1)
    ]


def _hash_ngrams(words: np.ndarray, pattern: list[int]) -> np.ndarray:
    """Hash the n-gram at each position. The hash depends on the selected words, not the pattern."""
    num_ngrams = max(len(words) - pattern[-1], 0)
    ngrams = np.zeros(num_ngrams, np.uint64)
    for offset in pattern:
        ngrams = ngrams * np.uint64(_HASH_BASE) + words[offset : offset + num_ngrams]
    return ngrams


class _BenchmarkIndex:
    """An inverted n-gram index over one block of benchmark items."""

    def __init__(self, block: pa.Table, thresholds: LeakThresholds):
        texts = block["text"].to_pylist()
        hasher = _WordHasher()
        self.sensitivity = thresholds
        self.ids = block["item_id"].to_pylist()
        self.words = [hasher(text).hashes for text in texts]
        self.overlap = OVERLAP_ITEMS * max(map(len, texts))
        self.shapes = _skipgram_patterns(thresholds.seed_words)
        item_ngrams = (
            [_hash_ngrams(words, pattern) for pattern in self.shapes]
            for words in self.words
        )
        self._index([np.unique(np.concatenate(ngrams)) for ngrams in item_ngrams])
        # Even an exact copy of a very short item may have fewer than ``min_seeds`` seeds.
        contiguous_counts = (
            np.array(list(map(len, self.words))) - thresholds.seed_words + 1
        )
        self.min_seeds = np.minimum(
            np.where(contiguous_counts > 0, contiguous_counts, np.inf),
            thresholds.min_seeds,
        )

    def _index(self, item_ngrams: list[np.ndarray]) -> None:
        """Build the inverted index from n-grams to items, assigning n-gram ids in sorted order."""
        sizes = list(map(len, item_ngrams))
        self.grams, ngram_ids = np.unique(
            np.concatenate(item_ngrams), return_inverse=True
        )
        self.numbers_of = np.split(ngram_ids.astype(np.int32), np.cumsum(sizes))[:-1]
        item_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.owners = item_indices[np.argsort(ngram_ids, kind="stable")]
        self.first_owner = np.append(0, np.cumsum(np.bincount(ngram_ids))).astype(
            np.int32
        )
        # This sparse prefilter rejects nearly all corpus n-grams with a single lookup.
        self.sieve = np.zeros(
            min(16 << len(self.grams).bit_length(), PREFILTER_BYTES), bool
        )
        self.sieve[self._slots(self.grams)] = True

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        return ngrams.view(np.int64) & len(self.sieve) - 1

    def leaks_in(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        best_leaks: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, words, positions, ngram_ids in self._hits(
            texts, int(self.min_seeds.min())
        ):
            for item_idx, start, end in self._passages(positions, ngram_ids):
                leak = self._leak(
                    item_idx, _HashedWords(*(column[start:end] for column in words))
                )
                if leak and (
                    item_idx not in best_leaks[row]
                    or leak[1] > best_leaks[row][item_idx][1]
                ):
                    best_leaks[row][item_idx] = leak
        arrow_type = pa.list_(pa.struct(_LEAK_DTYPES))
        return pa.array([list(leaks.values()) for leaks in best_leaks], arrow_type)

    def _hits(self, texts: pa.Array, min_hits: int) -> Iterator[tuple]:
        """Yield (row, words, hit positions, n-gram ids) per chunk with at least ``min_hits`` hits."""
        hasher = _WordHasher()
        for batch in iter_chunk_batches(iter_strings(texts), self.overlap):
            words = hasher(batch.joined)
            chunk_bounds = np.append(
                np.searchsorted(words.starts, batch.starts), len(words.starts)
            )
            hits = np.hstack(
                [
                    self._look_up(words.hashes, chunk_bounds, pattern)
                    for pattern in self.shapes
                ]
            )
            positions, ngram_ids = hits[:, np.argsort(hits[0], kind="stable")]
            hit_bounds = np.searchsorted(positions, chunk_bounds)
            for i in np.flatnonzero(np.diff(hit_bounds) >= min_hits):
                word_slice = slice(*chunk_bounds[i : i + 2])
                hit_slice = slice(*hit_bounds[i : i + 2])
                shift = batch.offsets[i] - batch.starts[i]
                spans = words.starts[word_slice] + shift, words.ends[word_slice] + shift
                chunk_words = _HashedWords(words.hashes[word_slice], *spans)
                yield batch.rows[i], chunk_words, positions[hit_slice] - chunk_bounds[
                    i
                ], ngram_ids[hit_slice]

    def _look_up(
        self, words: np.ndarray, chunk_bounds: np.ndarray, pattern: list[int]
    ) -> np.ndarray:
        """Return the positions and ids of indexed n-grams of one pattern that fit within a chunk."""
        ngrams = _hash_ngrams(words, pattern)
        positions = np.flatnonzero(self.sieve[self._slots(ngrams)])
        ngram_ids = np.searchsorted(self.grams, ngrams[positions]).clip(
            max=len(self.grams) - 1
        )
        chunk_ends = chunk_bounds[np.searchsorted(chunk_bounds, positions, "right")]
        is_match = (self.grams[ngram_ids] == ngrams[positions]) & (
            positions + pattern[-1] < chunk_ends
        )
        return np.stack([positions[is_match], ngram_ids[is_match]])

    def _passages(
        self, positions: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the item index and surrounding word range for each cluster with enough seeds."""
        unique_ids, counts = np.unique(ngram_ids, return_counts=True)
        postings = [
            self.owners[slice(*self.first_owner[ngram_id : ngram_id + 2])]
            for ngram_id in unique_ids
        ]
        candidates, inverse = np.unique(np.concatenate(postings), return_inverse=True)
        seed_counts = np.bincount(inverse, np.repeat(counts, list(map(len, postings))))
        for item_idx in candidates[seed_counts >= self.min_seeds[candidates]].tolist():
            item_hits = positions[_isin(ngram_ids, self.numbers_of[item_idx])]
            radius = 2 * len(self.words[item_idx])
            for cluster in np.split(
                item_hits, np.flatnonzero(np.diff(item_hits) > radius) + 1
            ):
                if len(cluster) >= self.min_seeds[item_idx]:
                    yield item_idx, max(cluster[0] - radius, 0), cluster[-1] + radius

    def _leak(self, item_idx: int, passage: _HashedWords) -> tuple | None:
        words = self.words[item_idx]
        thresholds = self.sensitivity
        min_words = min(thresholds.min_words, len(words))
        required_words = max(
            min_words,
            min(thresholds.min_similarity * len(words), thresholds.sure_words),
        )
        if _score_upper_bound(words, passage.hashes) < MATCH_SCORE * required_words:
            return None
        score, item_end, passage_end = align(words, passage.hashes)
        if score < MATCH_SCORE * required_words:
            return None
        # Align the reversed prefixes to find where the match starts.
        *_, length = align(words[:item_end][::-1], passage.hashes[:passage_end][::-1])
        span = int(passage.starts[passage_end - length]), int(
            passage.ends[passage_end - 1]
        )
        return self.ids[item_idx], score, score / (MATCH_SCORE * len(words)), *span
