"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter
has a random sign vector. A trigram's vector is the elementwise product of its three letter vectors,
each rotated by its position. A text's profile is the weighted sum of its trigram vectors, and a
language's prototype is the same sum over all its texts. The predicted language is the one whose
prototype has the highest cosine similarity to the profile.

Trigrams are weighted by the square root of their count, so heavily repeated words do not dominate.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.llm.columns import (
    by_batch,
    limit_arrow_batch_size,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from faultboard.llm.stretches import (
    to_lowercase_code_points,
    splitmix64,
    iter_chunk_batches,
    iter_strings,
)

DIMENSIONS = 4096
UNDETERMINED_LANG = "und"

# Prototypes are sent to every task. More distinct labels than this is treated as an error.
MAX_LANGUAGES = 2000

# The cosine similarity of unrelated vectors has mean 0 and standard deviation 1 / sqrt(dimensions).
# A text only counts as being in a language if it scores at least this many deviations above 0.
MIN_Z_SCORE = 3

CODE_POINT_BITS = 21
TRIGRAMS_PER_BLOCK = 512
TEXTS_PER_BLOCK = 512
GROUP_CHARS = 1 << 20

_BYTE_TO_SIGNS = 1 - 2 * np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1
).astype("f4")


class LanguagePrototypes(NamedTuple):
    """Languages in alphabetical order, each with a unit-length row in ``vectors``."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguagePrototypes:
    """Fit one prototype per language from the full texts. ``dimensions`` must be a multiple of 64.

    Rows with no language or no letters are ignored, and empty input gives no prototypes. Trigram
    counts are aggregated map-side and then shuffled by language and trigram, so an imbalanced
    language distribution does not cause skew.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    vectors_df = (
        labelled_df.filter(F.col("lang").isNotNull())
        .mapInArrow(_count_language_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_bundle_languages, dimensions), "lang string, vector array<double>"
        )
        .groupBy("lang")
        .applyInArrow(_merge_partial_bundles, "lang string, vector array<double>")
    )
    table = vectors_df.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
    )
    return LanguagePrototypes(table["lang"].to_pylist(), _normalize_rows(vectors))


def identify_language(
    docs: DataFrame, prototypes: LanguagePrototypes, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the closest language, and ``score``, its cosine similarity from 0 to 1.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if there are no
    prototypes. Ties are broken alphabetically. Very long texts are encoded in chunks, without
    truncation. Rows are scored independently, so duplicates are preserved and empty input gives
    empty output. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return expand_struct(docs, _prediction_column(prototypes, text_col))


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, text_col: str = "text"
) -> DataFrame:
    """Return the rows, unchanged, whose text matches some language significantly above chance.

    Null texts and texts with no letters are dropped. If there are no prototypes to compare against,
    only those rows are dropped.
    """
    if not prototypes.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    score_col = unique_column_name(docs)
    noise_std = prototypes.vectors.shape[1] ** -0.5
    scored_df = docs.withColumn(
        score_col, _prediction_column(prototypes, text_col)["score"]
    )
    return scored_df.filter(F.col(score_col) >= MIN_Z_SCORE * noise_std).drop(score_col)


def _prediction_column(prototypes: LanguagePrototypes, text_col: str) -> Column:
    return_type = "struct<lang_pred: string, score: double>"
    return by_batch(
        partial(_predict_batch, prototypes), sanitize_text(text_col), return_type
    )


def _predict_batch(prototypes: LanguagePrototypes, texts: pa.Array) -> pa.Array:
    labels = np.array([*prototypes.languages, UNDETERMINED_LANG], object)
    label_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    for start in range(0, len(texts) if prototypes.languages else 0, TEXTS_PER_BLOCK):
        block = slice(start, start + TEXTS_PER_BLOCK)
        vectors = encode_texts(texts[block], prototypes.vectors.shape[1])
        # Round so that ties do not depend on floating-point summation order.
        similarities = (_normalize_rows(vectors) @ prototypes.vectors.T).round(9)
        label_indices[block] = np.where(
            vectors.any(axis=1), similarities.argmax(axis=1), -1
        )
        scores[block] = similarities.max(axis=1).clip(0, 1)
    fields = [pa.array(labels[label_indices], pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])


def encode_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the weighted sum of each text's trigram vectors, or zeros if it has no letters."""
    vectors = np.zeros((len(texts), dimensions), np.float32)
    for rows, trigrams, counts in _iter_trigram_counts(texts):
        _accumulate_trigram_vectors(vectors, rows, trigrams, counts)
    return vectors.astype(np.float64)


def encode_letters(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random sign vector, packed into 64-bit words. A set bit means -1."""
    return splitmix64(code_points[:, None] << 32 | np.arange(dimensions // 64))


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed trigram vectors. Multiplying signs is an XOR on the packed bits."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for position in range(3):
        codes = (trigrams >> position * CODE_POINT_BITS) % (1 << CODE_POINT_BITS)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        packed_vectors ^= np.roll(
            encode_letters(unique_codes, dimensions), position, axis=1
        )[inverse]
    return packed_vectors


def _accumulate_trigram_vectors(
    sums: np.ndarray, rows: np.ndarray, trigrams: np.ndarray, counts: np.ndarray
) -> None:
    """Add each trigram's weighted vector to its row of ``sums``. Equal trigrams must be adjacent.

    Each block of trigrams is unpacked once and added to all its rows in one matrix product. Weights
    are rounded to integers, so the sums are exact and independent of how rows are batched.
    """
    weights = np.rint(4 * np.sqrt(counts)).astype(np.float32)
    is_first = np.diff(trigrams, prepend=-1) != 0
    trigram_ids = np.cumsum(is_first) - 1
    unique_trigrams = trigrams[is_first]
    block_bounds = [*np.flatnonzero(is_first)[::TRIGRAMS_PER_BLOCK], len(trigrams)]
    for start, end in zip(block_bounds, block_bounds[1:]):
        packed = _bind_trigrams(
            unique_trigrams[trigram_ids[start] : trigram_ids[end - 1] + 1],
            sums.shape[1],
        )
        signs = _BYTE_TO_SIGNS.take(packed.view(np.uint8), axis=0).reshape(
            len(packed), -1
        )
        unique_rows, inverse = np.unique(rows[start:end], return_inverse=True)
        block_weights = np.zeros(len(unique_rows) * len(packed), np.float32)
        np.add.at(
            block_weights,
            inverse * len(packed) + trigram_ids[start:end] - trigram_ids[start],
            weights[start:end],
        )
        sums[unique_rows] += block_weights.reshape(len(unique_rows), -1) @ signs


def _iter_trigram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, trigrams and counts for each batch of chunks, grouped by trigram.

    Each letter is the middle of one trigram. Anything but a letter or mark is treated as a space.
    """
    padded_texts = (
        f" {unicodedata.normalize('NFC', text)} " for text in iter_strings(texts)
    )
    for batch in iter_chunk_batches(padded_texts, overlap=2, group_chars=GROUP_CHARS):
        codes, letters = to_lowercase_code_points(batch.joined, "LM", "L")
        is_middle = letters > 0
        ends = np.append(batch.starts[1:], len(codes) + 1)
        is_middle[batch.starts] = is_middle[ends - 2] = False
        trigrams = (
            codes[:-2] << 2 * CODE_POINT_BITS
            | codes[1:-1] << CODE_POINT_BITS
            | codes[2:]
        )
        encoded = pa.array(trigrams[is_middle[1:-1]]).dictionary_encode()
        chunk_ids = np.repeat(
            np.arange(len(ends)), np.add.reduceat(is_middle, batch.starts)
        )
        pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(ends) + chunk_ids
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        trigram_ids, chunk_ids = np.divmod(pair_keys, len(ends))
        yield batch.rows[chunk_ids], encoded.dictionary.to_numpy()[trigram_ids], counts


def _count_language_trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for lang_idx, lang in enumerate(langs.dictionary):
            texts = batch["text"].filter(langs.indices.to_numpy() == lang_idx)
            for _, trigrams, counts in _iter_trigram_counts(texts):
                run_starts = np.flatnonzero(np.diff(trigrams, prepend=-1))
                totals = np.add.reduceat(counts, run_starts)
                columns = [
                    pa.repeat(lang, len(run_starts)),
                    trigrams[run_starts],
                    totals,
                ]
                yield pa.record_batch(columns, names=["lang", "trigram", "count"])


def _bundle_languages(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for unsorted_batch in batches:
        batch = unsorted_batch.sort_by("trigram")
        langs = batch["lang"].dictionary_encode()
        sums = np.zeros((len(langs.dictionary), dimensions))
        _accumulate_trigram_vectors(
            sums, *map(np.asarray, (langs.indices, batch["trigram"], batch["count"]))
        )
        yield pa.record_batch({"lang": langs.dictionary, "vector": list(sums)})


def _merge_partial_bundles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the partial vectors of a single language, one batch at a time."""
    total = 0
    for batch in batches:
        total += (
            batch["vector"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        )
    yield pa.record_batch({"lang": batch["lang"][:1], "vector": [total]})


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
