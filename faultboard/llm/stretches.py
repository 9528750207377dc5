"""Split texts of any length into chunks that NumPy can process in bounded memory."""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STRETCH_CHARS = 1 << 18


class ChunkBatch(NamedTuple):
    """Chunks from multiple texts, joined by newlines.

    For each chunk, ``starts`` holds its position in ``joined``, ``rows`` the index of its source
    text and ``offsets`` its position in that text.
    """

    joined: str
    starts: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield texts one at a time to avoid holding a second copy of the batch in memory."""
    return (text.as_py() for text in texts)


def iter_chunk_batches(
    texts: Iterable[str], overlap: int, group_chars: int = STRETCH_CHARS
) -> Iterator[ChunkBatch]:
    """Split texts into chunks overlapping by ``overlap`` characters, in similarly sized batches.

    Chunk boundaries depend only on the text itself, so results are independent of batching.
    """
    step = max(STRETCH_CHARS, overlap)
    batch, batch_chars = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(len(text) - overlap, 1), step):
            chunk = text[offset : offset + step + overlap]
            batch.append((chunk, batch_chars, row, offset))
            batch_chars += len(chunk) + 1
            if batch_chars >= group_chars:
                yield _build_chunk_batch(batch)
                batch, batch_chars = [], 0
    if batch:
        yield _build_chunk_batch(batch)


def _build_chunk_batch(batch: list[tuple[str, int, int, int]]) -> ChunkBatch:
    chunks, *positions = zip(*batch)
    return ChunkBatch("\n".join(chunks), *map(np.array, positions))


def to_lowercase_code_points(text: str, *categories: str) -> Iterator[np.ndarray]:
    """Map characters to lowercase code points, or to 0 outside the given major Unicode categories.

    Yields one array for each string in ``categories``, such as "LN" for letters and numbers.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    lookup = np.bincount(code_points, minlength=1)
    distinct_code_points = np.flatnonzero(lookup)
    for allowed_categories in categories:
        lookup[distinct_code_points] = [
            (
                ord(char.lower()[0])
                if unicodedata.category(char)[0] in allowed_categories
                else 0
            )
            for char in map(chr, distinct_code_points.tolist())
        ]
        yield lookup.take(code_points)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the SplitMix64 constants and shifts."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
