"""Split texts at guaranteed token boundaries and batch the fragments by byte size.

Concatenating the tokens of a text's fragments gives the tokens of the full text. Texts of any
length can therefore be tokenized in bounded batches, and repeated fragments can be cached.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa

DEFAULT_TOKENIZER = "word_bpe_49k.json"
REMEMBERED_BYTES = 1 << 24

# Pre-tokenizer split patterns for byte-level BPE and end-of-word BPE, as their tokenizers define them.
BYTE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# The second-to-last UTF-8 bytes of all non-ASCII whitespace, and the lead bytes of ideographs.
_WIDE_SPACE_BYTES = bytes([0x80, 0x81, 0x9A, 0xC2])
_IDEOGRAPH_BYTES = bytes(range(0xE5, 0xEA))


class SplitBoundaries(NamedTuple):
    """Characters before which a text can be split without changing its tokenization.

    ``spaces`` are boundaries after any non-whitespace character, ``stops`` after an ASCII letter,
    and ``wide_stops`` after an ideograph.
    """

    spaces: bytes = b""
    stops: bytes = b""
    wide_stops: str = ""

    def among(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the byte offsets of the boundaries in UTF-8 ``data`` from ``start`` to ``end``."""
        lead_bytes = (
            self.spaces
            + self.stops
            + bytes(char.encode()[0] for char in self.wide_stops)
        )
        candidates = start + np.flatnonzero(_byte_mask(data[start:end], lead_bytes))

        def matches(offset: int, values: bytes) -> np.ndarray:
            return _byte_mask(data.take(candidates + offset, mode="clip"), values)

        after_space = matches(-1, bytes(range(ord(" ") + 1))) | matches(
            -2, _WIDE_SPACE_BYTES
        )
        is_boundary = matches(0, self.spaces) & ~after_space
        is_boundary |= matches(0, self.stops) & matches(-1, ascii_letters.encode())
        if (after_ideograph := matches(-3, _IDEOGRAPH_BYTES)).any():
            for punct in map(str.encode, self.wide_stops):
                is_boundary |= (
                    after_ideograph
                    & matches(0, punct[:1])
                    & matches(1, punct[1:2])
                    & matches(2, punct[2:])
                )
        return candidates[is_boundary]


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values)).take(data)


# These boundaries are valid for both split patterns.
PATTERN_BOUNDARIES = SplitBoundaries(
    b" \t\n\r", b'0123456789.,:;!?"()/#$%&*+-=', "、。，"
)


def resolve_tokenizer_path(path: str | os.PathLike | None) -> Path:
    """Return ``path`` if given, otherwise the default tokenizer file under ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def get_split_pattern(config: dict) -> str | None:
    """Return a tokenizer config's split pattern, or None if ``PATTERN_BOUNDARIES`` may not apply."""
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    for token in config["added_tokens"]:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        if any(map(token.get, context_flags)) or any(
            map(str.isspace, token["content"])
        ):
            return None
        if PATTERN_BOUNDARIES.among(content, 1, len(content)).size:
            return None
    pre_tokenizer = config["pre_tokenizer"] or {}
    *earlier_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        return None
    if last_step.get("use_regex", True):
        return None if earlier_steps or config["normalizer"] else BYTE_PATTERN
    return (
        WORD_PATTERN
        if (earlier_steps, config["normalizer"]) == ([WORD_SPLIT], WORD_NORMALIZER)
        else None
    )


def iter_fragment_batches(
    texts: pa.Array, boundaries: SplitBoundaries, batch_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the row indices and fragments of ``texts`` in order, about ``batch_bytes`` at a time.

    Short texts share a batch and long texts span several. No text is copied.
    """
    large_texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = large_texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[large_texts.offset :][
        : len(large_texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = text_offsets[0]
    for low in range(text_offsets[0], text_offsets[-1], batch_bytes):
        high = min(low + batch_bytes, text_offsets[-1])
        is_split = np.zeros(high - low + 1, bool)
        is_split[boundaries.among(data, low, high) - low] = True
        is_split[text_offsets[(low <= text_offsets) & (text_offsets <= high)] - low] = (
            True
        )
        split_points = low + np.flatnonzero(is_split)
        fragment_offsets = np.append(start, split_points[split_points > start])
        if num_fragments := len(fragment_offsets) - 1:
            rows = np.searchsorted(text_offsets, fragment_offsets[:-1], "right") - 1
            yield rows, pa.LargeStringArray.from_buffers(
                num_fragments, pa.py_buffer(fragment_offsets), data_buffer
            )
            start = fragment_offsets[-1]


class FragmentCache:
    """Memoizes a batch function over fragments, computing results only for cache misses."""

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]):
        self._compute = compute_fn
        self._known = pa.array([], pa.large_string())
        self._results = compute_fn([])

    def __call__(self, fragments: pa.Array) -> pa.Array:
        # Dictionary encoding assigns indices by first appearance, so cached fragments keep theirs.
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        misses = encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        results = pa.concat_arrays([self._results, self._compute(misses)])
        self._known, self._results = encoded.dictionary, results
        # Frequent fragments tend to appear early, so evict the newer half of the cache.
        while self._known.nbytes > REMEMBERED_BYTES:
            half = len(self._known) // 2
            self._known, self._results = self._known[:half], self._results[:half]
        return results.take(encoded.indices[num_cached:])
