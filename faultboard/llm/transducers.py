"""Streaming byte-pair encoding (BPE) and decoding, as state machines that consume input in chunks.

Appending to a text can change only its last few tokens (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023), so the encoder buffers a bounded number of bytes and emits the rest.
"""

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers

from faultboard.llm.fragments import get_split_pattern

# Maximum number of characters or token ids in a chunk fed to the encoder or decoder.
PART_SIZE = 1 << 16

# Long words usually repeat a short pattern, so the same windows recur and are worth caching.
WINDOW_CACHE_SIZE = 256

# Id pairs are packed into one lookup key. This prime exceeds every id and distributes keys well.
_PAIR_HASH_BASE = 2_654_435_761

# The split patterns look ahead at most this many characters past a word's end, e.g. ' before ll.
PATTERN_LOOKAHEAD = 2

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}

# Latin, Greek, Cyrillic and common punctuation are stable across Unicode versions. For other
# characters, defer to the Unicode tables of the tokenizers library.
_VERSION_DEPENDENT = re.compile(f"[^\0-{0x04FF:c}{0x2000:c}-{0x205F:c}]")

# Matches the last character that cannot compose with its predecessor under NFC: anything other than
# a combining mark, Hangul vowel or Hangul trailing consonant.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\p{hst=V}\p{hst=T}]")


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return how many trailing bytes of a word can be tokenized differently given more input.

    A change propagates left only when a rule merges a stable token with an unstable one, and each
    further step requires a later rule. Processing the rules in order, a token's reach is therefore
    its length plus the maximum reach of any token it merges with; the merged token inherits it.
    This assumes each token is produced once and before it is used, as in a trained merge list.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        if left + right in reach:
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        max_reach = max(reach.get(left, 0), len(left) + reach.setdefault(right, 0))
        reach[left] = reach[left + right] = max_reach
    return max(reach.values(), default=0)


class MergeList:
    """Merge rules of a byte-level BPE vocabulary, applied in rank order, leftmost match first."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError("the tokenizer is not plain byte-pair encoding")
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner = np.array([vocabulary[char] for char in alphabet])
        self._last = np.array([vocabulary[char + word_suffix] for char in alphabet])
        self._made = np.array([vocabulary[left + right] for left, right in merges])
        pair_keys = [
            vocabulary[left] * _PAIR_HASH_BASE + vocabulary[right]
            for left, right in merges
        ]
        self._rules = pd.Index(pair_keys)
        self._ranks = {key: rank for rank, key in enumerate(pair_keys)}
        # The most recent byte is also unstable because it may turn out to end the word.
        self.lookahead = compute_required_lookahead(merges) + 1
        # A window holds at least one stable token, and usually twice as many stable bytes as unstable.
        self.window = 3 * self.lookahead + max(map(len, vocabulary))

    def stable_edges(self, window: bytes) -> list[int]:
        """Return the token boundaries at a word's start that input after ``window`` cannot change."""
        tokens = self._inner[np.frombuffer(window, np.uint8)].tolist()
        offsets = list(range(len(window)))
        no_merge_rank = len(self._made)

        def get_rank(pos: int) -> int:
            return self._ranks.get(
                tokens[pos] * _PAIR_HASH_BASE + tokens[pos + 1], no_merge_rank
            )

        ranks = list(map(get_rank, offsets[:-1]))
        while (best_rank := min(ranks)) != no_merge_rank:
            pos = ranks.index(best_rank)
            tokens[pos] = int(self._made[best_rank])
            del tokens[pos + 1], offsets[pos + 1], ranks[pos]
            for neighbor in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                ranks[neighbor] = get_rank(neighbor)
        return [offset for offset in offsets if offset <= len(window) - self.lookahead]

    def apply(
        self, segments: list[bytes], mid_word_indices: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode byte segments, returning their concatenated token ids and per-segment counts.

        Every segment ends a word except those in ``mid_word_indices``. Segments with the same token
        count apply their best merge in one vectorized step, then join the group one token shorter.
        """
        data = np.frombuffer(b"".join(segments), np.uint8)
        byte_lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        starts = np.cumsum(byte_lengths) - byte_lengths
        token_counts = byte_lengths.copy()
        tokens = self._inner[data]
        word_ends = np.delete(starts + byte_lengths - 1, mid_word_indices)
        tokens[word_ends] = self._last[data[word_ends]]
        current_count = token_counts.max(initial=0)
        while current_count > 1:
            rows = np.flatnonzero(token_counts == current_count)
            indices = starts[rows, None] + np.arange(current_count)
            tokens[indices], merged_rows = self._merged_once(tokens[indices])
            token_counts[rows[merged_rows]] -= 1
            current_count = token_counts.max(
                initial=0, where=token_counts < current_count
            )
        is_used = np.arange(len(data)) < np.repeat(starts + token_counts, byte_lengths)
        return tokens[is_used].astype(np.int32), token_counts

    def _merged_once(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's best merge; return the tokens and the indices of the shortened rows."""
        pair_keys = tokens[:, :-1] * _PAIR_HASH_BASE + tokens[:, 1:]
        ranks = self._rules.get_indexer(pair_keys.ravel()).reshape(pair_keys.shape)
        # Viewed as unsigned, the -1 for a pair with no merge rule becomes the worst rank.
        positions = ranks.view(np.uintp).argmin(axis=1)
        best_ranks = ranks[np.arange(len(tokens)), positions]
        (merged_rows,) = np.nonzero(best_ranks >= 0)
        shift_mask = (np.arange(pair_keys.shape[1]) > positions[:, None]) & (
            best_ranks >= 0
        )[:, None]
        tokens[:, :-1] = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
        tokens[merged_rows, positions[merged_rows]] = self._made[
            best_ranks[merged_rows]
        ]
        return tokens, merged_rows


class _StableSegments(NamedTuple):
    """Byte segments that no token crosses, with the indices of mid-word segments and added tokens."""

    runs: list[bytes]
    unended: list[int]
    added: dict[int, int]


class StreamingEncoder:
    """Encodes texts fed in chunks of any size, emitting token ids as soon as they are stable.

    A token is stable once its word has ended or the required lookahead has followed it. Between
    chunks, the encoder buffers text that may start an added token or take a combining mark, the few
    characters the split pattern has not yet resolved, and at most one window of the current word.
    Only a contiguous run of combining marks is buffered in full, because NFC may reorder it.
    """

    def __init__(self, spec: dict):
        pattern = get_split_pattern(spec)
        if pattern is None:
            raise ValueError(
                "the tokenizer normalizes or splits in a way that cannot be streamed"
            )
        self.merges = MergeList(spec["model"])
        self._stable_edges = lru_cache(WINDOW_CACHE_SIZE)(self.merges.stable_edges)
        self._pattern = regex.compile(pattern)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._longest_added = max(map(len, self._added), default=0)
        self._folds = spec["normalizer"] is not None
        minimal_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._tables = tokenizers.Tokenizer.from_str(json.dumps(minimal_spec))
        self._raw, self._unsplit, self._word = "", "", b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._raw) + len(self._unsplit) + len(self._word)

    def feed(self, chunks: Iterable[tuple[str, bool]]) -> tuple[np.ndarray, np.ndarray]:
        """Consume ``(chunk, last)`` pairs, where ``last`` marks the final chunk of a text.

        Returns the newly stable token ids and the end offset of each completed text within them.
        """
        segments = _StableSegments([], [], {})
        text_ends = []
        for chunk, last in chunks:
            self._scan(chunk, last, segments)
            if last:
                text_ends.append(len(segments.runs))
        ids, token_counts = self.merges.apply(segments.runs, segments.unended)
        offsets = np.append(0, np.cumsum(token_counts))
        ids[offsets[list(segments.added)]] = list(segments.added.values())
        return ids, offsets[text_ends]

    def _scan(self, chunk: str, last: bool, segments: _StableSegments) -> None:
        """Extract added tokens and forward text that cannot start one or take a combining mark."""
        raw, pos = self._raw + chunk, 0
        safe_end = len(raw) if last else max(len(raw) - self._longest_added, 0)
        while (
            added_match := self._added_pattern.search(raw, pos)
        ) and added_match.start() < safe_end:
            self._split(raw[pos : added_match.start()], True, segments)
            segments.added[len(segments.runs)] = self._added[added_match[0]]
            segments.runs.append(b"?")
            pos = added_match.end()
        if not last:
            starter = _LAST_STARTER.search(raw, pos, max(safe_end, pos))
            safe_end = starter.start() if starter else pos
        self._split(raw[pos:safe_end], last, segments)
        self._raw = raw[safe_end:]

    def _split(self, raw: str, last: bool, segments: _StableSegments) -> None:
        """Normalize ``raw`` and emit its words; a word that may continue is left open."""
        text, self._unsplit = self._unsplit + self._normalized(raw), ""
        for start, end in self._words(text):
            if not last and end >= len(text) - PATTERN_LOOKAHEAD:
                # A long run's tail still matches the same character class, so its prefix can be flushed.
                tail_start = max(start, end - PATTERN_LOOKAHEAD - 1)
                self._word = self._unstable_end(
                    text[start:tail_start].encode(), segments
                )
                self._unsplit = text[tail_start:]
                return
            segments.runs.append(self._unstable_end(text[start:end].encode(), segments))
            self._word = b""

    def _unstable_end(self, new_bytes: bytes, segments: _StableSegments) -> bytes:
        """Extend the current word, emit tokens until at most one window remains, and return the rest."""
        word, pos = self._word + new_bytes, 0
        while len(word) - pos > self.merges.window:
            window = word[pos : pos + self.merges.window]
            offsets = self._stable_edges(window)
            for start, end in pairwise(offsets):
                segments.unended.append(len(segments.runs))
                segments.runs.append(window[start:end])
            pos += offsets[-1]
        return word[pos:]

    def _normalized(self, raw: str) -> str:
        if not self._folds:
            return raw
        if raw.isascii():
            return raw.lower()
        if _VERSION_DEPENDENT.search(raw):
            return self._tables.normalizer.normalize_str(raw)
        # The tokenizer lowercases per character, so a word-final sigma must not take its final form.
        return unicodedata.normalize("NFC", raw).replace("Σ", "σ").lower()

    def _words(self, text: str) -> list[tuple[int, int]]:
        if not text.isascii() and _VERSION_DEPENDENT.search(text):
            return [
                span for _, span in self._tables.pre_tokenizer.pre_tokenize_str(text)
            ]
        return [word.span() for word in self._pattern.finditer(text, concurrent=False)]


class StreamingDecoder:
    """Decodes token ids fed in chunks of any size, emitting characters as soon as they are complete.

    If a token ends mid-character, the leading bytes are buffered for the next chunk. Invalid UTF-8
    decodes to U+FFFD, and unknown ids are skipped. If the tokenizer specifies no decoder, tokens
    are output as they appear in the vocabulary, separated by spaces.
    """

    def __init__(self, spec: dict):
        decoder_type = (spec["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._gap = b"" if decoder_type else b" "
        # Ids are offset by one, leaving an empty sentinel at each end for out-of-range ids.
        table = [b""] * (max(id_to_token) + 3)
        for token_id, token in id_to_token.items():
            is_byte_level = decoder_type and all(map(CHAR_TO_BYTE.__contains__, token))
            content = (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )
            table[token_id + 1] = self._gap + content
        self._table = pa.array(table, pa.large_binary())
        self._begun, self._unfinished = False, b""

    def feed(self, ids: Sequence[int], last: bool = False) -> str:
        """Return the characters completed by ``ids``. A new text starts after the ``last`` chunk."""
        indices = np.clip(np.asarray(ids, np.int64) + 1, 0, len(self._table) - 1)
        content = get_values_buffer(self._table.take(indices)).to_pybytes()
        if content and not self._begun:
            content, self._begun = content.removeprefix(self._gap), True
        content = self._unfinished + content
        text, consumed = codecs.utf_8_decode(content, "replace", last)
        self._begun, self._unfinished = self._begun and not last, content[consumed:]
        return text


def iter_slices(
    sequence: Sequence, size: int = PART_SIZE
) -> Iterator[tuple[Sequence, bool]]:
    """Yield ``(slice, is_last)`` pairs with at most ``size`` elements per slice."""
    for end in range(size, len(sequence) + size, size):
        yield sequence[end - size : end], end >= len(sequence)


def get_values_buffer(values: pa.LargeBinaryArray) -> pa.Buffer:
    """Return the concatenated values of an unsliced array as a zero-copy buffer."""
    return values.buffers()[2][: values.total_values_length]
