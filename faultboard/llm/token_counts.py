"""Compute exact token counts with a tokenizer's batch encoder, without returning the tokens."""

import json
import os
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.llm.columns import (
    MAX_ARROW_BATCH_BYTES,
    BatchFunction,
    map_batches_with_init,
    sanitize_text,
)
from faultboard.llm.fragments import (
    PATTERN_BOUNDARIES,
    SplitBoundaries,
    FragmentCache,
    iter_fragment_batches,
    get_split_pattern,
    resolve_tokenizer_path,
)
from faultboard.llm.transducers import StreamingEncoder, iter_slices

# The encoders use about 1 KB of memory per text and 100 bytes per character.
TEXTS_PER_CALL = 512
CHARS_PER_TEXT = 1 << 21

# The symbol SentencePiece uses to represent a space.
PIECE_SPACE = "▁"

LengthFunction = Callable[[list[str]], pa.Array]


def count_tokens(
    docs: DataFrame,
    tokenizer: str | os.PathLike | None = None,
    text: str = "text",
    batch_bytes: int = MAX_ARROW_BATCH_BYTES,
) -> DataFrame:
    """Add the ``n_bytes`` and ``n_tokens`` of each full text to ``docs``, without a shuffle.

    ``tokenizer`` is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``. No
    BOS or EOS tokens are added, and nothing is truncated or padded. Texts are split at boundaries
    that no token crosses and encoded ``batch_bytes`` at a time, so a very long text needs no more
    working memory than many short ones. With byte-level BPE, multi-megabyte spans without such a
    boundary are split where merges can no longer change a token. If the tokenizer's boundaries are
    unknown, texts are encoded whole.

    A null text is treated as empty, so both counts are 0. Rows are counted independently, so
    duplicates are preserved and empty input gives an empty result. Existing columns with the
    output names are overwritten.
    """
    path = resolve_tokenizer_path(tokenizer)
    text_expr = sanitize_text(text)
    n_bytes = F.octet_length(text_expr).cast("long")
    if path.suffix == ".model":
        model = path.read_bytes()
        cuttable = _is_splittable_at_spaces(model)
        make_length_fn = partial(_make_sentencepiece_length_fn, model, cuttable)
        boundaries = SplitBoundaries(spaces=b" ")
        if cuttable:
            # Match the model's normalization so the first fragment starts with a space like the rest.
            normalized = F.concat(
                F.lit(" "), F.replace(text_expr, F.lit(PIECE_SPACE), F.lit(" "))
            )
            text_expr = F.when(text_expr == "", "").otherwise(normalized)
    else:
        spec = path.read_text("utf-8")
        cuttable = get_split_pattern(json.loads(spec)) is not None
        make_length_fn = partial(_make_tokenizers_length_fn, spec, cuttable)
        boundaries = PATTERN_BOUNDARIES
    init_fn = partial(
        _make_batch_counter,
        make_length_fn,
        boundaries if cuttable else SplitBoundaries(),
        batch_bytes,
    )
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": map_batches_with_init(init_fn, text_expr, "long"),
        }
    )


def _make_batch_counter(
    measure: Callable[[], LengthFunction], boundaries: SplitBoundaries, batch_bytes: int
) -> BatchFunction:
    cached_length_fn = FragmentCache(measure())

    def count_batch(texts: pa.Array) -> pa.Array:
        totals = np.zeros(len(texts), np.int64)
        for rows, fragments in iter_fragment_batches(texts, boundaries, batch_bytes):
            np.add.at(totals, rows, cached_length_fn(fragments).to_numpy())
        return pa.array(totals)

    return count_batch


def _make_tokenizers_length_fn(spec: str, cuttable: bool) -> LengthFunction:
    encoder = tokenizers.Tokenizer.from_str(spec)
    encoder.no_truncation()
    encoder.no_padding()
    # Disable tokenizer threads by default because Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    batch_length_fn = partial(
        _lengths, partial(encoder.encode_batch_fast, add_special_tokens=False)
    )
    get_streaming_encoder = cache(lambda: StreamingEncoder(json.loads(spec)))

    def count_fragment_tokens(fragments: list[str]) -> pa.Array:
        is_long = (
            np.fromiter(map(len, fragments), np.int64, len(fragments)) > CHARS_PER_TEXT
        )
        lengths = np.array(
            batch_length_fn(
                ["" if skip else fragment for fragment, skip in zip(fragments, is_long)]
            )
        )
        for i in np.flatnonzero(is_long):
            lengths[i] = sum(
                len(get_streaming_encoder().feed([chunk])[0])
                for chunk in iter_slices(fragments[i])
            )
        return pa.array(lengths)

    return count_fragment_tokens if cuttable else batch_length_fn


def _is_splittable_at_spaces(model: bytes) -> bool:
    """Check that normalization only prepends a space and that pieces have only leading spaces."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(encoder.id_to_piece, range(len(encoder)))
    probe = " A  \N{LATIN SMALL LIGATURE FI}\t "
    preserves_text = encoder.normalize(probe) == f" {probe}".replace(" ", PIECE_SPACE)
    return preserves_text and not any(
        PIECE_SPACE in piece.lstrip(PIECE_SPACE) for piece in pieces
    )


def _make_sentencepiece_length_fn(model: bytes, cuttable: bool) -> LengthFunction:
    encode = partial(
        sentencepiece.SentencePieceProcessor(model_proto=model).encode, num_threads=1
    )

    def count_fragment_tokens(fragments: list[str]) -> pa.Array:
        # The encoder restores the stripped leading space, unless the rest of the fragment is empty.
        return pa.array(
            np.maximum(_lengths(encode, [fragment[1:] for fragment in fragments]), 1)
        )

    return count_fragment_tokens if cuttable else partial(_lengths, encode)


def _lengths(encode: Callable[[list[str]], list], texts: list[str]) -> pa.Array:
    batches = (
        texts[start : start + TEXTS_PER_CALL]
        for start in range(0, len(texts), TEXTS_PER_CALL)
    )
    return pa.array(
        [len(tokens) for batch in batches for tokens in encode(batch)], pa.int64()
    )
