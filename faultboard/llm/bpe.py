"""BPE encoding and decoding of a corpus, processed incrementally within each task."""

import json
import os
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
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
    FragmentCache,
    iter_fragment_batches,
    resolve_tokenizer_path,
)
from faultboard.llm.transducers import (
    PART_SIZE,
    StreamingDecoder,
    StreamingEncoder,
    get_values_buffer,
    iter_slices,
)


def encode(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    text_col: str = "text",
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full text, without a shuffle.

    ``tokenizer_path`` is a byte-level BPE ``.json`` file, with or without end-of-word suffixes. The
    ids match those of the tokenizers library without added special tokens, truncation or padding.
    Apart from a batch's texts and ids, task memory is independent of text and word length.

    Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved
    and empty input gives empty output. An existing ``token_ids`` column is overwritten.
    """
    spec = resolve_tokenizer_path(tokenizer_path).read_text("utf-8")
    init_fn = partial(_make_batch_encoder, spec, part_size)
    return docs.withColumn(
        "token_ids",
        map_batches_with_init(init_fn, sanitize_text(text_col), "array<int>"),
    )


def decode(
    df: DataFrame,
    tokenizer_path: str | os.PathLike | None = None,
    ids_col: str = "token_ids",
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Add a ``decoded`` column with the text of each token id array, including special tokens.

    Null and empty arrays decode to an empty string, and null or unknown ids are skipped. Long
    arrays are decoded in slices. Duplicate rows are preserved, empty input gives empty output, and
    an existing ``decoded`` column is overwritten.
    """
    decoder = StreamingDecoder(
        json.loads(resolve_tokenizer_path(tokenizer_path).read_text("utf-8"))
    )
    id_arrays = F.coalesce(F.col(ids_col).cast("array<int>"), F.array())
    init_fn = partial(_make_batch_decoder, decoder, part_size)
    return df.withColumn("decoded", map_batches_with_init(init_fn, id_arrays, "string"))


def _make_batch_encoder(spec: str, part_size: int) -> BatchFunction:
    feed = StreamingEncoder(json.loads(spec)).feed

    def encode_fragments(fragments: list[str]) -> pa.Array:
        ids, end_offsets = feed(
            part for fragment in fragments for part in iter_slices(fragment, part_size)
        )
        buffers = (
            None,
            pa.py_buffer(np.append(0, end_offsets) * ids.itemsize),
            pa.py_buffer(ids),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(end_offsets), buffers)

    # The encoder returns to its initial state after each fragment, so its output can be cached.
    encode_cached = FragmentCache(encode_fragments)

    def encode_batch(texts: pa.Array) -> pa.Array:
        byte_counts = np.zeros(len(texts) + 1, np.int64)
        id_buffer = bytearray()
        for row_indices, fragments in iter_fragment_batches(
            texts, PATTERN_BOUNDARIES, MAX_ARROW_BATCH_BYTES
        ):
            packed_ids = encode_cached(fragments)
            offsets = np.frombuffer(
                packed_ids.buffers()[1], np.int64, len(packed_ids) + 1
            )
            np.add.at(byte_counts, row_indices + 1, np.diff(offsets))
            id_buffer += get_values_buffer(packed_ids)
        ids = np.frombuffer(id_buffer, np.int32)
        return pa.ListArray.from_arrays(np.cumsum(byte_counts) // ids.itemsize, ids)

    return encode_batch


def _make_batch_decoder(decoder: StreamingDecoder, part_size: int) -> BatchFunction:
    feed = copy(decoder).feed

    def decode_ids(ids: np.ndarray) -> str:
        return "".join(
            feed(part, is_last) for part, is_last in iter_slices(ids, part_size)
        )

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        ids_per_row = np.split(ids, np.cumsum(id_arrays.value_lengths().to_numpy()))[
            :-1
        ]
        return pa.array(map(decode_ids, ids_per_row), pa.string(), size=len(id_arrays))

    return decode_batch
