"""Text quality classifier: a small byte-level convolutional network implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the mean over all chunks is mapped to one probability. No tokenizer is
needed, so the model handles any language as well as malformed text.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultboard.llm.columns import by_batch, sanitize_text
from faultboard.operators.rows import union_by_name
from faultboard.sinks.scratch import materialize

CHUNK_BYTES = 256
CHUNK_OVERLAP = 16
KERNEL_SIZE = 5
NUM_FILTERS = 32
HIDDEN_UNITS = 32

# Short texts are padded with a byte that never occurs in UTF-8.
PADDING = b"\xff"

# Small enough for a block's activations to fit in the CPU cache.
CHUNKS_PER_BLOCK = 12

# Size limits for the training sample, which is collected to the driver.
MAX_ROWS = 4000
MAX_BYTES = 1 << 26

TRAIN_STEPS = 400
TEXTS_PER_STEP = 32
CHUNKS_PER_TEXT = 4
LEARNING_RATE = 0.02
WARM_UP_STEPS = 20
WEIGHT_DECAY = 0.02


class ClassifierWeights(NamedTuple):
    """Model weights. ``filters`` is indexed by kernel position, byte value and filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_rows: int = MAX_ROWS,
    max_bytes: int = MAX_BYTES,
    steps: int = TRAIN_STEPS,
) -> ClassifierWeights:
    """Train on a sample of untruncated labelled texts, limited by ``max_rows`` and ``max_bytes``.

    Each class gets half of each limit, and both are weighted equally. Sampling uses a hash of
    ``key``, so the result is independent of partitioning. Rows with a null key or a label other
    than 0 or 1 are ignored. Duplicate rows count once, a key with several texts uses the last in
    byte order, and null texts are treated as empty. If either class is missing, the model predicts
    a constant score: the smoothed proportion of label 1.
    """
    keys_df = docs.select(F.col(key).alias("key")).distinct()
    labels_df = labels.select(
        F.col(key).alias("key"), F.col(label_col).cast("int").alias("label")
    )
    labels_df = materialize(labels_df.distinct().join(keys_df, "key", "left_semi"))
    sample_order = [F.xxhash64("key"), "key"]
    class_dfs = (labels_df.filter(F.col("label") == value) for value in (0, 1))
    sampled_keys_df = union_by_name(
        *(df.orderBy(*sample_order).limit(max_rows // 2) for df in class_dfs)
    )

    texts_df = docs.select(
        F.col(key).alias("key"), sanitize_text(text).cast("binary").alias("text")
    )
    texts_df = texts_df.join(F.broadcast(sampled_keys_df), "key").filter(
        F.length("text") <= max_bytes // 2
    )
    # Keep one text per key so the window stays within the row limit even with heavily skewed keys.
    texts_df = texts_df.groupBy("key", "label").agg(F.max("text").alias("text"))
    class_window = Window.partitionBy("label").orderBy(*sample_order)
    within_byte_limit = F.sum(F.length("text")).over(class_window) <= max_bytes // 2
    sample = texts_df.withColumn("fits", within_byte_limit).filter("fits").toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    return train(sample["text"].to_pylist(), sample["label"].to_numpy(), steps)


def score_quality(
    docs: DataFrame, network: ClassifierWeights, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, computed over each full text.

    No shuffle is needed, and long texts are processed one block of chunks at a time. Null and empty
    texts are scored as one chunk of padding. Identical texts get identical scores. Duplicate rows
    are preserved, empty input gives empty output, and an existing ``score`` column is overwritten.
    """
    scores = by_batch(
        partial(_score_batch, network), sanitize_text(text).cast("binary"), "double"
    )
    return docs.withColumn("score", scores)


def _score_batch(network: ClassifierWeights, texts: pa.Array) -> pa.Array:
    embeddings = np.zeros((len(texts), HIDDEN_UNITS))
    for embedding, text in zip(embeddings, texts):
        content = text.as_py()
        offsets = compute_chunk_offsets(len(content))
        for block in _iter_blocks(offsets):
            pooled = _convolve(network, extract_chunks(content, block)).max(axis=0)
            embedding += _apply_hidden_layer(network, pooled).sum(axis=0) / len(offsets)
    return pa.array(_predict_proba(network, embeddings))


def compute_chunk_offsets(size: int) -> np.ndarray:
    """Return chunk start offsets. The last chunk is aligned to the end of the text to keep it full."""
    last_offset = max(size - CHUNK_BYTES, 0)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    return np.minimum(np.arange(0, last_offset + stride, stride), last_offset)


def extract_chunks(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte values of the chunks starting at ``offsets``, one chunk per column."""
    content = np.frombuffer(text.ljust(CHUNK_BYTES, PADDING), np.uint8)
    return content.take(np.arange(CHUNK_BYTES)[:, None] + offsets).astype(np.intp)


def _iter_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    size = values.shape[-1]
    return (
        values[..., start : start + CHUNKS_PER_BLOCK]
        for start in range(0, size, CHUNKS_PER_BLOCK)
    )


def _convolve(network: ClassifierWeights, chunks: np.ndarray) -> np.ndarray:
    """Return activations by position, chunk and filter. On one-hot bytes this is a sum of lookups."""
    num_positions = CHUNK_BYTES - KERNEL_SIZE + 1
    activations = network.filters[0].take(chunks[:num_positions], axis=0)
    for offset in range(1, KERNEL_SIZE):
        activations += network.filters[offset].take(
            chunks[offset : offset + num_positions], axis=0
        )
    return activations


def _apply_hidden_layer(network: ClassifierWeights, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _predict_proba(network: ClassifierWeights, embeddings: np.ndarray) -> np.ndarray:
    return 1 / (
        1 + np.exp(-(embeddings * network.output).sum(axis=1) - network.output_bias)
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, steps: int = TRAIN_STEPS, seed: int = 0
) -> ClassifierWeights:
    """Minimise cross-entropy with Adam.

    Each step samples a class-balanced mini-batch of texts and a few random chunks from each. Their
    mean estimates the mean over the full text, so the cost of a step is independent of text length.
    """
    rng = np.random.default_rng(seed)
    network = init_weights(rng)
    class_indices = [np.flatnonzero(labels == value) for value in (0, 1)]
    if not all(map(len, class_indices)):
        odds = np.float32([(len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)])
        return network._replace(output=0 * network.output, output_bias=np.log(odds))

    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        batch_chunks = [_sample_chunks(texts[index], rng) for index in batch_indices]
        learning_rate = LEARNING_RATE * min(
            step / WARM_UP_STEPS, 1 - (step - 1) / steps
        )
        grads = compute_gradients(network, batch_chunks, labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network


def init_weights(rng: np.random.Generator) -> ClassifierWeights:
    """Initialize the weights with small, normally distributed values."""
    shapes = (
        (KERNEL_SIZE, 256, NUM_FILTERS),
        (NUM_FILTERS, HIDDEN_UNITS),
        HIDDEN_UNITS,
        HIDDEN_UNITS,
        1,
    )
    return ClassifierWeights(
        *(rng.normal(0, 0.05, shape).astype(np.float32) for shape in shapes)
    )


def _sample_chunks(text: bytes, rng: np.random.Generator) -> np.ndarray:
    offsets = compute_chunk_offsets(len(text))
    return extract_chunks(
        text, rng.choice(offsets, min(len(offsets), CHUNKS_PER_TEXT), replace=False)
    )


def compute_gradients(
    network: ClassifierWeights, batch_chunks: Sequence[np.ndarray], labels: np.ndarray
) -> ClassifierWeights:
    """Compute gradients of the mean cross-entropy loss, given each text's chunks and label."""
    chunks = np.hstack(batch_chunks)
    chunk_counts = np.array([text_chunks.shape[1] for text_chunks in batch_chunks])
    max_positions = np.vstack(
        [_convolve(network, block).argmax(axis=0) for block in _iter_blocks(chunks)]
    )
    # With max pooling, gradients flow only through each filter's highest-scoring window in a chunk.
    kernel_offsets = np.arange(KERNEL_SIZE)[:, None, None]
    windows = chunks[
        max_positions + kernel_offsets, np.arange(len(max_positions))[:, None]
    ]
    active_indices = kernel_offsets, windows, np.arange(NUM_FILTERS)
    pooled = network.filters[active_indices].sum(axis=0)
    hidden = _apply_hidden_layer(network, pooled)
    embeddings = (
        np.add.reduceat(hidden, np.cumsum(chunk_counts) - chunk_counts)
        / chunk_counts[:, None]
    )

    grad_logits = (_predict_proba(network, embeddings) - labels) / len(labels)
    grad_preact = (
        np.repeat(grad_logits / chunk_counts, chunk_counts)[:, None]
        * network.output
        * (1 - hidden**2)
    )
    grad_filters = np.zeros(network.filters.shape)
    np.add.at(
        grad_filters,
        active_indices,
        np.broadcast_to(grad_preact @ network.hidden.T, windows.shape),
    )
    return ClassifierWeights(
        grad_filters,
        pooled.T @ grad_preact,
        grad_preact.sum(axis=0),
        grad_logits @ embeddings,
        grad_logits.sum()[None],
    )
