"""Tests for the byte-level classifier: gradients, chunk coverage and held-out accuracy."""

from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultboard.llm import classifier
from faultboard.llm.queries import quality_scores
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    write_corpus,
)
from tests.plant import read_rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = classifier.init_weights(rng)
    model = classifier.ClassifierWeights(
        *(5 * weights.astype(float) for weights in initial_weights)
    )
    texts = [rng.bytes(size) for size in (0, 40, 4000)]
    labels = np.array([1, 0, 1])

    def compute_loss(weights: classifier.ClassifierWeights) -> float:
        scores = classifier._score_batch(weights, pa.array(texts)).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    chunks = [
        classifier.extract_chunks(text, classifier.compute_chunk_offsets(len(text)))
        for text in texts
    ]
    gradients = classifier.compute_gradients(model, chunks, labels)
    for name, weights, gradient in zip(model._fields, model, gradients):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = compute_loss(
            model._replace(**{name: weights + perturbation})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_convolution_window(size):
    windows_per_chunk = classifier.CHUNK_BYTES - classifier.KERNEL_SIZE + 1
    covered = {
        i
        for start in classifier.compute_chunk_offsets(size)
        for i in range(start, start + windows_per_chunk)
    }
    assert covered >= set(range(size - classifier.KERNEL_SIZE + 1))


def test_predicts_held_out_labels(spark, sample):
    data_dir = str(Path(sample).with_name("sf0.01"))
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = collect_sorted_rows(quality_scores(spark, data_dir))
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row[1::2] == (crc32(b"%d" % row[0]) % 4 == 2, row[2] >= 0.7) for row in rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert predictions.count(label) > 0.85 * len(predictions)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [(n, n % 2) for n in range(100) if crc32(b"%d" % n) % 4 == 2]
    docs = [(n, ["!!! ###", "plain words"][n % 2]) for n in range(100)]
    scored_df = quality_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=labels)
    )
    assert set(collect_sorted_rows(scored_df, "score", "predicted")) == {(0.5, 0)}


def test_scores_edge_cases_and_does_not_truncate_long_text(spark):
    rng = Random(2)
    # Synthetic low-quality examples are prose with symbols inserted between words.
    training_rows = [
        (n, generate_text(rng, 80).replace(" ", ["## ", " "][n % 2])) for n in range(20)
    ]
    labels = [*[(n, n % 2) for n in range(30)] * 2, (None, 1), (3, None), (4, 7)]
    docs_df = create_corpus_df(
        spark, "documents", [*training_rows * 2, (None, "no id"), (20, None)]
    )
    model = classifier.fit_classifier(
        docs_df, create_corpus_df(spark, "labels", labels), steps=60
    )
    clean_text = generate_text(rng, 20_000)
    texts = [
        clean_text,
        clean_text + clean_text.replace(" ", "## ") * 9,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = create_corpus_df(spark, "documents", [*enumerate(texts)] * 2).withColumn(
        "score", F.lit("old")
    )
    scores = [
        row[1]
        for row in collect_sorted_rows(
            classifier.score_quality(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[::2] == scores[1::2] and all(0 <= score <= 1 for score in scores)
    assert scores[0] > 0.9 and scores[2] < 0.1 and scores[4] == scores[6]


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        classifier, "train", lambda texts, labels, steps: (texts, labels.tolist())
    )
    docs_df = create_corpus_df(
        spark, "documents", [(n, f"{n:0{10 + n % 2 * 90}}") for n in range(200)]
    )
    labels_df = create_corpus_df(spark, "labels", [(n, n % 2) for n in range(400)])
    original_sample, repartitioned_sample = (
        classifier.fit_classifier(df, labels_df, max_rows=20, max_bytes=600)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert (
        original_sample == repartitioned_sample
        and original_sample[1] == [0] * 10 + [1] * 3
    )


def test_skewed_key_contributes_one_text_to_training_sample(spark, monkeypatch):
    monkeypatch.setattr(classifier, "train", lambda texts, labels, steps: texts)
    docs_df = create_corpus_df(
        spark, "documents", [*((1, f"{n:03}") for n in range(500)), (2, "a"), (3, "b")]
    )
    labels_df = create_corpus_df(spark, "labels", [(1, 0), (2, 0), (3, 1)])
    assert classifier.fit_classifier(docs_df, labels_df, max_rows=4) == [
        b"499",
        b"a",
        b"b",
    ]
