"""Tests for hyperdimensional language profiles: reference encoding and held-out accuracy."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from faultboard.llm import language, stretches
from faultboard.llm.queries import document_languages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    write_corpus,
)
from tests.plant import read_rows


def reference_trigram_counts(text: str) -> Counter:
    code_points = [ord(char.lower()) if char.isalpha() else 0 for char in f" {text} "]
    return Counter(
        trigram
        for trigram in zip(code_points, code_points[1:], code_points[2:])
        if trigram[1]
    )


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_bipolar(code_point: int, rotations: int) -> np.ndarray:
        bits = np.unpackbits(
            language.encode_letters(np.array([code_point]), dimensions).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    profile = np.zeros(dimensions)
    for (a, b, c), count in reference_trigram_counts(text).items():
        profile += (
            round(4 * count**0.5)
            * encode_bipolar(a, 2)
            * encode_bipolar(b, 1)
            * encode_bipolar(c, 0)
        )
    return profile


def test_profile_matches_reference_encoding():
    texts = [
        "",
        "A",
        "abc cba",
        "12",
        "Größe, größer",
        "工厂的机器",
        generate_text(Random(1), 400),
    ]
    expected = [reference_profile(text, 256) for text in texts]
    assert (language.encode_texts(pa.array(texts), 256) == expected).all()


def test_counts_each_trigram_once_across_chunks(monkeypatch):
    monkeypatch.setattr(stretches, "STRETCH_CHARS", 37)
    text = generate_text(Random(2), 300)
    actual = Counter()
    for _, trigrams, counts in language._iter_trigram_counts(pa.array([text])):
        for trigram, count in zip(trigrams.tolist(), counts):
            actual[trigram >> 42, (trigram >> 21) % 2**21, trigram % 2**21] += count
    assert actual == reference_trigram_counts(text)


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    rows = collect_sorted_rows(document_languages(spark, sample))
    assert [row[:2] for row in rows] == [
        (n, crc32(b"%d" % n) % 3 == 1) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.97
    )


def test_held_out_labels_are_not_learned_and_texts_without_letters_are_undetermined(
    spark, tmp_path
):
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        *(generate_text(rng, 30) for _ in range(20)),
    ]
    langs = [
        "secret" if crc32(b"%d" % n) % 3 == 1 else ["ka", None][n % 2]
        for n in range(99)
    ]
    rows = [*zip(range(99), texts, langs)] * 2
    actual = collect_sorted_rows(
        document_languages(spark, write_corpus(tmp_path, documents=rows))
    )
    assert actual[::2] == actual[1::2]
    for (*_, lang, score), text in zip(actual[::2], texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert lang == ("ka" if has_letter else "und") and 0 <= score <= has_letter


def test_long_text_is_not_truncated_and_ties_break_alphabetically(spark):
    rng = Random(4)
    shared_text = generate_text(rng, 500, "ul")
    training_rows = [
        (1, generate_text(rng, 500), "ka"),
        (2, shared_text, "vl"),
        (3, shared_text, "ul"),
    ]
    prototypes = language.fit_prototypes(
        create_corpus_df(spark, "documents", training_rows)
    )
    mixed_text = f"{generate_text(rng, 50_000)} {generate_text(rng, 150_000, 'ul')}"
    docs_df = create_corpus_df(
        spark, "documents", [(1, mixed_text), (2, "Щётка жужжит в цехе"), (3, None)]
    )
    docs_df = docs_df.withColumns({"Score": F.lit("old"), "_spare": F.lit(1)})
    predictions_df = language.identify_language(docs_df, prototypes)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred")[0] == (1, "ul")
    filtered_df = language.filter_known_languages(docs_df, prototypes)
    assert collect_sorted_rows(filtered_df, "doc_id", "Score", "_spare") == [
        (1, "old", 1)
    ]


def test_without_labels_language_is_undetermined_and_filter_keeps_texts_with_letters(
    spark,
):
    docs_df = create_corpus_df(spark, "documents", [(1, "some words"), (2, "123")])
    prototypes = language.fit_prototypes(docs_df)
    predictions_df = language.identify_language(docs_df, prototypes)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)] * 2
    assert collect_sorted_rows(
        language.filter_known_languages(docs_df, prototypes), "doc_id"
    ) == [(1,)]
