"""Tests for text signals against a Python reference, and the label model on simulated votes."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from faultboard.llm import quality_rules
from faultboard.llm.queries import quality_verdicts
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    split_words,
    write_corpus,
)
from tests.plant import read_rows


def reference_quality_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_chars = sum(map(len, words))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_signals_match_python_reference(spark, tmp_path):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n\n  ", k=size * 3)) for size in range(80)
    ]
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    # Enough distinct trigrams to cause 32-bit hash collisions.
    long_text = " ".join(map(str, rng.sample(range(10**6), 250_000)))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        f"{half_repeated} x",
        long_text,
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    actual = collect_sorted_rows(
        quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    )
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_quality_signals(text)) for doc_id, text in rows
    ]
    assert not any(base_failed and kept for *_, base_failed, kept, _ in actual)


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = Random(2)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.55)
    pattern_counts = Counter()
    for _ in range(50_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = quality_rules.fit_label_model(pattern_counts)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.015
    )
    assert model.log_odds((1, 0, -1, -1, -1)) > 0


def test_keeps_text_failing_one_rule_and_drops_text_failing_several(spark):
    rng = Random(3)
    repetitive_text = generate_text(rng, 300) + "\nSo on." * 8
    menu_text = " | ".join(
        word for word in generate_text(rng, 200).split(" ") if len(word) > 4
    )
    texts = [repetitive_text, menu_text, *(generate_text(rng, 120) for _ in range(30))]
    docs_df = create_corpus_df(spark, "documents", enumerate(texts)).withColumn(
        "kept", F.lit("old")
    )
    verdicts = collect_sorted_rows(
        quality_rules.evaluate_quality(docs_df), "doc_id", "kept", "votes"
    )
    assert [row[1] for row in verdicts] == [True, False, *[True] * 30]
    assert verdicts[0][2]["repeated_lines"] == -1


def test_verdicts_match_unseen_labels(spark, sample):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample, "labels")}
    rows = collect_sorted_rows(
        quality_verdicts(spark, sample).filter("n_words >= 50"), "doc_id", "kept"
    )
    confusion_matrix = Counter(
        (labels[doc_id], kept) for doc_id, kept in rows if doc_id in labels
    )
    assert set(confusion_matrix) == {(0, False), (1, True)}


def test_signals_plan_has_no_python_udf_or_shuffle(spark, sample, capsys):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    docs_df.select(quality_rules.compute_text_signals(docs_df.text)).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
