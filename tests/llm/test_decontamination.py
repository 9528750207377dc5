"""Tests for alignment against reference Smith-Waterman, and for detection of injected leaks."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultboard.llm import decontamination
from faultboard.llm.decontamination import LeakThresholds, align, find_leaks
from faultboard.llm.queries import benchmark_leaks
from faultboard.llm.stretches import STRETCH_CHARS
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    table,
    write_corpus,
)
from tests.plant import read_rows

_random = Random(1)
BENCHMARK_ITEMS = [generate_text(_random, size) for size in (16, 40, 60, 200)]


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if item_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def edited(text: str) -> str:
    """Edit every sixth word, cycling through substitution, deletion and insertion."""
    words = text.split()
    for edit_index, position in enumerate(range(5, len(words), 6)):
        words[position] = ["other", "", f"{words[position]} more"][edit_index % 3]
    return " ".join(words)


def test_alignment_matches_full_matrix_reference():
    rng = Random(2)
    for _ in range(200):
        item, passage = (rng.choices(range(5), k=rng.randint(0, 25)) for _ in range(2))
        assert align(np.array(item), np.array(passage))[0] == reference_alignment_score(
            item, passage
        )


def test_finds_exact_edited_and_partial_copies_without_false_positives(spark, tmp_path):
    rng = Random(3)
    positives = [
        *BENCHMARK_ITEMS,
        *map(edited, BENCHMARK_ITEMS),
        *(item.upper().replace(" ", ",  ") for item in BENCHMARK_ITEMS),
    ]
    positives += ["", "", "", " ".join(BENCHMARK_ITEMS[3].split()[50:64])]
    negatives = [
        " ".join(BENCHMARK_ITEMS[2].split()[:7]),
        " ".join(BENCHMARK_ITEMS[2].split()[::-1]),
        *[""] * 50,
    ]
    texts = [
        f"{generate_text(rng, 80)} {snippet} {generate_text(rng, 80)}"
        for snippet in positives + negatives
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (7, None),
        (8, ""),
        (9, "ka"),
        (10, "..."),
    ]
    data_dir = write_corpus(
        tmp_path, documents=enumerate(texts + EDGE_CASE_TEXTS), benchmark=items
    )
    leaks = collect_sorted_rows(benchmark_leaks(spark, data_dir))
    assert [leak[:2] for leak in leaks] == [
        (n, n % 4) for n, snippet in enumerate(positives) if snippet
    ]
    for doc_id, item_id, score, similarity, start, end in leaks[:8]:
        word_lists = [
            text.replace(".", "").split()
            for text in (BENCHMARK_ITEMS[item_id], texts[doc_id])
        ]
        assert (
            score
            == reference_alignment_score(*word_lists)
            == round(2 * similarity * len(word_lists[0]))
        )
        assert doc_id > 3 or f"{texts[doc_id][start:end]}." == BENCHMARK_ITEMS[item_id]


@pytest.mark.parametrize(
    "edit", ["{0} {1} other", "{0} {1}", "{0} other {1} {2} other"]
)
def test_finds_copy_with_no_shared_trigram(spark, edit):
    words = BENCHMARK_ITEMS[2].replace(".", "").split()
    edited_copy = " ".join(
        edit.format(*words[i : i + 3]) for i in range(0, len(words), 3)
    )
    rng = Random(5)
    texts = [
        f"{generate_text(rng, 80, 'ul')} {edited_copy} {generate_text(rng, 80, 'ul')}",
        generate_text(rng, 5000),
    ]
    docs_df = create_corpus_df(spark, "documents", enumerate(texts))
    leaks_df = find_leaks(
        docs_df, create_corpus_df(spark, "benchmark", enumerate(BENCHMARK_ITEMS))
    )
    actual = collect_sorted_rows(
        leaks_df.select("doc_id", F.inline("leaks")), "doc_id", "item_id", "score"
    )
    assert actual == [(0, 2, reference_alignment_score(words, edited_copy.split()))]


def test_seeded_search_matches_all_pairs_alignment_on_random_edits():
    rng, thresholds = Random(6), LeakThresholds()
    originals = [
        generate_text(rng, size).replace(".", "").split() for size in range(14, 60, 5)
    ]

    def mutate_word(word: str) -> str:
        return rng.choices([word, "other", "", f"{word} more"], [6, 2, 1, 1])[0]

    copies = [" ".join(map(mutate_word, words)) for words in originals * 30]
    index = decontamination._BenchmarkIndex(
        table("benchmark", enumerate(map(" ".join, originals))), thresholds
    )
    actual = [
        [leak["item_id"] for leak in leaks]
        for leaks in index.leaks_in(pa.array(copies)).tolist()
    ]

    def is_leak(words: list[str], text: str) -> bool:
        required_words = max(
            thresholds.min_words,
            min(thresholds.min_similarity * len(words), thresholds.sure_words),
        )
        return align(np.array(words), np.array(text.split()))[0] >= 2 * required_words

    expected = [
        [n for n, words in enumerate(originals) if is_leak(words, text)]
        for text in copies
    ]
    assert actual == expected and sum(map(len, expected)) > 200


def test_finds_all_verbatim_leaks_in_sample_data(spark, sample):
    docs, items = (read_rows(sample, name) for name in ("documents", "benchmark"))
    verbatim_pairs = [
        (d["doc_id"], i["item_id"])
        for d in docs
        for i in items
        if i["text"] in d["text"]
    ]
    actual = collect_sorted_rows(benchmark_leaks(spark, sample), "doc_id", "item_id")
    assert (
        verbatim_pairs
        and set(verbatim_pairs) <= set(actual)
        and len(actual) <= len(verbatim_pairs) + 2
    )


def test_copy_at_chunk_boundary_is_reported_once(spark):
    filler = generate_text(Random(4), 120_000, "ul")
    starts = [STRETCH_CHARS - 100, STRETCH_CHARS + 50, len(filler)]
    texts = [
        f"{filler[: start - 1]} {BENCHMARK_ITEMS[1]} {filler[start:]}"
        for start in starts
    ]
    docs_df = create_corpus_df(spark, "documents", enumerate(texts))
    benchmark_df = create_corpus_df(spark, "benchmark", enumerate(BENCHMARK_ITEMS))
    leaks_df = find_leaks(docs_df, benchmark_df).select(F.inline("leaks"))
    assert collect_sorted_rows(leaks_df, "start", "similarity") == [
        (start, 1) for start in starts
    ]


@pytest.mark.parametrize("copies, whole", [(1, 0), (100, 0), (5000, 0), (1, 500)])
def test_finds_excerpts_regardless_of_document_frequency(spark, copies, whole):
    words = BENCHMARK_ITEMS[3].replace(".", "").split()
    excerpts = [" ".join(words[50:64]), edited(" ".join(words[120:142]))]
    texts = excerpts * copies + [" ".join(words)] * whole
    docs_df = create_corpus_df(spark, "documents", enumerate(texts))
    leaks_df = find_leaks(
        docs_df, create_corpus_df(spark, "benchmark", enumerate(BENCHMARK_ITEMS))
    )
    actual = collect_sorted_rows(
        leaks_df.select("doc_id", F.inline("leaks")), "doc_id", "item_id", "score"
    )
    expected_scores = {
        text: reference_alignment_score(words, text.split()) for text in set(texts)
    }
    assert len(actual) == len(texts)
    assert actual == [(n, 3, expected_scores[text]) for n, text in enumerate(texts)]


def test_finds_excerpt_with_single_distinct_seed():
    zeros = "0 " * 13
    index = decontamination._BenchmarkIndex(
        table("benchmark", [(0, zeros + BENCHMARK_ITEMS[2])]), LeakThresholds()
    )
    assert [
        leak["score"] for leak in index.leaks_in(pa.array([zeros])).tolist()[0]
    ] == [26]


def test_skips_aligning_common_phrase_but_finds_frequently_copied_item(monkeypatch):
    phrase = "which of the following is true"
    align_calls = []
    monkeypatch.setattr(
        decontamination, "align", lambda *args: align_calls.append(args) or align(*args)
    )
    index = decontamination._BenchmarkIndex(
        table(
            "benchmark",
            [(0, f"{phrase} {BENCHMARK_ITEMS[1]}"), (1, BENCHMARK_ITEMS[2])],
        ),
        LeakThresholds(),
    )
    assert (
        index.leaks_in(pa.array([phrase] * 500)).tolist() == [[]] * 500
        and not align_calls
    )
    actual = index.leaks_in(pa.array([phrase, BENCHMARK_ITEMS[2]] * 500)).tolist()
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == [[], [1]] * 500


@pytest.mark.parametrize("size", range(3, 8))
def test_short_item_requires_full_match(size):
    words = BENCHMARK_ITEMS[0].split()[:size]
    item = " ".join(words)
    truncated = " ".join(words[:-1])
    index = decontamination._BenchmarkIndex(
        table("benchmark", [(0, item), (1, BENCHMARK_ITEMS[1])]), LeakThresholds()
    )
    texts = [
        item,
        f"see {item.upper()} here",
        f"{truncated} other",
        f"{truncated} more {words[-1]}",
    ]
    actual = index.leaks_in(pa.array(texts)).tolist()
    full_matches = [[(0, 2 * size, 1, start, start + len(item))] for start in (0, 4)]
    assert [[tuple(leak.values()) for leak in leaks] for leaks in actual] == [
        *full_matches,
        [],
        [],
    ]


def test_alignment_score_never_exceeds_upper_bound():
    rng = Random(7)
    for vocab_size in [2, 5, 12, 30] * 500:
        pair = (rng.choices(range(vocab_size), k=rng.randint(0, 25)) for _ in range(2))
        item, passage = (np.array(words, np.uint64) for words in pair)
        assert (
            decontamination._score_upper_bound(item, passage) >= align(item, passage)[0]
        )


def test_large_benchmark_is_searched_in_blocks(spark):
    benchmark_df = create_corpus_df(
        spark,
        "benchmark",
        [(None, BENCHMARK_ITEMS[0]), (1, BENCHMARK_ITEMS[1]), (2, BENCHMARK_ITEMS[2])],
    )
    text = " ".join([BENCHMARK_ITEMS[2], *BENCHMARK_ITEMS])
    docs_df = create_corpus_df(spark, "documents", [(None, text)] * 2).withColumn(
        "leaks", F.lit("old")
    )
    leaks_df = find_leaks(
        docs_df, benchmark_df, block_bytes=len(BENCHMARK_ITEMS[2])
    ).select(F.inline("leaks"))
    first_occurrences = [
        (i or None, text.index(BENCHMARK_ITEMS[i])) for i in (0, 0, 1, 1, 2, 2)
    ]
    assert collect_sorted_rows(leaks_df, "item_id", "start") == first_occurrences
    with pytest.raises(ValueError, match="raise block_bytes"):
        find_leaks(docs_df, benchmark_df, block_bytes=100)


@pytest.mark.usefixtures("as_if_large")
def test_blocks_materialize_only_leaks_and_join_them_to_all_duplicates(
    spark, monkeypatch
):
    materialized_dfs = []
    materialize = decontamination.materialize

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    benchmark_df = create_corpus_df(
        spark, "benchmark", [(1, BENCHMARK_ITEMS[1]), (2, BENCHMARK_ITEMS[2])]
    )
    texts = [
        None,
        "clean",
        BENCHMARK_ITEMS[1],
        BENCHMARK_ITEMS[2],
        *[f"{BENCHMARK_ITEMS[2]} {BENCHMARK_ITEMS[1]}"] * 30,
    ]
    conflicting_columns = dict.fromkeys(
        ["row", "digest", "_salt", "a.b"], F.create_map(F.lit(1), F.lit(2))
    )
    docs_df = create_corpus_df(spark, "documents", enumerate(texts)).withColumns(
        conflicting_columns
    )
    result = find_leaks(
        docs_df, benchmark_df, block_bytes=len(BENCHMARK_ITEMS[2])
    ).toArrow()
    actual = [
        [leak["item_id"] for leak in leaks]
        for _, leaks in collect_sorted_rows(result, "doc_id", "leaks")
    ]
    assert actual == [[], [], [1], [2], *[[1, 2]] * 30]
    assert collect_sorted_rows(result.drop_columns("leaks")) == collect_sorted_rows(
        docs_df
    )
    assert {(*df.columns, df.count()) for df in materialized_dfs} == {
        ("digest", "leaks", 2)
    }


@pytest.mark.parametrize("items", [[], [(1, "too short")]], ids=["empty", "no n-gram"])
def test_benchmark_without_seeds_yields_no_leaks(spark, items):
    docs_df = create_corpus_df(spark, "documents", [(1, "too short to leak")])
    assert collect_sorted_rows(
        find_leaks(docs_df, create_corpus_df(spark, "benchmark", items)), "leaks"
    ) == [([],)]
