"""Tests for token counts and streaming BPE against the reference tokenizer libraries."""

import json
from hashlib import sha256
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultboard.llm import bpe, fragments
from faultboard.llm.queries import token_counts, token_digests
from faultboard.llm.token_counts import (
    _lengths,
    _make_tokenizers_length_fn,
    count_tokens,
)
from faultboard.llm.transducers import (
    StreamingDecoder,
    StreamingEncoder,
    compute_required_lookahead,
)
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    get_tokenizer_path,
    write_corpus,
)

# Synthetic fragments that trigger special cases in normalization, pre-tokenization or merging.
TEXT_FRAGMENTS = [
    *"'sl ae1²!=.,-器\t\n\r\x0b\x1c\x85\xa0\0ÉİΣß中。🙂▁",
    *(
        "'ll",
        "'re",
        "the",
        "ing",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endo",
        "|>",
    ),
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{IDEOGRAPHIC SPACE}\N{EM SPACE}",
]
_random = Random(3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("".join(_random.choices(TEXT_FRAGMENTS, k=size % 40)) for size in range(400)),
    generate_text(_random, 30_000),
    "".join(_random.choices("etaoinsh", k=20_000)),
    "".join(_random.choices("abc中12,。", k=20_000)),
    "a" * 100_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def machines(request) -> tuple[Tokenizer, StreamingEncoder, StreamingDecoder]:
    spec = Path(get_tokenizer_path(request.param)).read_text()
    return (
        Tokenizer.from_str(spec),
        StreamingEncoder(json.loads(spec)),
        StreamingDecoder(json.loads(spec)),
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_counts_and_digests_match_reference_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    rows = [(None, "no id"), (0, None), *enumerate(TEXTS)]
    data_dir = write_corpus(tmp_path, documents=rows)
    encoded = [reference_token_ids(tokenizer, t) for _, t in rows]
    assert collect_sorted_rows(token_counts(spark, data_dir)) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(rows, encoded)
    ]
    assert collect_sorted_rows(token_digests(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(tokenizer.decode(ids, False)),
        )
        for (doc_id, _), ids in zip(rows, encoded)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_are_independent_of_batch_boundaries(spark, name):
    path = get_tokenizer_path(name)
    if name.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch([text or "" for text in TEXTS])
    else:
        encoded = SentencePieceProcessor(path).encode([text or "" for text in TEXTS])
    docs_df = create_corpus_df(spark, "documents", enumerate(TEXTS)).withColumn(
        "N_TOKENS", F.lit("old")
    )
    counts_df = count_tokens(docs_df, path, batch_bytes=257)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, encoded))
    )


def test_tokenizer_without_known_boundaries_counts_unsplit_text_and_rejects_streaming(
    spark, tmp_path
):
    spec = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    expected = [
        (doc_id, len(reference_token_ids(tokenizer, text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "other.json"))
    counts_df = count_tokens(
        create_corpus_df(spark, "documents", enumerate(EDGE_CASE_TEXTS)), path
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected
    with pytest.raises(ValueError, match="cannot be streamed"):
        StreamingEncoder(spec)


def test_fragment_batches_are_evenly_sized_and_lossless():
    texts = ["skipped", "", generate_text(Random(1), 5000), *["a b"] * 900, ""]
    boundaries = fragments.PATTERN_BOUNDARIES
    batches = list(
        fragments.iter_fragment_batches(pa.array(texts)[1:], boundaries, 1000)
    )
    assert all(
        980 < len("".join(parts.to_pylist())) < 1020 for _, parts in batches[:-1]
    )
    reconstructed = [""] * (len(texts) - 1)
    for row_indices, parts in batches:
        for row_index, part in zip(row_indices, parts.to_pylist()):
            reconstructed[row_index] += part
    assert reconstructed == texts[1:]


def test_cache_computes_each_fragment_once_until_full(monkeypatch):
    monkeypatch.setattr(fragments, "REMEMBERED_BYTES", 20)
    cache_misses = []

    def compute_lengths(uncached: list[str]) -> pa.Array:
        cache_misses.extend(uncached)
        return pa.array(map(len, uncached), pa.int64())

    cache = fragments.FragmentCache(compute_lengths)
    for batch in (["a", "bb", "a"], ["bb", "ccc"], ["a", "ccc"]):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == list(
            map(len, batch)
        )
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_splits_text_without_whitespace():
    texts = pa.array(["a,b1é,c'd工厂。机器，<|endoftext|>"])
    ((_, parts),) = fragments.iter_fragment_batches(
        texts, fragments.PATTERN_BOUNDARIES, 1000
    )
    assert parts.to_pylist() == ["a", ",b", "1é,c'd工厂", "。机器", "，<|endoftext|>"]


def feed_chunk(encoder: StreamingEncoder, chunk: str, last: bool = False) -> list[int]:
    return encoder.feed([(chunk, last)])[0].tolist()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=60),
    st.integers(1, 20),
)
def test_encoder_output_is_independent_of_chunk_boundaries(
    machines, pieces, chunk_size
):
    (tokenizer, encoder, _), text = machines, "".join(pieces)
    ids = [
        token_id
        for i in range(0, len(text), chunk_size)
        for token_id in feed_chunk(encoder, text[i : i + chunk_size])
    ]
    assert ids + feed_chunk(encoder, "", last=True) == reference_token_ids(
        tokenizer, text
    )


@pytest.mark.parametrize("letters", ["a", "etaoin", "ha", "!'=", " \n", "中é", "07"])
def test_encoder_buffer_stays_bounded_on_very_long_word(machines, letters):
    tokenizer, encoder, _ = machines
    text = "".join(Random(4).choices(letters, k=6000))
    ids = []
    for i in range(0, len(text), 50):
        ids += feed_chunk(encoder, text[i : i + 50])
        assert encoder.held < encoder.merges.window + 30 < 600
    assert ids + feed_chunk(encoder, "", last=True) == reference_token_ids(
        tokenizer, text
    )


def test_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_required_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert compute_required_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="out of order"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_are_stable_for_any_suffix(seed):
    rng = Random(seed)
    vocab = ["a", "b", "c"]
    merges = []
    while len(merges) < 5:
        if "".join(pair := rng.choices(vocab, k=2)) not in vocab:
            merges.append(pair)
            vocab.append("".join(pair))

    def get_token_end_offsets(word: str, max_offset: int) -> list[int]:
        delimited = "".join(f"<{letter}>" for letter in word)
        for left, right in merges:
            delimited = delimited.replace(f"<{left}><{right}>", f"<{left}{right}>")
        token_lengths = [len(token) - 1 for token in delimited.split(">")[:-1]]
        return [
            end
            for n in range(len(token_lengths))
            if (end := sum(token_lengths[: n + 1])) <= max_offset
        ]

    stable_length = 6 - compute_required_lookahead(merges)
    for word in map("".join, product("abc", repeat=8)):
        assert get_token_end_offsets(word[:6], stable_length) == get_token_end_offsets(
            word, stable_length
        )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(94, 255) | st.integers(0, 51_000), max_size=30),
    st.integers(1, 5),
)
def test_decoder_matches_reference_for_any_ids_and_chunk_size(
    machines, ids, chunk_size
):
    tokenizer, _, decoder = machines
    text = "".join(
        decoder.feed(ids[i : i + chunk_size]) for i in range(0, len(ids), chunk_size)
    )
    assert text + decoder.feed([], last=True) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_byte_level_round_trip_is_lossless_with_small_part_size(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs_df = create_corpus_df(spark, "documents", enumerate(TEXTS))
    conflicting_df = docs_df.withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1)}
    )
    decoded_df = bpe.decode(
        bpe.encode(conflicting_df, path, part_size=7), path, part_size=7
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (n, t or "") for n, t in enumerate(TEXTS)
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(0, None), (1, []), (2, [None, 64, -5, 10**6, 65])]
    decoded_df = bpe.decode(create_df(spark, "doc_id int, token_ids array<long>", rows))
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "a b"),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_text_without_boundaries_is_counted_exactly_in_bounded_chunks(
    monkeypatch, name
):
    def bounded_lengths(encode, texts: list[str]) -> pa.Array:
        assert all(len(text) <= 1000 for text in texts)
        return _lengths(encode, texts)

    monkeypatch.setattr("faultboard.llm.token_counts.CHARS_PER_TEXT", 1000)
    monkeypatch.setattr("faultboard.llm.token_counts._lengths", bounded_lengths)
    spec = Path(get_tokenizer_path(name)).read_text()
    tokenizer = Tokenizer.from_str(spec)
    length_fn = _make_tokenizers_length_fn(spec, cuttable=True)
    texts = [
        "short",
        "ab" * 70_000,
        "",
        "工厂🙂" * 1000,
        "1234567" * 1000,
        TEXTS[-3],
        " end",
    ]
    assert length_fn(texts).tolist() == [
        len(reference_token_ids(tokenizer, text)) for text in texts
    ]
    assert length_fn([]) == pa.array([], pa.int64())
