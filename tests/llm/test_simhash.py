"""Tests for SimHash fingerprints, covering masks and grouping against brute-force references."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from faultboard.llm import simhash
from faultboard.llm.queries import near_duplicates
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    split_words,
    write_corpus,
)


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        column.count("1") * 2 > len(bit_strings) for column in zip(*bit_strings)
    )
    return sum(bit << 63 - position for position, bit in enumerate(majority_bits))


def reference_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in components else [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += (
                    n
                    for n in fingerprints
                    if (fingerprints[n] ^ fingerprints[node]).bit_count() <= radius
                )
    return components


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rng = Random(1)
    original = generate_text(rng, 600)
    variants = [f"{original} {generate_text(rng, size)}" for size in range(40)]
    long_text = ("w" * 997 + " ").join(generate_text(rng, 5) for _ in range(2500))
    texts = [*EDGE_CASE_TEXTS, *variants, long_text, original.upper()]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_connected_components(fingerprints, 2)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    result_df = near_duplicates(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_rows(result_df) == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius_at_every_level(radius):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = simhash.build_covering_masks(radius, fixed_mask)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for differing_bits in combinations(free_bits, radius):
            assert any(
                all(not mask >> bit & 1 for bit in differing_bits) for mask in masks
            )
        fixed_mask = masks[0]


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_buckets_preserves_components(spark):
    rng = Random(2)
    center = rng.getrandbits(64)
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(300)
    ]
    chain = [~center % 2**64 ^ (1 << 2 * step) - 1 for step in range(20)]
    fingerprints = dict(enumerate(rng.sample(cluster + chain, 320) + [chain[0]] * 150))
    signed_rows = ((n, fingerprint - 2**63) for n, fingerprint in fingerprints.items())
    fingerprints_df = create_df(spark, "doc_id long, fingerprint long", signed_rows)
    result_df = simhash.group_fingerprints(fingerprints_df, radius=2, bucket_limit=4)
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == reference_connected_components(fingerprints, 2)


def test_bucket_of_similar_fingerprints_yields_fewer_edges_than_members():
    members = [1 << bit for bit in range(60)]
    (edges,) = simhash._link_buckets([pa.record_batch({"of": [members]})], radius=2)
    assert len(edges) == len(members) - 1


def test_grouping_depends_only_on_fingerprints(spark):
    distant_base = 0xFFFF << 16
    bridged_base = 0xFFFF << 40
    shared_id_rows = [
        (1, 0b1),
        (9, 0b11),
        (2, distant_base | 0b1),
        (9, distant_base | 0b11),
    ]
    null_id_bridge_rows = [
        (4, bridged_base),
        (None, bridged_base | 0b11),
        (5, bridged_base | 0b1111),
    ]
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", shared_id_rows + null_id_bridge_rows
    )
    actual = collect_sorted_rows(
        simhash.group_fingerprints(fingerprints_df), "doc_id", "component_id"
    )
    assert actual == [(None, 4), (1, 1), (2, 2), (4, 4), (5, 4), (9, 1), (9, 2)]


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (-7, "a  b c"),
        *[(None, "alone")] * 2,
    ]
    docs_df = create_corpus_df(spark, "documents", [*rows, (9, "first"), (9, "second")])
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        *[(None, None)] * 2,
        (None, -7),
        (-7, -7),
        *[(5, -7)] * 2,
        *[(9, 9)] * 2,
    ]
    deduplicated = collect_sorted_rows(
        simhash.drop_near_duplicates(docs_df), "doc_id", "text"
    )
    assert deduplicated == [
        (None, "alone"),
        (-7, "a  b c"),
        (9, "first"),
        (9, "second"),
    ]
