"""Operator tests: random input checked against pure-Python references, and data skew handling."""

from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultboard.functions.clock import EPOCH, interval_literal, timestamp_literal
from faultboard.operators import similarity
from faultboard.operators.baskets import count_cooccurrences
from faultboard.operators.cusum import find_excursions
from faultboard.operators.frequent import find_frequent_values
from faultboard.operators.graphs import connected_components, page_rank, find_reachable
from faultboard.operators.intervals import with_session_start, with_trailing_count
from faultboard.operators.joins import skew_safe_join
from faultboard.operators.ordered import (
    max_agg,
    hot_key_salt,
    count_agg,
    with_running_aggregates,
    total,
)
from faultboard.operators.similarity import find_best_fuzzy_matches
from faultboard.sinks.scratch import materialize
from faultboard.streaming import rejects
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows
from tests.plainly import (
    edit_distance,
    shortest_path_lengths,
    reference_cusum_excursions,
    reference_page_rank,
)


@pytest.fixture
def twelve_tasks(configure, as_if_large):
    """Use 12 shuffle partitions and disable AQE, so only the operator itself can mitigate skew."""
    configure(
        {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"}
    )


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def generate_random_edges(seed: int, nodes: int, edges: int) -> set[tuple[int, int]]:
    rng = Random(seed)
    return {(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_regular_join(spark, as_if_large, how):
    keys = [*[1] * 300, *[2] * 200, *[None] * 200, *range(3, 100)]
    df = create_df(
        spark, "key int, number int", ((key, n % 50) for n, key in enumerate(keys))
    )
    lookup_df = create_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    joined_df = skew_safe_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_skew_safe_join_spreads_exact_duplicates_across_partitions(spark, twelve_tasks):
    df = spark.range(0, 6000, 1, 48).select(
        (F.col("id") * (F.col("id") % 2)).alias("id")
    )
    lookup_df = spark.range(6000)
    assert largest_partition_fraction(df.join(lookup_df, "id")) > 0.5
    assert largest_partition_fraction(skew_safe_join(df, lookup_df, ["id"])) < 0.2


def test_finds_frequent_values_in_long_tailed_data(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 10 == 0, -1)
        .when(id_col % 50 == 1, -2)
        .when(id_col % 110 == 3, -3)
    )
    frequent_df = find_frequent_values(
        spark.range(0, 110_000, 1, 7), value.otherwise(id_col), one_in=50
    )
    assert collect_sorted_rows(frequent_df) == [
        (-2, pytest.approx(2_200, abs=220), 110_000),
        (-1, pytest.approx(11_000, abs=220), 110_000),
    ]


def test_running_aggregates_carry_across_hot_key_blocks(spark, twelve_tasks):
    rng = Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None, *range(-5, 50)]
    rows = [(position, rng.choice(keys), rng.choice(values)) for position in range(900)]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        create_df(
            spark, "place int, key string, value int", rng.sample(rows, len(rows))
        ),
        ["key"],
        slot=F.greatest(F.floor(F.col("place") / 4), F.lit(150)),
        order=["place"],
        before={"sum": total(value_col), "max": max_agg(value_col)},
        overall={"size": count_agg()},
    )
    sizes = Counter(key for _, key, _ in rows)
    expected = []
    for position, key, value in rows:
        preceding = [
            row[2] for row in rows[:position] if row[1] == key and row[2] is not None
        ]
        expected.append(
            (
                position,
                key,
                value,
                sum(preceding),
                max(preceding, default=None),
                sizes[key],
            )
        )
    assert collect_sorted_rows(result_df) == expected
    assert largest_partition_fraction(result_df) < 0.2


def test_running_aggregates_spread_exact_duplicates_across_partitions(
    spark, twelve_tasks
):
    df = spark.range(0, 6000, 1, 48).select(
        (F.col("id") * (F.col("id") % 2)).alias("id")
    )
    result_df = with_running_aggregates(
        df, [], F.floor(df.id / 10), ["id"], before={"place": count_agg()}
    )
    sorted_ids = [*[0] * 3000, *range(1, 6000, 2)]
    assert collect_sorted_rows(result_df, "place", "id") == list(enumerate(sorted_ids))
    assert largest_partition_fraction(result_df) < 0.2


def test_trailing_count_spreads_event_burst_across_partitions(spark, twelve_tasks):
    time = timestamp_literal(EPOCH) + F.col("id") * interval_literal(milliseconds=20)
    counts_df = with_trailing_count(
        spark.range(4000).withColumn("time", time), [], "time", 60
    )
    assert collect_sorted_rows(counts_df, "id", "recent") == [
        (n, min(n, 3000) + 1) for n in range(4000)
    ]
    assert largest_partition_fraction(counts_df) < 0.25


def test_only_hot_key_is_salted(spark, twelve_tasks):
    df = spark.range(3000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    salted_df = df.withColumn("piece", hot_key_salt(df, ["key"], like=df))
    assert (
        collect_sorted_rows(salted_df.filter("piece IS NOT NULL"), "key")
        == [(None,)] * 1000
    )
    assert largest_partition_fraction(salted_df.repartition("key", "piece")) < 0.25


def test_long_session_is_spread_across_partitions(spark, twelve_tasks):
    time = timestamp_literal(EPOCH) + (
        F.col("id") + (F.col("id") >= 10).cast("int")
    ) * interval_literal(seconds=1)
    intervals_df = spark.range(3000).withColumns({"started_at": time, "ended_at": time})
    sessions_df = with_session_start(intervals_df, [], interval_literal(seconds=1))
    starts = [
        start.second
        for _, start in collect_sorted_rows(sessions_df, "id", "session_start")
    ]
    assert starts == [0] * 10 + [11] * 2990
    assert largest_partition_fraction(sessions_df) < 0.25


def test_reject_join_spreads_placeholder_serial_across_partitions(spark, twelve_tasks):
    reject_cols = {
        "serial_no": F.lit("UNKNOWN"),
        "rejected_at": timestamp_literal(EPOCH),
    }
    failure_cols = {
        "serial_no": F.lit("UNKNOWN"),
        "recorded_at": timestamp_literal(EPOCH) + interval_literal(minutes=5),
    }
    matches_df = rejects._join_rejects_to_failures(
        materialize(spark.range(2000).toDF("file_id").withColumns(reject_cols)),
        materialize(spark.range(3).toDF("result_id").withColumns(failure_cols)),
    )
    assert matches_df.count() == 6000
    assert largest_partition_fraction(matches_df) < 0.6


def test_excursions_span_blocks_and_recover_from_extreme_outlier(spark, twelve_tasks):
    rng = Random(9)
    steps = [rng.randint(-4, 3) / 2 + (200 < position < 500) for position in range(900)]
    steps[600] = -1e300
    df = create_df(
        spark,
        "key int, place int, step double",
        ((1, *pair) for pair in enumerate(steps)),
    )
    excursions_df = find_excursions(df, ["key"], ["place"], limit=3)
    position_cols = (
        F.col(f"{name}.place").alias(name) for name in ("first", "alerted", "last")
    )
    assert collect_sorted_rows(
        excursions_df.select(*position_cols, "rows", "peak")
    ) == reference_cusum_excursions(steps, limit=3)


def test_reachable_finds_shortest_paths_through_chains_and_cycles(spark):
    edges = generate_random_edges(4, nodes=60, edges=55) | {
        (node, node + 1) for node in range(59, 90)
    }
    starts_df = create_df(spark, "source int", [(node,) for node in range(0, 100, 3)])
    reachable_df = find_reachable(
        starts_df, create_df(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(reachable_df) == sorted(
        (start, node, hops)
        for start in range(0, 100, 3)
        for node, hops in shortest_path_lengths(start, edges).items()
        if hops
    )


@pytest.mark.parametrize("batch_rows", [4, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    chain = Random(5).sample(range(100, 160), 60)
    edges = {
        *generate_random_edges(5, 80, 50),
        *zip(chain, chain[1:]),
        *((299, n) for n in range(200, 260)),
    }
    undirected_edges = {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}
    components_df = connected_components(
        create_df(spark, "source int, target int", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(shortest_path_lengths(node, undirected_edges)))
        for node in dict(undirected_edges)
    )


@pytest.mark.parametrize("iterations", [0, 9])
def test_page_rank_ranks_each_graph_independently(spark, iterations):
    random_edges = generate_random_edges(6, 40, 60)
    star_edges = {(100, node) for node in range(101, 140)}
    graphs = [
        {edge: 1 + sum(edge) % 4 for edge in edges}
        for edges in (random_edges, star_edges)
    ]
    rows = [(*edge, weight) for graph in graphs for edge, weight in graph.items()]
    edges = create_df(spark, "source int, target int, weight int", rows)
    expected = [
        row
        for graph in graphs
        for row in reference_page_rank(graph, iterations, 0.7).items()
    ]
    ranks_df = page_rank(edges, F.col("node") >= 100, iterations, 0.7)
    assert_same_rows(collect_sorted_rows(ranks_df), sorted(expected))


@pytest.mark.parametrize("deletion_cost", [0.5, 0.002], ids=["roomy", "crowded"])
def test_fuzzy_matches_equal_brute_force_at_any_text_length(
    spark, monkeypatch, deletion_cost
):
    monkeypatch.setattr("faultboard.operators.similarity.DELETION_COST", deletion_cost)
    # Synthetic data: random strings and random misspellings of them.
    rng, alphabet = Random(7), "ab é\U0001f527"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            inserted = rng.choice(["", rng.choice(alphabet)])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        return text

    base_texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in (0, 1, 3, 9, *range(45, 52), 130)
    ]
    texts = {
        *base_texts,
        *(add_typos(text) for text in [*base_texts * 8, *base_texts[:4] * 60]),
    }
    counts = {text: 2 ** rng.randrange(5) for text in sorted(texts)}
    best_matches = {}
    for text, candidate in permutations(texts, 2):
        if counts[candidate] > counts[text] and abs(len(text) - len(candidate)) <= 2:
            rank = edit_distance(text, candidate), -counts[candidate], candidate
            best_matches[text] = min(best_matches.get(text, rank), rank)
    expected = [
        (text, candidate, edits)
        for text, (edits, _, candidate) in best_matches.items()
        if edits <= 2
    ]
    matches_df = find_best_fuzzy_matches(
        create_df(spark, "text string, uses int", counts.items()), factor=2
    )
    assert collect_sorted_rows(matches_df, "text", "partner", "edits") == sorted(
        expected
    )


def test_long_text_is_not_expanded_when_many_short_texts_share_its_prefix(
    spark, monkeypatch
):
    expanded_lengths = set()
    original_deletions = similarity._deletions

    def deletions_spy(*dfs: DataFrame) -> DataFrame:
        expanded_lengths.update(
            len(text) for df in dfs for (text,) in collect_sorted_rows(df, "text")
        )
        return original_deletions(*dfs)

    monkeypatch.setattr(similarity, "DELETION_COST", 0.002)
    monkeypatch.setattr(similarity, "_deletions", deletions_spy)
    texts = [*((f"{'x' * 48}{i:02}", 10) for i in range(20)), ("x" * 1000, 1)]
    find_best_fuzzy_matches(create_df(spark, "text string, uses int", texts), factor=2)
    assert expanded_lengths == {50}


def test_cooccurrence_counts_are_summed_across_tiles(spark):
    rng = Random(8)
    baskets = [rng.sample("abcdefghijk", rng.randint(1, 8)) for _ in range(60)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts_df = count_cooccurrences(
        create_df(spark, "basket int, item string", rows), ["basket"], "item", tile=4
    )
    expected = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    assert collect_sorted_rows(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )
