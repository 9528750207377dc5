"""Graph algorithms on edge tables with ``source`` and ``target`` columns.

Nodes are strings or numbers. Iterative algorithms checkpoint their state to shared storage, which
keeps query plans short and limits recomputation after an executor failure to a few steps.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.operators.joins import (
    skew_safe_join,
    with_reliable_size,
    make_reusable_join,
)
from faultboard.operators.rows import union_by_name
from faultboard.sinks.scratch import materialize

STEPS_PER_QUERY = 7
MAX_UNIONS_PER_QUERY = 16

# Double the stride only if the new shortcut table cannot exceed this multiple of the edge count.
MAX_EDGE_GROWTH_FACTOR = 4


def find_reachable(sources_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every other ``target`` reachable from each given ``source``, with the minimum ``hops``.

    ``edges`` is scanned several times, so it should be materialized and deduplicated.
    """
    first_hops_df = skew_safe_join(
        edges, sources_df.select("source"), ["source"], "left_semi"
    )
    return extend_paths(first_hops_df, edges).where(F.col("source") != F.col("target"))


def extend_paths(first: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the distinct ``first`` hops transitively along ``edges``, with the minimum ``hops``.

    The ``source`` of a first hop is only a label, so many nodes can share one. A breadth-first
    search starts from those hops and materializes only new pairs, so it terminates on cycles.

    The frontier advances along shortcuts: pairs connected by a walk of exactly ``stride`` edges.
    The stride doubles as long as the shortcut table stays linear in the edge count. A chain of n
    nodes therefore takes log2(n) iterations, and unreachable subgraphs add only linear work.
    """
    reached_df = materialize(first.select("source", "target", F.lit(1).alias("hops")))
    shortcuts_df, stride, depth = edges, 1, 1
    max_shortcuts = MAX_EDGE_GROWTH_FACTOR * edges.count()
    pair_keys = ["source", "target"]
    for iteration in count(1):
        frontier_df = reached_df.where(F.col("hops") > depth - stride)
        candidates_df = (
            _join_paths(frontier_df, shortcuts_df)
            .groupBy(*pair_keys)
            .agg((F.min("hops") + stride).alias("hops"))
        )
        new_pairs_df = materialize(
            candidates_df.join(reached_df, pair_keys, "left_anti")
        )
        reached_df = reached_df.unionByName(new_pairs_df)
        depth = depth + stride
        if new_pairs_df.where(F.col("hops") == depth).isEmpty():
            return reached_df
        if iteration % MAX_UNIONS_PER_QUERY == 0:
            reached_df = materialize(reached_df)
        if depth == 2 * stride and _count_two_hop_paths(shortcuts_df) <= max_shortcuts:
            shortcuts_df = materialize(
                _join_paths(shortcuts_df, shortcuts_df).distinct()
            )
            stride = depth


def _join_paths(paths_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Extend each path along every outgoing edge of its ``target``."""
    next_hops_df = edges_df.select(
        F.col("source").alias("target"), F.col("target").alias("end")
    )
    joined_df = skew_safe_join(paths_df, next_hops_df, ["target"])
    return joined_df.withColumn("target", F.col("end")).select(*paths_df.columns)


def _count_two_hop_paths(edges: DataFrame) -> float:
    """Return the number of rows a target-to-source self-join of ``edges`` would produce."""
    endpoints = F.stack(F.lit(2), "source", F.lit(True), "target", F.lit(False)).alias(
        "node", "leaves"
    )
    degree_product = F.count_if("leaves").cast("double") * F.count_if(~F.col("leaves"))
    path_counts_df = (
        edges.select(endpoints).groupBy("node").agg(degree_product.alias("through"))
    )
    return path_counts_df.agg(F.sum("through")).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``'s smallest node.

    Edges are treated as undirected. Tasks first find local components within each batch of sorted
    edges. Components that span batches are merged by the alternating large-star/small-star
    algorithm of Kiveris et al. ("Connected Components in MapReduce and Beyond", 2014): the edge
    count never grows, and a chain of n nodes takes about log2(n) iterations.
    """
    links_df = materialize(
        _local_stars(edges.select("source", "target").orderBy("source", "target"))
    )
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(materialize(_large_star(links_df))))
    roots_df = links_df.select("other", "other").distinct()
    return links_df.union(roots_df).toDF("node", "component")


def _local_stars(edges: DataFrame) -> DataFrame:
    """Link each ``node`` to the smallest node (``other``) connected to it within its Arrow batch."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, codes = np.unique(batch.to_numpy().ravel(), return_inverse=True)
            parent = np.arange(len(nodes))
            while np.ptp(endpoint_roots := parent[codes].reshape(-1, 2), axis=1).any():
                np.minimum.at(
                    parent, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pd.DataFrame({"source": nodes, "target": nodes[parent]})

    stars_df = edges.mapInPandas(find_local_components, edges.schema).toDF(
        "node", "other"
    )
    return stars_df.where(F.col("node") != F.col("other"))


def _with_min_neighbour(links_df: DataFrame) -> DataFrame:
    min_neighbours_df = links_df.groupBy("node").agg(F.min("other").alias("smallest"))
    return skew_safe_join(links_df, min_neighbours_df, ["node"])


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_df = links_df.union(links_df.select("other", "node"))
    larger_neighbours_df = _with_min_neighbour(symmetric_df).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours_df.select("other", F.least("node", "smallest")).toDF(
        "node", "other"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    relinked_df = _with_min_neighbour(links_df).select(child, "smallest")
    return relinked_df.toDF("node", "other").distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has no other links."""
    endpoints = F.stack(F.lit(2), "node", F.lit(True), "other", F.lit(False))
    endpoints_df = links_df.select(endpoints.alias("node", "points"))
    is_unconverged = F.max("points") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def page_rank(
    edges: DataFrame, graph_key: Column, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after a fixed number of iterations.

    ``edges`` must have a ``weight`` column. ``graph_key`` is an expression over ``node`` that
    assigns it to one of several disjoint graphs. Within each graph, scores start out uniform and
    sum to 1, and dangling nodes distribute their score evenly across all nodes.

    Teleport and dangling mass is routed through one virtual node per graph (``pool``). Each
    iteration is then a single join and sum with no separate total, so several run as one query.
    """
    edges = materialize(edges)
    nodes = materialize(_index_nodes(edges).withColumn("graph", graph_key))
    virtual_node_id = (-1 - F.min("id")).alias("pool")
    virtual_nodes_df = with_reliable_size(
        nodes.groupBy("graph").agg(virtual_node_id, F.count("*").alias("node_count"))
    )
    join_transitions = make_reusable_join(
        materialize(_build_transitions(edges, nodes, virtual_nodes_df, damping)), ["id"]
    )

    # All mass starts in the virtual nodes, so step 0 produces the uniform initial scores.
    scores_df = virtual_nodes_df.select(
        F.col("pool").alias("id"), F.lit(1.0).alias("score")
    )
    incoming_score = F.sum(F.col("share") * F.col("score")).alias("score")
    for step in range(iterations + 1):
        scores_df = (
            join_transitions(scores_df)
            .groupBy("next_id")
            .agg(incoming_score)
            .toDF("id", "score")
        )
        if (step + 1) % STEPS_PER_QUERY == 0:
            scores_df = materialize(scores_df)
    return nodes.join(scores_df, "id").select("node", "score")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its total outgoing weight and a surrogate ``id`` for iteration."""
    endpoints = F.stack(
        F.lit(2), F.col("source"), F.col("weight"), F.col("target"), F.lit(None)
    )
    return (
        edges.select(endpoints.alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, virtual_nodes_df: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that each ``id`` passes to a ``next_id`` per iteration."""
    teleport_prob = (
        F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping).alias("even_part")
    )
    sources_df = nodes.select(F.col("node").alias("source"), "id", "outflow")
    targets_df = nodes.select(
        F.col("node").alias("target"),
        F.col("id").alias("next_id"),
        teleport_prob,
        "graph",
    )
    outgoing_df = skew_safe_join(edges, sources_df, ["source"]).select(
        "id", "target", (damping * F.col("weight") / F.col("outflow")).alias("share")
    )
    # Each node gets one extra row with a null id, representing the edge from its virtual node.
    all_edges_df = union_by_name(
        skew_safe_join(outgoing_df, targets_df, ["target"], like=edges), targets_df
    ).drop("target")
    incoming_df = skew_safe_join(
        all_edges_df, virtual_nodes_df, ["graph"], like=nodes
    ).withColumns(
        {
            "id": F.coalesce("id", "pool"),
            "share": F.coalesce("share", 1 / F.col("node_count")),
        }
    )
    # For each share a node receives, its virtual node receives the part that will teleport next.
    destinations = F.stack(
        F.lit(2), "next_id", "share", "pool", F.col("share") * F.col("even_part")
    )
    transitions_df = incoming_df.select("id", destinations.alias("next_id", "share"))
    return transitions_df.groupBy("id", "next_id").agg(F.sum("share").alias("share"))
