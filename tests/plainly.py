"""Naive reference implementations used to verify the distributed algorithms."""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def shortest_path_lengths(start: Hashable, edges: Iterable[tuple]) -> dict:
    """Return the minimum hop count from ``start`` to each reachable node, including itself."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, depth))
        frontier, depth = {
            dst for src, dst in edges if src in frontier and dst not in distances
        }, depth + 1
    return distances


def reference_page_rank(
    weights: Mapping[tuple, float], iterations: int, damping: float
) -> dict:
    """Return each node's PageRank in a single graph, given weights keyed by (source, target)."""
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if node not in out_weights)
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def area_under_roc(score_counts: Iterable[tuple[float, int, int]]) -> float:
    """Compute ROC AUC from (score, positive count, negative count) tuples."""
    positives, negatives = Counter(), Counter()
    for score, positive_count, negative_count in score_counts:
        positives[score] += positive_count
        negatives[score] += negative_count
    u_statistic = negatives_below = 0
    for score in sorted(positives):
        u_statistic += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    return u_statistic / (positives.total() * negatives.total())


def reference_cusum_excursions(
    increments: Iterable[float], limit: float
) -> list[tuple]:
    """Return (start, first alert, end, length, peak) for each CUSUM excursion exceeding ``limit``."""
    runs: list[dict[int, float]] = [{}]
    cusum = 0.0
    for i, increment in enumerate(increments):
        if cusum := max(0.0, cusum + increment):
            runs[-1][i] = cusum
        else:
            runs.append({})
    run_alerts = ((run, [i for i in run if run[i] > limit]) for run in runs)
    return [
        (min(run), alerts[0], max(run), len(run), max(run.values()))
        for run, alerts in run_alerts
        if alerts
    ]
