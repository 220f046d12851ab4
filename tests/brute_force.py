"""Brute-force reference implementations of the algorithms, for small inputs."""

from itertools import product
from math import inf

import numpy as np


def jaccard_similarity(a: set, b: set) -> float:
    """Return the size of the intersection divided by the size of the union."""
    return len(a & b) / len(a | b)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def shortest_path_costs(edge_costs: dict[tuple, float]) -> dict[tuple, float]:
    """Return shortest path costs between all distinct nodes (Floyd-Warshall), with infinity for unreachable pairs."""
    nodes = {node for pair in edge_costs for node in pair}
    path_costs = {pair: edge_costs.get(pair, inf) for pair in product(nodes, repeat=2)}
    for via, a, b in product(nodes, repeat=3):
        path_costs[a, b] = min(
            path_costs[a, b], path_costs[a, via] + path_costs[via, b]
        )
    return {(a, b): cost for (a, b), cost in path_costs.items() if a != b}


def min_mean_distance(points: np.ndarray) -> float:
    """Return the mean distance from 2D points to their geometric median, using nested ternary search."""

    def minimise(objective, values: np.ndarray) -> float:
        low, high = values.min(), values.max()
        while high - low > 1e-3:
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    xs, ys = points.T
    return minimise(
        lambda x: minimise(lambda y: np.hypot(xs - x, ys - y).mean(), ys), xs
    )


def douglas_peucker(
    points: list[complex], start: int, end: int, tolerance: float
) -> list[int]:
    """Simplify a polyline and return the retained indices from ``start`` (inclusive) to ``end`` (exclusive)."""
    chord = points[end] - points[start]

    def distance_to_chord(index: int) -> float:
        offset = points[index] - points[start]
        return (
            abs(offset - min(1, max(0, (offset / chord).real)) * chord)
            if chord
            else abs(offset)
        )

    farthest = max(range(start + 1, end), key=distance_to_chord, default=None)
    if farthest is None or distance_to_chord(farthest) <= tolerance:
        return [start]
    return douglas_peucker(points, start, farthest, tolerance) + douglas_peucker(
        points, farthest, end, tolerance
    )
