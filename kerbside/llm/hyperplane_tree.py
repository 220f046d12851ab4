"""Exact maximum inner product search within a score range, using a geometric near-neighbour access tree (Brin 1995).

An extra coordinate gives every row the same norm ``R``. A query ``q`` padded with 0 is then at squared distance
``|q|² + R² - 2 q·x`` from row ``x``, so a score range maps to an annulus around the query.

Each node partitions its rows by nearest split point and stores the distance range from every split point to every
subtree. Together with a query's distance to the split point, that range bounds the query's distance to the subtree,
which is pruned if the bounds miss the annulus. Distances are only used for pruning: leaves compute exact scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from kerbside.llm.words import expand_counts

DEGREE = 16
LEAF_ROWS = 512

_QUERY_BATCH_SIZE = 2048
# Tolerance relative to the vector norms. Floating-point error in a distance is well below this.
_TOLERANCE = 1e-5

# Takes a column vector of query indices and an array of row indices, and returns a mask of the eligible pairs.
EligibilityFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Node:
    """``nearest[i, j]`` and ``farthest[i, j]`` bound the distance from ``splits[i]`` to the rows of ``children[j]``."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    children: list["_Node | np.ndarray"]


class HyperplaneTree:
    """An index over one or more integer ``vectors``, whose squared norms must be below ``2 ** 62``."""

    def __init__(
        self, vectors: np.ndarray, degree: int = DEGREE, leaf_rows: int = LEAF_ROWS
    ):
        self.vectors = vectors
        self._degree = degree
        self._leaf_rows = leaf_rows
        squared_norms = _squared_norms(vectors.astype(float))
        self.radius = np.sqrt(squared_norms.max())
        self.points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(0))

    def search(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
        is_eligible: EligibilityFilter,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``count`` eligible rows scoring between ``min_scores`` and ``max_scores``, inclusive.

        Ranks by descending score, then by row index. Returns the query index, row index and score of every match.
        """
        search = _BatchSearch(self, queries, min_scores, max_scores, count, is_eligible)
        valid_queries = np.flatnonzero(min_scores <= max_scores)
        for start in range(0, len(valid_queries), _QUERY_BATCH_SIZE):
            search.run(valid_queries[start : start + _QUERY_BATCH_SIZE])
        query_idx, rank = np.nonzero(search.rows >= 0)
        return query_idx, search.rows[query_idx, rank], search.scores[query_idx, rank]

    def _build(self, rows: np.ndarray, rng: np.random.Generator) -> _Node | np.ndarray:
        if len(rows) <= self._leaf_rows:
            return rows
        degree = min(self._degree, len(rows), 2 * len(rows) // self._leaf_rows)
        splits = _sample_farthest_points(
            self.points[rng.permutation(rows)[: 3 * degree]], degree
        )
        distances = _pairwise_distances(self.points[rows], splits)
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > 0.9 * len(rows):
            # Hyperplanes cannot separate duplicates, so split evenly to keep the tree shallow.
            # The distance bounds are valid for any partitioning.
            assignments = (
                np.argsort(np.argsort(distances[:, 0], kind="stable"))
                * degree
                // len(rows)
            )
        child_masks = [assignments == child for child in np.unique(assignments)]
        nearest = np.column_stack([distances[mask].min(axis=0) for mask in child_masks])
        farthest = np.column_stack(
            [distances[mask].max(axis=0) for mask in child_masks]
        )
        return _Node(
            splits,
            nearest,
            farthest,
            [self._build(rows[mask], rng) for mask in child_masks],
        )


class _BatchSearch:
    """Batched tree traversal that tracks the top ``rows`` and ``scores`` found so far for each query."""

    def __init__(
        self,
        tree: HyperplaneTree,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        count: int,
        is_eligible: EligibilityFilter,
    ):
        self._tree = tree
        self._queries = queries
        self._eligible = is_eligible
        self._lowest = min_scores.copy()
        self._highest = max_scores
        self._points = np.column_stack([queries, np.zeros(len(queries))])
        self._lengths = np.sqrt(_squared_norms(self._points))
        self._first_leaf = np.full(len(queries), -1)
        self.rows = np.full((len(queries), count), -1)
        self.scores = np.zeros((len(queries), count), np.int64)

    def run(self, active: np.ndarray) -> None:
        # Scan the leaf each query falls into first: its matches narrow the annulus for the remaining leaves.
        for leaf, leaf_queries in self._own_leaves(self._tree.root, active):
            self._scan(leaf, leaf_queries)
            self._first_leaf[leaf_queries] = leaf[0]
        self._visit(self._tree.root, active)

    def _own_leaves(
        self, node: _Node | np.ndarray, active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not isinstance(node, _Node):
            yield node, active
            return
        split_to_child = node.nearest.argmin(axis=1)
        assignments = split_to_child[
            _pairwise_distances(self._points[active], node.splits).argmin(axis=1)
        ]
        for child in np.unique(assignments):
            yield from self._own_leaves(
                node.children[child], active[assignments == child]
            )

    def _visit(self, node: _Node | np.ndarray, active: np.ndarray) -> None:
        if not isinstance(node, _Node):
            self._scan(node, active[self._first_leaf[active] != node[0]])
            return
        distances = _pairwise_distances(self._points[active], node.splits)
        tolerance = _TOLERANCE * (self._lengths[active] + self._tree.radius)
        inner_radius = self._distance_at(self._highest, active) - tolerance
        for child, nearest, farthest in zip(
            node.children, node.nearest.T, node.farthest.T
        ):
            outer_radius = self._distance_at(self._lowest, active) + tolerance
            lower_bound = np.maximum(nearest - distances, distances - farthest).max(
                axis=1
            )
            upper_bound = (distances + farthest).min(axis=1)
            if len(
                child_queries := active[
                    (lower_bound <= outer_radius) & (upper_bound >= inner_radius)
                ]
            ):
                self._visit(child, child_queries)

    def _distance_at(self, scores: np.ndarray, active: np.ndarray) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                self._lengths[active] ** 2
                + self._tree.radius**2
                - 2.0 * scores[active],
                0,
            )
        )

    def _scan(self, leaf: np.ndarray, active: np.ndarray) -> None:
        # Matrix multiplication is much faster on doubles than on integers, and still exact below this bound.
        if self._lengths[active].max(initial=0) * self._tree.radius < 2**52:
            scores = (self._points[active] @ self._tree.points[leaf].T).astype(np.int64)
        else:
            scores = self._queries[active] @ self._tree.vectors[leaf].T
        is_match = (scores >= self._lowest[active, None]) & (
            scores <= self._highest[active, None]
        )
        is_match &= self._eligible(active[:, None], leaf)
        count = self.rows.shape[1]
        if len(over_limit := np.flatnonzero(is_match.sum(axis=1) > count)):
            candidate_scores = np.where(
                is_match[over_limit], scores[over_limit], np.iinfo(np.int64).min
            )
            is_match[over_limit] &= (
                candidate_scores
                >= np.partition(candidate_scores, -count, axis=1)[:, -count, None]
            )
        query_idx, row_idx = np.nonzero(is_match)
        self._admit(active[query_idx], leaf[row_idx], scores[query_idx, row_idx])

    def _admit(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new matches into the top-k results, and raise the minimum score of queries whose results are full."""
        updated = np.unique(query_idx)
        updated_idx, rank = np.nonzero(self.rows[updated] >= 0)
        existing = (
            updated[updated_idx],
            self.rows[updated[updated_idx], rank],
            self.scores[updated[updated_idx], rank],
        )
        query_idx, row_idx, scores = map(
            np.concatenate, zip((query_idx, row_idx, scores), existing)
        )
        order = np.lexsort((row_idx, -scores, query_idx))
        _, rank = expand_counts(np.unique_counts(query_idx).counts)
        in_top_k = rank < self.rows.shape[1]
        top_k, rank = order[in_top_k], rank[in_top_k]
        self.rows[query_idx[top_k], rank], self.scores[query_idx[top_k], rank] = (
            row_idx[top_k],
            scores[top_k],
        )
        full_queries = updated[self.rows[updated, -1] >= 0]
        self._lowest[full_queries] = self.scores[full_queries, -1]


def _sample_farthest_points(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select ``count`` candidates by greedy farthest-point sampling."""
    distances = _pairwise_distances(candidates, candidates)
    selected = [0]
    while len(selected) < count:
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(left)[:, None]
            + _squared_norms(right)
            - 2 * (left @ right.T),
            0,
        )
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)
