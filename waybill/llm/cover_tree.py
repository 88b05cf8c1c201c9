"""Per-task exact search: a dual-tree traversal over cover trees of the queries and the data.

The bound for a pair of nodes is from Curtin and Ram, "Dual-tree fast exact max-kernel search"
(2014).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

_BASE = 1.3
_LEAF_SIZE = 128
# Groups smaller than this are cheaper to score than to bound, so they are packed into shared leaves.
_MIN_SUBTREE_SIZE = 8
_CENTRE_BATCH_SIZE = 64
# Floating-point bounds are widened by this fraction, so rounding never prunes a valid result.
ROUNDING_TOLERANCE = 1e-9
NO_SCORE = np.iinfo(np.int64).min


class Node(NamedTuple):
    """A tree node whose `members` lie within `radius` of `centre` and have norm at most `reach`."""

    centre: np.ndarray
    radius: float
    reach: float
    members: np.ndarray
    children: list[Node]


def _partition_by_radius(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition points into groups that lie within `radius` of their centre.

    Each group's centre is its first point, and centres are more than `radius` apart.
    """
    points = points - points[0]
    squared_norms = np.einsum("ij,ij->i", points, points)
    remaining, groups = np.arange(len(points)), []
    while len(remaining):
        candidates = remaining[:_CENTRE_BATCH_SIZE]
        proximity = (
            2 * points[candidates] @ points[remaining].T - squared_norms[remaining]
        )
        in_radius = proximity >= squared_norms[candidates, None] - radius**2
        np.fill_diagonal(in_radius, True)
        uncovered = np.ones(len(remaining), bool)
        for centre_idx, covered in enumerate(in_radius):
            if uncovered[centre_idx]:
                groups.append(remaining[covered & uncovered])
                uncovered &= ~covered
        remaining = remaining[uncovered]
    return groups


def build_cover_tree(points: np.ndarray, members: np.ndarray) -> Node:
    """Build a cover tree over the `members` rows of `points`, centred on the first member.

    A node's children cover it at the next smaller power of the base. Duplicate points and groups
    too small for a subtree are packed into leaves.
    """
    node_points = points[members].astype(np.float64)
    radius = np.linalg.norm(node_points - node_points[0], axis=1).max()
    groups = []
    if len(members) > _LEAF_SIZE:
        unassigned = np.ones(len(members), bool)
        if radius:
            level = math.ceil(math.log(radius, _BASE) - ROUNDING_TOLERANCE) - 1
            groups = [
                group
                for group in _partition_by_radius(node_points, _BASE**level)
                if len(group) >= _MIN_SUBTREE_SIZE
            ]
        for group in groups:
            unassigned[group] = False
        remaining = np.flatnonzero(unassigned)
        groups += [
            remaining[i : i + _LEAF_SIZE] for i in range(0, len(remaining), _LEAF_SIZE)
        ]
    children = [build_cover_tree(points, members[group]) for group in groups]
    return Node(
        node_points[0].copy(),
        radius,
        np.linalg.norm(node_points, axis=1).max(),
        members,
        children,
    )


def _score_upper_bound(query_node: Node, data_node: Node) -> float:
    query_norm, data_norm = (
        math.sqrt(node.centre @ node.centre) for node in (query_node, data_node)
    )
    max_norm_product = (query_norm + query_node.radius) * (data_norm + data_node.radius)
    radius_bound = (
        query_node.centre @ data_node.centre + max_norm_product - query_norm * data_norm
    )
    return (
        min(radius_bound, query_node.reach * data_node.reach)
        + ROUNDING_TOLERANCE * max_norm_product
    )


class DualTreeSearch:
    """Top-k maximum inner product search, excluding data rows with the same id as the query.

    Vectors are given as integer matrices. After the search, row q of `scores` and `ids` holds the
    results for query q, ordered by descending score and then id, and `found` marks the valid
    entries. If a query already has k results from elsewhere, pass their lowest score in
    `min_scores` to exclude anything that scores lower.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        data: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ):
        query_tree = build_cover_tree(queries, np.arange(len(queries)))
        data_tree = build_cover_tree(data, np.arange(len(data)))
        # Floating point is much faster, and exact as long as every partial sum is a small integer.
        dtype = np.float64 if query_tree.reach * data_tree.reach < 2**52 else np.int64
        self._queries = queries.astype(dtype)
        self._data = data.astype(dtype)
        self._query_ids, self._data_ids = query_ids, ids
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self._needed = np.full(len(queries), min_scores)
        self.pairs_scored = 0
        self._visit(query_tree, data_tree, math.inf)
        self.found = (self.scores != NO_SCORE) & (self.scores >= self._needed[:, None])

    def _visit(self, query_node: Node, data_node: Node, upper_bound: float) -> None:
        if upper_bound < self._needed[query_node.members].min():
            return
        # Split the query node first unless its radius is much smaller, so that each query group
        # visits its most promising data early and can prune the rest.
        if data_node.children and (
            data_node.radius >= 2 * query_node.radius or not query_node.children
        ):
            bounds = [
                _score_upper_bound(query_node, child) for child in data_node.children
            ]
            for child_idx in np.argsort(bounds)[::-1]:
                self._visit(
                    query_node, data_node.children[child_idx], bounds[child_idx]
                )
        elif query_node.children:
            for child in query_node.children:
                self._visit(child, data_node, _score_upper_bound(child, data_node))
        elif len(active_queries := self._able_to_gain(query_node, data_node)):
            self._score(active_queries, data_node.members)

    def _able_to_gain(self, query_node: Node, data_node: Node) -> np.ndarray:
        """Return the leaf's queries that survive pruning when each is a node of radius 0."""
        points = self._queries[query_node.members].astype(np.float64)
        margin = data_node.radius + ROUNDING_TOLERANCE * data_node.reach
        bounds = points @ data_node.centre + np.linalg.norm(points, axis=1) * margin
        return query_node.members[bounds >= self._needed[query_node.members]]

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        scores = (self._queries[query_idx] @ self._data[data_idx].T).astype(np.int64)
        self.pairs_scored += scores.size
        ids = np.broadcast_to(self._data_ids[data_idx], scores.shape)
        scores[ids == self._query_ids[query_idx, None]] = NO_SCORE
        improved = scores.max(axis=1) >= self._needed[query_idx]
        query_idx = query_idx[improved]
        scores = np.hstack([self.scores[query_idx], scores[improved]])
        ids = np.hstack([self.ids[query_idx], ids[improved]])
        top_idx = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_idx, axis=1)
        self._needed[query_idx] = np.maximum(
            self._needed[query_idx], self.scores[query_idx, -1]
        )
