"""Branch-and-bound maximum inner product search (MIPS) within one shard of vectors.

No vector in a ball with centre c and radius r scores more than q.c + |q| r against a query q (Ram
and Gray, "Maximum Inner-Product Search using Cone Trees", 2012). Each query visits the child with
the higher bound first, and prunes every node whose bound is below its current k-th best score.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_VECTORS = 256
NO_SCORE = -(2**63) + 1

# Relative tolerance added to the bounds so that rounding error never prunes a top-k match.
_BOUND_TOLERANCE = 1e-9
_EXACT_DOUBLE_LIMIT = 2**52


@dataclass(frozen=True)
class Ball:
    """A ball tree node. A leaf has no children and stores its vectors sorted by id."""

    centre: np.ndarray
    radius: float
    children: tuple[Self, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    @classmethod
    def around(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_vectors: int = LEAF_VECTORS
    ) -> Self:
        """Build a tree of integer vectors, bisecting along the axis between two distant pivots."""
        points = vectors.astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = (
            distances.max() * (1 + _BOUND_TOLERANCE)
            + np.linalg.norm(centre) * _BOUND_TOLERANCE
        )
        if len(ids) <= leaf_vectors:
            order = np.argsort(ids)
            return cls(centre, radius, ids=ids[order], vectors=vectors[order])
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(np.argsort(points @ (pivot_a - pivot_b)), 2)
        children = (
            cls.around(ids[half], vectors[half], leaf_vectors) for half in halves
        )
        return cls(centre, radius, tuple(children))


class Search:
    """Top-``k`` search state for a batch of queries.

    ``floors`` holds a lower bound on each query's k-th best score, taken from other shards, or
    ``NO_SCORE`` if unknown. ``scored`` counts the inner products computed.
    """

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, k: int, floors: np.ndarray
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._k = k
        self._points = queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._kth = floors.copy()
        self._scores = np.full((len(ids), k), NO_SCORE)
        self._matches = np.zeros((len(ids), k), np.int64)
        self.scored = 0

    def run(self, root: Ball) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of top-k matches that meet the lower bound."""
        self._visit(root, np.arange(len(self._ids)))
        is_match = (self._scores > NO_SCORE) & (self._scores >= self._kth[:, None])
        return np.nonzero(is_match)[0], self._matches[is_match], self._scores[is_match]

    def _bound(self, node: Ball, active: np.ndarray) -> np.ndarray:
        return self._points[active] @ node.centre + self._norms[active] * node.radius

    def _visit(self, node: Ball, active: np.ndarray) -> None:
        # Ties are broken by id, so prune only when the bound is strictly below the k-th score.
        active = active[self._bound(node, active) >= self._kth[active]]
        if not len(active):
            return
        if not node.children:
            self._scan(node, active)
            return
        left, right = node.children
        left_first = self._bound(left, active) >= self._bound(right, active)
        self._visit(left, active[left_first])
        self._visit(right, active)
        self._visit(left, active[~left_first])

    def _scan(self, leaf: Ball, active: np.ndarray) -> None:
        max_abs_score = self._norms[active].max() * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        if max_abs_score < _EXACT_DOUBLE_LIMIT:
            scores = (self._points[active] @ leaf.vectors.T.astype(float)).astype(
                np.int64
            )
        else:
            scores = self._queries[active] @ leaf.vectors.T
        self.scored += scores.size
        scores[self._ids[active, None] == leaf.ids] = NO_SCORE

        can_improve = scores.max(axis=1) >= self._kth[active]
        active = active[can_improve]
        scores = scores[can_improve]
        leaf_top_k = np.argsort(-scores, axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            [self._scores[active], np.take_along_axis(scores, leaf_top_k, axis=1)]
        )
        matches = np.hstack([self._matches[active], leaf.ids[leaf_top_k]])
        merged_top_k = np.lexsort((matches, -scores))[:, : self._k]
        self._scores[active] = np.take_along_axis(scores, merged_top_k, axis=1)
        self._matches[active] = np.take_along_axis(matches, merged_top_k, axis=1)
        self._kth[active] = np.maximum(self._kth[active], self._scores[active, -1])
