"""KD-tree for exact maximum inner product search over integer vectors."""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
QUERY_BATCH_SIZE = 256
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class Node(NamedTuple):
    """A tree node: its point indices, the min and max corners of their bounding box, and its child indices, if any."""

    members: np.ndarray
    corners: np.ndarray
    halves: tuple[int, ...]


def build(points: np.ndarray, leaf_size: int = LEAF_SIZE) -> list[Node]:
    """Build the tree and return its nodes, root first. Nodes are split at the median of their widest dimension."""
    nodes, partitions = [], [np.arange(len(points))]
    for members in partitions:
        node_points = points[members]
        low = node_points.min(axis=0)
        high = node_points.max(axis=0)
        children = ()
        if len(members) > leaf_size:
            children = (len(partitions), len(partitions) + 1)
            middle = len(members) // 2
            partitions += np.split(
                members[
                    np.argsort(node_points[:, (high - low).argmax()], kind="stable")
                ],
                [middle],
            )
        nodes.append(Node(members, np.append(low, high), children))
    return nodes


class TopKSearch:
    """Find the top ``k`` points per query and store them in ``scores`` and ``found``. Ties go to the lower id.

    Points must be sorted by id. ``found`` holds point indices, or ``len(points)`` for an empty slot. For each query,
    ``floor`` is a score that ``k`` points elsewhere are known to reach, and ``excluded`` is the index of a point to
    skip, or -1. ``scored`` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        excluded: np.ndarray,
        floor: np.ndarray,
        k: int,
    ):
        # Doubles represent integers exactly up to 2 ** 53. Beyond that, fall back to Python integers.
        max_abs_score = (
            np.prod(
                [
                    max(np.abs(vectors.astype(float)).max(), 1)
                    for vectors in (points, queries)
                ]
            )
            * points.shape[1]
        )
        dtype = float if max_abs_score < 2**53 else object
        self._points = points.astype(dtype)
        self._queries = queries.astype(dtype)
        self._own = excluded
        self._signed = np.hstack(
            [np.minimum(self._queries, 0), np.maximum(self._queries, 0)]
        )
        self._nodes = build(self._points)
        self.scores = np.repeat(floor.astype(dtype)[:, None], k, axis=1)
        self.found = np.full((len(queries), k), len(points))
        self.scored = 0
        for query_node in build(self._queries, QUERY_BATCH_SIZE):
            if not query_node.halves:
                self._traverse(query_node.members)

    def _traverse(self, query_indices: np.ndarray) -> None:
        """Run a best-first search for a batch of similar queries, visiting the node with the highest bound next.

        A query is pruned at any node whose upper bound does not beat its current kth best result.
        """
        queue = [self._entry(0, query_indices)]
        while queue:
            _, node_index, query_indices, bounds = heapq.heappop(queue)
            node = self._nodes[node_index]
            kth_scores = self.scores[query_indices, -1]
            query_indices = query_indices[
                (bounds > kth_scores)
                | (bounds == kth_scores)
                & (node.members.min() < self.found[query_indices, -1])
            ]
            if len(query_indices):
                for child in node.halves:
                    heapq.heappush(queue, self._entry(child, query_indices))
                if not node.halves:
                    self._score(node.members, query_indices)

    def _entry(self, node_index: int, query_indices: np.ndarray) -> tuple:
        """Build a node's priority queue entry, with an upper bound on each query's score.

        The bound is the score of the box corner that is maximal where the query is positive and minimal elsewhere.
        """
        bounds = np.clip(
            self._signed[query_indices] @ self._nodes[node_index].corners,
            LOWEST,
            HIGHEST,
        )
        return -bounds.max(), node_index, query_indices, bounds

    def _score(self, members: np.ndarray, query_indices: np.ndarray) -> None:
        scores = np.clip(
            self._queries[query_indices] @ self._points[members].T, LOWEST, HIGHEST
        )
        scores[self._own[query_indices, None] == members] = -np.inf
        self.scored += scores.size
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = np.hstack([self.scores[query_indices], scores[can_improve]])
        candidates = np.hstack(
            [self.found[query_indices], np.tile(members, (len(query_indices), 1))]
        )
        rows = np.arange(len(query_indices))[:, None]
        id_order = np.argsort(candidates, axis=1)
        top_k = id_order[
            rows,
            np.argsort(-scores[rows, id_order], axis=1, kind="stable")[
                :, : self.scores.shape[1]
            ],
        ]
        self.scores[query_indices], self.found[query_indices] = (
            scores[rows, top_k],
            candidates[rows, top_k],
        )
