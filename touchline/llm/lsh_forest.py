"""A MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) over sets of word shingles.

Each tree assigns a short MinHash signature to each set. The sorted signatures form a prefix trie, in which two sets
with Jaccard similarity ``s`` share a node at depth ``k`` with probability ``s ** k``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from touchline.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    run_start_mask,
    hash_columns,
    mix64,
    segment_ids,
    concat_ranges,
)
from touchline.llm.words import TokenizedTexts

SCRATCH_BUFFER_SIZE = 1 << 17
MAX_INCIDENCE_SIZE = 1 << 22


class ShingleSets:
    """The distinct shingles of each text, stored as 64-bit hashes.

    A text shorter than ``shingle_words`` gets a single shingle of all its words. A text with no words gets a single
    shingle of all its characters.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts(texts)
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - shingle_words + 1, 1)
        offsets = lengths_to_offsets(counts)
        starts = concat_ranges(words.bounds[:-1], counts)
        hashes = RollingHash(words.hashes).of(
            starts, starts + np.repeat(np.minimum(lengths, shingle_words), counts)
        )
        for i in np.flatnonzero(lengths == 0):
            code_points = words.points[words.text_bounds[i] : words.text_bounds[i + 1]]
            hashes[offsets[i] : offsets[i + 1]] = RollingHash(code_points + 1).of(
                slice(0, 1), slice(-1, None)
            )
        hashes = mix64(hashes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1]] = True
        self.hashes = hashes[is_first]
        self.bounds = lengths_to_offsets(is_first)[offsets]

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit fingerprint per set as two int64 arrays. Equal sets have equal fingerprints."""
        halves = self.hashes, mix64(self.hashes)
        return tuple(
            np.add.reduceat(half, self.bounds[:-1]).view(np.int64) for half in halves
        )

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact Jaccard similarity of each pair of sets from dot products of incidence matrix rows."""
        shingle_ids, _ = pd.factorize(self.hashes)
        is_shared = np.bincount(shingle_ids) > 1
        entry_mask = is_shared[shingle_ids]
        rows = segment_ids(self.bounds)[entry_mask]
        columns = lengths_to_offsets(is_shared)[shingle_ids[entry_mask]]
        (left_ids, left_idx), (right_ids, right_idx) = (
            np.unique(side, return_inverse=True) for side in (left, right)
        )
        sizes = np.diff(self.bounds)
        num_columns = is_shared.sum()
        intersections = np.zeros(len(left))
        chunk_width = MAX_INCIDENCE_SIZE // len(sizes) + 1
        for start in range(0, num_columns, chunk_width):
            in_chunk = (columns >= start) & (columns < start + chunk_width)
            incidence = np.zeros(
                (len(sizes), min(chunk_width, num_columns - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += (incidence[left_ids] @ incidence[right_ids].T)[
                left_idx, right_idx
            ]
        return intersections / (sizes[left] + sizes[right] - intersections)


@dataclass(frozen=True)
class LshForest:
    """Finds pairs with similarity of at least ``threshold``, with an expected recall of at least ``recall``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 40
    depth: int = 8

    def __post_init__(self):
        if not 0 < self.trees < 64 or self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                "A forest has 1 to 63 trees, and enough of them for its recall at its threshold."
            )

    def chance(
        self, similarity: float | np.ndarray, prefix_length: int
    ) -> float | np.ndarray:
        """Return the probability that two sets share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    @property
    def shortest(self) -> int:
        """The shortest prefix length to search. It meets the recall even if all pairs are exactly at the threshold."""
        return max(
            length
            for length in range(1, self.depth + 1)
            if self.chance(self.threshold, length) >= self.recall
        )

    def branches(self, sets: ShingleSets) -> np.ndarray:
        """Return a bucket key for each set and tree: a hash of the tree index and the ``shortest`` prefix.

        A search never leaves the subtree that this key identifies.
        """
        tree_ids = np.arange(self.trees)[:, None]
        return hash_columns(tree_ids, *self._signatures(sets, self.shortest)).T.view(
            np.int64
        )

    def links(
        self, sets: ShingleSets, pair_mask: np.ndarray, tree_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the similar pairs among those selected by the matrix ``pair_mask``.

        Shortens the prefix and verifies the new candidate pairs until the target recall is reached. Each pair is
        assigned to the first tree with its longest prefix match, and is left to another search unless that tree's bit
        is set in ``tree_masks``.
        """
        matches = np.empty((2, 0), np.int64)
        similarities = np.empty(0)
        for prefix_length, pairs, tree_ids in self._new_pairs(sets, pair_mask):
            pairs = pairs[:, tree_masks[pairs[0]] >> tree_ids & 1 == 1]
            if pairs.size:
                jaccard = sets.similarities(*pairs)
                matches = np.hstack([matches, pairs[:, jaccard >= self.threshold]])
                similarities = np.append(
                    similarities, jaccard[jaccard >= self.threshold]
                )
            if self._estimated_recall(similarities, prefix_length) >= self.recall:
                break
        return matches[0], matches[1]

    def _estimated_recall(self, similarities: np.ndarray, length: int) -> float:
        """Estimate recall at the given prefix length by inverse probability weighting.

        A match found with probability ``p`` has weight ``1 / p``. One extra match is assumed at the threshold.
        """
        return (len(similarities) + 1) / (
            1 / self.chance(np.append(similarities, self.threshold), length)
        ).sum()

    def _new_pairs(
        self, sets: ShingleSets, pair_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield, bottom-up, each prefix length, the pairs that first collide there and their first colliding tree."""
        node_ids = self._tries(sets)
        pending_pairs = np.array(np.nonzero(pair_mask))
        for prefix_length in range(self.depth, self.shortest - 1, -1):
            same_node = np.equal(*node_ids[prefix_length - 1].T[pending_pairs])
            has_collision = same_node.any(axis=1)
            yield prefix_length, pending_pairs[:, has_collision], same_node[
                has_collision
            ].argmax(axis=1)
            pending_pairs = pending_pairs[:, ~has_collision]

    def _tries(self, sets: ShingleSets) -> np.ndarray:
        """Return trie node ids indexed by depth, tree and set. A node is a run of equal prefixes in sort order."""
        signatures = self._signatures(sets, self.depth)
        order = np.lexsort(signatures[::-1])[None]
        sorted_signatures = np.take_along_axis(signatures, order, axis=2)
        is_new_node = np.logical_or.accumulate(
            sorted_signatures != np.roll(sorted_signatures, 1, axis=2)
        )
        node_ids = np.empty(signatures.shape, np.int32)
        np.put_along_axis(node_ids, order, is_new_node.cumsum(axis=2), axis=2)
        return node_ids

    def _signatures(self, sets: ShingleSets, length: int) -> np.ndarray:
        """Compute MinHash values indexed by depth, tree and set. An odd multiplier permutes the 32-bit hashes."""
        multipliers = (
            mix64(np.arange(1, length * self.trees + 1)).astype(np.uint32)[:, None] | 1
        )
        hashes = sets.hashes.astype(np.uint32)
        chunk_size = SCRATCH_BUFFER_SIZE // len(sets.hashes) + 1
        min_hashes = [
            np.minimum.reduceat(
                multipliers[start : start + chunk_size] * hashes,
                sets.bounds[:-1],
                axis=1,
            )
            for start in range(0, len(multipliers), chunk_size)
        ]
        return np.concatenate(min_hashes).reshape(length, self.trees, -1)
