"""Deep-shallow suffix sorting (Manzini and Ferragina, Algorithmica 2004), vectorised across buckets of suffixes.

Multikey quicksort orders the suffixes by their first ``SHALLOW_SORT_BYTES`` bytes. Each group of ties is then inserted
into a blind trie, which stores only branching positions and so avoids rescanning long common prefixes.
Both phases process all buckets together, using array operations for each step.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

KEY_BYTES = 8
SHALLOW_SORT_BYTES = 16
COMPARISON_CHUNK_SIZE = 1 << 12


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_bounds: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Ties on the first ``depth`` bytes share their lowest rank.

    The suffixes of ``data`` at ``starts`` are sorted within their buckets. Each must be at least ``depth`` bytes long,
    and ``depth`` must be at least ``SHALLOW_SORT_BYTES``.
    """
    ranks = np.empty(len(starts), np.int64)
    if len(starts):
        order, tie_starts, tie_sizes = _multikey_quicksort(data, starts, bucket_bounds)
        ranks[order] = np.arange(len(order))
        tied = order[concat_ranges(tie_starts, tie_sizes)]
        ranks[tied] = _BlindTries(
            data, starts[tied], lengths_to_offsets(tie_sizes), depth
        ).ranks(tie_starts)
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, bucket_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort by the first ``SHALLOW_SORT_BYTES`` bytes. Return the order, and each tied group's start index and size.

    Each range is three-way partitioned around a pivot key, and only the equal partition advances to the next key.
    """
    keys_by_offset = sliding_window_view(data, KEY_BYTES).view(">u8")[:, 0]
    order = np.arange(len(starts))
    rng = np.random.default_rng(0)
    tied_groups = []
    range_starts = bucket_bounds[:-1]
    sizes = np.diff(bucket_bounds)
    depths = np.zeros_like(sizes)
    while True:
        has_multiple = sizes > 1
        at_max_depth = depths == SHALLOW_SORT_BYTES
        tied_groups.append(
            (
                range_starts[has_multiple & at_max_depth],
                sizes[has_multiple & at_max_depth],
            )
        )
        unsorted = np.flatnonzero(has_multiple & ~at_max_depth)
        if not len(unsorted):
            return order, *map(np.concatenate, zip(*tied_groups))
        range_starts = range_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        suffix_ids = order[concat_ranges(range_starts, sizes)]
        offsets = lengths_to_offsets(sizes)[:-1]
        keys = keys_by_offset[starts[suffix_ids] + np.repeat(depths, sizes)].astype(
            np.uint64
        )
        pivots = np.repeat(
            keys[offsets + (rng.random() * sizes).astype(np.int64)], sizes
        )
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, KEY_BYTES),
            (keys > pivots, 0),
        ):
            counts = np.add.reduceat(mask, offsets, dtype=np.int64)
            non_empty = np.flatnonzero(counts)
            order[concat_ranges(range_starts[non_empty], counts[non_empty])] = (
                suffix_ids[mask]
            )
            partitions.append(
                (
                    range_starts[non_empty],
                    counts[non_empty],
                    depths[non_empty] + depth_step,
                )
            )
            range_starts = range_starts + counts
        range_starts, sizes, depths = map(np.concatenate, zip(*partitions))


class _BlindTries:
    """One binary blind trie per group of suffixes.

    A node stores only the index of the first bit at which its subtrees differ. ``_links`` has one slot per root,
    followed by two per node. A slot holds either a node index or, for a leaf, the bitwise complement of a suffix id.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, group_bounds: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._depth = depth
        self._roots = len(group_bounds) - 1
        self._nodes = 0
        self._links = np.concatenate(
            [~group_bounds[:-1], np.empty(2 * len(starts), np.int64)]
        )
        self._bits = np.empty(len(starts), np.int64)
        self._leaf = np.arange(len(starts))
        remaining = np.diff(group_bounds) - 1
        suffix_ids = concat_ranges(group_bounds[:-1] + 1, remaining)
        slots = segment_ids(lengths_to_offsets(remaining))
        while len(suffix_ids):
            suffix_ids, slots = self._insert(suffix_ids, slots)

    def ranks(self, base_ranks: np.ndarray) -> np.ndarray:
        """Return each suffix's rank in left-to-right leaf order, offset by its trie's entry in ``base_ranks``."""
        slots, levels = np.arange(self._roots), []
        while len(internal := slots[self._links[slots] >= 0]):
            levels.append((internal, left := self._roots + 2 * self._links[internal]))
            slots = np.append(left, left + 1)
        links = self._links[: self._roots + 2 * self._nodes]
        leaves = np.flatnonzero(links < 0)
        subtree_sizes = np.zeros_like(links)
        slot_ranks = np.resize(base_ranks, len(links))
        subtree_sizes[leaves] = np.bincount(self._leaf)[~links[leaves]]
        for internal, left in reversed(levels):
            subtree_sizes[internal] = subtree_sizes[left] + subtree_sizes[left + 1]
        for internal, left in levels:
            slot_ranks[left], slot_ranks[left + 1] = (
                slot_ranks[internal],
                slot_ranks[internal] + subtree_sizes[left],
            )
        leaf_ranks = np.empty_like(self._leaf)
        leaf_ranks[~links[leaves]] = slot_ranks[leaves]
        return leaf_ranks[self._leaf]

    def _insert(
        self, suffix_ids: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert suffixes below their slots. If several need a node at one slot, return all but one for a retry."""
        max_bits = 8 * self._depth
        leaves = ~self._links[
            self._descend(suffix_ids, slots, np.full(len(suffix_ids), max_bits))
        ]
        branch_bits = self._first_difference(suffix_ids, leaves)
        is_duplicate = branch_bits == max_bits
        self._leaf[suffix_ids[is_duplicate]] = leaves[is_duplicate]
        suffix_ids = suffix_ids[~is_duplicate]
        branch_bits = branch_bits[~is_duplicate]
        slots = self._descend(suffix_ids, slots[~is_duplicate], branch_bits)

        unique_slots, inserted = np.unique(slots, return_index=True)
        nodes = self._nodes + np.arange(len(unique_slots))
        left = self._roots + 2 * nodes
        side = self._bit(suffix_ids[inserted], branch_bits[inserted])
        self._links[left + side], self._links[left + 1 - side] = (
            ~suffix_ids[inserted],
            self._links[unique_slots],
        )
        self._links[unique_slots], self._bits[nodes] = nodes, branch_bits[inserted]
        self._nodes += len(nodes)
        return np.delete(suffix_ids, inserted), np.delete(slots, inserted)

    def _descend(
        self, suffix_ids: np.ndarray, slots: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Descend, testing only branching bits, to a leaf or the first node that branches at or after ``stop_bits``."""
        slots = slots.copy()
        active = np.arange(len(suffix_ids))
        while len(active := active[self._links[slots[active]] >= 0]):
            nodes = self._links[slots[active]]
            before_stop = self._bits[nodes] < stop_bits[active]
            active = active[before_stop]
            nodes = nodes[before_stop]
            slots[active] = (
                self._roots
                + 2 * nodes
                + self._bit(suffix_ids[active], self._bits[nodes])
            )
        return slots

    def _bit(self, suffix_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffix_ids] + (bits >> 3)] >> (7 - (bits & 7)) & 1
        )

    def _first_difference(
        self, suffix_ids: np.ndarray, other_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index of each pair's first differing bit, or the number of bits compared if they are equal."""
        suffixes = sliding_window_view(self._data, self._depth)
        chunks = []
        for offset in range(0, len(suffix_ids), COMPARISON_CHUNK_SIZE):
            left, right = (
                self._starts[ids[offset : offset + COMPARISON_CHUNK_SIZE]]
                for ids in (suffix_ids, other_ids)
            )
            byte_idx = (suffixes[left] != suffixes[right]).argmax(axis=1)
            xor = self._data[left + byte_idx] ^ self._data[right + byte_idx]
            chunks.append(
                np.where(
                    xor,
                    8 * byte_idx + 8 - np.frexp(xor.astype(np.float32))[1],
                    8 * self._depth,
                )
            )
        return np.concatenate(chunks)
