"""BPE merging with a segment tree over the ranks of a word's adjacent pairs.

Each leaf packs a pair's rank into the high bits and its start position into the low bits. Internal
nodes hold the minimum of their children, so the root is the leftmost pair with the lowest rank. A
merge updates three leaves and their paths to the root, so an n-byte word takes O(n log n) in total.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from runlens.llm.arrays import (
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from runlens.llm.vocabulary import Vocabulary

_EMPTY = -1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = (1 << 32) - 1
# Leaves per batch: small enough to fit in the CPU cache.
_LEAF_BATCH_SIZE = 1 << 16
# Below this many words, NumPy call overhead outweighs the gain from vectorisation.
_MIN_VECTORISED_WORDS = 24


class BpeMerger:
    """Applies BPE merges to convert words into token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, merged = vocabulary.merges.T
        self._byte_ids = vocabulary.byte_ids
        self._merged = np.ascontiguousarray(merged)
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word, batching words by tree height."""
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights).tolist():
            word_indices = np.flatnonzero(heights == height)
            batch_size = max(1, _LEAF_BATCH_SIZE >> height)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                positions = concat_ranges(offsets[batch], lengths[batch])
                valid_mask = np.arange(1 << height) < lengths[batch, None]
                rows = np.full(valid_mask.shape, _EMPTY)
                rows[valid_mask] = ids[positions]
                self._merge_rows(rows, height)
                ids[positions] = rows[valid_mask]
        remaining = ids != _EMPTY
        return to_list_array(
            ids[remaining].astype(np.int32), lengths_to_offsets(remaining)[offsets]
        )

    def _merge_rows(self, rows: np.ndarray, height: int) -> None:
        """Apply merges in place. Each row is one word, right-padded with at least one `_EMPTY`."""
        positions = np.arange(rows.size).reshape(rows.shape)
        following, preceding = (
            np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1)
        )
        nodes = np.empty(2 * rows.size, np.int64)
        state = (rows.ravel(), following, preceding, nodes, self._merged)
        forest = _MergeForest(*state, height, self._pairs.get_indexer, np.minimum)
        forest.build()

        roots = np.arange(len(rows), 2 * len(rows))
        while len(roots := roots[nodes[roots] < _NO_PAIR]) >= _MIN_VECTORISED_WORDS:
            forest.merge_best(roots)
        ranks = self._ranks
        forest = _MergeForest(
            *map(memoryview, state), height, lambda pair: ranks.get(pair, -1), min
        )
        for root in roots.tolist():
            while forest.nodes[root] < _NO_PAIR:
                forest.merge_best(root)


@dataclass
class _MergeForest:
    """Segment trees for n words in one heap-layout array: roots at n to 2n - 1, leaves last.

    The same operations work on a single root or on an array of roots of different words.
    `rank_of` returns -1 for a pair with no merge rule.
    """

    ids: np.ndarray | memoryview
    following: np.ndarray | memoryview
    preceding: np.ndarray | memoryview
    nodes: np.ndarray | memoryview
    merged: np.ndarray | memoryview
    height: int
    rank_of: Callable
    least: Callable

    def build(self) -> None:
        size = len(self.ids)
        self.nodes[size:] = self._leaf(np.arange(size))
        for _ in range(self.height):
            children = self.nodes[size : 2 * size]
            self.nodes[size // 2 : size] = self.least(children[::2], children[1::2])
            size //= 2

    def merge_best(self, root: int | np.ndarray) -> None:
        best = self.nodes[root]
        left = best & _POSITION_MASK
        right = self.following[left]
        prev_pos = self.preceding[left]
        next_pos = self.following[right]
        self.ids[left], self.ids[right] = self.merged[best >> 32], _EMPTY
        self.following[left], self.preceding[next_pos] = next_pos, left
        self._update(right, _NO_PAIR)
        self._update(left, self._leaf(left))
        self._update(prev_pos, self._leaf(prev_pos))

    def _leaf(self, position: int | np.ndarray) -> int | np.ndarray:
        rank = self.rank_of(
            self.ids[position] << 32 | self.ids[self.following[position]]
        )
        return (rank & _NO_RANK) << 32 | position

    def _update(self, position: int | np.ndarray, value: int | np.ndarray) -> None:
        nodes = self.nodes
        min_fn = self.least
        node = position + len(self.ids)
        nodes[node] = value
        for _ in range(self.height):
            value = min_fn(value, nodes[node ^ 1])
            node >>= 1
            nodes[node] = value
