"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores the rank of the pair starting at symbol i, with i packed into the low
bits, and each internal node stores the minimum of its subtree. The root is therefore the leftmost
pair with the lowest rank. A merge updates three leaves and their paths to the root, so a word of n
symbols takes O(n log n) steps. Words with the same tree size are merged in vectorized NumPy
batches. The last few words in a batch are finished one at a time, because at that point the
vectorization overhead outweighs the benefit.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from epimart.llm.batches import lengths_to_offsets, concat_ranges

_ID_BITS = 32
_LOW_BITS = (1 << _ID_BITS) - 1
_NO_PAIR = np.iinfo(np.int64).max
_EMPTY = -1
_MAX_BATCH_CELLS = 1 << 14
_SMALL_BATCH_WORDS = 8


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, self._merged = rules.astype(np.int64).reshape(-1, 3).T
        # Duplicate pairs take the rank of their last occurrence.
        pairs, reversed_idx = np.unique(
            (left << _ID_BITS | right)[::-1], return_index=True
        )
        self._pairs = np.append(pairs, _NO_PAIR)
        self._ranks = np.append(len(left) - 1 - reversed_idx, 0)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to concatenated words, returning new symbols and lengths."""
        symbols = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        for word_indices, width in _batch_by_width(lengths):
            # Each row is wider than its word, so the empty last cell is a sentinel for both ends.
            rows = np.full((len(word_indices), width), _EMPTY)
            is_filled = np.arange(width) < lengths[word_indices, None]
            positions = concat_ranges(offsets[word_indices], lengths[word_indices])
            rows[is_filled] = symbols[positions]
            self._merge_rows(rows)
            symbols[positions] = rows[is_filled]
        keep_mask = symbols != _EMPTY
        return symbols[keep_mask], np.diff(lengths_to_offsets(keep_mask)[offsets])

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        pairs = left << _ID_BITS | right
        pair_idx = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[pair_idx] == pairs,
            self._ranks[pair_idx] << _ID_BITS | cells,
            _NO_PAIR,
        )

    def _merge_rows(self, rows: np.ndarray) -> None:
        """Merge in place, writing each merged symbol to the left cell and clearing the right."""
        cells = np.arange(rows.size).reshape(rows.shape)
        prev_idx = np.roll(cells, 1, axis=1).ravel()
        next_idx = np.roll(cells, -1, axis=1).ravel()
        trees = _MinSegmentTrees(self._leaves(rows, np.roll(rows, -1, axis=1), cells))
        symbols = rows.ravel()
        active_rows = np.arange(len(rows))
        while (
            len(active_rows := active_rows[trees.roots[active_rows] != _NO_PAIR])
            > _SMALL_BATCH_WORDS
        ):
            best = trees.roots[active_rows]
            cell = best & _LOW_BITS
            prev_cell = prev_idx[cell]
            right_cell = next_idx[cell]
            next_cell = next_idx[right_cell]
            merged = self._merged[best >> _ID_BITS]
            symbols[cell], symbols[right_cell] = merged, _EMPTY
            next_idx[cell], prev_idx[next_cell] = next_cell, cell
            trees.update(right_cell, _NO_PAIR)
            trees.update(cell, self._leaves(merged, symbols[next_cell], cell))
            trees.update(prev_cell, self._leaves(symbols[prev_cell], merged, prev_cell))
        for row in active_rows:
            is_filled = rows[row] != _EMPTY
            rows[row, is_filled] = self._merge_alone(rows[row, is_filled].tolist())

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Single-word version of `_merge_rows`. Tree updates stop at the first unchanged node."""
        symbols = [*word, _EMPTY]
        width = 1 << len(word).bit_length()
        rank_by_pair = self._rank_of
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 1))
        tree = [_NO_PAIR] * (2 * width)

        def update(cell: int) -> None:
            rank = rank_by_pair.get(symbols[cell] << _ID_BITS | symbols[next_idx[cell]])
            node = width + cell
            min_value = _NO_PAIR if rank is None else rank << _ID_BITS | cell
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        for cell in range(len(word)):
            update(cell)
        while (best := tree[1]) != _NO_PAIR:
            cell = best & _LOW_BITS
            right_cell = next_idx[cell]
            next_cell = next_idx[next_idx[cell]]
            symbols[cell], symbols[right_cell] = (
                int(self._merged[best >> _ID_BITS]),
                _EMPTY,
            )
            next_idx[cell], prev_idx[next_cell] = next_cell, cell
            update(right_cell)
            update(cell)
            if cell:
                update(prev_idx[cell])
        return symbols[:-1]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._ranks.tolist()))


def _batch_by_width(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (word indices, width) batches, grouped by the next power of two above word length."""
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        indices, batch_size = np.flatnonzero(widths == width), max(
            _MAX_BATCH_CELLS // width, 256
        )
        yield from (
            (indices[start : start + batch_size], width)
            for start in range(0, len(indices), batch_size)
        )


class _MinSegmentTrees:
    """A batch of min segment trees, one per row of leaves. Node n has children 2n and 2n + 1."""

    def __init__(self, leaves: np.ndarray) -> None:
        self._width = width = leaves.shape[1]
        self._levels = np.arange(width.bit_length())[:, None]
        nodes = np.hstack([np.empty_like(leaves), leaves])
        while width > 1:
            children = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        self.roots = nodes[:, 1]
        self._nodes = nodes.ravel()

    def update(self, cells: np.ndarray, values: np.ndarray | int) -> None:
        """Update at most one leaf per tree. `cells` are flat indices into all trees' leaves."""
        leaf = cells & (self._width - 1)
        paths = 2 * (cells - leaf) + ((leaf + self._width) >> self._levels)
        # Each ancestor is the prefix minimum of the new leaf and the siblings along the path to it.
        prefix_min = np.empty_like(paths)
        prefix_min[0], prefix_min[1:] = values, self._nodes[paths[:-1] ^ 1]
        stride = 1
        while stride < len(prefix_min):
            prefix_min[stride:] = np.minimum(prefix_min[stride:], prefix_min[:-stride])
            stride *= 2
        self._nodes[paths] = prefix_min
