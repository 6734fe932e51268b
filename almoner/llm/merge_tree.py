"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores the rank of the pair starting at symbol i, with i packed into the low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves in O(log n) each. Merging stops when no pair is mergeable.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
NO_PAIR = 2**62
EMPTY_SLOT = -1


class MergeRules:
    """BPE merge table: `ranks` maps token id pairs to ranks, and `yields` ranks to merged ids."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]):
        self.ranks = dict(ranks)
        self.yields = np.array(merged_ids, np.int64)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in ranks], dtype=np.int64
        )
        self._leaves = np.array(
            [*(rank << _POSITION_BITS for rank in ranks.values()), NO_PAIR]
        )

    def leaves(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        # get_indexer returns -1 for unknown pairs, which selects the trailing NO_PAIR sentinel.
        return (
            self._leaves[self._pairs.get_indexer(left_ids << 32 | right_ids)]
            | positions
        )


def merge_one(piece: Sequence[int], rules: MergeRules) -> list[int]:
    """Apply BPE merges to one piece in O(n log n) time and return its token ids."""
    symbols = [EMPTY_SLOT, *piece, EMPTY_SLOT]
    size = len(symbols)
    prev_pos = list(range(-1, size - 1))
    next_pos = list(range(1, size + 1))

    def encode_leaf(pair: tuple[int, int], position: int) -> int:
        rank = rules.ranks.get(pair)
        return NO_PAIR if rank is None else rank << _POSITION_BITS | position

    def update(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    tree = [NO_PAIR] * size + [
        *map(encode_leaf, pairwise(symbols), range(size)),
        NO_PAIR,
    ]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while (root := tree[1]) < NO_PAIR:
        pos = root & _POSITION_MASK
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        symbols[pos], symbols[removed] = (
            int(rules.yields[root >> _POSITION_BITS]),
            EMPTY_SLOT,
        )
        next_pos[pos], prev_pos[right] = right, pos
        update(removed, NO_PAIR)
        update(pos, encode_leaf((symbols[pos], symbols[right]), pos))
        update(left, encode_leaf((symbols[left], symbols[pos]), left))
    return [symbol for symbol in symbols if symbol != EMPTY_SLOT]


def merge_many(pieces: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorized `merge_one` for a batch of short pieces, applying one merge per piece per step.

    Each row is a piece, padded with at least one `EMPTY_SLOT` to a power-of-two width. Symbols
    removed by a merge also become `EMPTY_SLOT`. The trees are stored together, one array per level.
    """
    symbols = pieces.flatten()
    positions = np.arange(len(symbols))
    prev_pos = (positions - 1) % len(symbols)
    next_pos = positions + 1
    levels = [rules.leaves(symbols, np.roll(symbols, -1), positions)]
    while len(levels[-1]) > len(pieces):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    active = np.arange(len(pieces))
    while len(active := active[levels[-1][active] < NO_PAIR]):
        roots = levels[-1][active]
        pos = roots & _POSITION_MASK
        left, removed = prev_pos[pos], next_pos[pos]
        right = next_pos[removed]
        merged_ids = rules.yields[roots >> _POSITION_BITS]
        symbols[pos], symbols[removed] = merged_ids, EMPTY_SLOT
        next_pos[pos], prev_pos[right] = right, pos
        levels[0][removed] = NO_PAIR
        levels[0][pos] = rules.leaves(merged_ids, symbols[right], pos)
        levels[0][left] = rules.leaves(symbols[left], merged_ids, left)
        nodes = np.concatenate([removed, pos, left])
        for children, parents in pairwise(levels):
            child_min = np.minimum(children[nodes], children[nodes ^ 1])
            nodes >>= 1
            parents[nodes] = child_min
    return symbols.reshape(pieces.shape)
