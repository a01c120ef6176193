"""Signature trees and a dual-tree traversal that finds the similar pairs in a tile.

Each node stores the bitwise OR of its descendants' token bitmaps and the range of their set sizes.
The bits shared by two nodes give an upper bound on their overlap, so a node pair whose bound cannot
reach the threshold is pruned along with all of its descendant pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from freightpaths.llm.support.bitmaps import (
    TokenBitmaps,
    common_bits,
    meets_jaccard_threshold,
)
from freightpaths.llm.support.tiles import Pairs, Tile

FAN_OUT = 8

_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)


class Level(NamedTuple):
    """One tree level. Node ``i`` is the parent of the ``FAN_OUT`` nodes starting at ``i * FAN_OUT`` one level down."""

    bits: np.ndarray
    least_size: np.ndarray
    greatest_size: np.ndarray
    most_spilled: np.ndarray

    def parents(self) -> Level:
        """Aggregate these nodes into their parent level."""
        starts = np.arange(0, len(self.bits), FAN_OUT)
        reducers = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return Level(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )


class SignatureTree:
    """A tree with ``height`` levels over the selected sets. Leaf ``i`` represents set ``members[i]``."""

    def __init__(self, sets: TokenBitmaps, members: np.ndarray, height: int) -> None:
        if height > 1:
            # Make siblings of sets that share their most frequent tokens, to keep parent bitmaps sparse.
            first_word = (sets.bits[members] != 0).argmax(axis=1)
            members = members[
                np.lexsort(
                    (sets.sizes[members], sets.bits[members, first_word], first_word)
                )
            ]
        self.members = members
        self.levels = [
            Level(
                sets.bits[members],
                sets.sizes[members],
                sets.sizes[members],
                sets.spilled[members],
            )
        ]
        while len(self.levels) < height:
            self.levels.append(self.levels[-1].parents())


def similar_pairs(tile: Tile, threshold: Fraction) -> Iterator[Pairs]:
    """Yield each pair in the tile that meets the Jaccard threshold exactly once, in batches of bounded size."""
    sets = tile.sets
    is_self_join = tile.right is None
    height = 1
    while FAN_OUT**height < len(sets.sizes):
        height += 1
    left_tree = SignatureTree(sets, tile.left, height)
    right_tree = left_tree if is_self_join else SignatureTree(sets, tile.right, height)
    batch_size = sets.pairs_at_once // FAN_OUT**2 + 1

    roots = np.zeros(1, np.int64)
    stack = [(height - 1, roots, roots)]
    while stack:
        level, left, right = stack.pop()
        left_level = left_tree.levels[level]
        right_level = right_tree.levels[level]
        left, right = (
            left[:, None] * FAN_OUT + _LEFT_CHILD,
            right[:, None] * FAN_OUT + _RIGHT_CHILD,
        )
        is_valid = (left < len(left_level.bits)) & (right < len(right_level.bits))
        if is_self_join:
            is_valid &= left <= right if level else left < right
        left, right = left[is_valid], right[is_valid]

        bitmap_overlap = common_bits(left_level.bits[left], right_level.bits[right])
        max_overlap = np.minimum(
            bitmap_overlap
            + np.minimum(
                left_level.most_spilled[left], right_level.most_spilled[right]
            ),
            np.minimum(
                left_level.greatest_size[left], right_level.greatest_size[right]
            ),
        )
        sizes = np.maximum(left_level.least_size[left], max_overlap), np.maximum(
            right_level.least_size[right], max_overlap
        )
        is_candidate = meets_jaccard_threshold(max_overlap, *sizes, threshold)
        left, right = left[is_candidate], right[is_candidate]

        if level:
            stack += [
                (level - 1, left[i : i + batch_size], right[i : i + batch_size])
                for i in range(0, len(left), batch_size)
            ]
        elif len(left):
            left, right = left_tree.members[left], right_tree.members[right]
            overlap = bitmap_overlap[is_candidate] + sets.spilled_overlap(left, right)
            is_similar = meets_jaccard_threshold(
                overlap, sets.sizes[left], sets.sizes[right], threshold
            )
            yield left[is_similar], right[is_similar]
