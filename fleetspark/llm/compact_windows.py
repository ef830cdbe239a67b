"""Compact windows: a space-efficient representation of the min-hashes of all text subsequences.

The Cartesian tree of a text is rooted at the token with the smallest hash, with subtrees built from
the tokens to its left and right. A node with the extent ``left`` to ``right`` represents all
subsequences within that extent that contain its ``centre``, since they share that token as their
min-hash. A text of ``n`` tokens has only about ``2n / width`` nodes of at least ``width`` tokens
(Peng et al., "Near-Duplicate Sequence Search at Scale", 2023).
"""

from typing import NamedTuple

import numpy as np

from fleetspark.llm.words import Ragged, mix64, ranges, run_starts

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_nearest_smaller(
    keys: np.ndarray, step: int, sentinels: np.ndarray
) -> np.ndarray:
    """Return the index of each key's nearest smaller key in direction ``step``, or its sentinel."""
    pending = np.arange(len(keys))
    nearest = pending + step
    while len(pending):
        pending = pending[nearest[pending] != sentinels[pending]]
        pending = pending[keys[nearest[pending]] > keys[pending]]
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class CartesianTrees(NamedTuple):
    """Per-text Cartesian trees for one hash function, pruned to nodes of a minimum width.

    Positions are indices into ``tokens.values``, and nodes are ordered by centre. Each key packs
    the hash into its high bits and the centre into its low bits, so ties go to the leftmost token.
    """

    tokens: Ragged
    multiplier: np.ndarray
    keys: Ragged

    @classmethod
    def of(cls, tokens: Ragged, width: int, function: int) -> "CartesianTrees":
        """Build the trees, keeping only nodes that span at least ``width`` tokens.

        A node qualifies if and only if it is the minimum of some window of ``width`` tokens.
        """
        multiplier = mix64(np.array([function], dtype=np.uint64)) | np.uint64(1)
        keys = tokens.values * multiplier & ~_POSITION_MASK
        keys |= np.arange(len(keys), dtype=np.uint64)
        window_starts = ranges(
            tokens.bounds[:-1], np.maximum(tokens.counts - width + 1, 0)
        )
        minima = sliding_minimum(keys, width)[window_starts]
        keys = minima[run_starts(minima)]
        bounds = np.searchsorted((keys & _POSITION_MASK).view(np.int64), tokens.bounds)
        return cls(tokens, multiplier, Ragged(keys, bounds))

    @property
    def centres(self) -> np.ndarray:
        """The position of each node's token."""
        return (self.keys.values & _POSITION_MASK).view(np.int64)

    @property
    def signatures(self) -> Ragged:
        """The min-hash signature of each node, specific to this hash function."""
        return Ragged(
            mix64(self.tokens.values[self.centres] * self.multiplier), self.keys.bounds
        )

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each subtree's first and last position, delimited by its nearest ancestors."""
        keys, bounds = self.keys
        row_indices = self.keys.owners
        centres = self.centres
        left_sentinels = bounds[row_indices] - 1
        right_sentinels = bounds[row_indices + 1]
        prev_smaller = _find_nearest_smaller(keys, -1, left_sentinels)
        next_smaller = _find_nearest_smaller(keys, 1, right_sentinels)
        starts = self.tokens.bounds[row_indices]
        ends = self.tokens.bounds[row_indices + 1]
        left = np.where(
            prev_smaller == left_sentinels,
            starts,
            centres.take(prev_smaller, mode="clip") + 1,
        )
        right = (
            np.where(
                next_smaller == right_sentinels,
                ends,
                centres.take(next_smaller, mode="clip"),
            )
            - 1
        )
        return left, right
