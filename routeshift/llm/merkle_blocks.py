"""Bounded-size hash trees, each stored as a single array in the van Emde Boas layout (Prokop, 1999).

A tree is split at half its height. The top subtree is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a leaf-to-root path touches few cache lines or pages, whatever their size.
There are no pointers or gaps, as a node's offset is computed from its level and index.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

from routeshift.llm.ragged import Ragged

DIGEST_DTYPE = np.dtype("V32")


@dataclass(frozen=True)
class BlockLayout:
    """Array layout of a tree filled from left to right. Its ``leaves`` are level 0, and its root is level ``height``."""

    fan_out: int
    height: int
    leaves: int

    def width(self, level: int) -> int:
        return self._above(self.leaves, level)

    def address(self, level: int, index: np.ndarray) -> np.ndarray:
        """Return the array offsets of the nodes at the given indices of a level."""
        offset = 0
        n_levels = self.height + 1
        n_leaves = self.leaves
        while n_levels > 1:
            bottom_levels = n_levels - n_levels // 2
            top_levels = n_levels - bottom_levels
            top_leaves = self._above(n_leaves, bottom_levels)
            if level >= bottom_levels:
                level = level - bottom_levels
                n_levels = top_levels
                n_leaves = top_leaves
                continue
            subtree_leaves = self.fan_out ** (bottom_levels - 1)
            subtree, index = np.divmod(index, subtree_leaves // self.fan_out**level)
            offset = (
                offset
                + self._size(top_levels, top_leaves)
                + subtree * self._size(bottom_levels, subtree_leaves)
            )
            n_levels = bottom_levels
            n_leaves = np.minimum(subtree_leaves, n_leaves - subtree * subtree_leaves)
        return offset + index

    def build(self, leaves: np.ndarray) -> np.ndarray:
        """Build the node array, root first. Each parent is the SHA-256 of its children's concatenated hex digests."""
        nodes = np.empty(self._size(self.height + 1, self.leaves), DIGEST_DTYPE)
        offsets = self.address(0, np.arange(self.leaves))
        nodes[offsets] = leaves
        for level in range(1, self.height + 1):
            children, stride = (
                nodes[offsets].tobytes().hex().encode(),
                2 * DIGEST_DTYPE.itemsize * self.fan_out,
            )
            parents = b"".join(
                sha256(children[start : start + stride]).digest()
                for start in range(0, len(children), stride)
            )
            offsets = self.address(level, np.arange(self.width(level)))
            nodes[offsets] = np.frombuffer(parents, DIGEST_DTYPE)
        return nodes

    def siblings(
        self, nodes: np.ndarray, level: int, leaf_indices: np.ndarray
    ) -> tuple[Ragged, Ragged]:
        """Return the left and right siblings of each given leaf's ancestor at ``level``."""
        ancestors = leaf_indices // self.fan_out**level
        starts = ancestors - ancestors % self.fan_out
        ends = np.minimum(starts + self.fan_out, self.width(level))
        sides = Ragged.of_ranges(starts, ancestors - starts), Ragged.of_ranges(
            ancestors + 1, ends - ancestors - 1
        )
        return tuple(
            Ragged(nodes[self.address(level, side.values)], side.bounds)
            for side in sides
        )

    def _above(self, n_leaves: int | np.ndarray, n_levels: int) -> int | np.ndarray:
        return -(-n_leaves // self.fan_out**n_levels)

    def _size(self, n_levels: int, n_leaves: int | np.ndarray) -> int | np.ndarray:
        return sum(self._above(n_leaves, level) for level in range(n_levels))
