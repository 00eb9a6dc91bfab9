"""A frequent-pattern tree (FP-tree; Han, Pei and Yin, 2000) in NumPy. Rows with a common prefix share a path."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from routeshift.llm.ragged import Ragged

_ROOT = -1


@dataclass(frozen=True)
class PatternTree:
    """Parallel arrays of each node's ``item``, ``parent`` and ``support`` (total weight of the rows passing through it)."""

    item: np.ndarray
    parent: np.ndarray
    support: np.ndarray

    @classmethod
    def of(cls, rows: Ragged, weights: np.ndarray) -> Self:
        """Build a tree from rows of non-negative 31-bit items, one level at a time and vectorized across rows."""
        lengths = rows.lengths
        levels = [np.zeros((3, 0), np.int64)]
        n_nodes = 0
        active_rows = np.arange(len(rows))
        node = np.full(len(rows), _ROOT)
        for depth in range(lengths.max(initial=0)):
            has_item = lengths[active_rows] > depth
            active_rows = active_rows[has_item]
            node = node[has_item]
            edges, child = np.unique(
                node << 31 | rows.values[rows.bounds[active_rows] + depth],
                return_inverse=True,
            )
            support = np.zeros(len(edges), np.int64)
            np.add.at(support, child, weights[active_rows])
            levels.append(np.array([edges & 2**31 - 1, edges >> 31, support]))
            node = n_nodes + child
            n_nodes = n_nodes + len(edges)
        return cls(*np.hstack(levels))

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (ancestor item, node item, node support) for every node and each of its ancestors.

        The supports of an item pair sum to the total weight of the rows containing both items. Each batch moves one
        ancestor level up, so its size is bounded by the number of nodes.
        """
        node = np.arange(len(self.item))
        ancestor = self.parent
        while (has_ancestor := ancestor != _ROOT).any():
            node = node[has_ancestor]
            ancestor = ancestor[has_ancestor]
            yield self.item[ancestor], self.item[node], self.support[node]
            ancestor = self.parent[ancestor]
