"""Find all pairs of 64-bit fingerprints within a Hamming radius using a vantage-point tree (Yianilos, 1993).

By the triangle inequality, if two fingerprints differ in ``r`` bits, their distances to any vantage point differ by
at most ``r``. The top of the tree uses this bound to partition fingerprints into overlapping shards with Spark.

For 64 uniformly distributed bits, a single bound prunes little because most distances are close to 32. Within a
shard, each level therefore has its own vantage point and measures distance on a disjoint subset of bits. Each
differing bit counts at only one level, so the bounds along a path are additive and their sum must not exceed ``r``.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeshift.llm.batches import map_groups
from routeshift.llm.ragged import Ragged, find_run_starts
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.workspace import StagedTable, stage

# Each split replicates about 25% of the rows, so shards are kept as large as parallelism and task memory allow.
MIN_SHARD_SIZE, MAX_SHARD_SIZE = 2**16, 2**22
# Number of candidate vantage points evaluated for each shard split.
_NUM_CANDIDATES = 4
_LEVEL_BITS, _LEVELS = 4, 16
# Vantage points for all levels, packed into one integer. The value is arbitrary.
_VANTAGE_POINTS = 0x9E3779B97F4A7C15
# Compare two nodes by brute force once that takes at most this many comparisons.
_LEAF_PAIRS = 24
_PAIR_BATCH_SIZE = 2**16
# A split only justifies its replication cost if neither child holds more than this fraction of the node's rows.
_MAX_SPLIT_FRACTION = 0.9
# Node ids and the bitmask of levels at which a fingerprint was replicated must fit in a signed 64-bit integer.
_MAX_DEPTH = 61


def shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Shard distinct ``fingerprint`` values so that every pair within ``radius`` shares at least one ``node``.

    Each pass splits oversized nodes by distance to the best of several pseudo-random vantage points. Fingerprints up
    to ``radius`` outside the boundary are replicated to the inner child, with that level's bit set in the ``guest``
    bitmask. Among the shards containing a given pair, there is exactly one where the two bitmasks are disjoint.

    ``shard_size`` defaults to twice the fingerprint count per core, clamped to fixed bounds. A shard stays oversized
    only if 80% of it is within ``radius`` of every candidate boundary, which at a small radius requires nearly
    identical fingerprints.
    """
    active_nodes = StagedTable(
        fingerprints.selectExpr("fingerprint", "1L AS node", "0L AS guest"), "shards"
    )
    row_count = active_nodes.rows.count()
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(
        max(2 * row_count // parallelism, MIN_SHARD_SIZE), MAX_SHARD_SIZE
    )
    if row_count <= shard_size:
        return active_nodes.rows
    leaf_shards = []
    distance_expr = "bit_count(fingerprint ^ xxhash64(node, vantage)) AS distance"
    for level in range(_MAX_DEPTH):
        candidates = active_nodes.rows.selectExpr(
            "*", f"explode(sequence(1, {_NUM_CANDIDATES})) AS vantage"
        )
        boundaries = _find_split_boundaries(
            candidates.selectExpr("*", distance_expr), radius, shard_size
        )
        splits, has_splits = stage_and_check_any(
            boundaries, "nodes", "boundary IS NOT NULL"
        )
        if not has_splits:
            break
        joined = lookup_join(active_nodes.rows, splits.rows, ["node"]).selectExpr(
            "*", distance_expr
        )
        if not splits.rows.filter("boundary IS NULL").isEmpty():
            leaf_shards.append(
                stage(
                    joined.filter("boundary IS NULL").select(
                        *active_nodes.rows.columns
                    ),
                    "shards",
                )
            )
        branches = joined.selectExpr("*", "explode(array(true, false)) AS inside")
        children = branches.filter(
            f"if(inside, distance <= boundary + {radius}, distance > boundary)"
        ).selectExpr(
            "fingerprint",
            "2 * node + int(inside) AS node",
            f"guest | if(inside AND distance > boundary, {1 << level}L, 0L) AS guest",
        )
        parents = active_nodes
        active_nodes = StagedTable(children, "shards")
        parents.discard()
    return union_all([*leaf_shards, active_nodes.rows])


def _find_split_boundaries(
    distances: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return the ``vantage`` and ``boundary`` of each node's most balanced split, or nulls if it should not be split.

    Each window partition has at most 65 rows, one per Hamming distance.
    """
    candidate_keys = ["node", "vantage"]
    histogram = summarize(distances, [*candidate_keys, "distance"], n="count(*)")
    inner_window = over(
        candidate_keys,
        ["distance"],
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {radius} FOLLOWING",
    )
    outer_window = over(
        candidate_keys,
        ["distance"],
        "RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING",
    )
    candidates = histogram.repartition("node").selectExpr(
        "*", f"greatest(sum(n) {inner_window}, sum(n) {outer_window}) AS larger"
    )
    node_size = f"sum(n) / {_NUM_CANDIDATES}"
    should_split = f"{node_size} > {shard_size} AND min(larger) <= {_MAX_SPLIT_FRACTION} * {node_size}"
    best_splits = summarize(
        candidates,
        ["node"],
        best=f"if({should_split}, min(struct(larger, vantage, distance)), NULL)",
    )
    return best_splits.selectExpr("node", "best.vantage", "best.distance AS boundary")


class _Level(NamedTuple):
    """The nodes at one tree level. Each node has a range of ``members`` and one child per distinct distance."""

    members: np.ndarray
    first_child: np.ndarray
    occurring: np.ndarray
    child_distance: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray, level: int) -> "_Level":
        prefixes = paths >> max(64 - _LEVEL_BITS * (level + 1), 0)
        starts = find_run_starts(prefixes)
        first_child = find_run_starts(
            prefixes[starts] >> (_LEVEL_BITS if level < _LEVELS else 0)
        )
        distances = (prefixes[starts] & 2**_LEVEL_BITS - 1).astype(np.int8)
        member_offsets = np.append(starts[first_child], len(paths)).astype(np.int32)
        distance_masks = np.bitwise_or.reduceat(1 << distances, first_child)
        return cls(
            member_offsets, first_child.astype(np.int32), distance_masks, distances
        )

    def children_nearer(
        self, nodes: np.ndarray, distance: np.ndarray | int
    ) -> np.ndarray:
        return np.bitwise_count(
            self.occurring[nodes] & (1 << np.clip(distance, 0, _LEVEL_BITS + 1)) - 1
        ).astype(int)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode each row's range, yielding ``(row_indices, values)`` arrays in bounded batches."""
    batch_bounds = [
        *find_run_starts(np.cumsum(lengths) // _PAIR_BATCH_SIZE),
        len(starts),
    ]
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        ranges = Ragged.of_ranges(starts[start:stop], lengths[start:stop])
        yield start + ranges.owners, ranges.values


def search_vp_tree(
    fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices ``i < j`` of all pairs within ``radius``, in batches. ``fingerprints`` must be non-empty.

    A fingerprint's path encodes its distance to each level's vantage point, so sorting the paths builds the tree. The
    search is a dual-tree self-join: nodes are traversed in pairs, each with a remaining distance ``budget``.
    """
    paths = np.zeros_like(fingerprints)
    diff_bits = fingerprints ^ _VANTAGE_POINTS
    for shift in range(0, 64, _LEVEL_BITS):
        paths |= (
            np.bitwise_count(diff_bits >> shift & 2**_LEVEL_BITS - 1).astype(np.uint64)
            << shift
        )
    order = np.argsort(paths)
    ordered = fingerprints[order]
    get_level = cache(partial(_Level.of, paths[order]))
    stack = [
        (0, np.zeros(1, int), np.zeros(1, int), np.array([min(radius, 64)], np.int8))
    ]
    while stack:
        depth, left, right, budget = stack.pop()
        level = get_level(depth)
        sizes = [
            level.members[nodes + 1] - level.members[nodes].astype(int)
            for nodes in (left, right)
        ]
        is_leaf = (sizes[0] * sizes[1] <= _LEAF_PAIRS) | (depth == _LEVELS)
        for pair_idx, left_idx in _expand_ranges(
            level.members[left], sizes[0] * is_leaf
        ):
            for rows, right_idx in _expand_ranges(
                level.members[right[pair_idx]], sizes[1][pair_idx]
            ):
                matches = np.flatnonzero(
                    np.bitwise_count(ordered[left_idx][rows] ^ ordered[right_idx])
                    <= radius
                )
                matches = matches[left_idx[rows[matches]] < right_idx[matches]]
                pairs = order[left_idx[rows[matches]]], order[right_idx[matches]]
                yield np.minimum(*pairs), np.maximum(*pairs)
        for pair_idx, left_idx in _expand_ranges(
            level.first_child[left],
            level.children_nearer(left, _LEVEL_BITS + 1) * ~is_leaf,
        ):
            distance = level.child_distance[left_idx]
            pair_budget = budget[pair_idx]
            right_nodes = right[pair_idx]
            start = level.children_nearer(right_nodes, distance - pair_budget)
            stop = level.children_nearer(right_nodes, distance + pair_budget + 1)
            for rows, right_idx in _expand_ranges(
                level.first_child[right_nodes] + start, stop - start
            ):
                rows, right_idx = (
                    values[left_idx[rows] <= right_idx] for values in (rows, right_idx)
                )
                remaining_budget = pair_budget[rows] - abs(
                    distance[rows] - level.child_distance[right_idx]
                )
                stack.append((depth + 1, left_idx[rows], right_idx, remaining_budget))


def _find_shard_pairs(radius: int, shard: pa.Table) -> pa.Table:
    fingerprints = shard["fingerprint"].to_numpy()
    replica_masks = shard["guest"].to_numpy()
    left, right = map(
        np.concatenate, zip(*search_vp_tree(fingerprints.view(np.uint64), radius))
    )
    is_canonical = replica_masks[left] & replica_masks[right] == 0
    pairs = fingerprints[left[is_canonical]], fingerprints[right[is_canonical]]
    return pa.table({"a": np.minimum(*pairs), "b": np.maximum(*pairs)})


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (parents[roots] != roots).any():
        roots = parents[roots]
    parents[nodes] = roots
    return roots


def _find_shard_spanning_edges(radius: int, shard: pa.Table) -> pa.Table:
    """Link each fingerprint to its component's minimum, giving the star graphs that connected components converge to."""
    fingerprints = np.sort(shard["fingerprint"].to_numpy())
    parents = np.arange(len(fingerprints))
    for left, right in search_vp_tree(fingerprints.view(np.uint64), radius):
        while len(left):
            roots = _find_roots(parents, left), _find_roots(parents, right)
            needs_union = roots[0] != roots[1]
            left = np.minimum(*roots)[needs_union]
            right = np.maximum(*roots)[needs_union]
            np.minimum.at(parents, right, left)
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table(
        {
            "a": fingerprints[_find_roots(parents, non_roots)],
            "b": fingerprints[non_roots],
        }
    )


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return each pair ``a < b`` of distinct ``fingerprint`` values within Hamming distance ``radius`` exactly once."""
    shards = shard_fingerprints(fingerprints, radius, shard_size)
    return map_groups(
        shards, "node", partial(_find_shard_pairs, radius), "a long, b long"
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as :func:`find_hamming_pairs`, at most one per shard row."""
    shards = shard_fingerprints(fingerprints, radius, shard_size).drop("guest")
    return map_groups(
        shards, "node", partial(_find_shard_spanning_edges, radius), "a long, b long"
    )
