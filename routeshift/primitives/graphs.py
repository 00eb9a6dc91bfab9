"""Iterative graph algorithms made of aggregations and joins.

Each pass is written to the shared workspace, so plans stay short and a lost executor costs one pass at most.
There is no limit on the number of passes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.workspace import StagedTable


def stage_and_check_any(
    rows: DataFrame, purpose: str, condition: str
) -> tuple[StagedTable, bool]:
    """Stage rows and learn, from the same job, whether any of them meets a condition."""
    seen = Observation()
    table = StagedTable(
        rows.observe(seen, expr(f"count_if({condition}) AS hits")), purpose
    )
    return table, seen.get["hits"] > 0


def connected_components(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each linked ``node`` with the least node of its ``component``, one graph per value of ``keys``.

    ``links`` has the key columns and the two ends ``a`` and ``b``. Nodes linked only to themselves get no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The number of links never grows, even a long chain takes few passes, and the
    neighbours of a hub are only ever aggregated.
    """
    ordered = links.filter("a != b").selectExpr(
        *keys, "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = StagedTable(ordered.distinct(), "links")
    while True:
        ends = edges.rows.selectExpr(
            *keys, "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        summary = summarize(
            ends, [*keys, "node"], lowest="min(neighbour)", degree="count(*)"
        )
        # The graph is a set of stars, and so finished, once every node that has a lower neighbour has no other.
        nodes, unfinished = stage_and_check_any(
            summary, "nodes", "lowest < node AND degree > 1"
        )
        labels = nodes.rows.selectExpr(
            *keys, "node", "least(node, lowest) AS component"
        )
        if not unfinished:
            edges.discard()
            return labels
        flatter = StagedTable(
            _small_star(_large_star(edges.rows, labels, keys), keys), "links"
        )
        edges.discard()
        nodes.discard()
        edges = flatter


def _large_star(edges: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move the lower end of every link to that end's least neighbour."""
    moved = lookup_join(edges, labels.withColumnRenamed("node", "low"), [*keys, "low"])
    return moved.selectExpr(*keys, "high", "component AS low")


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Leave each node one link downwards, and hang its other lower neighbours on that link's end."""
    roots = summarize(edges, [*keys, "high"], root="min(low)")
    rooted = lookup_join(edges, roots, [*keys, "high"])
    return rooted.selectExpr(
        *keys, "if(low = root, high, low) AS high", "root AS low"
    ).distinct()


def compute_min_costs(
    start: DataFrame, keys: Sequence[str], step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Lower the ``cost`` of the nodes named by ``keys`` until no step improves on it.

    Args:
        start: The initial cost of each node, null where it has not been reached.
        step: Takes the nodes that just improved, with ``cost`` and ``previous_cost``, and returns the
            nodes reached from them with a ``cost``. A node may be returned many times.
    """
    offers = start.selectExpr(*keys, "cost", "false AS known")
    improved = "NOT cost <=> previous_cost"
    earlier = None
    while True:
        merged = summarize(
            offers, keys, cost="min(cost)", previous_cost="min(if(known, cost, NULL))"
        )
        costs, improving = stage_and_check_any(merged, "costs", improved)
        if earlier:
            earlier.discard()
        if not improving:
            return costs.rows.drop("previous_cost")
        # Late passes improve few nodes. Knowing that lets the step broadcast them instead of shuffling the graph.
        reached = step(stage_for_size_estimate(costs.rows.filter(improved))).selectExpr(
            *keys, "cost", "false AS known"
        )
        offers = costs.rows.selectExpr(*keys, "cost", "true AS known").unionByName(
            reached
        )
        earlier = costs
