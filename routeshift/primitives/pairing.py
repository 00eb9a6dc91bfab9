"""Greedy one-to-one matching of two sets of points on a line, closest pair first."""

import heapq
from collections import deque
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from routeshift.primitives.groups import number_rows, over, summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.primitives.python_tasks import apply_sequential_udf
from routeshift.workspace import stage


def closest_partners(
    max_gap: int, places: Sequence[int], ids: Sequence, on_left: Sequence[bool]
) -> list[int]:
    """Return the index of each point's match, or -1 if it is unmatched.

    Points must be sorted by position (``places``) and id, and no position may have points from both sides.
    The closest pair is always between adjacent positions that still have unmatched points, so the heap only
    needs to hold those pairs.
    """
    queues = [
        deque(points) for _, points in groupby(range(len(places)), places.__getitem__)
    ]
    next_queue = list(range(1, len(queues) + 2))
    prev_queue = list(range(-1, len(queues)))
    queues.append(deque())
    partners, heap = [-1] * len(places), []

    def push_candidate(lower: int) -> None:
        upper = next_queue[lower]
        if (
            queues[lower]
            and queues[upper]
            and on_left[a := queues[lower][0]] != on_left[b := queues[upper][0]]
        ):
            left, right = (a, b) if on_left[a] else (b, a)
            heapq.heappush(
                heap,
                (
                    places[b] - places[a],
                    ids[left],
                    ids[right],
                    left,
                    right,
                    lower,
                    upper,
                ),
            )

    for queue in range(len(queues) - 1):
        push_candidate(queue)
    while heap and heap[0][0] <= max_gap:
        *_, left, right, lower, upper = heapq.heappop(heap)
        if max(partners[left], partners[right]) >= 0:
            continue
        partners[left], partners[right], predecessor = right, left, prev_queue[lower]
        for queue in (lower, upper):
            queues[queue].popleft()
            if not queues[queue]:
                next_queue[prev_queue[queue]], prev_queue[next_queue[queue]] = (
                    next_queue[queue],
                    prev_queue[queue],
                )
        for queue in (predecessor, lower, upper):
            push_candidate(queue)
    return partners


def _places(points: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Compute matching statistics for each position.

    ``meet`` is the number of exact matches at the position, ``hopeful`` is an upper bound on its further matches,
    and ``run`` identifies consecutive positions with no gap above ``max_gap``. The windows operate on one row
    per distinct position in a group.
    """
    counts = summarize(
        points, [*keys, "at"], lefts="count_if(on_left)", rights="count_if(NOT on_left)"
    )

    def count_nearby_unmatched_sql(side: str) -> str:
        upper_bounds = (f"{max_gap} FOLLOWING", f"{max_gap + 1} PRECEDING")
        frames = (
            over(keys, ["at"], f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound}")
            for bound in upper_bounds
        )
        return " - ".join(f"nvl(sum({side} - meet) {frame}, 0)" for frame in frames)

    window = over(keys, ["at"])
    return counts.selectExpr(
        "*", "least(lefts, rights) AS meet", f"at - lag(at) {window} AS gap"
    ).selectExpr(
        *keys,
        "at",
        "meet",
        f"if(lefts > rights, {count_nearby_unmatched_sql('rights')}, {count_nearby_unmatched_sql('lefts')}) AS hopeful",
        f"count_if(gap > {max_gap}) {window} AS run",
    )


def pair_closest(points: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Within each group, greedily match the closest unmatched left and right points, up to ``max_gap`` apart.

    ``points`` has non-null keys, an integer position ``at``, an ``id`` and an ``on_left`` flag. Ties are broken by the
    smallest left id, then the smallest right id. The result has the keys, ``left_id``, ``right_id`` and ``shift`` (the
    right position minus the left). Unmatched points get a row with nulls for the other id and the shift.

    Points at the same position are matched by rank, and points whose rank exceeds the number of candidates in range
    stay unmatched; neither case needs to be collected into a list. Only the remaining points are matched
    sequentially, in one task per run of positions with no gap above ``max_gap``.
    """
    ranked = number_rows(points, [*keys, "at", "on_left"], ["id"], "turn")
    with_stats = stage(
        lookup_join(ranked, _places(points, keys, max_gap), [*keys, "at"]), "queues"
    )
    left = "if(on_left, id, NULL)"
    right = "if(on_left, NULL, id)"
    exact_points = with_stats.filter("turn <= meet")
    exact_matches = summarize(
        exact_points,
        [*keys, "at", "turn"],
        left_id=f"max({left})",
        right_id=f"max({right})",
    )
    unmatched = with_stats.filter("turn > meet + hopeful").selectExpr(
        "*", f"{left} AS left_id", f"{right} AS right_id"
    )

    candidates = with_stats.filter("turn > meet AND turn <= meet + hopeful")
    runs = summarize(
        candidates,
        [*keys, "run"],
        points="sort_array(collect_list(struct(at, id, on_left)))",
    )
    fields = (f"points.{name}" for name in ("at", "id", "on_left"))
    partners = apply_sequential_udf(
        points.sparkSession, partial(closest_partners, max_gap), "array<int>", *fields
    )
    pairs_sql = "inline(transform(partners, (partner, at) -> struct(points[at] AS own, get(points, partner) AS other)))"
    greedy_matches = (
        runs.withColumn("partners", partners)
        .selectExpr(*keys, pairs_sql)
        .selectExpr(*keys, "own.*", "other")
        .filter("on_left OR other IS NULL")
        .selectExpr("*", f"{left} AS left_id", f"nvl(other.id, {right}) AS right_id")
    )
    results = (
        (exact_matches, "0"),
        (greedy_matches, "other.at - at"),
        (unmatched, "NULL"),
    )
    return union_all(
        rows.selectExpr(*keys, "left_id", "right_id", f"int({shift}) AS shift")
        for rows, shift in results
    )
