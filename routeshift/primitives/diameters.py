"""Compute the exact diameter (maximum pairwise distance) of each group of points without a full self-join."""

from pyspark.sql import DataFrame

from routeshift.functions.geo import to_cartesian_m, distance_m
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.workspace import stage

SMALL_GROUP_SIZE = 32
_SPLITS_PER_AXIS = 3
_AXES = ("x", "y", "z")


def compute_diameters(points: DataFrame, key: str) -> DataFrame:
    """Compute ``spread_m``, the great-circle distance between the two farthest ``lat``, ``lon`` points for each key.

    Groups of up to ``SMALL_GROUP_SIZE`` distinct points are collected into one row and compared pairwise. Larger
    groups use branch and bound.
    """
    distinct_points = points.select(key, "lat", "lon").distinct()
    with_group_size = lookup_join(
        distinct_points, summarize(distinct_points, [key], n_places="count(*)"), [key]
    )
    staged, has_large_groups = stage_and_check_any(
        with_group_size, "places", f"n_places > {SMALL_GROUP_SIZE}"
    )

    distance_expr = distance_m("a.lat", "a.lon", "b.lat", "b.lon")
    small_groups = summarize(
        staged.rows.filter(f"n_places <= {SMALL_GROUP_SIZE}"),
        [key],
        places="collect_list(struct(lat, lon))",
    )
    diameters = small_groups.selectExpr(
        key,
        f"array_max(transform(places, a -> array_max(transform(places, b -> {distance_expr})))) AS spread_m",
    )
    if has_large_groups:
        diameters = diameters.unionByName(
            _branch_and_bound(staged.rows.filter(f"n_places > {SMALL_GROUP_SIZE}"), key)
        )
    return diameters


def _branch_and_bound(distinct_points: DataFrame, key: str) -> DataFrame:
    """Find each group's diameter by subdividing its bounding boxes and pruning box pairs that cannot improve on it.

    Each iteration subdivides the remaining boxes, measures one representative pair of points per box pair, and
    prunes the pairs whose upper bound (the distance between their far corners) does not exceed the best so far.
    """
    coordinate_exprs = (
        f"{sql} AS {axis}" for axis, sql in to_cartesian_m("lat", "lon").items()
    )
    points = distinct_points.selectExpr(
        key, "lat", "lon", *coordinate_exprs, "'' AS box"
    )
    boxes = _compute_bounding_boxes(points, key)
    pairs = boxes.selectExpr(key, "box AS box_a", "box AS box_b")
    best = boxes.selectExpr(key, "0D AS best_chord", "0D AS spread_m")
    has_candidates = True
    while has_candidates:
        active_boxes = pairs.selectExpr(
            key, "explode(array(box_a, box_b)) AS box"
        ).distinct()
        points = stage(
            _subdivide_boxes(
                points, lookup_join(boxes, active_boxes, [key, "box"], "semi"), key
            ),
            "points",
        )
        boxes = stage(_compute_bounding_boxes(points, key), "boxes")
        child_pairs = stage(_expand_box_pairs(pairs, boxes, key), "box-pairs")
        lower_bounds = best.unionByName(
            child_pairs.selectExpr(key, "chord AS best_chord", "spread_m")
        )
        best = stage(
            summarize(
                lower_bounds,
                [key],
                best_chord="max(best_chord)",
                spread_m="max(spread_m)",
            ),
            "spreads",
        )
        candidates = lookup_join(
            child_pairs.drop("spread_m"),
            best,
            [key],
            "semi",
            where="widest > best_chord",
        )
        remaining, has_candidates = stage_and_check_any(
            candidates.select(key, "box_a", "box_b"), "box-pairs", "true"
        )
        pairs = remaining.rows
    return best.drop("best_chord")


def _compute_bounding_boxes(points: DataFrame, key: str) -> DataFrame:
    """Compute the tight bounds and a representative point for each box."""
    return summarize(
        points,
        [key, "box"],
        low="struct(min(x) AS x, min(y) AS y, min(z) AS z)",
        high="struct(max(x) AS x, max(y) AS y, max(z) AS z)",
        member="min(struct(lat, lon, x, y, z))",
    )


def _subdivide_boxes(points: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    """Assign each point to a child box, whose ID is the parent's ID plus one digit per axis."""
    digits = ", ".join(
        f"string(least({_SPLITS_PER_AXIS - 1}, coalesce(floor("
        f"try_divide({axis} - low.{axis}, high.{axis} - low.{axis}) * {_SPLITS_PER_AXIS}), 0)))"
        for axis in _AXES
    )
    return lookup_join(points, boxes, [key, "box"]).selectExpr(
        key, "lat", "lon", *_AXES, f"concat(box, {digits}) AS box"
    )


def _expand_box_pairs(pairs: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    """Expand each box pair into its child pairs. ``chord`` and ``widest`` are squared Euclidean distances."""
    parent_id = f"left(box, length(box) - {len(_AXES)})"
    for side in "ab":
        children = boxes.selectExpr(
            key,
            f"{parent_id} AS box_{side}",
            f"struct(box, low, high, member) AS {side}",
        )
        pairs = lookup_join(pairs, children, [key, f"box_{side}"])
    squared_chord = " + ".join(
        f"pow(a.member.{axis} - b.member.{axis}, 2)" for axis in _AXES
    )
    upper_bound = " + ".join(
        f"pow(greatest(a.high.{axis} - b.low.{axis}, b.high.{axis} - a.low.{axis}), 2)"
        for axis in _AXES
    )
    return pairs.filter("a.box <= b.box").selectExpr(
        key,
        "a.box AS box_a",
        "b.box AS box_b",
        f"{squared_chord} AS chord",
        f"{upper_bound} AS widest",
        f"{distance_m('a.member.lat', 'a.member.lon', 'b.member.lat', 'b.member.lon')} AS spread_m",
    )
