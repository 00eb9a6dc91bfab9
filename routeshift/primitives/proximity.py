"""Spherical distance joins using a 3D grid over Earth-centred Cartesian coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeshift.functions.geo import to_cartesian_m, distance_m, is_valid_position
from routeshift.functions.literals import literal
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

TIE_TOLERANCE_M = 0.001

_CELL_KEY = ("_cell_x", "_cell_y", "_cell_z")
_NARROWING_STEPS = 5


def _grid_cell_sql(lat: str, lon: str, width: str) -> list[str]:
    return [
        f"floor({axis} / {width}) AS {cell}"
        for cell, axis in zip(_CELL_KEY, to_cartesian_m(lat, lon).values())
    ]


def _join_on_grid(
    points: DataFrame, targets: DataFrame, radius: str, keys: Sequence[str], growth: int
) -> DataFrame:
    """Join each point to the targets within ``radius``, using grid cells as the join key.

    Cells are slightly wider than twice the radius, so the eight nearest cells cover a point's search sphere.
    """
    width = f"(2.01D * {radius})"
    probes = points.filter(is_valid_position("lat", "lon"))
    for cell, axis in zip(_CELL_KEY, to_cartesian_m("lat", "lon").values()):
        lower_cell = f"floor({axis} / {width} - 0.5D)"
        probes = probes.selectExpr(
            "*", f"explode(array({lower_cell}, {lower_cell} + 1)) AS {cell}"
        )
    index = targets.filter(is_valid_position("other_lat", "other_lon")).selectExpr(
        "*", *_grid_cell_sql("other_lat", "other_lon", width)
    )
    return (
        pair_join(probes, index, [*_CELL_KEY, *keys], growth=growth)
        .drop(*_CELL_KEY)
        .selectExpr(
            "*", f"{distance_m('lat', 'lon', 'other_lat', 'other_lon')} AS distance_m"
        )
        .filter(f"distance_m <= {radius}")
    )


def pairs_within(
    points: DataFrame, targets: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per point-target pair at most ``radius_m`` apart, with its ``distance_m``.

    ``points`` has ``lat`` and ``lon``; ``targets`` has ``other_lat`` and ``other_lon``. Rows must also match
    on ``keys``, and rows without a valid position are dropped.
    """
    return _join_on_grid(points, targets, literal(float(radius_m)), keys, growth=2)


def nearest_within(
    points: DataFrame, targets: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest target's ``label`` and ``distance_m`` for each distinct ``lat``, ``lon`` in ``points``.

    Targets within ``TIE_TOLERANCE_M`` of the minimum distance are tied, and the smallest label is chosen. Points
    with no target within ``radius_m`` are dropped.

    In dense areas, searching the full radius would approach a cross join. Each point therefore first finds the
    smallest of several radii that is guaranteed to contain a neighbour, and limits its search to that radius.
    """
    location_key = [*keys, "lat", "lon"]
    smaller_radii = (radius_m / 4**step for step in range(1, _NARROWING_STEPS + 1))
    radii = [
        float(radius_m),
        *(radius for radius in smaller_radii if radius >= 10 * TIE_TOLERANCE_M),
    ]
    explode_radii_sql = f"explode(array({', '.join(map(literal, radii))})) AS _radius"
    distinct_targets = summarize(
        targets.filter(is_valid_position("lat", "lon")),
        location_key,
        label="min(label)",
    )
    targets_by_radius = distinct_targets.selectExpr("*", explode_radii_sql)

    # With cells half a radius wide, any two points in the same cell are well within that radius of each other.
    cell_exprs = _grid_cell_sql("lat", "lon", "(_radius / 2)")
    occupied_cells = targets_by_radius.selectExpr(
        *keys, "_radius", *cell_exprs, "_radius AS _enough"
    ).distinct()
    probes = points.selectExpr(*location_key, explode_radii_sql).selectExpr(
        "*", *cell_exprs
    )
    probe_results = lookup_join(
        probes,
        occupied_cells,
        [*_CELL_KEY, *keys, "_radius"],
        "left",
        growth=len(radii),
    )
    points_with_radius = summarize(
        probe_results, location_key, _radius="coalesce(min(_enough), max(_radius))"
    )

    index = targets_by_radius.withColumnsRenamed(
        {"lat": "other_lat", "lon": "other_lon"}
    )
    pairs = _join_on_grid(
        points_with_radius, index, "_radius", [*keys, "_radius"], growth=len(radii)
    )
    neighbours = stage(pairs.select(*location_key, "label", "distance_m"), "neighbours")
    min_distances = summarize(neighbours, location_key, _least="min(distance_m)")
    closest = lookup_join(
        neighbours,
        min_distances,
        location_key,
        "semi",
        where=f"distance_m <= _least + {TIE_TOLERANCE_M}D",
    )
    return first_per_group(closest, location_key, ["label"])
