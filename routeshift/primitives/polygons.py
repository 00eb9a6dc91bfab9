"""Point-in-polygon lookup implemented as two equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join

_POLYGON_KEY = ("zone_id", "part")
_CELL_KEY = ("cell_size", "cell_x", "cell_y")


def bounding_box_sql(points: str) -> list[str]:
    """Return SQL for the ``min_lon``, ``max_lon``, ``min_lat`` and ``max_lat`` of an array of positions."""
    return [
        f"array_{bound}(transform({points}, point -> point[{axis}])) AS {bound}_{name}"
        for axis, name in enumerate(("lon", "lat"))
        for bound in ("min", "max")
    ]


def find_containing_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zone that strictly contains each point, as ``point_id``, ``zone_id`` and ``zone_number``.

    ``points`` has ``point_id``, ``lon`` and ``lat``; ``zones`` has ``id``, ``number`` and ``geometry``.
    Boundaries and holes count as outside. Overlaps resolve to the smallest zone id, and points in no zone are dropped.

    A grid join matches each point to the polygons whose bounding box contains it. Cell size scales with each
    polygon's extent, so large polygons cover few cells and small ones do not all share a cell. The second join
    matches the point only to the edges in its horizontal strip of the polygon, for ray casting: a ring encloses
    the point if an eastward ray crosses an odd number of its edges.
    """
    polygons = _explode_polygons(zones)
    cell_sizes = polygons.select(collect_set("cell_size")).scalar()
    probes = (
        points.withColumn("cell_sizes", cell_sizes)
        .selectExpr("point_id", "lon", "lat", "explode_outer(cell_sizes) AS cell_size")
        .selectExpr(
            "*", "floor(lon / cell_size) AS cell_x", "floor(lat / cell_size) AS cell_y"
        )
    )
    in_bbox = "lon > min_lon AND lon < max_lon AND lat > min_lat AND lat < max_lat"
    candidates = lookup_join(
        probes, _explode_grid_cells(polygons), _CELL_KEY, where=in_bbox, growth=8
    ).selectExpr(
        "point_id",
        "lon",
        "lat",
        *_POLYGON_KEY,
        "zone_number",
        f"{_strip_index_sql('lat')} AS strip",
    )
    cross_product = "((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1))"
    touches = f"""{cross_product} = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
                             AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)"""
    crosses = f"(y1 > lat) != (y2 > lat) AND ({cross_product} > 0) = (y2 > y1)"
    pair_key = ["point_id", *_POLYGON_KEY, "zone_number"]
    # The filter leaves few edges per point, so repartition here and reuse one shuffle for all three aggregations.
    edge_hits = (
        lookup_join(
            candidates,
            _explode_edges(polygons),
            [*_POLYGON_KEY, "strip"],
            where=f"{touches} OR {crosses}",
            growth=8,
        )
        .selectExpr(*pair_key, "ring_no", f"{touches} AS touches")
        .repartition("point_id")
    )
    rings = summarize(
        edge_hits,
        [*pair_key, "ring_no"],
        touched="bool_or(touches)",
        encloses="count(*) % 2 = 1",
    )
    containment = summarize(
        rings.filter("touched OR encloses"),
        pair_key,
        inside="bool_and(ring_no = 0 AND NOT touched)",
    )
    return first_per_group(
        containment.filter("inside").drop("inside"), ["point_id"], ["zone_id"]
    )


def _explode_polygons(zones: DataFrame) -> DataFrame:
    """Return one row per polygon, dropping those whose bounding box has no area.

    Cell sizes are powers of four, so a bounding box covers at most 25 cells. Outlines with more vertical travel
    relative to their height get fewer strips, so that splitting into strips adds at most 25% to the edge count.
    """
    extent = "greatest(max_lon - min_lon, max_lat - min_lat)"
    lat_deltas = "transform(points, (point, index) -> abs(point[1] - points[(index + 1) % size(points)][1]))"
    avg_crossings = f"aggregate({lat_deltas}, 0D, (total, climb) -> total + climb) / (max_lat - min_lat)"
    return (
        zones.selectExpr(
            "id AS zone_id",
            "number AS zone_number",
            "posexplode_outer(geometry) AS (part, rings)",
        )
        .selectExpr("*", "flatten(rings) AS points")
        .selectExpr("*", *bounding_box_sql("points"))
        .filter("min_lon < max_lon AND min_lat < max_lat")
        .selectExpr(
            "* EXCEPT (points)",
            f"pow(4, floor(log(4, {extent}))) AS cell_size",
            f"ceil(size(points) / (4 * {avg_crossings})) AS n_strips",
        )
    )


def _explode_grid_cells(polygons: DataFrame) -> DataFrame:
    return (
        polygons.drop("rings")
        .selectExpr(
            "*",
            "explode(sequence(floor(min_lon / cell_size), floor(max_lon / cell_size))) AS cell_x",
        )
        .selectExpr(
            "*",
            "explode(sequence(floor(min_lat / cell_size), floor(max_lat / cell_size))) AS cell_y",
        )
    )


def _strip_index_sql(lat: str) -> str:
    return f"floor(try_divide({lat} - min_lat, max_lat - min_lat) * n_strips)"


def _explode_edges(polygons: DataFrame) -> DataFrame:
    """Return one row for each ring edge and each strip that it touches."""
    edges = """transform(ring, (point, index) -> named_struct(
        'x1', point[0], 'y1', point[1],
        'x2', ring[(index + 1) % size(ring)][0], 'y2', ring[(index + 1) % size(ring)][1]))"""
    strips = f"sequence({_strip_index_sql('y1')}, {_strip_index_sql('y2')})"
    return (
        polygons.selectExpr(
            *_POLYGON_KEY,
            "min_lat",
            "max_lat",
            "n_strips",
            "posexplode_outer(rings) AS (ring_no, ring)",
        )
        .selectExpr("* EXCEPT (ring)", f"inline({edges})")
        .selectExpr(
            "* EXCEPT (min_lat, max_lat, n_strips)", f"explode({strips}) AS strip"
        )
    )
