"""Compute the fraction of a polygon within a given distance of a set of sites, using latitude scanlines.

Each zone is decomposed into trapezoids, which gives its exact area. Each trapezoid is then sampled by a few evenly
spaced scanlines. On a scanline, a site covers an interval with a closed form, so the union of any number of overlapping
discs is measured exactly. The only error comes from approximating each thin strip by its scanline.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from routeshift.functions.geo import EARTH_RADIUS_M, is_valid_position
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

# Minimum resolution: a scanline's strip spans at most 1/N of its zone's area and 1/N of the radius, respectively.
_LINES_PER_ZONE, _LINES_PER_RADIUS = 256, 16
# Each polygon is also split into this many equal-height slabs to limit the area error from intersecting edges.
_EVEN_SLABS = 64
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"


def _split_edges_into_slabs(zones: DataFrame) -> DataFrame:
    """Split each edge into one segment per *slab*, a horizontal band between the latitudes of a zone's vertices."""
    next_vertex = "ring[(at + 1) % size(ring)]"
    edges_expr = f"""transform(ring, (point, at) ->
        struct(at AS edge, point[0] AS x1, point[1] AS y1, {next_vertex}[0] AS x2, {next_vertex}[1] AS y2))"""
    edges = stage(
        repartition_across_cores(zones, "id")
        .selectExpr("id", "posexplode(geometry) AS (part, rings)")
        .selectExpr("id", "part", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("id", "part", "ring_no", f"inline({edges_expr})")
        .filter("y1 != y2"),
        "edges",
    )
    extents = summarize(edges, ["id", "part"], low="min(y1)", high="max(y1)")
    even_splits = f"explode(transform(sequence(1, {_EVEN_SLABS - 1}), step -> low + (high - low) * step / {_EVEN_SLABS}))"
    boundaries = (
        edges.selectExpr("id", "y1 AS bottom")
        .union(extents.selectExpr("id", even_splits))
        .distinct()
    )
    window = over(["id"], ["bottom"])
    slabs = stage(
        boundaries.selectExpr(
            "*", f"row_number() {window} AS slab", f"lead(bottom) {window} AS top"
        ),
        "slabs",
    )
    for end in "12":
        edges = lookup_join(
            edges,
            slabs.selectExpr("id", f"bottom AS y{end}", f"slab AS slab{end}"),
            ["id", f"y{end}"],
        )
    edge_slabs = edges.selectExpr(
        "*",
        "explode(sequence(least(slab1, slab2), greatest(slab1, slab2) - 1)) AS slab",
    )
    x_exprs = (
        f"x1 + (x2 - x1) * (({bound} - y1) / (y2 - y1)) AS x_{bound}"
        for bound in ("bottom", "top")
    )
    return lookup_join(edge_slabs, slabs, ["id", "slab"]).selectExpr(
        *slabs.columns, "part", "ring_no", "edge", *x_exprs
    )


def _decompose_into_trapezoids(zones: DataFrame) -> DataFrame:
    """Sweep each slab west to east, keeping the trapezoids inside a polygon's exterior ring and outside its holes."""
    slab_keys = ["id", "slab"]
    x_order = ["x_bottom + x_top", "part", "ring_no", "edge"]
    ring_window = over([*slab_keys, "part", "ring_no"], x_order)
    slab_window = over(slab_keys, x_order)
    return (
        _split_edges_into_slabs(zones)
        .repartition(*slab_keys)
        .selectExpr(
            "*",
            f"if(row_number() {ring_window} % 2 = 1, 1, -1) * if(ring_no = 0, 1, 2) AS change",
        )
        .selectExpr(
            "*",
            f"sum(change) {over([*slab_keys, 'part'], x_order, _CUMULATIVE_FRAME)} AS level",
        )
        .selectExpr(
            *("id", "bottom", "top", "x_bottom AS west_bottom", "x_top AS west_top"),
            *(
                f"lead(x_{bound}) {slab_window} AS east_{bound}"
                for bound in ("bottom", "top")
            ),
            f"sum(int(level = 1) - int(level - change = 1)) {over(slab_keys, x_order, _CUMULATIVE_FRAME)} AS polygons",
        )
        .selectExpr(
            "*",
            "(top - bottom) * ((east_bottom - west_bottom) + (east_top - west_top)) / 2 AS area",
        )
        .filter("polygons > 0 AND area > 0")
    )


def _build_scanlines(trapezoids: DataFrame, radius_deg: float) -> DataFrame:
    """Build scanlines from ``west`` to ``east`` at each ``lat``. ``weight`` is the zone area fraction per degree."""

    def interpolate(start: str, end: str) -> str:
        return f"{start} + ({end} - {start}) * (step - 0.5D) / steps"

    max_delta = "greatest(top - bottom, abs(west_top - west_bottom), abs(east_top - east_bottom))"
    steps = f"ceil(greatest({_LINES_PER_ZONE} * area / total, {_LINES_PER_RADIUS / radius_deg}D * least({max_delta}, 360)))"
    with_zone_area = lookup_join(
        trapezoids, summarize(trapezoids, ["id"], total="sum(area)"), ["id"]
    )
    return (
        with_zone_area.selectExpr("*", f"{steps} AS steps")
        .selectExpr("*", "explode(sequence(1, steps)) AS step")
        .selectExpr(
            "id",
            "xxhash64(id, bottom, west_bottom, west_top, step) AS line",
            f"{interpolate('bottom', 'top')} AS lat",
            *(
                f"{interpolate(f'{side}_bottom', f'{side}_top')} AS {side}"
                for side in ("west", "east")
            ),
            "(top - bottom) / steps / total AS weight",
        )
    )


def _compute_chords(
    scanlines: DataFrame, sites: DataFrame, radius_deg: float
) -> DataFrame:
    """Join each scanline to the sites within the radius and compute the longitude interval that each site covers.

    The join uses a grid of latitude bands and longitude cells. A scanline is indexed by its west end, at a cell size no
    smaller than its length, so each site probes the cells that it overlaps plus one more to the west.
    """
    join_keys = ["band", "cell_size", "cell"]
    sin_radius = math.sin(math.radians(radius_deg))
    with_cell_size = scanlines.selectExpr(
        "*", f"pow(4, ceil(log(4, greatest(east - west, {radius_deg}D)))) AS cell_size"
    )
    indexed = with_cell_size.selectExpr(
        "*", f"floor(lat / {radius_deg}D) AS band", "floor(west / cell_size) AS cell"
    )
    lon_radius = f"if(cos(radians(lat)) > {sin_radius}D, degrees(asin({sin_radius}D / cos(radians(lat)))), 180)"
    probes = (
        sites.filter(is_valid_position("lat", "lon"))
        .selectExpr(
            "*",
            f"{lon_radius} AS reach",
            "explode(array(lon - 360, lon, lon + 360)) AS site_lon",
        )
        .filter("abs(site_lon) - reach <= 180")
        .withColumn(
            "cell_sizes", with_cell_size.select(collect_set("cell_size")).scalar()
        )
        .selectExpr("*", "explode_outer(cell_sizes) AS cell_size")
        .selectExpr(
            "*",
            f"explode(sequence(floor(lat / {radius_deg}D) - 1, floor(lat / {radius_deg}D) + 1)) AS band",
        )
        .selectExpr(
            "* EXCEPT (lat, lon, reach, cell_sizes)",
            "lat AS site_lat",
            "explode(sequence(floor((site_lon - reach) / cell_size) - 1, floor((site_lon + reach) / cell_size))) cell",
        )
    )
    haversine_diff = f"{math.sin(math.radians(radius_deg) / 2) ** 2}D - pow(sin(radians(lat - site_lat) / 2), 2)"
    half_width = "degrees(2 * asin(sqrt(least(spare / abs(cos(radians(lat)) * cos(radians(site_lat))), 1D))))"
    return (
        pair_join(
            indexed,
            probes,
            join_keys,
            where=f"abs(lat - site_lat) < {radius_deg}D",
            growth=32,
        )
        .selectExpr(
            "*", f"greatest({haversine_diff}, 0D) AS spare", f"{half_width} AS half"
        )
        .selectExpr(
            "*",
            "greatest(site_lon - half, west) AS start",
            "least(site_lon + half, east) AS end",
        )
        .filter("start < end")
    )


def compute_coverage_fractions(
    zones: DataFrame, sites: DataFrame, radius_m: float, regions: Mapping[str, str]
) -> DataFrame:
    """Return the ``id`` of each zone with nonzero area and the fraction of it covered by each of the ``regions``.

    ``zones`` has ``id`` and ``geometry``, with areas measured in the longitude-latitude plane. ``sites`` has ``lat``,
    ``lon`` and boolean flag columns. A flag is true within great-circle distance ``radius_m`` of any site that sets it.
    Each region is a SQL predicate on the flags that must be false when none is true. Fractions are accurate to 0.01.
    """
    radius_deg = math.degrees(radius_m / EARTH_RADIUS_M)
    flags = sorted(set(sites.columns) - {"lat", "lon"})
    if not 0 < radius_deg < 90:
        raise ValueError(
            "The radius must be positive and less than a quarter of the way round the Earth"
        )
    trapezoids = stage(_decompose_into_trapezoids(zones), "trapezoids")
    scanlines = repartition_across_cores(
        _build_scanlines(trapezoids, radius_deg), "line"
    )
    endpoints = _compute_chords(scanlines, sites, radius_deg).selectExpr(
        "id", "line", "weight", *flags, "stack(2, start, 1, end, -1) AS (x, change)"
    )
    # Each window partition holds only the sites along one scanline.
    line_keys, x_order = ["line"], ["x", "-change"]
    segments = endpoints.selectExpr(
        "id",
        f"weight * (lead(x) {over(line_keys, x_order)} - x) AS share",
        *(
            f"sum(if({flag}, change, 0)) {over(line_keys, x_order, _CUMULATIVE_FRAME)} > 0 AS {flag}"
            for flag in flags
        ),
    )
    fractions = {
        name: f"least(sum(if({condition}, nvl(share, 0), 0)), 1D)"
        for name, condition in regions.items()
    }
    return summarize(
        segments.unionByName(trapezoids.select("id"), allowMissingColumns=True),
        ["id"],
        **fractions,
    )
