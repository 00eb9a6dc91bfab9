"""Ward geometry statistics, stop-to-ward assignment and walking coverage."""

from pyspark.sql import DataFrame

from routeshift.config import SERVICE_DAYS, Study
from routeshift.functions.literals import literal
from routeshift.primitives.coverage import compute_coverage_fractions
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.polygons import bounding_box_sql, find_containing_zone
from routeshift.workspace import stage


def map_stops_to_wards(stops: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``stop_id``, ``ward_id`` and ``ward_number`` for the stops strictly inside a ward."""
    points = stops.selectExpr(
        "stop_id AS point_id", "stop_lon AS lon", "stop_lat AS lat"
    )
    return find_containing_zone(points, zones).selectExpr(
        "point_id AS stop_id", "zone_id AS ward_id", "zone_number AS ward_number"
    )


def assign_zones(stops: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``ward_id`` and ``ward_number`` to every stop. Both are null on a boundary or outside all wards."""
    return lookup_join(stops, map_stops_to_wards(stops, zones), ["stop_id"], "left")


def ward_extents(zones: DataFrame) -> DataFrame:
    """Return each ward's polygon, hole and vertex counts and its bounding box."""
    return zones.selectExpr("*", "flatten(flatten(geometry)) AS positions").selectExpr(
        "id",
        "name",
        "number",
        "array_size(geometry) AS n_polygons",
        "aggregate(geometry, 0, (holes, rings) -> holes + greatest(size(rings) - 1, 0)) AS n_holes",
        "array_size(positions) AS n_vertices",
        *bounding_box_sql("positions"),
    )


def assign_station_wards(stations: DataFrame, stop_wards: DataFrame) -> DataFrame:
    """Add the ``ward_number`` of each station's representative platform."""
    ward_numbers = stop_wards.selectExpr("stop_id AS stop_id_normalized", "ward_number")
    return lookup_join(stations, ward_numbers, ["stop_id_normalized"], "left")


def walk_coverage(
    zones: DataFrame,
    stops: DataFrame,
    arrivals: DataFrame,
    study: Study,
    radius_m: float,
) -> DataFrame:
    """Return the share of each ward's area within ``radius_m`` of a served stop, per service day.

    Shares are computed for each version and for the area covered only by the old version. Stops outside the ward
    also count. A ward with no area has null shares.
    """
    served_aggs = {
        f"{version}_{day}": f"bool_or(source = {literal(source)} AND service_id = '{day}')"
        for version, source in zip(("old", "new"), study.sources)
        for day in SERVICE_DAYS
    }
    platforms = lookup_join(
        summarize(arrivals, ["stop_id"], **served_aggs),
        stops,
        ["stop_id"],
        hot_keys=False,
    )
    positions = platforms.selectExpr("stop_lat AS lat", "stop_lon AS lon", *served_aggs)
    sites = stage(
        summarize(
            positions,
            ["lat", "lon"],
            **{flag: f"bool_or({flag})" for flag in served_aggs},
        ),
        "sites",
    )
    condition_templates = {
        "old": "old_{0}",
        "new": "new_{0}",
        "lost": "old_{0} AND NOT new_{0}",
    }
    region_conditions = {
        f"{day}_{kind}": template.format(day)
        for day in SERVICE_DAYS
        for kind, template in condition_templates.items()
    }
    stack_args = ", ".join(
        ", ".join([f"'{day}'", *(f"{day}_{kind}" for kind in condition_templates)])
        for day in SERVICE_DAYS
    )
    share_columns = ", ".join(f"share_{name}" for name in (*study.sources, "lost"))
    shares = compute_coverage_fractions(zones, sites, radius_m, region_conditions)
    return lookup_join(
        zones.select("id", "number"),
        shares,
        ["id"],
        "left",
        growth=None,
        hot_keys=False,
    ).selectExpr(
        "id AS ward_id",
        "number AS ward_number",
        f"stack({len(SERVICE_DAYS)}, {stack_args}) AS (service_id, {share_columns})",
    )
