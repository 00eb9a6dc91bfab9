"""Compare service between the old and new schedules by station and ward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeshift.config import Study
from routeshift.functions.literals import literal
from routeshift.operators.arrivals import with_stop_code
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.proximity import nearest_within
from routeshift.workspace import stage

# 2**14 registers give distinct counts a standard error of 0.8%.
_SKETCH_PRECISION = 14


def station_service_change(
    arrivals: DataFrame, stops: DataFrame, study: Study
) -> DataFrame:
    """Summarize service changes per station and service day.

    Reports the status (kept, lost or gained), first and last arrival times, and routes lost and gained.
    ``arrivals`` must include the public ``route_id`` and ``arrival_s``.
    """
    is_old, is_new = (f"source = {literal(source)}" for source in study.sources)
    time_aggs = {
        f"{bound}_s_{source}": (
            agg_func,
            f"if(source = {literal(source)}, {bound}_s, NULL)",
        )
        for source in study.sources
        for bound, agg_func in (("first", "min"), ("last", "max"))
    }
    spans = summarize(
        arrivals,
        [*LABEL_COLUMNS, "route_id", "stop_id"],
        first_s="min(arrival_s)",
        last_s="max(arrival_s)",
    )
    routes = summarize(
        with_stop_code(spans, stops).filter("stop_code IS NOT NULL"),
        ["stop_code", "service_id", "route_id"],
        in_old=f"bool_or({is_old})",
        in_new=f"bool_or({is_new})",
        **{name: f"{agg_func}({expr})" for name, (agg_func, expr) in time_aggs.items()},
    )
    return summarize(
        routes,
        ["stop_code", "service_id"],
        status="CASE WHEN NOT bool_or(in_new) THEN 'lost' WHEN NOT bool_or(in_old) THEN 'gained' ELSE 'kept' END",
        **{name: f"{agg_func}({name})" for name, (agg_func, _) in time_aggs.items()},
        routes_lost="sort_array(collect_list(if(in_new, NULL, route_id)))",
        routes_gained="sort_array(collect_list(if(in_old, NULL, route_id)))",
    )


def lost_station_alternatives(
    usage: DataFrame, stations: DataFrame, study: Study, walk_m: float = 1000
) -> DataFrame:
    """For each station that loses a service day, find the nearest station within ``walk_m`` that keeps or gains it.

    ``usage`` has a row for each ``source``, ``service_id`` and ``stop_code`` combination with service.
    """
    station_days = summarize(
        usage,
        ["service_id", "stop_code"],
        kept=f"bool_or(source = {literal(study.new_source)})",
    )
    positions = stations.selectExpr(
        "stop_code", "stop_lat_normalized AS lat", "stop_lon_normalized AS lon"
    )
    geolocated = stage(
        lookup_join(station_days, positions, ["stop_code"]), "station-days"
    )
    lost = geolocated.filter("NOT kept")
    served = geolocated.filter("kept").selectExpr(
        "service_id", "lat", "lon", "stop_code AS label"
    )
    nearest = nearest_within(lost, served, walk_m, ["service_id"])
    return lookup_join(lost, nearest, ["service_id", "lat", "lon"], "left").selectExpr(
        "service_id", "stop_code", "label AS nearest_stop_code", "distance_m"
    )


def approx_ward_trips(
    arrivals: DataFrame, stops: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count arrivals and approximate distinct trips per version, service day and ward.

    Rows with a null ``ward_number`` hold the totals across wards. Trip totals come from the union of per-ward
    HyperLogLog sketches, so trip IDs are never shuffled.
    """
    station_wards = stations.select("stop_code", "ward_number").filter(
        "ward_number IS NOT NULL"
    )
    platforms = lookup_join(
        stops.select("stop_id", "stop_code"), station_wards, ["stop_code"]
    )
    per_ward = summarize(
        lookup_join(
            arrivals, stage_for_size_estimate(platforms.drop("stop_code")), ["stop_id"]
        ),
        ["ward_number", *LABEL_COLUMNS],
        n="count(*)",
        trips=f"hll_sketch_agg(xxhash64(trip_id), {_SKETCH_PRECISION})",
    )
    return per_ward.groupingSets(
        [[*LABEL_COLUMNS, "ward_number"], LABEL_COLUMNS], *LABEL_COLUMNS, "ward_number"
    ).agg(
        F.expr("sum(n) AS n_stop_times"),
        F.expr("hll_sketch_estimate(hll_union_agg(trips)) AS approx_trips"),
    )
