"""Integrity and coverage audits of a feed and its sample."""

from pyspark.sql import DataFrame

from routeshift.functions.geo import distance_m, is_valid_position
from routeshift.functions.literals import literal
from routeshift.functions.text import flip_intersection
from routeshift.primitives.blocks import stage_in_blocks
from routeshift.primitives.diameters import compute_diameters
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.proximity import pairs_within
from routeshift.primitives.skew import pair_join


def uncoded_stops(stops: DataFrame) -> DataFrame:
    """Return stops with a null ``stop_code``. An empty string counts as a code."""
    return stops.filter("stop_code IS NULL").drop("stop_code")


def find_orphan_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return stop times whose ``trip_id`` is not in ``trips``."""
    return lookup_join(stop_times, trips.select("trip_id"), ["trip_id"], "anti")


def find_empty_trips(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return trips that have no stop times."""
    return lookup_join(
        trips,
        stop_times.select("trip_id").distinct(),
        ["trip_id"],
        "anti",
        hot_keys=False,
    )


def unused_stops(
    stops: DataFrame, stop_times: DataFrame, sampled_trips: DataFrame
) -> DataFrame:
    """Return stops that no sampled trip serves. ``n_unused_arrivals`` is zero if no other trip serves them either."""
    trip_stops = stage_in_blocks(stop_times.select("trip_id", "stop_id"))
    flagged = lookup_join(
        trip_stops,
        sampled_trips.selectExpr("trip_id", "true AS sampled"),
        ["trip_id"],
        "left",
    )
    usage = summarize(
        flagged, ["stop_id"], n_calls="count(*)", served="bool_or(sampled)"
    )
    unused = lookup_join(stops, usage, ["stop_id"], "left", hot_keys=False).filter(
        "served IS NULL"
    )
    return unused.selectExpr(
        *stops.columns, "coalesce(n_calls, 0) AS n_unused_arrivals"
    )


def dropped_trips(
    unserved_stops: DataFrame, stop_times: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return the feed's trips that visit stops the sample does not serve. By definition, none of them is sampled."""
    visits = lookup_join(
        stop_times,
        stage_for_size_estimate(unserved_stops.select("stop_id")),
        ["stop_id"],
        "semi",
    )
    counts = summarize(visits, ["trip_id"], n_stranded_stops="count(DISTINCT stop_id)")
    return lookup_join(
        trips.select("trip_id", "route_id", "service_id"),
        counts,
        ["trip_id"],
        hot_keys=False,
    )


def find_dropped_routes(dropped: DataFrame) -> DataFrame:
    """Aggregate dropped trips by route to find candidates for a study's forced routes."""
    return summarize(
        dropped,
        ["route_id"],
        n_trips="count(*)",
        max_stranded_stops="max(n_stranded_stops)",
    )


def select_representative_trips(dropped: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Select one dropped trip per route and arrival time at sequence 1, using the forced trips sheet's schema."""
    trip_routes = stage_for_size_estimate(dropped.select("trip_id", "route_id"))
    first_stop_times = lookup_join(
        stop_times.filter("stop_sequence = 1"), trip_routes, ["trip_id"]
    )
    return summarize(
        first_stop_times,
        ["route_id", "arrival_time"],
        representative_trip_id="min(trip_id)",
    )


def triage_uncoded_stops(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Count stop times and trips per uncoded stop, flagging stops that only start trips as likely lay-up points."""
    uncoded = uncoded_stops(stops).select("stop_id", "stop_name")
    visits = lookup_join(stop_times, uncoded, ["stop_id"], "semi")
    per_trip = summarize(
        visits,
        ["stop_id", "trip_id"],
        calls="count(*)",
        starts="bool_and(stop_sequence = 1)",
    )
    per_stop = summarize(
        per_trip,
        ["stop_id"],
        calls="sum(calls)",
        trips="count(*)",
        starts="bool_and(starts)",
    )
    return lookup_join(uncoded, per_stop, ["stop_id"], "left").selectExpr(
        "stop_id",
        "stop_name",
        "coalesce(calls, 0) AS n_calls",
        "coalesce(trips, 0) AS n_trips",
        "starts IS TRUE AS likely_layup",
    )


def suggest_stop_codes(stops: DataFrame, nearby_m: float = 100) -> DataFrame:
    """Match each uncoded stop to candidate coded stops by name, flipped intersection name or proximity."""
    uncoded = uncoded_stops(stops).selectExpr(
        "stop_id",
        "stop_name",
        f"{flip_intersection('stop_name')} AS flipped",
        "stop_lat AS lat",
        "stop_lon AS lon",
    )
    coded = stops.filter("stop_code IS NOT NULL").selectExpr(
        "stop_id AS candidate_stop_id",
        "stop_code AS candidate_stop_code",
        "stop_name AS candidate_name",
        "stop_lat AS other_lat",
        "stop_lon AS other_lon",
    )
    is_nearby = f"(distance_m <= {literal(float(nearby_m))}) IS TRUE"
    name_variants = uncoded.selectExpr(
        "*", "explode(array_distinct(array(stop_name, flipped))) AS spelling"
    )
    distant_name_matches = (
        pair_join(
            coded.selectExpr("*", "candidate_name AS spelling"),
            name_variants,
            ["spelling"],
            growth=2,
        )
        .selectExpr(
            "* EXCEPT (spelling)",
            f"{distance_m('lat', 'lon', 'other_lat', 'other_lon')} AS distance_m",
        )
        .filter(f"NOT {is_nearby}")
    )
    return (
        pairs_within(uncoded, coded, nearby_m)
        .unionByName(distant_name_matches)
        .selectExpr(
            "stop_id",
            "candidate_stop_id",
            "candidate_stop_code",
            "(stop_name = candidate_name) IS TRUE AS same_name",
            "(flipped = candidate_name) IS TRUE AS flipped_name",
            f"{is_nearby} AS nearby",
            "distance_m",
        )
    )


def find_stop_code_collisions(stops: DataFrame, max_spread_m: float = 300) -> DataFrame:
    """Return stop codes whose two farthest stops are too far apart to belong to one station."""
    geolocated = stops.filter(
        f"stop_code IS NOT NULL AND {is_valid_position('stop_lat', 'stop_lon')}"
    )
    spreads = compute_diameters(
        geolocated.selectExpr("stop_code", "stop_lat AS lat", "stop_lon AS lon"),
        "stop_code",
    )
    colliding = lookup_join(
        geolocated,
        spreads.filter(f"spread_m > {literal(float(max_spread_m))}"),
        ["stop_code"],
    )
    return summarize(
        colliding,
        ["stop_code"],
        n_stops="count(*)",
        n_names="count(DISTINCT stop_name)",
        spread_m="max(spread_m)",
    )
