"""Detect timetable changes by matching old and new trips one to one."""

from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.clock import parse_clock_seconds
from routeshift.functions.labels import normalize_route_id
from routeshift.functions.literals import literal
from routeshift.operators.arrivals import with_stop_code
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.pairing import pair_closest
from routeshift.workspace import stage


def timetable_changes(
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    study: Study,
    max_shift_s: int = 1800,
) -> DataFrame:
    """Return one row per matched pair of old and new sampled trips, and one per unmatched trip.

    Trips with the same service day, public route and direction are matched by start time, closest first. Trips
    without a valid time are excluded. ``n_lost`` and ``n_gained`` count the stations served only by the old trip and
    only by the new trip. ``status`` is ``removed``, ``added``, ``rerouted``, ``retimed`` or ``unchanged``.
    """
    calls = with_stop_code(
        lookup_join(stop_times, trips.select("trip_id"), ["trip_id"], "semi"), stops
    )
    start_time_expr = f"min({parse_clock_seconds('arrival_time')})"
    trip_summaries = summarize(
        calls, ["trip_id"], at=start_time_expr, codes="collect_set(stop_code)"
    )
    timed_trips = stage(trip_summaries.filter("at IS NOT NULL"), "runs")
    # Wrap the key in a struct so that it is non-null even when direction_id is null.
    match_key_expr = f"struct(service_id, {normalize_route_id('route_id', study)} AS route_id, direction_id) AS line"
    trip_starts = lookup_join(
        trips, timed_trips.drop("codes"), ["trip_id"], hot_keys=False
    ).selectExpr(
        match_key_expr,
        "at",
        "trip_id AS id",
        f"source = {literal(study.old_source)} AS on_left",
    )
    match_results = stage(
        pair_closest(stage(trip_starts, "starts"), ["line"], max_shift_s), "fates"
    )
    matched_pairs = match_results.filter("shift IS NOT NULL")
    for side in ("left", "right"):
        station_codes = timed_trips.selectExpr(
            f"trip_id AS {side}_id", f"codes AS {side}_codes"
        )
        matched_pairs = lookup_join(
            matched_pairs, station_codes, [f"{side}_id"], growth=8, hot_keys=False
        )
    return matched_pairs.unionByName(
        match_results.filter("shift IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "line.*",
        f"left_id AS {study.old_source}_trip_id",
        f"right_id AS {study.new_source}_trip_id",
        "shift AS shift_s",
        "bigint(array_size(array_except(left_codes, right_codes))) AS n_lost",
        "bigint(array_size(array_except(right_codes, left_codes))) AS n_gained",
        """CASE WHEN right_id IS NULL THEN 'removed' WHEN left_id IS NULL THEN 'added'
                WHEN n_lost + n_gained > 0 THEN 'rerouted' WHEN shift != 0 THEN 'retimed'
                ELSE 'unchanged' END AS status""",
    )
