"""Operating metrics for a schedule: vehicle hours, vehicle kilometres and peak vehicles."""

from pyspark.sql import DataFrame

from routeshift.functions.clock import parse_clock_seconds
from routeshift.functions.geo import distance_m, is_valid_position
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.blocks import block_key, stage_in_blocks
from routeshift.primitives.groups import over, stretch, summarize
from routeshift.primitives.joins import apply_by_group, lookup_join

# Packs stop sequence and arrival time into one integer sort key: stop_sequence * _CLOCK_RANGE + seconds.
_CLOCK_RANGE = 2**20


def _compute_trip_runs(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each trip's first and last valid time by sequence (``start_s``, ``end_s``) and its length in ``km``.

    Distances are summed within buckets of sequence numbers and then across buckets, so no window partition holds all
    of a very large trip. Stops at (0, 0) or without coordinates sort last and add no distance.
    """
    valid_stops = stops.filter(
        f"{is_valid_position('stop_lat', 'stop_lon')} AND (stop_lat != 0 OR stop_lon != 0)"
    )
    located = lookup_join(
        stop_times,
        valid_stops.select("stop_id", "stop_lat", "stop_lon"),
        ["stop_id"],
        "left",
    )
    return apply_by_group(located, ["trip_id"], _measure_trips)


def _measure_trips(located: DataFrame) -> DataFrame:
    sort_key = f"bigint(stop_sequence) * {_CLOCK_RANGE} + {parse_clock_seconds('arrival_time')}"
    trip_keys = ["trip_id", *block_key(located)]
    visit_keys = [*trip_keys, "stop_sequence", "stop_id", "stop_lat", "stop_lon"]
    position = "if(stop_lat IS NULL, NULL, struct(stop_lat AS lat, stop_lon AS lon))"
    visits = summarize(
        located, visit_keys, first=f"min({sort_key})", last=f"max({sort_key})"
    ).selectExpr(
        "*",
        f"{stretch('stop_sequence')} AS stretch",
        f"{position} AS entry",
        f"{position} AS exit",
        "0D AS metres",
    )
    segments = _merge_segments(
        visits, [*trip_keys, "stretch"], ["stop_sequence", "stop_id"]
    )
    return _merge_segments(segments, trip_keys, ["stretch"]).selectExpr(
        "trip_id",
        f"pmod(first, {_CLOCK_RANGE}) AS start_s",
        f"pmod(last, {_CLOCK_RANGE}) AS end_s",
        "metres / 1000 AS km",
    )


def _merge_segments(
    segments: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Merge trip segments, each with ``entry``, ``exit`` and ``metres``, into one segment per key."""
    window = over(keys, ["entry IS NULL", *order_by])
    with_neighbours = segments.selectExpr(
        "*", f"lag(exit) {window} AS before", f"lead(entry) {window} AS after"
    )
    return summarize(
        with_neighbours,
        keys,
        first="min(first)",
        last="max(last)",
        entry="max(if(before IS NULL, entry, NULL))",
        exit="max(if(after IS NULL, exit, NULL))",
        metres=f"sum(metres + coalesce({distance_m('before.lat', 'before.lon', 'entry.lat', 'entry.lon')}, 0))",
    )


def compute_operating_effort(
    trips: DataFrame, stop_times: DataFrame, stops: DataFrame
) -> DataFrame:
    """Compute ``n_trips``, ``vehicle_hours``, ``vehicle_km`` and ``peak_vehicles`` per version, service day and route.

    Rows with a null ``route_id`` hold the network totals. A trip runs from its first valid time to its last, and has
    zero duration unless the last is later. Start and end events are pre-aggregated per second before the running sum,
    so a window partition has at most one row per second, even for the whole network.
    """
    staged_stop_times = stage_in_blocks(
        stop_times.select("trip_id", "arrival_time", "stop_id", "stop_sequence")
    )
    sampled = lookup_join(
        staged_stop_times, trips.select("trip_id"), ["trip_id"], "semi"
    )
    runs = lookup_join(
        _compute_trip_runs(sampled, stops), trips, ["trip_id"], hot_keys=False
    ).selectExpr(
        "* EXCEPT (route_id)",
        "int((end_s > start_s) IS TRUE) AS moves",
        "explode(array(route_id, NULL)) AS route_id",
    )
    events = runs.selectExpr(
        *LABEL_COLUMNS,
        "route_id",
        "stack(2, start_s, moves, 1, km, end_s, -moves, 0, 0D) AS (second, change, trips, km)",
    )
    group_keys = [*LABEL_COLUMNS, "route_id"]
    per_second = summarize(
        events,
        [*group_keys, "second"],
        change="sum(change)",
        trips="sum(trips)",
        km="sum(km)",
    )
    return summarize(
        per_second.selectExpr(
            "*", f"sum(change) {over(group_keys, ['second'])} AS running"
        ),
        group_keys,
        n_trips="sum(trips)",
        vehicle_hours="coalesce(sum(-change * second), 0) / 3600",
        vehicle_km="sum(km)",
        peak_vehicles="max(running)",
    )
