"""Graph analysis of the network: connected components and shortest paths from the hub.

``calls`` is the output of :func:`routeshift.operators.journeys.journey_calls` keyed by version and service day.
It is read in every iteration, so it should be a stored or staged table.
"""

from pyspark.sql import DataFrame

from routeshift.functions.literals import literal
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.blocks import stage_in_blocks
from routeshift.primitives.graphs import connected_components, compute_min_costs
from routeshift.primitives.groups import PRECEDING_ROWS_FRAME, over, stretch, summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.skew import pair_join
from routeshift.workspace import stage

_JOURNEY_KEY = ("trip_id", *LABEL_COLUMNS)
_STATION_KEY = (*LABEL_COLUMNS, "stop_code")


def find_busiest_station(df: DataFrame, count_col: str) -> DataFrame:
    """Return the non-null ``stop_code`` with the highest ``count_col`` total, if any; ties go to the lowest code."""
    totals = summarize(
        df.filter("stop_code IS NOT NULL"), ["stop_code"], negated=f"-sum({count_col})"
    )
    return totals.orderBy("negated", "stop_code").limit(1).select("stop_code")


def network_components(calls: DataFrame) -> DataFrame:
    """Label each station with its connected component's lowest code and size, per version and service day."""
    anchors = summarize(calls, _JOURNEY_KEY, anchor="min(stop_code)")
    edges = lookup_join(calls, anchors, _JOURNEY_KEY).selectExpr(
        *LABEL_COLUMNS, "stop_code AS a", "anchor AS b"
    )
    components = connected_components(edges, LABEL_COLUMNS).withColumnRenamed(
        "node", "stop_code"
    )
    sizes = summarize(components, [*LABEL_COLUMNS, "component"], size="count(*)")
    with_sizes = lookup_join(components, sizes, [*LABEL_COLUMNS, "component"])
    return lookup_join(
        calls.select(*_STATION_KEY).distinct(), with_sizes, _STATION_KEY, "left"
    ).selectExpr(
        *_STATION_KEY,
        "coalesce(component, stop_code) AS component_code",
        "coalesce(size, 1) AS n_stations",
    )


def _init_costs(stations: DataFrame, origins: DataFrame, cost: int) -> DataFrame:
    return lookup_join(
        stations,
        origins.selectExpr("stop_code", f"{cost} AS cost"),
        ["stop_code"],
        "left",
    )


def compute_min_rides(calls: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute the minimum number of rides from ``origins`` to each station; null if it is unreachable."""

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardable = lookup_join(calls, frontier, _STATION_KEY)
        boardings = summarize(
            boardable, _JOURNEY_KEY, boarded="min(stop_sequence)", cost="min(cost) + 1"
        )
        return lookup_join(
            calls,
            stage_for_size_estimate(boardings),
            _JOURNEY_KEY,
            where="stop_sequence > boarded",
        )

    return compute_min_costs(
        _init_costs(calls, origins, 0), _STATION_KEY, expand_frontier
    ).withColumnRenamed("cost", "n_rides")


def earliest_arrivals(
    arrivals: DataFrame, origins: DataFrame, day: str, start_s: int
) -> DataFrame:
    """Compute the earliest arrival time, in seconds, from ``origins`` to each station, per version.

    Each iteration adds one ride, as in the RAPTOR algorithm of Delling, Pajor and Werneck (2012), but does not
    assume that times increase along a trip. ``arrivals`` must include ``stop_code`` and ``arrival_s``.
    """
    station_key = ("source", "stop_code")
    trip_key = ("source", "trip_id")
    valid_arrivals = arrivals.filter(
        f"service_id = {literal(day)} AND stop_code IS NOT NULL AND arrival_s IS NOT NULL"
    )
    calls = stage(
        valid_arrivals.select(*trip_key, "stop_sequence", "stop_code", "arrival_s"),
        "timed-calls",
    )
    later_calls = calls.filter(f"arrival_s >= {start_s}")
    departures = stage_in_blocks(later_calls)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        # Board a call only in the iteration in which it first becomes reachable.
        newly_reachable_sql = (
            "arrival_s >= cost AND (previous_cost IS NULL OR arrival_s < previous_cost)"
        )
        boardable = lookup_join(
            departures, frontier, station_key, where=newly_reachable_sql
        )
        boardings = summarize(
            boardable, [*trip_key, "stop_sequence"], boarded_s="min(arrival_s)"
        )
        # A boarding is dominated unless it is earlier than all preceding ones on its trip. Pruning within
        # stop_sequence ranges bounds the window partition size and at worst keeps a few redundant boardings.
        preceding_window = over(
            [*trip_key, stretch("stop_sequence")],
            ["stop_sequence"],
            PRECEDING_ROWS_FRAME,
        )
        non_dominated = boardings.selectExpr(
            *trip_key,
            "stop_sequence AS boarded",
            "boarded_s",
            f"min(boarded_s) {preceding_window} <= boarded_s AS dominated",
        ).filter("dominated IS NOT TRUE")
        after_boarding_sql = "stop_sequence > boarded AND arrival_s >= boarded_s"
        reached = pair_join(
            later_calls,
            stage_for_size_estimate(non_dominated),
            trip_key,
            where=after_boarding_sql,
        )
        return reached.withColumnRenamed("arrival_s", "cost")

    stations = calls.select(*station_key).distinct()
    return compute_min_costs(
        _init_costs(stations, origins, start_s), station_key, expand_frontier
    ).withColumnRenamed("cost", "earliest_s")
