"""Drill-down queries for investigating a stop, trip or route.

``focus`` selects the platforms: a single ``stop_id``, a DataFrame with a ``stop_id`` column, or ``None`` for a
plan over all platforms that the caller filters afterwards.
"""

from pyspark.sql import DataFrame

from routeshift.functions.literals import literal
from routeshift.operators.arrivals import MODEL_COLUMNS, with_stop_code
from routeshift.primitives.blocks import BLOCK_COLUMN, block_key, stage_in_blocks
from routeshift.primitives.groups import dense_rank_integers
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.skew import pair_join

Focus = str | DataFrame | None


def _like_sql(column: str, pattern: str) -> str:
    """Build a case-sensitive ``LIKE`` predicate in which only ``%`` and ``_`` are special characters."""
    escaped_pattern = pattern.replace("\\", "\\\\")
    return f"{column} LIKE {literal(escaped_pattern)}"


def search_stops(stops: DataFrame, pattern: str) -> DataFrame:
    """Return stops whose full name matches a ``LIKE`` pattern."""
    return stops.filter(_like_sql("stop_name", pattern))


def search_trips(trips: DataFrame, route_pattern: str) -> DataFrame:
    """Return trips whose full raw route id matches a ``LIKE`` pattern."""
    return trips.filter(_like_sql("route_id", route_pattern))


def stop_times_for_stop(stop_times: DataFrame, focus: Focus) -> DataFrame:
    """Return all calls at the focus platforms."""
    if focus is None:
        return stop_times
    if isinstance(focus, str):
        return stop_times.filter(f"stop_id = {literal(focus)}")
    return lookup_join(stop_times, focus.select("stop_id"), ["stop_id"], "semi")


def _find_focus_visits(stop_times: DataFrame, focus: Focus) -> DataFrame:
    calls = stage_in_blocks(
        stop_times.select("stop_id", "trip_id", *block_key(stop_times))
    )
    visits = (
        stop_times_for_stop(calls, focus)
        .selectExpr("stop_id AS focus_stop_id", "trip_id")
        .distinct()
    )
    return stage_for_size_estimate(visits) if isinstance(focus, DataFrame) else visits


def _join_focus_visits(df: DataFrame, stop_times: DataFrame, focus: Focus) -> DataFrame:
    """Join each row to every focus platform its trip calls at, adding ``focus_stop_id``."""
    # The join is many-to-many only for a DataFrame of platforms; an all-platform plan is later filtered to one.
    join_fn = pair_join if isinstance(focus, DataFrame) else lookup_join
    joined = join_fn(df, _find_focus_visits(stop_times, focus), ["trip_id"])
    return joined.selectExpr("focus_stop_id", "* EXCEPT (focus_stop_id)")


def trips_for_stop(trips: DataFrame, stop_times: DataFrame, focus: Focus) -> DataFrame:
    """Return the trips that call at each focus platform."""
    return _join_focus_visits(trips, stop_times, focus)


def journeys_for_stop(
    stop_times: DataFrame, stops: DataFrame, focus: Focus, n_stops: int | None = 3
) -> DataFrame:
    """Return the calls, with stop names, of the trips serving each focus platform.

    Only calls with ``stop_sequence <= n_stops`` are included, unless ``n_stops`` is ``None``.
    """
    calls = (
        stop_times
        if n_stops is None
        else stop_times.filter(f"stop_sequence <= {n_stops:d}")
    )
    return lookup_join(
        _join_focus_visits(calls, stop_times, focus),
        stops.select("stop_id", "stop_name"),
        ["stop_id"],
        "left",
    )


def journey_segment(
    stop_times: DataFrame, focus: Focus, after: int, before: int
) -> DataFrame:
    """Return the calls with ``after < stop_sequence < before`` on the trips serving each focus platform."""
    return _join_focus_visits(
        stop_times.filter(f"stop_sequence > {after:d} AND stop_sequence < {before:d}"),
        stop_times,
        focus,
    )


def trip_stop_details(
    arrivals: DataFrame, stops: DataFrame, stop_versions: DataFrame
) -> DataFrame:
    """Inner-join arrivals to their version's stop list, adding ``stop_name`` and a dense-ranked ``call_order``."""
    platforms = with_stop_code(
        stop_versions.select("source", "stop_id", "stop_name"), stops
    )
    with_names = lookup_join(arrivals, platforms, ["stop_id", "source"])
    calls = with_names.selectExpr(*MODEL_COLUMNS, "stop_name", *block_key(arrivals))
    return dense_rank_integers(
        calls, ["trip_id", "source"], "stop_sequence", "call_order"
    ).drop(BLOCK_COLUMN)
