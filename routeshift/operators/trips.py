"""Select the sampled trips and compute per-trip statistics."""

from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.clock import parse_clock_seconds, format_clock_time
from routeshift.functions.literals import is_in, literal
from routeshift.primitives.groups import (
    count_preceding_rows,
    number_rows,
    over,
    summarize,
)
from routeshift.primitives.joins import lookup_join

LABEL_COLUMNS = ("source", "service_id")


def select_trips(
    trips: DataFrame,
    services: DataFrame,
    forced_trips: DataFrame,
    study: Study,
    extra_routes: DataFrame | None = None,
) -> DataFrame:
    """Return the trips of sampled services and the manually listed trips of forced routes, with their ``labels``.

    Forced routes are those configured in the study, in both versions, plus the exact route ids in ``extra_routes``.
    """
    listed_trips = forced_trips.selectExpr(
        "representative_trip_id AS trip_id", "true AS listed"
    ).distinct()
    is_forced = is_in(
        "route_id",
        [
            route + marker
            for route in study.forced_routes
            for marker in ("", study.new_marker)
        ],
    )
    labelled_trips = lookup_join(trips, services, ["service_id"], "left")
    if extra_routes is not None:
        added_routes = extra_routes.selectExpr("route_id", "true AS added").distinct()
        labelled_trips = lookup_join(labelled_trips, added_routes, ["route_id"], "left")
        is_forced = f"{is_forced} OR added"
    candidates = labelled_trips.filter(f"labels IS NOT NULL OR {is_forced}")
    flagged_trips = lookup_join(
        candidates, listed_trips, ["trip_id"], "left", hot_keys=False
    )
    return label_forced_trips(
        flagged_trips.filter("labels IS NOT NULL OR listed").drop("listed", "added"),
        study,
    )


def label_forced_trips(trips: DataFrame, study: Study) -> DataFrame:
    """Fill null ``labels`` with the forced day and the version inferred from the service id."""
    is_new = f"contains(service_id, {literal(study.new_marker)})"
    source_expr = (
        f"if({is_new}, {literal(study.new_source)}, {literal(study.old_source)})"
    )
    forced_labels_expr = f"array(struct({source_expr} AS source, {literal(study.forced_day)} AS day_of_week))"
    return trips.selectExpr(
        "* EXCEPT (labels)", f"coalesce(labels, {forced_labels_expr}) AS labels"
    )


def explode_trip_labels(
    selected_trips: DataFrame, least_only: bool = False
) -> DataFrame:
    """Return one row per selected trip and label, or only each trip's minimum label if ``least_only`` is set.

    In the result, ``service_id`` is the service day and ``service_id_original`` is the feed's service id.
    """
    return selected_trips.selectExpr(
        "*", f"{'array_min' if least_only else 'explode'}(labels) AS label"
    ).selectExpr(
        "route_id",
        "label.day_of_week AS service_id",
        "trip_id",
        "trip_headsign",
        "direction_id",
        "label.source AS source",
        "service_id AS service_id_original",
    )


def trip_stats(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return trips that have calls, with the call count ``n_stops`` and the earliest valid time ``trip_start``."""
    call_stats = summarize(
        stop_times,
        ["trip_id"],
        n_stops="count(*)",
        start_s=f"min({parse_clock_seconds('arrival_time')})",
    )
    return lookup_join(call_stats, trips, ["trip_id"], hot_keys=False).selectExpr(
        *trips.columns, "n_stops", f"{format_clock_time('start_s')} AS trip_start"
    )


def trip_stop_counts(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return trips that have calls, with the call count ``n_stops``. No time columns are read."""
    return trip_stats(trips, stop_times).drop("trip_start")


def order_route_trips(timed_trips: DataFrame) -> DataFrame:
    """Add ``trip_order``, the row number within each raw route ordered by version, service day and ``trip_start``."""
    return number_rows(
        timed_trips,
        ["route_id"],
        [*LABEL_COLUMNS, "trip_start", "trip_id"],
        "trip_order",
    )


def route_timetable(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute :func:`order_route_trips` of :func:`trip_stats` with a plan optimized for filtering to a few routes.

    Nothing is staged, and calls are joined to trips before they are counted, so a filter on ``route_id`` is pushed
    down below every aggregation. Only trips that start in the same second share a window partition.
    """
    calls = lookup_join(
        stop_times.select("trip_id", "arrival_time"), trips, ["trip_id"]
    )
    stats = summarize(
        calls,
        trips.columns,
        n_stops="count(*)",
        start_s=f"min({parse_clock_seconds('arrival_time')})",
    )
    timed_trips = stats.selectExpr(
        "* EXCEPT (start_s)", f"{format_clock_time('start_s')} AS trip_start"
    )
    order_columns = [*LABEL_COLUMNS, "trip_start"]
    return count_preceding_rows(
        timed_trips, ["route_id"], order_columns, "n_earlier", growth=None
    ).selectExpr(
        *timed_trips.columns,
        f"int(n_earlier + row_number() {over(['route_id', *order_columns], ['trip_id'])}) AS trip_order",
    )


def find_duplicate_trips(timed_trips: DataFrame) -> DataFrame:
    """Return groups of sampled trips that share version, service day, raw route, direction and ``trip_start``."""
    return summarize(
        timed_trips.filter("trip_start IS NOT NULL"),
        [*LABEL_COLUMNS, "route_id", "direction_id", "trip_start"],
        n_trips="count(*)",
        n_services="bigint(size(collect_set(service_id_original)))",
        trip_ids="sort_array(collect_list(trip_id))",
    ).filter("n_trips > 1")


def service_volume(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Count sampled trips and arrivals per version and service day."""
    trips_and_arrivals = trips.selectExpr(
        *LABEL_COLUMNS, "true AS is_trip"
    ).unionByName(arrivals.selectExpr(*LABEL_COLUMNS, "false AS is_trip"))
    return summarize(
        trips_and_arrivals,
        LABEL_COLUMNS,
        n_trips="count_if(is_trip)",
        n_stop_times="count_if(NOT is_trip)",
    )
