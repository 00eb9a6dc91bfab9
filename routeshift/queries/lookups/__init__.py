"""Drill-down queries that return results for a given id, or for all candidates if the id is omitted."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.functions.literals import literal
from routeshift.operators import journeys, lookups, trips
from routeshift.operators.audits import uncoded_stops
from routeshift.plans import sql_api
from routeshift.plans.model import Model
from routeshift.sources.feed import Feed

EXAMPLE_NAME_PATTERN = "MILL / %"
EXAMPLE_ROUTE_PATTERN = "305%"


def _resolve_focus(feed: Feed, stop_id: str | None) -> lookups.Focus:
    """Return ``stop_id`` if given, otherwise all uncoded stops in the raw feed, since those need triage."""
    return uncoded_stops(feed.stops) if stop_id is None else stop_id


def _apply_optional_filter(
    rows: DataFrame, column: str, value: str | None, *order_by: str
) -> DataFrame:
    return (
        rows
        if value is None
        else rows.filter(f"{column} = {literal(value)}").orderBy(*order_by)
    )


def search_stops(
    spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_NAME_PATTERN
) -> DataFrame:
    """Return stops whose name matches a ``LIKE`` pattern."""
    return lookups.search_stops(Feed.from_folder(spark, data_dir).stops, pattern)


def search_trips(
    spark: SparkSession, data_dir: str, pattern: str = EXAMPLE_ROUTE_PATTERN
) -> DataFrame:
    """Return trips whose route id matches a ``LIKE`` pattern, which can also match suffixed route variants."""
    return lookups.search_trips(Feed.from_folder(spark, data_dir).trips, pattern)


def stop_times_for_stop(
    spark: SparkSession, data_dir: str, stop_id: str | None = None
) -> DataFrame:
    """Return all stop times at a platform (default: all uncoded platforms)."""
    feed = Feed.from_folder(spark, data_dir)
    return lookups.stop_times_for_stop(feed.stop_times, _resolve_focus(feed, stop_id))


def trips_for_stop(
    spark: SparkSession, data_dir: str, stop_id: str | None = None
) -> DataFrame:
    """Return the trips serving a platform (default: all uncoded platforms)."""
    feed = Feed.from_folder(spark, data_dir)
    return lookups.trips_for_stop(
        feed.trips, feed.stop_times, _resolve_focus(feed, stop_id)
    )


def journeys_for_stop(
    spark: SparkSession, data_dir: str, stop_id: str | None = None, n_stops: int = 3
) -> DataFrame:
    """Return the first stops, with names, of each trip serving a platform (default: all uncoded platforms)."""
    feed = Feed.from_folder(spark, data_dir)
    return lookups.journeys_for_stop(
        feed.stop_times, feed.stops, _resolve_focus(feed, stop_id), n_stops
    )


def journey_segment(
    spark: SparkSession,
    data_dir: str,
    stop_id: str | None = None,
    after: int = 60,
    before: int = 66,
) -> DataFrame:
    """Return a mid-route segment of each trip serving a platform (default: all uncoded platforms)."""
    feed = Feed.from_folder(spark, data_dir)
    return lookups.journey_segment(
        feed.stop_times, _resolve_focus(feed, stop_id), after, before
    )


def route_trip_details(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    route_id: str | None = None,
) -> DataFrame:
    """Return each route's sampled trips, numbered in timetable order, with stop time counts and start times."""
    model = Model.from_folder(spark, data_dir, study)
    if route_id is None:
        return trips.order_route_trips(
            trips.trip_stats(model.trips, model.feed.stop_times)
        )
    return _apply_optional_filter(
        trips.route_timetable(model.trips, model.feed.stop_times),
        "route_id",
        route_id,
        "trip_order",
    )


def trip_stop_details(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    trip_id: str | None = None,
) -> DataFrame:
    """Return each sampled trip's stop times, numbered in order, with stop names from its schedule version."""
    model = Model.from_folder(spark, data_dir, study)
    if trip_id is None:
        model = model.in_bulk()
    stop_times_df = lookups.trip_stop_details(
        model.arrivals, model.stops, model.stop_versions
    )
    return _apply_optional_filter(stop_times_df, "trip_id", trip_id, "call_order")


def related_stops(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    stop_code: str | None = None,
) -> DataFrame:
    """For each station, return the other stations that share a trip with it."""
    model = Model.from_folder(spark, data_dir, study)
    if stop_code is None:
        return journeys.related_stops(model.journey_calls(["source"]), model.stops)
    related_df = journeys.name_related_stops(
        journeys.find_related_platforms(model.arrivals, model.stops), model.stops
    )
    return _apply_optional_filter(related_df, "focus_stop_code", stop_code, "stop_code")


def related_stops_ranked(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    stop_code: str | None = None,
) -> DataFrame:
    """For each station and version, rank the other stops on its trips by how often those trips serve them."""
    model = Model.from_folder(spark, data_dir, study)
    if stop_code is None:
        model = model.in_bulk()
        return journeys.related_stops_ranked(
            model.journey_calls(["source"]), model.stop_versions
        )
    ranked_df = journeys.rank_related_stops(
        journeys.find_related_platforms(model.arrivals, model.stops),
        model.stop_versions,
    )
    return _apply_optional_filter(
        ranked_df, "focus_stop_code", stop_code, "source", "visit_rank", "stop_code"
    )


def sql_lookups(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    pattern: str = EXAMPLE_NAME_PATTERN,
) -> DataFrame:
    """Register the SQL interface, call each table function with its worst-case argument, and count the rows.

    This smoke-tests all eight functions against a feed and shows how large their result sets can get.
    """
    model = Model.from_folder(spark, data_dir, study)
    sql_api.register_sql(model)
    arguments = sql_api.find_heaviest_arguments(model, uncoded_stops(model.feed.stops))
    return sql_api.count_lookup_rows(spark, {**arguments, "search_stops": pattern})
