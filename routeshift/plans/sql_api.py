"""SQL interface to the model: six views and eight table functions.

::

    SELECT * FROM journeys_for_stop('1042', n_stops => 5) ORDER BY trip_id, stop_sequence;
    SELECT source, sum(n_stops) FROM route_trip_details(12) GROUP BY source;
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routeshift.functions.literals import literal
from routeshift.operators import journeys, lookups, trips
from routeshift.plans.model import Model
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import stage_for_size_estimate, union_all

DEFAULT_N_STOPS = 3


class TableFunction(NamedTuple):
    """Definition of a SQL table function that filters the view ``all_NAME``.

    Attributes:
        parameters: The SQL parameter list.
        condition: The filter predicate, where ``rows`` is the view's alias and ``NAME.x`` is a parameter.
        column: The column matched against the first argument, if that argument is an ID.
    """

    parameters: str
    condition: str
    column: str | None = None


def _make_column_filter(function_name: str, column: str) -> TableFunction:
    return TableFunction(
        f"{column} STRING", f"rows.{column} = {function_name}.{column}", column
    )


TABLE_FUNCTIONS = {
    "search_stops": TableFunction(
        "pattern STRING",
        r"rows.stop_name LIKE replace(search_stops.pattern, '\\', '\\\\')",
    ),
    "stop_times_for_stop": _make_column_filter("stop_times_for_stop", "stop_id"),
    "trips_for_stop": _make_column_filter("trips_for_stop", "focus_stop_id"),
    "journeys_for_stop": TableFunction(
        f"focus_stop_id STRING, n_stops INT DEFAULT {DEFAULT_N_STOPS}",
        "rows.focus_stop_id = journeys_for_stop.focus_stop_id AND rows.stop_sequence <= journeys_for_stop.n_stops",
        "focus_stop_id",
    ),
    "route_trip_details": _make_column_filter("route_trip_details", "route_id"),
    "trip_stop_details": _make_column_filter("trip_stop_details", "trip_id"),
    "related_stops": _make_column_filter("related_stops", "focus_stop_code"),
    "related_stops_ranked": _make_column_filter(
        "related_stops_ranked", "focus_stop_code"
    ),
}


def register_sql(model: Model) -> None:
    """Create or replace the views and table functions in the model's session.

    Each function filters the query plan of a Python operator, which keeps the SQL and Python APIs consistent.
    Spark pushes the predicate down to the scans. Registration reads no data.
    """
    feed = model.feed
    related_platforms = journeys.find_related_platforms(model.arrivals, model.stops)
    base_views = {
        "search_stops": feed.stops,
        "stop_times_for_stop": feed.stop_times,
        "trips_for_stop": lookups.trips_for_stop(feed.trips, feed.stop_times, None),
        "journeys_for_stop": lookups.journeys_for_stop(
            feed.stop_times, feed.stops, None, n_stops=None
        ),
        "route_trip_details": trips.route_timetable(model.trips, feed.stop_times),
        "trip_stop_details": lookups.trip_stop_details(
            model.arrivals, model.stops, model.stop_versions
        ),
        "related_stops": journeys.name_related_stops(related_platforms, model.stops),
        "related_stops_ranked": journeys.rank_related_stops(
            related_platforms, model.stop_versions
        ),
    }
    for name, df in model.tables.items():
        df.createOrReplaceTempView(name)
    for name, function in TABLE_FUNCTIONS.items():
        base_views[name].createOrReplaceTempView(f"all_{name}")
        model.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}({function.parameters}) RETURNS TABLE
                RETURN SELECT * FROM all_{name} AS rows WHERE {function.condition}"""
        )


def find_heaviest_arguments(model: Model, platforms: DataFrame) -> dict[str, str]:
    """Find the ID that returns the most rows for each function that takes one. Stop IDs come from ``platforms``.

    Uses the bulk operators because all IDs are evaluated at once.
    """
    model = model.in_bulk()
    platforms = stage_for_size_estimate(platforms.select("stop_id"))
    feed = model.feed
    calls = model.journey_calls(["source"])
    results = {
        "stop_times_for_stop": lookups.stop_times_for_stop(model.calls, platforms),
        "trips_for_stop": lookups.trips_for_stop(feed.trips, model.calls, platforms),
        "journeys_for_stop": lookups.journeys_for_stop(
            feed.stop_times, feed.stops, platforms, DEFAULT_N_STOPS
        ),
        "route_trip_details": trips.trip_stats(model.trips, feed.stop_times),
        "trip_stop_details": lookups.trip_stop_details(
            model.arrivals, model.stops, model.stop_versions
        ),
        "related_stops": journeys.related_stops(calls, model.stops),
        "related_stops_ranked": journeys.related_stops_ranked(
            calls, model.stop_versions
        ),
    }
    argument_dfs = (
        df.selectExpr(
            f"{literal(name)} AS name", f"{TABLE_FUNCTIONS[name].column} AS argument"
        )
        for name, df in results.items()
    )
    row_counts = summarize(union_all(argument_dfs), ["name", "argument"], n="count(*)")
    return {
        row.name: row.argument
        for row in first_per_group(row_counts, ["name"], ["-n", "argument"]).collect()
    }


def count_lookup_rows(spark: SparkSession, arguments: dict[str, str]) -> DataFrame:
    """Call each table function once from SQL and count its rows. Missing arguments default to null."""
    literals = {
        name: literal(arguments[name]) if name in arguments else "string(NULL)"
        for name in TABLE_FUNCTIONS
    }
    queries = (
        f"SELECT '{name}' AS lookup_name, {value} AS argument, count(*) AS n_rows FROM {name}({value})"
        for name, value in literals.items()
    )
    return spark.sql(" UNION ALL ".join(queries))
