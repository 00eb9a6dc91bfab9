"""Test the SQL views and table-valued functions."""

import pytest

from routeshift import Model, register_sql
from routeshift.queries import lookups
from routeshift.queries.catalog import definition_sql
from routeshift.session import temporary_settings
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    final_plan,
    recorded_jobs,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def model(spark, odd_dir) -> Model:
    registered_model = Model.from_folder(spark, odd_dir)
    register_sql(registered_model)
    return registered_model


@pytest.mark.parametrize(
    ("call", "options"),
    [
        ("search_stops('%OAK_')", {"pattern": "%OAK_"}),
        ("stop_times_for_stop('ghost')", {"stop_id": "ghost"}),
        ("trips_for_stop(focus_stop_id => 'farm')", {"stop_id": "farm"}),
        ("journeys_for_stop('ghost')", {"stop_id": "ghost", "n_stops": 3}),
        (
            "journeys_for_stop('ghost', n_stops => 5)",
            {"stop_id": "ghost", "n_stops": 5},
        ),
        ("route_trip_details(7)", {"route_id": "7"}),
        ("related_stops('C9')", {"stop_code": "C9"}),
        ("related_stops_ranked('C9')", {"stop_code": "C9"}),
    ],
)
def test_sql_lookups_match_python_api(spark, odd_dir, call, options):
    rows = spark.sql(f"SELECT * FROM {call}").collect()
    assert rows
    assert_same_rows(
        rows, getattr(lookups, call.split("(")[0])(spark, odd_dir, **options)
    )


@pytest.mark.parametrize(
    "name", ["route_trip_details", "related_stops", "related_stops_ranked"]
)
def test_lookup_views_match_reference_sql_for_all_ids(spark, odd_dir, name):
    assert (
        assert_matches_sql(spark.table(f"all_{name}"), odd_dir, definition_sql(name))
        > 0
    )


def test_trip_stop_details_is_sorted_and_pushes_down_trip_id_filter(spark, odd_dir):
    trip_id = spark.sql("SELECT mode(trip_id, true) FROM stop_times").first()[0]
    stop_times = lookups.trip_stop_details(spark, odd_dir, trip_id=trip_id).collect()
    assert [row.call_order for row in stop_times] == sorted(
        row.call_order for row in stop_times
    )
    sql_df = spark.sql("SELECT * FROM trip_stop_details(:trip)", args={"trip": trip_id})
    assert_same_rows(sql_df, stop_times)
    assert f"EqualTo(trip_id,{trip_id})" in final_plan(sql_df)


def test_registering_and_planning_lookups_triggers_no_jobs(spark, odd_dir):
    with recorded_jobs(spark) as jobs, temporary_settings(spark, NO_BROADCAST):
        register_sql(Model.from_folder(spark, odd_dir))
        lookups.route_trip_details(spark, odd_dir, route_id="7")
        lookups.related_stops(spark, odd_dir, stop_code="C9")
        lookups.related_stops_ranked(spark, odd_dir, stop_code="C9")
    assert jobs == []


@pytest.mark.parametrize(
    "name", ["route_trip_details", "related_stops", "related_stops_ranked"]
)
def test_lookup_filter_is_pushed_below_stop_time_aggregates_and_windows(spark, name):
    nodes = [
        spark.sql(f"SELECT * FROM {name}('needle')")
        ._jdf.queryExecution()
        .optimizedPlan()
    ]
    stop_time_plans = []
    while nodes:
        node = nodes.pop()
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
        if (
            node.nodeName() in ("Aggregate", "Window")
            and "stop_sequence" in node.toString()
        ):
            stop_time_plans.append(node.toString())
    assert stop_time_plans and all("needle" in subtree for subtree in stop_time_plans)


def test_lookups_compose_with_pivots_and_views(spark, model):
    pivoted_df = spark.sql(
        """SELECT * FROM (SELECT service_id, source, n_stops FROM route_trip_details('10'))
           PIVOT (sum(n_stops) FOR source IN ('legacy', 'revised'))"""
    )
    stop_times_df = model.trips.filter("route_id = '10'").join(
        model.feed.stop_times, "trip_id"
    )
    assert_same_rows(
        pivoted_df,
        stop_times_df.groupBy("service_id")
        .pivot("source", ["legacy", "revised"])
        .count(),
    )
    assert all(
        spark.table(name).columns == df.columns for name, df in model.tables.items()
    )


def test_heaviest_journey_argument_is_selected_using_default_n_stops(spark, tmp_path):
    stop_times = [("long", None, None, "1", sequence) for sequence in range(3, 9)]
    stop_times += [("short", None, None, "2", sequence) for sequence in (1, 2)]
    feed_dir = write_tables(tmp_path, stops=[("1",), ("2",)], stop_times=stop_times)
    counts_df = lookups.sql_lookups(spark.newSession(), feed_dir).filter(
        "lookup_name = 'journeys_for_stop'"
    )
    assert_same_rows(counts_df, [("journeys_for_stop", "2", 2)])
