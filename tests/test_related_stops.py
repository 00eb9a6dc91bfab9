"""Test ranking related stops for all stations in a single query."""

from routeshift.operators import journeys
from routeshift.queries.catalog import definition_sql
from routeshift.queries.lookups import related_stops_ranked
from routeshift.session import temporary_settings
from tests.support import NO_BROADCAST, assert_matches_sql, final_plan


def test_unskewed_station_pairs_are_shuffled_once(spark, odd_dir):
    with temporary_settings(spark, NO_BROADCAST):
        assert (
            final_plan(related_stops_ranked(spark, odd_dir)).count(
                "hashpartitioning(focus_stop_code"
            )
            == 1
        )


def test_skewed_stations_are_repartitioned_and_match_reference_ranking(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(journeys, "PAIRS_PER_STATION", 30)
    ranked_df = related_stops_ranked(spark, odd_dir)
    assert final_plan(ranked_df).count("hashpartitioning(focus_stop_code") > 1
    assert assert_matches_sql(
        ranked_df, odd_dir, definition_sql("related_stops_ranked")
    )
