"""Test count, ranking and search queries on the small-town feed against hand-computed results."""

import pytest

from routeshift.queries import audits
from routeshift.queries.catalog import all_queries
from tests.support import assert_same_rows, write_tables
from tests.test_small_town import STOP_TIME_ROWS, STOP_SPACING_KM, TABLES

QUERY_OPTIONS = {"frequency_pivot": {"windows": ["peak_morning"]}}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), **TABLES)


def test_restore_stop_times_deduplicates_and_labels_source_version(spark, town):
    def infer_source(trip: str) -> str | None:
        return (
            "revised" if trip.endswith("-1") else "legacy" if trip.islower() else None
        )

    expected = [
        (trip, stop, infer_source(trip)) for trip, _, _, stop, _ in STOP_TIME_ROWS
    ] + [("A", "h", None)]
    assert_same_rows(
        all_queries()["restore_stop_times"](spark, town).select(
            "trip_id", "stop_id", "source"
        ),
        expected,
    )


def test_lost_station_alternatives_returns_nearest_served_station(spark, tmp_path):
    stops = [
        (*stop[:3], 45.025, 7.0) if stop[0] == "p" else stop for stop in TABLES["stops"]
    ]
    feed_dir = write_tables(tmp_path, **TABLES | {"stops": stops})
    alternatives_df = all_queries()["lost_station_alternatives"](spark, feed_dir)
    assert_same_rows(
        alternatives_df,
        [("weekday", "O", "P", 500 * STOP_SPACING_KM), ("weekday", "Q", None, None)],
    )


def test_suggests_stop_codes_and_detects_collisions(spark, tmp_path):
    stops = [
        ("u", None, "ELM / OAK", 45.0, 7.0),
        ("1", "A", "ELM / OAK", 45.01, 7.0),
        ("2", "B", "OAK / ELM"),
    ]
    stops += [
        ("3", "A", "POND", 45.0005, 7.0),
        ("4", "C", "FAR", 45.002, 7.0),
        ("5", "C", "FAR", 45.004, 7.0),
    ]
    feed_dir = write_tables(tmp_path, stops=stops)
    expected = [
        ("1", "A", True, False, False, 1000 * STOP_SPACING_KM),
        ("2", "B", False, True, False, None),
    ]
    expected += [("3", "A", False, False, True, 50 * STOP_SPACING_KM)]
    assert_same_rows(
        audits.suggest_stop_codes(spark, feed_dir).drop("stop_id"), expected
    )
    assert_same_rows(
        audits.stop_code_collisions(spark, feed_dir),
        [("A", 2, 2, 950 * STOP_SPACING_KM)],
    )
