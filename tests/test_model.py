"""Tests for the model's business rules against hand-computed expected values."""

from datetime import date

from routeshift import DEFAULT_STUDY, Feed, Model, Study
from routeshift.operators import audits, frequency, lookups, reconcile, stations
from routeshift.queries import stop_lists
from tests.support import assert_same_rows, make_df, write_tables

ACTIVE_FIX_VERSION = DEFAULT_STUDY.fix_version
EXACT_CALENDAR_STUDY = Study(calendar_mode="exact")
WEEKDAY_SERVICE = ("W", 1, 1, 1, 1, 1, 0, 0, "20250301", "20250426")
DAILY_SERVICE = ("D", 1, 1, 1, 1, 1, 1, 1, "20250301", "20250628")


def make_model(spark, study: Study = DEFAULT_STUDY, **tables) -> Model:
    dfs = {
        name: make_df(spark, name, rows)
        for name, rows in {"calendar": [WEEKDAY_SERVICE], **tables}.items()
    }
    return Model(Feed.from_tables(spark, **dfs), study)


def call(trip_id: str, time: str | None, stop_id: str, sequence: int = 1) -> tuple:
    return trip_id, time, time, stop_id, sequence, 0, 0


def test_day_flags_and_dates_are_checked_separately_in_simple_mode_and_jointly_in_exact_mode(
    spark,
):
    calendar = [DAILY_SERVICE, ("SUN", 0, 0, 0, 0, 0, 0, 1, "20250411", "20250411")]
    assert_same_rows(
        make_model(spark, calendar=calendar).services,
        [("D", "weekday", "revised"), ("SUN", "sunday", "legacy")],
    )
    all_labels = [
        ("D", day, source)
        for day in ("weekday", "saturday", "sunday")
        for source in ("legacy", "revised")
    ]
    assert_same_rows(
        make_model(spark, EXACT_CALENDAR_STUDY, calendar=calendar).services, all_labels
    )


def test_service_is_cancelled_only_if_all_sampled_exceptions_are_removals(spark):
    calendar = [
        (name, *WEEKDAY_SERVICE[1:])
        for name in ("plain", "removed", "mixed", "unknown", "elsewhere")
    ]
    exceptions = [
        ("removed", "20250510", 2),
        ("mixed", "20250411", 2),
        ("mixed", "20250511", 1),
        ("unknown", "20250411", 2),
        ("unknown", "20250412", None),
        ("elsewhere", "20250418", 2),
        ("extra", "20250412", 1),
    ]
    expected = [
        (name, "weekday", "legacy")
        for name in ("plain", "mixed", "unknown", "elsewhere")
    ]
    expected += [("mixed", "sunday", "revised"), ("extra", "saturday", "legacy")]
    assert_same_rows(
        make_model(spark, calendar=calendar, calendar_dates=exceptions).services,
        expected,
    )


def test_service_labels_use_study_dates_and_source_names(spark):
    study = Study(
        (date(2030, 1, 1), date(2030, 6, 4)),
        date(2030, 6, 1),
        old_source="before",
        new_source="after",
    )
    calendar = [
        ("A", 0, 1, 0, 0, 0, 0, 0, "20300101", "20300531"),
        ("B", 0, 1, 0, 0, 0, 0, 0, "20300601", "20301231"),
    ]
    expected = [("A", "weekday", "before"), ("B", "weekday", "after")]
    assert_same_rows(
        make_model(spark, study, calendar=[*calendar, WEEKDAY_SERVICE]).services,
        expected,
    )


def test_forced_trips_apply_only_to_forced_routes_and_preserve_existing_labels(spark):
    trips = [
        ("a", "301", "X-10"),
        ("b", "304-1", "X"),
        ("c", "305", "X"),
        ("d", "301", "X"),
        ("e", "301", "W"),
    ]
    forced_trips = [
        (None, None, trip_id) for trip_id in ("a", "a", "b", "c", "e", None)
    ]
    actual_df = make_model(spark, trips=trips, forced_trips=forced_trips).trips.select(
        "trip_id", "service_id", "source"
    )
    assert_same_rows(
        actual_df,
        [
            ("a", "weekday", "revised"),
            ("b", "weekday", "legacy"),
            ("e", "weekday", "legacy"),
        ],
    )


def test_stop_times_use_minimum_label_unless_calendar_mode_is_exact(spark):
    tables = {
        "calendar_dates": [("W", "20250412", 1)],
        "trips": [("t", "7", "W")],
        "stop_times": [call("t", None, "1")],
    }
    assert_same_rows(
        make_model(spark, **tables).stop_times.select("service_id"), [("saturday",)]
    )
    assert_same_rows(
        make_model(spark, EXACT_CALENDAR_STUDY, **tables).stop_times.select(
            "service_id"
        ),
        [("saturday",), ("weekday",)],
    )


def test_code_fixes_apply_conditionally_in_order_without_adding_rows(spark):
    model = make_model(
        spark,
        stops=[("blank", None), ("coded", "0512"), ("off", None), ("wiped", "9")],
        null_code_fixes=[
            (ACTIVE_FIX_VERSION, "blank", code) for code in ("B", "A", "A", None)
        ]
        + [
            (ACTIVE_FIX_VERSION, "coded", "X"),
            (f"{ACTIVE_FIX_VERSION}-OFF", "off", "X"),
        ],
        errant_code_fixes=[
            (ACTIVE_FIX_VERSION, "blank", "A", "A2"),
            (ACTIVE_FIX_VERSION, "blank", "A2", "A3"),
            (ACTIVE_FIX_VERSION, "coded", "512", "X"),
            (ACTIVE_FIX_VERSION, "wiped", "9", None),
        ],
    )
    expected = [("blank", "A2"), ("coded", "0512"), ("off", None), ("wiped", None)]
    assert_same_rows(model.stops.select("stop_id", "stop_code"), expected)


def test_stations_require_code_and_service_and_break_ties_lexicographically(spark):
    model = make_model(
        spark,
        stops=[
            ("9", "C", "NINE"),
            ("10", "C", "TEN"),
            ("uncoded", None),
            ("idle", "I"),
        ],
        trips=[("t", "7", "W")],
        stop_times=[call("t", None, stop_id) for stop_id in ("9", "10", "uncoded")],
        station_name_fixes=[
            (ACTIVE_FIX_VERSION, "C", "9", "NINE", "Wrong"),
            (ACTIVE_FIX_VERSION, "C", "10", "TEN", "Centre"),
        ],
    )
    assert_same_rows(model.stops_normalized, [("C", "Centre", None, None, None)])
    usage_df = make_df(spark, "stop_id string, n_stops bigint", [("9", 2), ("10", 1)])
    assert_same_rows(stations.canonical_stop_ids(model.stops, usage_df), [("C", "9")])


def test_stations_without_service_in_selected_period_use_fill_value(spark):
    stations_df = make_df(spark, "stop_code string", [("busy",), ("quiet",)])
    schema = "source string, service_id string, service_window string, stop_code string, n_stop_times bigint"
    counts_df = make_df(
        spark,
        schema,
        [("new", "sunday", "w", "busy", 4), ("new", "weekday", "w", "quiet", 9)],
    )
    for fill_value in (0, None):
        actual_df = frequency.compare_stop_frequency(
            stations_df, counts_df, ["w"], ["sunday"], DEFAULT_STUDY, fill_value
        )
        assert_same_rows(actual_df, [("busy", 0, 4), ("quiet", fill_value, fill_value)])


def test_stop_is_layup_only_if_always_first_in_trip(spark):
    stops_df = make_df(spark, "stops", [("layup",), ("mixed",), ("idle",)])
    stop_times = [
        call("a", None, "layup"),
        call("b", None, "layup"),
        call("c", None, "mixed"),
        call("d", None, "mixed", 4),
    ]
    triaged_df = audits.triage_uncoded_stops(
        stops_df, make_df(spark, "stop_times", stop_times)
    ).drop("stop_name")
    assert_same_rows(
        triaged_df,
        [("layup", 2, 2, True), ("mixed", 2, 2, False), ("idle", 0, 0, False)],
    )


def test_journeys_filter_on_stop_sequence_value_not_row_position(spark):
    stop_times = [call("tens", None, "1", sequence) for sequence in (10, 20)]
    stop_times += [call("ones", None, "1", sequence) for sequence in (0, 4)]
    actual_df = lookups.journeys_for_stop(
        make_df(spark, "stop_times", stop_times), make_df(spark, "stops", []), "1"
    )
    assert_same_rows(actual_df.select("trip_id", "stop_sequence"), [("ones", 0)])


def test_search_stops_treats_backslash_as_literal(spark):
    stops_df = make_df(spark, "stops", [("1", None, "A\\B"), ("2", None, "A%")])
    assert_same_rows(lookups.search_stops(stops_df, "A\\%").select("stop_id"), [("1",)])


def test_singleton_codes_are_counted_across_unioned_lists_before_source_filter(spark):
    stops_by_source = {
        "legacy": make_df(spark, "stops", [("1", "both"), ("2", "old")]),
        "revised": make_df(spark, "stops", [("1", "both"), ("3", "new")]),
    }
    singletons_df = reconcile.singleton_code_stops(
        stations.union_stop_lists(stops_by_source), source="revised"
    )
    assert_same_rows(singletons_df.select("stop_id", "source"), [("3", "revised")])


def test_stop_versions_fall_back_to_served_stops_without_published_lists(spark):
    model = make_model(
        spark,
        stops=[("1", "A"), ("2", "B")],
        trips=[("t", "7", "W")],
        stop_times=[call("t", None, "1")],
    )
    assert_same_rows(model.stop_versions.select("source", "stop_id"), [("legacy", "1")])


def test_single_edit_rounds_to_exact_name_match_from_182_characters(spark, tmp_path):
    versions = [
        (f"{length}", "C", fill_char * (length - 1) + suffix, None, None, None, source)
        for fill_char, length in (("A", 181), ("B", 182))
        for suffix, source in (("X", "legacy"), ("Y", "revised"))
    ]
    feed_dir = write_tables(tmp_path, stop_versions=versions)
    scores_df = stop_lists.match_stops_across_sources(spark, feed_dir).select(
        "id1", "similarity"
    )
    assert_same_rows(scores_df, [("181", 0.99), ("182", 1.0)])
    assert_same_rows(
        stop_lists.classify_name_matches(spark, feed_dir).select("id1"), [("182",)]
    )
