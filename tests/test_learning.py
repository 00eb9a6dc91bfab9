"""Tests for approximate queries and ML models against exact results or held-out ground truth."""

from collections import Counter
from random import Random
from statistics import mean, median

import pandas as pd
import pytest

from routeshift import DEFAULT_STUDY, Feed
from routeshift.learning import station_kinds, station_names, stop_matcher
from routeshift.queries import learned, service, stop_lists
from routeshift.queries.catalog import definition_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    write_tables,
)

ACTIVE_FIX_VERSION = DEFAULT_STUDY.fix_version
CALENDAR = [
    ("old", 1, 1, 1, 1, 1, 0, 0, "20250301", "20250426"),
    ("new", 1, 1, 1, 1, 1, 0, 0, "20250427", "20250628"),
    ("both", 1, 1, 1, 1, 1, 0, 0, "20250301", "20250628"),
]


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_reference_rows(folder: str, name: str) -> list[tuple]:
    return run_sql(folder, definition_sql(name))[1]


def test_approx_name_matches_equal_exact_matches(spark, folder):
    assert (
        assert_matches_sql(
            stop_lists.approx_name_matches(spark, folder),
            folder,
            definition_sql("trigram_name_pairs"),
        )
        > 0
    )


def test_trip_estimates_are_within_tolerance_and_arrival_counts_are_exact(
    spark, folder
):
    expected = {
        row[:3]: row[3:] for row in get_reference_rows(folder, "exact_ward_trips")
    }
    actual = service.approx_ward_trips(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [(*key, counts[0]) for key, counts in expected.items()],
    )
    assert all(
        row.approx_trips == pytest.approx(expected[row[:3]][1], rel=0.05, abs=3)
        for row in actual
    )


def test_run_time_is_predicted_for_every_revised_hop(spark, folder):
    predictions = learned.learned_run_times(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        [
            row[1:]
            for row in get_reference_rows(folder, "timed_hops")
            if row[0] == "revised"
        ],
    )
    assert predictions and all(0 <= row.predicted_s <= 3600 for row in predictions)


def test_run_time_model_outperforms_median_baseline(spark, data_dir):
    baseline = median(
        run_s
        for source, *_, run_s in get_reference_rows(data_dir, "timed_hops")
        if source == "legacy"
    )
    rows = learned.learned_run_times(spark, data_dir).collect()
    mae = mean(abs(row.run_s - row.predicted_s) for row in rows)
    assert mae < 0.4 * mean(abs(row.run_s - baseline) for row in rows)


@pytest.mark.parametrize(
    ("services", "expected"), [(["old", "new"], 60.0), (["new"], None)]
)
def test_revised_run_times_do_not_leak_into_predictions(
    spark, tmp_path, services, expected
):
    end_times = {"old": "08:01:00", "new": "08:30:00"}
    feed_dir = write_tables(
        tmp_path,
        calendar=CALENDAR,
        stops=[("1", "A", None, 45.0, 7.0), ("2", "B", None, 45.0, 7.01)],
        trips=[(name, "7", name) for name in services],
        stop_times=[
            row
            for name in services
            for row in (
                (name, "08:00:00", None, "1", 1),
                (name, end_times[name], None, "2", 2),
            )
        ],
    )
    assert_same_rows(
        learned.learned_run_times(spark, feed_dir), [("new", 1, 1800, expected)]
    )


def test_station_clusters_explain_half_the_variance_and_group_identical_profiles(
    spark, folder
):
    counts = pd.DataFrame(
        get_reference_rows(folder, "station_frequency"),
        columns=["source", "day", "window", "stop_code", "n"],
    )
    totals = counts[counts.day == "weekday"].pivot_table(
        "n", ["source", "stop_code"], "window", fill_value=0
    )
    actual = (
        learned.station_profile_clusters(spark, folder)
        .toPandas()
        .set_index(["source", "stop_code"])
    )
    assert actual.n_stop_times.to_dict() == totals.sum(axis=1).to_dict()
    shares = totals.div(totals.sum(axis=1), axis=0)
    cluster_ids = actual.cluster_id.loc[totals.index]
    assert set(cluster_ids) <= set(range(6))
    assert cluster_ids.groupby(shares.apply(tuple, axis=1)).nunique().max() == 1
    within_cluster_sse = (
        ((shares - shares.groupby(cluster_ids).transform("mean")) ** 2).to_numpy().sum()
    )
    assert within_cluster_sse <= 0.5 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_station_clustering_warns_on_poor_fit(spark):
    one_hot_df = spark.range(60).selectExpr(
        *(f"double(id % 6 = {index}) AS share_{index}" for index in range(6))
    )
    with pytest.warns(
        station_kinds.PoorFitWarning, match="After 2 starts, 2 kinds leave 80%"
    ):
        assert station_kinds.fit_station_clusters(
            one_hot_df, DEFAULT_STUDY, k=2, max_starts=2
        ).unexplained == pytest.approx(0.8)


def test_matcher_recovers_pairs_identified_by_held_out_stop_codes(spark, data_dir):
    versions_df = Feed.from_folder(spark, data_dir).stop_versions
    stops = versions_df.collect()
    id_counts = Counter(row.stop_id for row in stops)
    code_counts = Counter(row.stop_code for row in stops)
    legacy_only_stops = [
        row for row in stops if row.source == "legacy" and id_counts[row.stop_id] == 1
    ]
    new_id_by_code = {
        row.stop_code: row.stop_id
        for row in stops
        if row.source == "revised" and id_counts[row.stop_id] == 1
    }
    rows = stop_matcher.match_vanished_stops(
        versions_df.drop("stop_code"), DEFAULT_STUDY
    ).collect()
    assert sorted(row.legacy_stop_id for row in rows) == sorted(
        row.stop_id for row in legacy_only_stops
    )
    assert all(
        row.score is None if row.revised_stop_id is None else 0 <= row.score <= 1
        for row in rows
    )
    matches = {row.legacy_stop_id: row.revised_stop_id for row in rows}
    coded_stops = [row for row in legacy_only_stops if row.stop_code]
    labelled_stops = [
        row
        for row in coded_stops
        if code_counts[row.stop_code] == 2 and row.stop_code in new_id_by_code
    ]
    assert (
        mean(
            matches[row.stop_id] == new_id_by_code[row.stop_code]
            for row in labelled_stops
        )
        >= 0.9
    )
    assert (
        mean(
            matches[row.stop_id] is not None
            for row in coded_stops
            if row.stop_code not in new_id_by_code
        )
        <= 0.1
    )


def test_removed_stop_is_not_matched_to_successor_of_opposite_stop(spark):
    sources = DEFAULT_STUDY.sources
    retained_stops = [
        (
            f"{n}{side}",
            None,
            f"ROAD {n * 7919}",
            45 + n / 200,
            7 + side / 4000,
            None,
            source,
        )
        for n in range(60)
        for side in (0, 1)
        for source in sources
    ]
    changed_stops = [
        ("north", None, "MILL / OAK", 46.0, 7.0, None, "legacy"),
        ("south", None, "MILL / OAK", 46.0, 7.00025, None, "legacy"),
        ("blank", None, None, None, None, None, "legacy"),
        ("reissued", None, "Oak / Mill", 46.0, 7.0, None, "revised"),
    ]
    matches_df = stop_matcher.match_vanished_stops(
        make_df(spark, "stop_versions", retained_stops + changed_stops), DEFAULT_STUDY
    )
    assert_same_rows(
        matches_df.drop("score"),
        [("north", "reissued"), ("south", None), ("blank", None)],
    )


def test_matcher_falls_back_when_best_candidate_is_already_matched(spark):
    retained_stops = [
        (
            f"{n}",
            None,
            f"ROAD {n * 7919}",
            45 + n / 200,
            7 + source_index * (n % 12) / 30_000,
            None,
            source,
        )
        for n in range(240)
        for source_index, source in enumerate(DEFAULT_STUDY.sources)
    ]
    # Two stops on opposite sides of a road both move east, so the new western stop is nearest to both legacy stops.
    locations = {
        "west": ("MILL / OAK", 46.0, 7.0),
        "east": ("MILL / OAK", 46.0, 7.0003),
    }
    locations |= {f"bay{n:02}": ("DEPOT", 47.0, 7.0) for n in range(40)}
    lon_offsets = {"west": 0.0001, "east": 0.00025}
    changed_stops = [
        (stop_id, None, *location, None, "legacy")
        for stop_id, location in locations.items()
    ] + [
        (
            f"{stop_id}-new",
            None,
            name,
            lat,
            lon + lon_offsets.get(stop_id, 0),
            None,
            "revised",
        )
        for stop_id, (name, lat, lon) in locations.items()
    ]
    matches_df = stop_matcher.match_vanished_stops(
        make_df(spark, "stop_versions", retained_stops + changed_stops), DEFAULT_STUDY
    )
    assert_same_rows(
        matches_df.drop("score"), [(stop_id, f"{stop_id}-new") for stop_id in locations]
    )


def test_matcher_disambiguates_colocated_platforms_by_platform_code_or_name_token(
    spark,
):
    def make_platform_row(station: int, letter: str, source: str) -> tuple:
        stop_id = f"{station}{letter}" + "-new" * (station < 20 and source == "revised")
        name = f"PLACE {station * 7919} {'STATION' if source == 'legacy' else 'STN'}"
        name_and_code = (name, letter) if station % 2 else (f"{name} {letter}", None)
        return (
            stop_id,
            None,
            name_and_code[0],
            45 + station / 200,
            7.0,
            name_and_code[1],
            source,
        )

    rows = [
        make_platform_row(n, letter, source)
        for n in range(150)
        for letter in "ABCD"
        for source in DEFAULT_STUDY.sources
    ]
    matches_df = stop_matcher.match_vanished_stops(
        make_df(spark, "stop_versions", rows), DEFAULT_STUDY
    )
    assert_same_rows(
        matches_df.drop("score"),
        [(f"{n}{letter}", f"{n}{letter}-new") for n in range(20) for letter in "ABCD"],
    )


def test_name_rules_reproduce_held_out_fixes(spark, data_dir):
    fixes_df = (
        Feed.from_folder(spark, data_dir)
        .station_name_fixes.where("stop_name_corrected != ''")
        .dropna()
    )
    is_correct = []
    for fold in range(3):
        fold_predicate = f"pmod(hash(stop_code), 3) = {fold}"
        held_out = {
            f"held-{index}": row
            for index, row in enumerate(fixes_df.where(fold_predicate).collect())
        }
        worksheet_rows = [
            (ACTIVE_FIX_VERSION, code, "1", row.stop_name_normalized, "")
            for code, row in held_out.items()
        ]
        suggestions_df = station_names.suggest_station_names(
            make_df(spark, "station_name_fixes", worksheet_rows),
            fixes_df.where(f"NOT {fold_predicate}"),
        )
        is_correct += [
            row.stop_name_corrected == held_out[row.stop_code].stop_name_corrected
            for row in suggestions_df.collect()
        ]
    assert len(is_correct) == fixes_df.count()
    assert mean(is_correct) >= 0.7


def test_name_rules_follow_manual_fixes_and_leave_unmatched_names_unchanged(spark):
    places = ["ELM PARK", "OLD FORD", "WEST QUAY"]
    fix_rows = [
        ("legacy", place, "1", f"{place} 2B", f"{place.title()} Station")
        for place in places
    ]
    fix_rows += [
        (ACTIVE_FIX_VERSION, f"{place}-T", "1", f"{place} TERMINAL C", place.title())
        for place in places
    ]
    names = {
        "a": "NEW  BARN 14A",
        "b": "HILL TERMINAL D",
        "c": "MILL / OAK",
        "OLD FORD": "FORD 1",
        "ELM PARK-T": "ELM PARK TERMINAL C",
        "d": None,
    }
    worksheet_df = make_df(
        spark,
        "station_name_fixes",
        [(ACTIVE_FIX_VERSION, code, "1", name, "") for code, name in names.items()],
    )
    suggestions_df = station_names.suggest_station_names(
        worksheet_df, make_df(spark, "station_name_fixes", fix_rows)
    )
    assert_same_rows(
        suggestions_df.select(
            "stop_code", "stop_name_corrected", "basis", "confidence"
        ),
        [
            ("a", "New Barn Station", "learned_rule", 1.0),
            ("b", "Hill", "learned_rule", 1.0),
            ("c", "MILL / OAK", "unchanged", None),
            ("OLD FORD", "Old Ford Station", "earlier_fix", None),
        ],
    )


def test_flags_injected_faults_as_suspect_but_not_real_service_increase(
    spark, tmp_path
):
    rng = Random(9)
    schedules = {
        str(route): {"old": range(20), "new": range(rng.randint(18, 23))}
        for route in range(30)
    }
    schedules["doubled"] = {"old": range(20), "new": [*range(20), *range(20)]}
    schedules["spanning"] = {"both": range(20)}
    schedules["boosted"] = {"old": range(20), "new": range(55)}
    schedules["recoded"] = {"old": range(20), "new": range(20)}
    schedules["closed"] = {"old": range(20)}
    scheduled_trips = [
        (f"{route}/{service_id}/{index}", route, service_id, minute)
        for route, services in schedules.items()
        for service_id, minutes in services.items()
        for index, minute in enumerate(minutes)
    ]
    feed_dir = write_tables(
        tmp_path,
        calendar=CALENDAR,
        stops=[
            *((route, f"at-{route}", route) for route in schedules),
            ("recoded-new", None, "recoded"),
        ],
        trips=[trip[:3] for trip in scheduled_trips],
        stop_times=[
            (
                trip_id,
                f"08:{minute:02}:00",
                None,
                "recoded-new" if (route, service_id) == ("recoded", "new") else route,
                1,
            )
            for trip_id, route, service_id, minute in scheduled_trips
        ],
    )
    flagged_df = learned.flag_suspect_service_changes(spark, feed_dir).where(
        "verdict != 'normal'"
    )
    verdicts = [
        ("doubled", "suspect", "doubled_arrivals"),
        ("spanning", "suspect", "mislabelled_calendar"),
        ("boosted", "unusual", None),
        ("closed", "withdrawn", None),
    ]
    expected = [
        (prefix + name, *verdict)
        for name, *verdict in verdicts
        for prefix in ("", "at-")
    ]
    assert_same_rows(
        flagged_df.select("entity_id", "verdict", "likely_fault"),
        [*expected, ("at-recoded", "suspect", "missing_code")],
    )


def test_flags_wrong_stop_codes_as_suspect_but_not_real_closure(spark, tmp_path):
    # (old, new) codes for stops that get a new ID in the revised schedule. The closed stop is opposite one that stays open.
    codes = {f"ROAD {number}": (str(number),) * 2 for number in range(30)}
    codes |= {"MILL": ("0512", "512"), "OAK": ("0777", "7"), "FORD": ("0900", "0900")}
    stops = [
        (f"{name}/{service_id}", code, name, 45 + index / 100, 7.0)
        for index, name in enumerate(codes)
        for service_id, code in zip(("old", "new"), codes[name])
    ]
    stops.append(("FORD SOUTH/old", "0901", "FORD", stops[-1][3], 7.0001))
    # A distant new stop reuses the code of ROAD 8, and a second ROAD 9 platform is reissued with a zero-padded code.
    stops.append(("FAR/new", "8", "FAR", 46.0, 7.0))
    stops += [
        ("BAY/old", "9", "BAY 1", 45.0901, 7.0),
        ("WAY/new", "09", "BAY ONE", 45.0902, 7.0),
    ]
    stop_times = [
        (f"{stop[0]}/{minute}", f"08:{minute:02}:00", None, stop[0], 1)
        for stop in stops
        for minute in range(20)
    ]
    trips = [
        (stop_time[0], "7", stop_time[0].split("/")[1]) for stop_time in stop_times
    ]
    feed_dir = write_tables(
        tmp_path, calendar=CALENDAR, stops=stops, trips=trips, stop_times=stop_times
    )
    flagged_df = learned.flag_suspect_service_changes(spark, feed_dir).where(
        "verdict != 'normal'"
    )
    suspect_rows = [
        (code, "suspect", "wrong_code")
        for code in ("0512", "512", "0777", "7", "8", "9", "09")
    ]
    assert_same_rows(
        flagged_df.select("entity_id", "verdict", "likely_fault"),
        [*suspect_rows, ("0901", "withdrawn", None)],
    )
