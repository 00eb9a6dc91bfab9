"""Test queries and their output files on a synthetic timetable small enough to verify by hand.

Stations H (hub), M (mill) and O (oak) lie on one meridian, 0.01 degrees apart. Route 7 runs H-M-O and route 8
runs M-Q; in the revised schedule route 7 ends at M and route 9 runs M-P. Station F (farm) is served on Mondays only.
"""

import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from routeshift import DEFAULT_STUDY, Model
from routeshift.queries import audits, network, publish, service, stations, stop_lists
from tests.support import assert_same_rows, read_csv_rows, write_tables

ACTIVE_FIX_VERSION = DEFAULT_STUDY.fix_version
STOP_SPACING_KM = 6371 * math.radians(0.01)
STOPS = [
    ("h", "H", "HUB", 45.00, 7.0),
    ("m1", "M", "MILL A", 45.01, 7.0),
    ("m2", "M", "MILL B", 45.01, 7.0),
    ("o", "WRONG", "OAK", 45.02, 7.0),
    ("q", "Q", "QUAY", 0.0, 0.0),
    ("p", None, "PARK", 45.04, 7.0),
    ("f", "F", "FARM", 46.0, 7.0),
    ("x", None, "SHED", 47.0, 7.0),
]
# Trip ID -> (route ID, service ID, stop times starting at stop_sequence 1).
TRIP_SCHEDULES = {
    "a": ("7", "old", "h 08:00", "m1 08:10", "o 08:20"),
    "b": ("7", "old", "h 08:10", "m1 08:20", "o 08:30"),
    "c": ("7", "old", "h 08:40", "m1 08:50"),
    "d": ("8", "old", "m2 08:05", "q 08:15"),
    "e": ("8", "old", "m2 08:25", "q 08:35"),
    "a-1": ("7-1", "new", "h 08:00", "m2 08:06"),
    "b-1": ("7-1", "extra", "h 08:00", "m2 08:06"),
    "c-1": ("7-1", "new", "h 08:15", "m2 08:21"),
    "g-1": ("9-1", "new", "m2 08:05", "p 08:09"),
    "9": ("305", "monday", "f 10:00", "h 11:00"),
    "10": ("305", "monday", "f 10:00", "h 11:00"),
    "11": ("305", "monday", "f 07:00", "h 08:00"),
    "idle": ("7", "old"),
}
STOP_TIME_ROWS = [
    (trip_id, f"{stop_time.split()[1]}:00", None, stop_time.split()[0], sequence)
    for trip_id, (_, _, *stop_times) in TRIP_SCHEDULES.items()
    for sequence, stop_time in enumerate(stop_times, 1)
]
WARD = {
    "type": "Polygon",
    "coordinates": [[[6, 44], [8, 44], [8, 45.015], [6, 45.015], [6, 44]]],
}
TABLES = {
    "calendar": [
        ("old", 1, 1, 1, 1, 1, 0, 0, "20250301", "20250426"),
        *(
            (service_id, 1, 1, 1, 1, 1, 0, 0, "20250427", "20250628")
            for service_id in ("new", "extra")
        ),
        ("monday", 1, 0, 0, 0, 0, 0, 0, "20250301", "20250426"),
    ],
    "stops": STOPS,
    "trips": [
        (trip_id, route_id, service_id, None, 0)
        for trip_id, (route_id, service_id, *_) in TRIP_SCHEDULES.items()
    ],
    # The first stop time appears five times, which makes H the busiest station.
    "stop_times": [
        *STOP_TIME_ROWS,
        *STOP_TIME_ROWS[:1] * 4,
        *[("A", "09:00:00", None, "h", 1)] * 2,
    ],
    "stop_versions": [
        *((*stop, None, "legacy") for stop in STOPS[:5]),
        *((*stop, None, "revised") for stop in (*STOPS[:3], STOPS[5])),
    ],
    "null_code_fixes": [
        *[(ACTIVE_FIX_VERSION, "p", "P")] * 2,
        (ACTIVE_FIX_VERSION, "p", "Z"),
        (ACTIVE_FIX_VERSION, "h", "Z"),
        (ACTIVE_FIX_VERSION, "nowhere", "Z"),
        ("legacy", "x", "X"),
    ],
    "errant_code_fixes": [
        (ACTIVE_FIX_VERSION, "o", "WRONG", "O"),
        (ACTIVE_FIX_VERSION, "q", "OLD", "Z"),
    ],
    "station_name_fixes": [
        ("legacy", "M", "m1", "MILL A", "Mill"),
        ("revised", "M", "m1", "MILL A", "Old Mill"),
    ],
    "wards": [(1, "Centre", "1", json.dumps(WARD))],
    "feed_files": [
        (
            1,
            "null_code_fixes.csv",
            datetime(2025, 5, 1),
            f"source,stop_id,stop_code\n{ACTIVE_FIX_VERSION},p,N",
        )
    ],
}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("town"), **TABLES)


def at(minutes_after_eight: int) -> int:
    return 8 * 3600 + 60 * minutes_after_eight


def test_ride_counts_and_earliest_arrivals_from_hub(spark, town):
    # Route 9 departs M one minute before the first bus from H arrives.
    reachability = {
        "legacy": {
            "H": (0, at(0)),
            "M": (1, at(10)),
            "O": (1, at(20)),
            "Q": (2, at(35)),
        },
        "revised": {"H": (0, at(0)), "M": (1, at(6)), "P": (2, None)},
    }
    expected = [
        (source, code, *metrics)
        for source in reachability
        for code, metrics in reachability[source].items()
    ]
    assert_same_rows(
        network.rides_from_hub(spark, town),
        [(source, "weekday", code, n_rides) for source, code, n_rides, _ in expected],
    )
    assert_same_rows(
        network.earliest_arrivals(spark, town),
        [(source, code, time) for source, code, _, time in expected],
    )


def test_route_operating_effort(spark, town):
    # Q has no valid coordinates, so route 8 covers no distance. A trip can reuse a vehicle as soon as another ends.
    expected = [
        ("legacy", "7", 3, 50, 5, 2),
        ("legacy", "8", 2, 20, 0, 1),
        ("legacy", None, 5, 70, 5, 3),
        ("revised", "7", 3, 18, 3, 2),
        ("revised", "9", 1, 4, 3, 1),
        ("revised", None, 4, 22, 6, 3),
    ]
    assert_same_rows(
        service.route_operating_effort(spark, town),
        [
            (
                source,
                "weekday",
                route_id,
                n_trips,
                minutes / 60,
                distance_units * STOP_SPACING_KM,
                peak_vehicles,
            )
            for source, route_id, n_trips, minutes, distance_units, peak_vehicles in expected
        ],
    )


def test_operating_effort_handles_sequence_gaps_and_missing_coordinates(
    spark, tmp_path
):
    stop_times = [
        ("h", -(2**31), "08:00:00"),
        ("q", -5, "09:30:00"),
        ("m1", 0, None),
        ("o", 70_000, "09:00:00"),
        ("h", 2**31 - 1, "x"),
    ]
    feed_dir = write_tables(
        tmp_path,
        **TABLES
        | {
            "stop_times": [
                ("a", time, None, stop_id, sequence)
                for stop_id, sequence, time in stop_times
            ]
        },
    )
    totals_df = service.route_operating_effort(spark, feed_dir).filter(
        "route_id IS NULL"
    )
    assert_same_rows(
        totals_df, [("legacy", "weekday", None, 1, 1.0, 4 * STOP_SPACING_KM, 1)]
    )


def test_duplicate_trips_and_patterns(spark, town):
    assert_same_rows(
        audits.duplicate_trips(spark, town),
        [("revised", "weekday", "7-1", 0, "08:00:00", 2, 2, ["a-1", "b-1"])],
    )
    assert_same_rows(
        service.trip_patterns(spark, town).filter("route_id IN ('7', '305')"),
        [
            ("7", 0, 1, ["h", "m1", "o"], 2, "a"),
            ("7", 0, 2, ["h", "m1"], 1, "c"),
            ("305", 0, 1, ["f", "h"], 3, "10"),
        ],
    )


def test_audits_find_unused_stops_orphan_stop_times_and_empty_trips(spark, town):
    assert_same_rows(
        audits.unused_stops(spark, town).select("stop_id", "n_unused_arrivals"),
        [("f", 3), ("x", 0)],
    )
    assert_same_rows(
        audits.orphan_stop_times(spark, town).select("trip_id"), [("A",), ("A",)]
    )
    assert_same_rows(audits.empty_trips(spark, town), [("idle", "7", "old", None, 0)])


def test_detects_renamed_stations_and_added_or_removed_stops(spark, town):
    assert_same_rows(
        stations.renamed_stations(spark, town), [("M", "MILL A", "MILL B")]
    )
    assert_same_rows(
        stop_lists.stop_presence_diff(spark, town),
        [("o", 1, 0), ("q", 1, 0), ("p", 0, 1)],
    )


def test_audit_reports_status_of_each_code_fix(spark, town):
    assert_same_rows(
        audits.audit_code_fixes(spark, town).select(
            "stop_id", "new_code", "n_rows", "status"
        ),
        [
            ("p", "P", 2, "applied"),
            ("p", "Z", 1, "overruled"),
            ("h", "Z", 1, "stale"),
            ("nowhere", "Z", 1, "unknown_stop"),
            ("x", "X", 1, "inactive"),
            ("o", "O", 1, "applied"),
            ("q", "Z", 1, "stale"),
        ],
    )


def test_dropped_trips_are_detected_recovered_and_exported(spark, town, tmp_path):
    dropped_df = audits.dropped_trips(spark, town, out_dir=str(tmp_path))
    assert_same_rows(
        dropped_df, [(trip_id, "305", "monday", 1) for trip_id in ("9", "10", "11")]
    )
    assert read_csv_rows(tmp_path / "stranded_stop_ids.csv") == [
        ["stop_id"],
        ["f"],
        ["x"],
    ]
    assert read_csv_rows(tmp_path / "dropped_trip_ids.csv") == [
        ["trip_id"],
        ["10"],
        ["11"],
        ["9"],
    ]
    assert_same_rows(audits.dropped_routes(spark, town), [("305", 3, 1)])
    recovered_rows = [["305", "07:00:00", "11"], ["305", "10:00:00", "10"]]
    assert_same_rows(
        audits.recover_dropped_trips(spark, town, out_dir=str(tmp_path)), recovered_rows
    )
    assert read_csv_rows(tmp_path / "forced_trips.csv") == [
        ["route_id", "arrival_time", "representative_trip_id"],
        *recovered_rows,
    ]


def test_station_name_fix_carries_forward_to_new_platform(spark, town, tmp_path):
    header = [
        "source",
        "stop_code",
        "stop_id_normalized",
        "stop_name_normalized",
        "stop_name_corrected",
    ]
    carried_fix = [ACTIVE_FIX_VERSION, "M", "m2", "MILL B", "Mill"]
    merged_df = audits.carry_forward_name_fixes(spark, town, out_dir=str(tmp_path))
    assert_same_rows(
        merged_df,
        [
            *((*row, False) for row in TABLES["station_name_fixes"]),
            (*carried_fix, True),
        ],
    )
    assert read_csv_rows(tmp_path / "station_name_fixes.csv") == [
        header,
        *map(list, TABLES["station_name_fixes"]),
        carried_fix,
    ]
    worksheet_rows = [
        ["legacy", "M", "m1", "MILL A", ""],
        ["revised", "M", "m2", "MILL B", ""],
    ]
    assert_same_rows(
        stations.name_worksheet_by_source(spark, town, out_dir=str(tmp_path)),
        worksheet_rows,
    )
    assert read_csv_rows(tmp_path / "name_worksheet_by_source.csv") == [
        header,
        *worksheet_rows,
    ]


def test_draft_null_code_fixes_classifies_stops_without_codes(spark, tmp_path):
    stops = [
        ("gate", "1", "GATE", 45.0005, 7.0),
        ("kiosk", "2", "KIOSK", 45.0001, 7.0),
        ("far", "3", "ELM / OAK", 46.0, 7.0),
        ("lost", "4", "ELM / OAK", None, None),
        ("yard", None, "YARD", 45.0, 7.0),
        ("flipped", None, "OAK / ELM", 45.0, 7.0),
        ("pole", None, "POLE", 45.0, 7.0),
        ("detour", None, "DETOUR", 47.0, 7.0),
        ("end", None, "END", 48.0, 7.0),
    ]
    stop_times = [
        ("t", None, None, stop_id, sequence)
        for sequence, stop_id in enumerate(["yard", "gate", "detour", "end"], 1)
    ]
    feed_dir = write_tables(
        tmp_path / "feed",
        stops=stops,
        trips=[("t", "7", "old")],
        stop_times=stop_times * 2,
    )
    assert_same_rows(
        audits.draft_null_code_fixes(spark, feed_dir, out_dir=str(tmp_path)),
        [
            ("yard", "layup", "gate", "LAYUP"),
            ("flipped", "name_match", "far", "3"),
            ("pole", "nearby", "kiosk", "2"),
            ("detour", "temporary", None, "TEMP"),
            ("end", "unresolved", None, None),
        ],
    )
    assert read_csv_rows(tmp_path / "null_code_fixes.csv") == [
        ["source", "stop_id", "stop_code", "notes"],
        [ACTIVE_FIX_VERSION, "detour", "TEMP", "temporary"],
        [ACTIVE_FIX_VERSION, "flipped", "3", "name_match, see stop far"],
        [ACTIVE_FIX_VERSION, "pole", "2", "nearby, see stop kiosk"],
        [ACTIVE_FIX_VERSION, "yard", "LAYUP", "layup, see stop gate"],
    ]
