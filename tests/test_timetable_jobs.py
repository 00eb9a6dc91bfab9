"""Test timetable repair, pairing, feed splitting and coverage against manual and brute-force results on fake feeds."""

import json
import math
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest

from routeshift import Feed, Model, repair_timetable, split_feed
from routeshift.operators.timetable_repair import out_of_order
from routeshift.plans import split
from routeshift.primitives.coverage import compute_coverage_fractions
from routeshift.primitives.pairing import pair_closest
from routeshift.queries import publish, service
from routeshift.session import temporary_settings
from routeshift.sources.geojson import parse_zones
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    read_csv_rows,
    make_df,
    write_tables,
)
from tests.test_small_town import TABLES

METRES_PER_DEGREE = math.radians(6_371_000)


def test_out_of_order_keeps_earliest_longest_non_decreasing_subsequence():
    for times in (
        times for length in range(7) for times in product(range(4), repeat=length)
    ):
        indices = range(len(times))
        subsequences = (
            subseq
            for size in range(len(times), -1, -1)
            for subseq in combinations(indices, size)
        )
        longest = next(
            subseq
            for subseq in subsequences
            if all(times[a] <= times[b] for a, b in pairwise(subseq))
        )
        assert out_of_order(times) == [i for i in indices if i not in longest]


def test_repairs_overnight_trip_and_quarantines_rejected_stop_times(spark, tmp_path):
    rows = [
        (None, "a", 1),
        ("23:50:00", "b", 2),
        ("23:50:00", "b", 2),
        ("23:51:00", "a", 2),
        ("noon", "c", 30),
    ]
    rows += [
        ("12:00:00", "d", 31),
        ("00:00:01", "e", 32),
        ("00:00:01", "f", 32),
        ("07:00:00", "g", 33),
    ]
    feed = Feed.from_tables(
        spark,
        stop_times=make_df(
            spark, "stop_times", [("n", r[0], None, *r[1:]) for r in rows]
        ),
    )
    expected = [
        (1, "a", None, "untimed"),
        (2, "b", 85_800, "given"),
        (30, "c", 86_000, "estimated"),
    ]
    expected += [
        (31, "d", 86_200, "estimated"),
        (32, "e", 86_401, "unwrapped"),
        (33, "g", None, "untimed"),
    ]
    assert_same_rows(repair_timetable(feed, str(tmp_path)).drop("trip_id"), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/overruled_stop_times.parquet").select(
            "stop_id", "reason"
        ),
        zip(
            "acdfg",
            ["overruled", "garbled_time", "out_of_order", "overruled", "out_of_order"],
        ),
    )


def test_pair_closest_matches_brute_force_greedy_pairing(spark):
    rng, points, expected = Random(1), [], []
    for key in range(150):
        positions = rng.choices(
            range(rng.choice([3, 12, 60, 300])), k=rng.choice([1, 5, 40, 150])
        )
        left_probability = rng.choice([0.1, 0.5, 0.5])
        group = [
            (key, position, str(i), rng.random() < left_probability)
            for i, position in enumerate(positions)
        ]
        unmatched = {point_id: on_left for _, _, point_id, on_left in group}
        pairs = (
            (abs(b[1] - a[1]), a[2], b[2], b[1] - a[1])
            for a, b in product(group, group)
            if a[3] and not b[3]
        )
        for distance, left, right, shift in sorted(pairs):
            if distance <= 7 and unmatched.keys() >= {left, right}:
                del unmatched[left], unmatched[right]
                expected.append((key, left, right, shift))
        expected += [
            (key, *((point_id, None) if on_left else (None, point_id)), None)
            for point_id, on_left in unmatched.items()
        ]
        points += group
    points_df = make_df(spark, "key int, at int, id string, on_left boolean", points)
    assert_same_rows(pair_closest(points_df, ["key"], 7), expected)


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    vertices = [
        [6.99, 44.99],
        [7.01, 44.99],
        [7.01, 45.03],
        [6.99, 45.03],
        [6.99, 44.99],
    ]
    wards = [
        (1, "Centre", "1", json.dumps({"type": "Polygon", "coordinates": [vertices]})),
        (2, "Unmapped", "2", None),
    ]
    return write_tables(tmp_path_factory.mktemp("town"), **TABLES | {"wards": wards})


def test_timetable_changes_classifies_each_trip(spark, town):
    expected = [
        ("7", "a", "a-1", 0, 1, 0, "rerouted"),
        ("7", "b", "c-1", 300, 1, 0, "rerouted"),
    ]
    expected += [
        (route, trip, *[None] * 4, "removed") for route, trip in ("7c", "8d", "8e")
    ]
    expected += [
        (route, None, f"{trip}-1", *[None] * 3, "added") for route, trip in ("7b", "9g")
    ]
    assert_same_rows(
        service.timetable_changes(spark, town).drop("service_id", "direction_id"),
        expected,
    )


def test_ward_walk_coverage_loses_one_of_three_stop_buffers(spark, town):
    buffer_share = (
        math.pi
        * (400 / METRES_PER_DEGREE) ** 2
        / math.cos(math.radians(45.01))
        / (0.02 * 0.04)
    )
    shares = {
        row[1:3]: row[3:] for row in service.ward_walk_coverage(spark, town).collect()
    }
    assert shares.pop(("1", "weekday")) == pytest.approx(
        (3 * buffer_share, 2 * buffer_share, buffer_share), abs=0.001
    )
    assert shares == {("1", "saturday"): (0, 0, 0), ("1", "sunday"): (0, 0, 0)} | {
        ("2", day): (None, None, None) for day in ("weekday", "saturday", "sunday")
    }


def test_splits_service_spanning_cutover_date(spark, town, tmp_path):
    totals_df = publish.split_feed_by_version(
        spark, town, out_dir=str(tmp_path), cutover="2025-04-22"
    )
    assert_same_rows(
        totals_df.filter("table_name = 'trips'").drop("table_name"),
        [("legacy", 8, 3), ("revised", 9, 4)],
    )
    date_ranges = {
        source: {
            row[0]: row[-2:]
            for row in read_csv_rows(tmp_path / source / "calendar.txt")
        }
        for source in ("legacy", "revised")
    }
    assert [date_ranges[source]["old"] for source in date_ranges] == [
        ["20250301", "20250421"],
        ["20250422", "20250426"],
    ]
    assert "monday" in date_ranges["legacy"] and "monday" not in date_ranges["revised"]
    assert (
        Feed.from_folder(spark, f"{tmp_path}/legacy")
        .stops.filter("stop_id = 'o'")
        .first()
        .stop_code
        == "O"
    )


def test_feed_with_dangling_reference_is_not_published(
    spark, town, tmp_path, monkeypatch
):
    monkeypatch.setattr(split, "feed_between", lambda model, first, last: model.feed)
    with pytest.raises(split.DanglingReferenceError, match="'trip_id', 'A'"):
        split_feed(Model.from_folder(spark, town), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def estimate_coverage_shares(
    polygons: list, sites: list[tuple], rng: np.random.Generator
) -> tuple[float, float]:
    """Estimate the area shares within 400 m of any site and of old sites only by sampling polygon bounding boxes."""

    def ring_contains(ring: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        non_horizontal_edges = ((a, b) for a, b in pairwise(ring) if a[1] != b[1])
        crossings = (
            ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
            for (x1, y1), (x2, y2) in non_horizontal_edges
        )
        return sum(crossings) % 2 == 1

    def polygon_contains(rings: list, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce(
            [ring_contains(ring, x, y) != bool(i) for i, ring in enumerate(rings)]
        )

    totals = np.zeros(3)
    for i, rings in enumerate(polygons):
        bbox_min = np.min(rings[0], axis=0)
        bbox_max = np.max(rings[0], axis=0)
        x, y = rng.uniform(bbox_min, bbox_max, (200_000, 2)).T
        mask = np.logical_and.reduce(
            [
                polygon_contains(rings, x, y),
                *(~polygon_contains(other, x, y) for other in polygons[:i]),
            ]
        )
        lon = np.radians(x[mask])
        lat = np.radians(y[mask])
        covered = np.zeros((2, mask.sum()), bool)
        for *coords, is_old in sites:
            site_lat, site_lon = np.radians(coords)
            lon_term = (
                np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
            )
            haversine = np.sin((lat - site_lat) / 2) ** 2 + lon_term
            covered[int(is_old)] |= haversine <= math.sin(200 / 6_371_000) ** 2
        totals += np.prod(bbox_max - bbox_min) * np.array(
            [mask.sum(), covered.any(axis=0).sum(), (covered[1] & ~covered[0]).sum()]
        )
    return totals[1] / totals[0], totals[2] / totals[0]


def test_coverage_of_edge_case_geometries_matches_monte_carlo_estimate(spark):
    def make_ring(
        *vertices: tuple[float, float],
        origin: tuple[float, float] = (7, 60),
        unit: float = 0.005,
    ) -> list:
        return [
            [origin[0] + x * unit, origin[1] + y * unit]
            for x, y in (*vertices, vertices[0])
        ]

    def make_box(
        west: float, south: float, east: float, north: float, **kwargs
    ) -> list:
        return make_ring(
            (west, south), (east, south), (east, north), (west, north), **kwargs
        )

    shapes = {
        "overlapping holes": [
            [make_box(0, 0, 6, 4), make_box(1, 1, 3, 3), make_box(2, 2, 7, 3)]
        ],
        "overlapping parts": [
            [make_ring((0, 0), (5, 1), (1, 4))],
            [make_ring((1, 0), (6, 4), (0, 3))],
        ],
        "bow tie": [[make_ring((0, 0), (6, 4), (0, 4), (6, 0))]],
        "far exclave": [[make_box(0, 0, 2, 2)], [make_box(0, 900, 1, 901)]],
        "flat sliver": [[make_ring((0, 1), (6, 1.01), (6, 1.02))]],
        "date line": [[make_box(-1, 0, 0, 1, origin=(180, 0))]],
        "pole": [[make_box(-180, 89.99, 180, 90, origin=(0, 0), unit=1)]],
    }
    rng = np.random.default_rng(2)
    sites = [
        (60 + 0.02 * y, 7 + 0.03 * x, sample < 0.6)
        for x, y, sample in rng.random((12, 3)).tolist()
    ]
    sites += [sites[0], (0.002, -179.999, True), (89.998, 30.0, True)]
    geometries = (
        json.dumps({"type": "MultiPolygon", "coordinates": polygons})
        for polygons in shapes.values()
    )
    wards = [
        (ward_id, None, None, geometry) for ward_id, geometry in enumerate(geometries)
    ]
    zero_area = json.dumps(
        {"type": "Polygon", "coordinates": [make_ring((0, 0), (0, 3), (0, 1))]}
    )
    zones = parse_zones(
        make_df(
            spark,
            "wards",
            [*wards, (98, "no area", "0", zero_area), (99, "no shape", "0", None)],
        )
    )
    sites_df = make_df(
        spark,
        "lat double, lon double, old boolean",
        [*sites, (None, 7.0, True), (91.0, 0.0, True)],
    )
    with temporary_settings(spark, NO_BROADCAST):
        regions = {"near": "old OR new", "lost": "old AND NOT new"}
        actual = sorted(
            compute_coverage_fractions(
                zones, sites_df.selectExpr("*", "NOT old AS new"), 400, regions
            ).collect()
        )
    assert [row.id for row in actual] == list(range(len(shapes)))
    for row, (name, polygons) in zip(actual, shapes.items()):
        assert 0 < row.near < 1 and row[1:] == pytest.approx(
            estimate_coverage_shares(polygons, sites, rng), abs=0.006
        ), name
