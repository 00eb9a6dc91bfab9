"""Test the distributed primitives against brute-force reference implementations."""

import json
import math
from itertools import combinations, pairwise, permutations
from random import Random
from string import ascii_uppercase

import duckdb
import pytest

from routeshift.primitives import groups, text_joins
from routeshift.primitives.diameters import compute_diameters
from routeshift.primitives.graphs import connected_components
from routeshift.primitives.polygons import find_containing_zone
from routeshift.primitives.proximity import nearest_within, pairs_within
from routeshift.primitives.skew import pair_join
from routeshift.primitives.text_joins import (
    EditRule,
    edit_distance_pairs,
    trigram_pairs,
)
from routeshift.session import temporary_settings
from routeshift.sources.geojson import parse_zones
from tests.support import NO_BROADCAST, assert_same_rows, edits, make_df


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


@pytest.fixture(scope="module")
def scored(spark):
    rng = Random(1)
    boundary_values = [-(2**31), -65, -64, -1, 0, 1, 63, 64, 65_535, 65_536, 2**31 - 1]
    rows = [
        (
            rng.choice(["hot"] * 4 + ["a", "b", None]),
            rng.choice([None, 1, 2, 3]),
            str(row_id),
            rng.choice(boundary_values),
        )
        for row_id in range(9_900, 10_300)
    ]
    return make_df(spark, "key string, score bigint, id string, position int", rows)


def test_two_level_ranking_matches_window_functions(spark, scored):
    window = "OVER (PARTITION BY key ORDER BY score DESC NULLS LAST"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = groups.number_rows(scored, ["key"], ["-score", "id"], "n")
    assert len(numbered_df.inputFiles()) == 8
    assert_same_rows(numbered_df, scored.selectExpr("*", f"row_number() {window}, id)"))
    preceding_counts_df = groups.count_preceding_rows(
        scored, ["key"], ["-score"], "n", nullable=["key"]
    )
    assert_same_rows(
        preceding_counts_df, scored.selectExpr("*", f"rank() {window}) - 1")
    )
    assert_same_rows(
        groups.first_per_group(scored, ["key"], ["-score", "id"]),
        numbered_df.filter("n = 1").drop("n"),
    )


def test_dense_rank_and_next_value_support_full_integer_range(scored):
    df = scored.filter("key IS NOT NULL")
    window = "OVER (PARTITION BY key ORDER BY position)"
    assert_same_rows(
        groups.dense_rank_integers(df, ["key"], "position", "n"),
        df.selectExpr("*", f"dense_rank() {window}"),
    )
    unique_df = groups.summarize(df, ["key", "position"], id="min(id)")
    assert_same_rows(
        groups.with_next_value(unique_df, ["key"], "position", "id", "next"),
        unique_df.selectExpr("*", f"lead(id) {window}"),
    )


@pytest.mark.parametrize(
    "rule",
    [EditRule(0.8), EditRule(0.85), EditRule(0.3, max_distance=3, max_length_gap=2)],
)
@pytest.mark.parametrize("crowd_size", [3, 256])
def test_edit_distance_join_matches_brute_force(spark, monkeypatch, rule, crowd_size):
    plan_cuts = text_joins._plan_cuts
    levels = iter(range(3))
    # Force two more levels of splitting wherever possible, regardless of cost.
    monkeypatch.setattr(text_joins, "_MAX_COST", 100)
    monkeypatch.setattr(
        text_joins,
        "_plan_cuts",
        lambda *args: plan_cuts(*args) if next(levels) < 2 else None,
    )
    rng = Random(2)
    alphabet = "abAB é\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\U0001f68c"
    names = set()
    for length in [1, 2, 4, 5, 7, 10, 14, 19, 20, 25, 33, 34, 60]:
        original = rng.choices(alphabet, k=length)
        for _ in range(16):
            name = list(original)
            for _ in range(rng.randrange(5)):
                pos = rng.randrange(len(name) + 1)
                name[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            names.add("".join(name))
    expected = []
    for a, b in combinations(sorted(names - {""}), 2):
        if a[0] == b[0] and abs(len(a) - len(b)) <= rule.max_length_gap:
            distance = edits(a.lower(), b.lower())
            max_len = max(len(a), len(b))
            if (
                distance <= rule.max_distance
                and 100 * (max_len - distance)
                >= round(100 * rule.min_similarity) * max_len
            ):
                expected.append((a, b, distance))
    assert len(expected) > 200
    names_df = make_df(
        spark, "name string", [(name,) for name in [*names, *names, None]]
    )
    assert_same_rows(
        edit_distance_pairs(names_df, rule, crowd_size).drop("similarity"), expected
    )


@pytest.mark.parametrize(
    "shape", ["GRAND CENTRAL AVENUE / {}", "G{} / GRAND CENTRAL AVENUE"]
)
def test_similarity_joins_match_brute_force_with_long_common_prefix_or_suffix(
    spark, shape
):
    rng = Random(7)
    tokens = sorted(
        {
            "".join(rng.choices("ABCDEFGH", k=rng.choice([9] * 8 + [7, 10])))
            for _ in range(400)
        }
    )
    names_df = make_df(
        spark,
        "name string, on_left boolean, on_right boolean",
        [(shape.format(token), True, True) for token in tokens],
    )
    pair_distances = (
        (*sorted(map(shape.format, pair)), edits(*pair))
        for pair in combinations(tokens, 2)
    )
    assert_same_rows(
        edit_distance_pairs(names_df, EditRule(0.8)).drop("similarity"),
        [pair for pair in pair_distances if pair[2] <= 5],
    )

    trigrams = {
        name: set(zip(name, name[1:], name[2:])) for name in map(shape.format, tokens)
    }
    jaccard_scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in permutations(trigrams, 2)
    )
    assert_same_rows(
        trigram_pairs(names_df, 0.6),
        [pair for pair in jaccard_scores if pair[2] >= 0.6],
    )


def test_splitting_hot_prefix_and_suffix_buckets_in_one_group_preserves_all_pairs(
    spark, monkeypatch
):
    rng = Random(8)
    names = set()
    comparison_counts = []
    for template in ["STATION GRAND AVENUE / {}", "STATION {} / GRAND AVENUE"] * 400:
        name = list(template.format("".join(rng.choices(ascii_uppercase, k=14))))
        for _ in range(3):
            names.add("".join(name))
            for pos in rng.sample(range(1, len(name)), rng.randint(1, 3)):
                name[pos : pos + rng.randrange(2)] = rng.choices(
                    ascii_uppercase, k=rng.randrange(2)
                )

    def spy_pair_join(probe_df, index_df, keys, **options):
        comparison_counts.append(probe_df.join(index_df, keys).count())
        return pair_join(probe_df, index_df, keys, **options)

    monkeypatch.setattr(text_joins, "pair_join", spy_pair_join)
    names_df = make_df(spark, "name string", zip(names))
    with temporary_settings(spark, NO_BROADCAST):
        actual = (
            edit_distance_pairs(names_df, EditRule(0.8), crowd_size=40)
            .drop("similarity")
            .collect()
        )
    brute_force_sql = """SELECT a.name, b.name, levenshtein(a.name, b.name) AS distance FROM names a, names b
        WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 3 AND distance <= 5"""
    assert_same_rows(
        actual,
        duckdb.connect()
        .register("names", names_df.toArrow())
        .execute(brute_force_sql)
        .fetchall(),
    )
    edit_distance_pairs(names_df, EditRule(0.8), crowd_size=len(names) + 1)
    *level_counts, unsplit_count = comparison_counts
    assert (
        len(actual) > 1500
        and len(level_counts) > 2
        and sum(level_counts) < unsplit_count / 5
    )


def generate_positions(rng: Random, count: int) -> list[tuple[float, float]]:
    """Generate random coordinates in a town, in a cluster a few metres wide, near the pole and across the date line."""
    samplers = [
        lambda: (45 + rng.random() / 20, 7 + rng.random() / 20),
        lambda: (45 + rng.random() / 1e5, 7 + rng.random() / 1e5),
        lambda: (90 - rng.random() / 100, rng.uniform(-180, 180)),
        lambda: (rng.random() / 50, rng.choice([-1, 1]) * (180 - rng.random() / 200)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def test_distance_joins_match_brute_force_including_pole_and_date_line(spark):
    rng = Random(3)
    points = generate_positions(rng, 120)
    candidates = generate_positions(rng, 160)
    labelled = [
        (*coords, f"{index:03}")
        for index, coords in enumerate(candidates + candidates[:20])
    ]
    points_df = make_df(
        spark, "lat double, lon double", [*points, (None, 7.0), (95.0, 7.0)]
    )

    pairs_df = pairs_within(
        points_df, make_df(spark, "other_lat double, other_lon double", candidates), 300
    )
    assert_same_rows(
        pairs_df,
        [
            (*a, *b, metres(a, b))
            for a in points
            for b in candidates
            if metres(a, b) <= 300
        ],
    )

    expected = []
    for point in points:
        neighbours = [
            (label, metres(point, coords))
            for *coords, label in labelled
            if metres(point, coords) <= 500
        ]
        min_distance = min((distance for _, distance in neighbours), default=0)
        expected += sorted(
            (*point, label, distance)
            for label, distance in neighbours
            if distance <= min_distance + 0.001
        )[:1]
    assert 60 < len(expected) < len(points)
    assert_same_rows(
        nearest_within(
            points_df,
            make_df(spark, "lat double, lon double, label string", labelled),
            500,
        ),
        expected,
    )


def test_diameters_are_exact_for_large_groups_of_any_shape(spark):
    rng = Random(4)
    shapes = {
        "single": [(1.0, 2.0)] * 50,
        "few": generate_positions(rng, 9),
        "ring": [
            (45 + math.sin(step) / 100, 7 + math.cos(step) / 70.7)
            for step in range(200)
        ],
        "globe": [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)],
        "outlier": [
            (0.0, 0.0),
            *((45 + rng.random() / 1e4, 7 + rng.random() / 1e4) for _ in range(100)),
        ],
    }
    points_df = make_df(
        spark,
        "shape string, lat double, lon double",
        [(name, *point) for name in shapes for point in shapes[name]],
    )
    expected = [
        (name, max(metres(a, b) for a in points for b in points))
        for name, points in shapes.items()
    ]
    assert_same_rows(compute_diameters(points_df, "shape"), expected)


def test_connected_components_handle_long_chains_and_independent_graphs(spark):
    chain = [f"{index:03}" for index in range(200)]
    Random(5).shuffle(chain)
    edges = [("chain", a, b) for a, b in pairwise(chain)] + [
        ("stars", "999", node) for node in chain if node >= "100"
    ]
    edges += [("stars", "001", "002"), ("stars", "002", "001"), ("stars", "050", "050")]
    expected = [("chain", node, "000") for node in chain] + [
        ("stars", node, "100") for node in [*chain, "999"] if node >= "100"
    ]
    expected += [("stars", "001", "001"), ("stars", "002", "001")]
    assert_same_rows(
        connected_components(
            make_df(spark, "graph string, a string, b string", edges), ["graph"]
        ),
        expected,
    )


def ring(*vertices: tuple[float, float]) -> list:
    return [*vertices, vertices[0]]


def map_points_to_zones(spark, shapes: dict[int, list], points: list[tuple]) -> dict:
    wards = [
        (
            zone_id,
            None,
            None,
            json.dumps({"type": "MultiPolygon", "coordinates": shape}),
        )
        for zone_id, shape in shapes.items()
    ]
    points_df = make_df(
        spark,
        "point_id int, lon double, lat double",
        [(index, *point) for index, point in enumerate(points)],
    )
    matches = find_containing_zone(
        points_df, parse_zones(make_df(spark, "wards", wards))
    ).collect()
    return {points[row.point_id]: row.zone_id for row in matches}


def test_zone_lookup_excludes_boundaries_and_holes_and_prefers_lowest_zone_id(spark):
    shapes = {
        2: [
            [
                ring((0, 0), (4, 0), (4, 4), (0, 4)),
                ring((1, 1), (2, 1), (2, 2), (1, 2)),
            ],
            [ring((10, 0), (12, 2), (10, 4), (8, 2))],
        ],
        1: [[ring((3.5, 3.5), (3.5, 3.500001), (3.500001, 3.5))]],
        3: [[ring((-170, -80), (170, -80), (0, -10))]],
    }
    expected_zones = {
        (3, 3): 2,
        (0.5, 1): 2,
        (9, 2): 2,
        (3.5000001, 3.5000001): 1,
        (3.5, 3.5): 2,
        (-100, -70): 3,
    }
    unmatched_points = [
        (1.5, 1.5),
        (0, 2),
        (4, 4),
        (5, 1),
        (1.5, 1),
        (11, 1),
        (8.5, 0.5),
        (None, 1),
        (math.nan, 1),
        (1, math.inf),
    ]
    assert (
        map_points_to_zones(spark, shapes, [*expected_zones, *unmatched_points])
        == expected_zones
    )


def test_zone_lookup_handles_concave_polygon_with_thousands_of_vertices(spark):
    def radius(angle: float) -> float:
        return 1 + 0.5 * math.sin(9 * angle)

    angles = [step * math.tau / 4000 for step in range(4000)]
    shell = ring(
        *(
            (radius(angle) * math.cos(angle), radius(angle) * math.sin(angle))
            for angle in angles
        )
    )
    rng = Random(6)
    radial_margins = {}
    for x, y in ((rng.uniform(-2, 2), rng.uniform(-2, 2)) for _ in range(500)):
        radial_margins[x, y] = radius(math.atan2(y, x)) - math.hypot(x, y)
    non_boundary_points = [
        point for point in radial_margins if abs(radial_margins[point]) > 0.001
    ]
    assert map_points_to_zones(spark, {1: [[shell]]}, non_boundary_points) == {
        point: 1 for point in non_boundary_points if radial_margins[point] > 0
    }


def test_zone_lookup_excludes_overlapping_and_protruding_holes(spark):
    shell = ring((0, 0), (9, 0), (9, 9), (0, 9))
    holes = [
        ring((1, 1), (4, 1), (4, 4), (1, 4)),
        ring((3, 3), (12, 3), (12, 5), (3, 5)),
    ]
    assert map_points_to_zones(
        spark, {1: [[shell, *holes]]}, [(3.5, 3.5), (10, 4), (2, 8)]
    ) == {(2, 8): 1}
