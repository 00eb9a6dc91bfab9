"""Generate a small random feed in which nearly every row is an edge case. All names and corruption are synthetic.

Values are sampled from small pools, so ties, duplicates, conflicts and nulls often occur together.
"""

import json
from datetime import datetime
from pathlib import Path
from random import Random

from routeshift.sources.schemas import SHEETS, STOPS
from tests.support import write_tables

ACTIVE_FIX_VERSION = "revised-2025-04"
FIX_VERSIONS = [ACTIVE_FIX_VERSION] * 5 + [f"{ACTIVE_FIX_VERSION}-OFF", "legacy", None]
DATES = [
    "20250301",
    "20250411",
    "20250412",
    "20250413",
    "20250426",
    "20250427",
    "20250509",
    "20250511",
    "20250628",
]
BAD_DATES = [None, "20250230", "2025411", "2025-04-11", "20250411 ", "20250411\n", ""]
ROUTES = [
    "7",
    "7-1",
    "7-350",
    "7-354-1",
    "7-1-350",
    "07",
    "10",
    "301",
    "301-1",
    "302",
    "305",
    "3051",
    "R1",
    "-1",
]
ROUTES += ["40000", "999999999", "1234567890", "7-1\n"]
HEADSIGNS = [
    None,
    "",
    "Centre",
    "centre",
    "Centre ",
    'The "Loop", east',
    "Two\nlines",
    "Été",
    "back\\slash",
]
NAMES = [
    None,
    "",
    "A",
    "AB",
    "MILL / OAK",
    "OAK / MILL",
    "MILL / OAKS",
    "Mill / Oak",
    "MILL/OAK",
    "MILL / ÖAK",
]
NAMES += [
    "MILL / OAK / ELM",
    "OAK / OAK",
    "HARBOUR STATION 1A",
    "HARBOUR STATION 1B",
    "HARBOUR  STATION",
    "HARBOR STN",
]
NAMES += [
    " HARBOUR STATION",
    'PIER "9", WEST',
    "\U0001f68c DEPOT GATE",
    "\U0001f68c DEPOT GATES",
    "\N{FULLWIDTH TILDE}",
]
NAMES += ["LONG " * 50 + "ROAD", "LONG " * 50 + "ROAM"]
BAD_TIMES = [
    None,
    "",
    "TBD",
    "07:45",
    "12:61:00",
    " 09:10:00",
    "09:10:00\n",
    "100:00:00",
    "\N{ARABIC-INDIC DIGIT SEVEN}:05:00",
]
POSITIONS = [
    (None, None),
    (45.0, None),
    (0.0, 0.0),
    (91.0, 7.0),
    (45.0, 181.0),
    (float("nan"), 7.0),
    (90.0, 0.0),
]
POSITIONS += [
    (10.0, 179.9997),
    (10.0, -179.9998),
    (45.0, 7.0),
    (45.01, 7.005),
    (45.005, 7.0),
    (45.003, 7.003),
]
SEQUENCE_STYLES = [(1, 1)] * 5 + [
    (0, 1),
    (10, 10),
    (58, 1),
    (-3, 1),
    (65_530, 2),
    (-2_000_000_000, 300_000_000),
]


def _bbox_ring(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def _make_wards() -> list[tuple]:
    geometries = [
        {
            "type": "Polygon",
            "coordinates": [
                _bbox_ring(7, 45, 7.01, 45.01),
                _bbox_ring(7.002, 45.002, 7.004, 45.004),
            ],
        },
        {
            "coordinates": [_bbox_ring(7.006, 45.006, 7.015, 45.015)[::-1]],
            "type": "Polygon",
        },
        {
            "type": "MultiPolygon",
            "coordinates": [
                [_bbox_ring(-1, -1, 1, 1)],
                [[[7.011, 45], [7.02, 45.001], [7.017, 45.0199], [7.011, 45]]],
            ],
        },
        {"type": "Point", "coordinates": [7.005, 45.005]},
        {"type": "Polygon", "coordinates": []},
    ]
    geojson_texts = [
        *map(json.dumps, geometries),
        None,
        '{"type": "Polygon", "coordinates": [[[7, 45',
    ]
    return [
        (20 - index, [None, 'Ward "A"'][index % 2], f"0{index}", text)
        for index, text in enumerate(geojson_texts)
    ]


def _make_csv_content(
    rng: Random, columns: list[str], column_values: dict[str, list[str]]
) -> str:
    header = rng.sample(columns, len(columns) - rng.choice([0, 0, 1]))
    header += rng.choice([[], ["extra"], [columns[1]]])
    lines = [",".join(rng.choice([name, name, f'"{name}"']) for name in header)]
    edge_cases = [
        "",
        '""',
        "plain",
        " padded ",
        '"a, ""b"""',
        'bare "quote"',
        "007",
    ] * 6 + ['"open', '"a"b', "a,b"]
    for _ in range(rng.randrange(14)):
        lines.append(
            ",".join(rng.choice(column_values.get(name, edge_cases)) for name in header)
            if rng.random() < 0.9
            else ""
        )
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", chr(0xFEFF)])
        + line_ending.join(lines)
        + rng.choice([line_ending, "", "\r"])
    )


def _make_feed_files(rng: Random, stop_ids: list[str]) -> list[tuple]:
    coordinates = ["45.5", "-7", '"7.25"', "", "0.001"] * 4 + ["1e3", "7.", "N/A", " 4"]
    column_values = {
        "stop_id": [*stop_ids[:8], "NEW", "NEWER", ""],
        "stop_lat": coordinates,
        "stop_lon": coordinates,
        "source": [
            ACTIVE_FIX_VERSION,
            ACTIVE_FIX_VERSION,
            f"{ACTIVE_FIX_VERSION}-OFF",
            "",
        ],
    }
    file_schemas = [("stops.txt", list(STOPS))] * 2 + [
        ("null_code_fixes.csv", list(SHEETS["null_code_fixes"]))
    ]
    files = [
        (name, _make_csv_content(rng, columns, column_values))
        for name, columns in file_schemas * 5
    ]
    files += [
        files[0],
        ("stops.txt", ""),
        ("stops.txt", '"stop_id\n1'),
        ("other.txt", "stop_id\n1"),
    ]
    return [
        (index, name, datetime(2025, 5, rng.randint(1, 3)), text)
        for index, (name, text) in enumerate(files)
    ]


def _stop_times(rng: Random, trip_ids: list[str], stop_ids: list[str]) -> list[tuple]:
    stop_patterns = [
        (
            rng.choice(SEQUENCE_STYLES),
            rng.choices([*stop_ids[start : start + 9], "ghost"], k=rng.randint(1, 9)),
        )
        for start in rng.choices(range(len(stop_ids) - 4), k=45)
    ]
    rows = []
    for trip_id in trip_ids:
        (first_sequence, step), trip_stop_ids = rng.choice(stop_patterns)
        seconds = rng.choice(
            [4, 5, 6, 8, 8, 9, 14, 15, 16, 18, 22, 29]
        ) * 3600 + rng.choice([0, 1740, 3540])
        for index, stop_id in enumerate(trip_stop_ids):
            seconds += rng.choice([0, 59, 60, 60, 300, -120])
            time_str = f"{seconds // 3600:{rng.choice(['02', '01'])}}:{seconds // 60 % 60:02}:{seconds % 60:02}"
            arrival = rng.choice(BAD_TIMES) if rng.random() < 0.1 else time_str
            sequence = first_sequence + step * max(index - (rng.random() < 0.03), 0)
            row = (
                trip_id,
                arrival,
                time_str,
                stop_id,
                sequence,
                rng.choice([0, None]),
                rng.choice([0, None]),
            )
            rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def write_edge_case_feed(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    choice = rng.choice
    stop_ids = [str(number) for number in range(1, 91)]

    def make_stop_code(stop_id: str) -> str | None:
        return choice(
            [f"C{int(stop_id) // 3}"] * 8
            + [f"0C{int(stop_id) // 3}", None, None, choice(["", "C1"])]
        )

    def make_stop(stop_id: str) -> tuple:
        position = (
            choice(POSITIONS)
            if rng.random() < 0.3
            else (45 + rng.random() / 50, 7 + rng.random() / 50)
        )
        return (
            stop_id,
            make_stop_code(stop_id),
            choice(NAMES),
            *position,
            choice([None, "A", "B"]),
        )

    def sample_date(preferred_dates: list[str]) -> str | None:
        return choice(choice([preferred_dates] * 6 + [DATES, BAD_DATES]))

    stops = [make_stop(stop_id) for stop_id in stop_ids]
    services = [f"S{number}{choice(['', '-1', '-10'])}" for number in range(36)]
    trips = [
        (
            f"{number}{choice(['', '-1'])}",
            choice(ROUTES),
            choice(services),
            choice(HEADSIGNS),
            choice([0, 0, 1, None]),
        )
        for number in range(420)
    ]
    trip_ids = [trip[0] for trip in trips]
    rural_trips = [
        (f"R{number}", choice(["301", "305"]), "never", None, 0)
        for number in range(8, 12)
    ]
    stop_times = _stop_times(rng, [*trip_ids[:-10], "lost", "lost-1"], stop_ids)
    stop_times += [
        (trip[0], choice(["09:00:00", None]), None, "farm", 1, 0, 0)
        for trip in rural_trips * 2
    ]
    stop_times += [
        (f"twin-{row[0]}", *row[1:]) for row in stop_times if row[0] in trip_ids[:12]
    ]
    stop_times += [
        ("long", None, None, stop_id, sequence)
        for sequence, stop_id in enumerate(["yard", *stop_ids[:9]], 58)
    ]
    outlier_stops = [
        ("farm", "F", "FARM", 45.5, 7.5),
        ("shut", None, "SHUT", 45.6, 7.5),
        ("yard",),
    ]
    duplicate_trips = [(f"twin-{trip[0]}", *trip[1:]) for trip in trips[:12]]
    return write_tables(
        output_dir,
        calendar=[
            (
                service,
                *rng.choices([0, 0, 1, 1, None], k=7),
                sample_date(["20250301"]),
                sample_date(["20250426", "20250628"]),
            )
            for service in services[:31]
        ],
        calendar_dates=[
            (choice(services[:34]), sample_date(DATES), choice([1, 1, 2, 2, 3, None]))
            for _ in range(40)
        ],
        stops=stops + outlier_stops,
        trips=trips + rural_trips + duplicate_trips,
        stop_times=stop_times,
        stop_versions=[
            (*choice([row, row, make_stop(row[0])]), source)
            for source, fraction in (
                ("legacy", 0.85),
                ("revised", 0.85),
                ("draft", 0.05),
            )
            for row in stops
            if rng.random() < fraction
        ],
        null_code_fixes=[
            (
                choice(FIX_VERSIONS),
                choice([*stop_ids, None, "ghost"]),
                make_stop_code(choice(stop_ids)),
                None,
            )
            for _ in range(120)
        ],
        errant_code_fixes=[
            (
                choice(FIX_VERSIONS),
                stop_id,
                make_stop_code(stop_id),
                make_stop_code(stop_id),
                choice(HEADSIGNS),
            )
            for stop_id in rng.choices(stop_ids[:30], k=50)
        ],
        station_name_fixes=[
            (
                choice(FIX_VERSIONS),
                row[1],
                row[0],
                choice([row[2], row[2], "OLD"]),
                choice([None, "", "Mill", "Oak, Old"]),
            )
            for row in rng.choices(stops, k=120)
        ],
        forced_trips=[
            (choice(ROUTES), None, choice([*trip_ids, None])) for _ in range(300)
        ],
        wards=_make_wards(),
        feed_files=_make_feed_files(rng, stop_ids),
    )
