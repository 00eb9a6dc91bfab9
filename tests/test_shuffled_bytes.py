"""Test that shuffle bytes per stop time stay low when trips and stops are too large to broadcast."""

from random import Random

import pytest

from routeshift import Model
from routeshift.plans.sql_api import find_heaviest_arguments
from routeshift.session import temporary_settings
from tests.support import NO_BROADCAST, recorded_shuffles, write_tables

TRIPS, STOPS = 600, 50

# Maximum shuffle bytes for a micro-batch containing a single stop time.
BYTES_PER_BATCH = {
    "split_arrivals": 15_000,
    "keep_stop_frequency": 15_000,
    "keep_headway_spans": 15_000,
}


@pytest.fixture(scope="module")
def line_dir(tmp_path_factory) -> str:
    """Write a synthetic route with many long trips: a third per schedule version and a third on no sample day."""
    rng, stop_times = Random(3), []
    date_ranges = {
        "W": ("20250302", "20250426"),
        "W-1": ("20250427", "20250628"),
        "X": ("20240101", "20240102"),
    }
    for trip in range(TRIPS):
        arrival_seconds = rng.randrange(5 * 3600, 22 * 3600)
        for stop in range(STOPS):
            arrival_seconds += rng.randrange(30, 120)
            time = f"{arrival_seconds // 3600:02}:{arrival_seconds // 60 % 60:02}:{arrival_seconds % 60:02}"
            stop_times.append((str(trip), time, time, str(stop), stop + 1, 0, 0))
    stops = [
        (str(stop), f"C{stop}", f"STOP {stop}", 45 + stop / 500, -75.0, None)
        for stop in range(STOPS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("line"),
        calendar=[
            (service_id, 1, 1, 1, 1, 1, 0, 0, *date_range)
            for service_id, date_range in date_ranges.items()
        ],
        trips=[
            (str(trip), "7", list(date_ranges)[trip % 3], "END", 0)
            for trip in range(TRIPS)
        ],
        stops=stops,
        stop_versions=[
            (*stop, source) for stop in stops for source in ("legacy", "revised")
        ],
        stop_times=stop_times,
    )


def test_find_heaviest_arguments_avoids_shuffling_stop_times(spark, line_dir):
    model = Model.from_folder(spark, line_dir)
    with temporary_settings(spark, NO_BROADCAST), recorded_shuffles(
        spark
    ) as shuffle_bytes:
        arguments = find_heaviest_arguments(
            model, model.feed.stops.filter("stop_code IS NULL")
        )
    assert sum(shuffle_bytes) / (TRIPS * STOPS) < 12
    assert (arguments["trip_stop_details"], arguments["related_stops_ranked"]) == (
        "0",
        "C0",
    )
