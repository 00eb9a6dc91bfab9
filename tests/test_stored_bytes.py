"""Test that loaded stop times are stored compactly and losslessly."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from routeshift import Model
from routeshift.session import temporary_settings
from routeshift.sources.schemas import STOP_TIMES
from tests.support import NO_BROADCAST, assert_same_rows, write_tables

# Synthetic arrival and departure times: equal, different, differently formatted, empty and null.
TIMES = [
    ("08:00:00", "08:00:00"),
    ("08:05:00", "08:06:00"),
    ("8:10:00", "08:10:00"),
    ("08:15:00", ""),
    ("08:20:00", None),
    (None, "08:25:00"),
    (None, None),
]
STOP_TIME_ROWS = [
    ("1", arrival, departure, "A", sequence, 0, None)
    for sequence, (arrival, departure) in enumerate(TIMES)
]


@pytest.fixture
def model(spark, tmp_path) -> Model:
    feed_dir = write_tables(
        tmp_path / "feed",
        calendar=[("W", 1, 1, 1, 1, 1, 0, 0, "20250302", "20250426")],
        trips=[("1", "7", "W", "END", 0)],
        stops=[("A", "100", "MILL", 45.0, -75.0)],
        stop_times=STOP_TIME_ROWS,
    )
    return Model.from_folder(spark, feed_dir)


def test_departure_time_is_stored_only_when_it_differs_from_arrival_time(spark, model):
    with temporary_settings(spark, NO_BROADCAST):
        stop_times_df = model.in_bulk().calls
    assert_same_rows(stop_times_df.select(*STOP_TIMES), STOP_TIME_ROWS)
    stored_table = pq.read_table(
        [urlparse(path).path for path in stop_times_df.inputFiles()]
    )
    assert sorted(stored_table["departure_time"].drop_null().to_pylist()) == [
        "",
        "08:06:00",
        "08:10:00",
        "08:25:00",
    ]
