"""Journeys (distinct sequences of stop calls) and the stations they connect.

A timetable runs each journey dozens of times a day, so time-independent results are computed on one
representative trip per journey and weighted by the trip count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routeshift.operators.arrivals import with_stop_code
from routeshift.primitives.blocks import BLOCK_COLUMN, stage_in_blocks
from routeshift.primitives.graphs import stage_and_check_any
from routeshift.primitives.groups import (
    count_preceding_rows,
    number_rows,
    over,
    summarize,
)
from routeshift.primitives.joins import (
    lookup_join,
    stage_for_size_estimate,
    repartition_across_cores,
)
from routeshift.primitives.skew import pair_join

_JOURNEY_KEY = ("trip_id", "source")
_FOCUS_KEY = ("focus_stop_code", "source")

# Skew threshold: the maximum number of pairs per station to count and rank in a single task.
PAIRS_PER_STATION = 2**18

# Each 64-bit hash is summed as three 21-bit chunks, which cannot overflow below 2**42 calls per trip.
_HASH_CHUNK_BITS = 21
_FINGERPRINT_AGGREGATES = {
    f"{name}_{chunk}": f"sum(shiftrightunsigned({name}, {chunk * _HASH_CHUNK_BITS}) & {2**_HASH_CHUNK_BITS - 1})"
    for name in ("hash_a", "hash_b")
    for chunk in range(3)
}


def select_representative_calls(
    stop_times: DataFrame, trips: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the calls of the lowest ``trip_id`` per journey and ``keys``, with the journey's ``n_trips``.

    Trips are deduplicated by a 126-bit fingerprint, the sum of their call hashes. The sum is order-independent,
    so it is partially aggregated before the shuffle and a trip's calls are never collected into one task.
    """
    calls = stop_times.select("trip_id", "stop_sequence", "stop_id")
    hashed = calls.selectExpr(
        "trip_id",
        "xxhash64(1, stop_sequence, stop_id) AS hash_a",
        "xxhash64(2, stop_sequence, stop_id) AS hash_b",
    )
    hash_sums = summarize(hashed, ["trip_id"], **_FINGERPRINT_AGGREGATES)
    fingerprints = lookup_join(
        hash_sums, trips.select("trip_id", *keys), ["trip_id"], hot_keys=False
    )
    representatives = summarize(
        fingerprints,
        [*_FINGERPRINT_AGGREGATES, *keys],
        trip_id="min(trip_id)",
        n_trips="count(*)",
    )
    return lookup_join(
        stage_in_blocks(calls),
        stage_for_size_estimate(representatives.drop(*_FINGERPRINT_AGGREGATES)),
        ["trip_id"],
    ).drop(BLOCK_COLUMN)


def journey_calls(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct calls with a stop code per journey and ``keys``, with their arrival count ``n_calls``."""
    calls = with_stop_code(
        select_representative_calls(stop_times, trips, keys), stops
    ).filter("stop_code IS NOT NULL")
    return summarize(
        calls,
        ["trip_id", *keys, "stop_sequence", "stop_id", "stop_code"],
        n_calls="sum(n_trips)",
    )


def trip_patterns(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Rank the distinct stop patterns of each raw route and direction by descending trip count."""
    route_key = ["route_id", "direction_id"]
    journeys = summarize(
        select_representative_calls(stop_times, trips, route_key),
        ["trip_id", *route_key, "n_trips"],
        stop_ids="sort_array(collect_set(struct(stop_sequence, stop_id))).stop_id",
    )
    patterns = summarize(
        journeys,
        [*route_key, "stop_ids"],
        n_trips="sum(n_trips)",
        example_trip_id="min(trip_id)",
    )
    ranked = number_rows(
        patterns, route_key, ["-n_trips", "example_trip_id"], "pattern_rank"
    )
    return ranked.select(
        *route_key, "pattern_rank", "stop_ids", "n_trips", "example_trip_id"
    )


def _join_on_journey(calls: DataFrame, other_calls: DataFrame) -> DataFrame:
    """Join each station, as ``focus_stop_code``, to the ``other_calls`` at other stations on its journeys.

    ``calls`` is the output of :func:`journey_calls` keyed by ``source``. The result needs all of these pairs;
    none is generated only to be discarded later.
    """
    focus_stations = repartition_across_cores(
        calls.selectExpr(*_JOURNEY_KEY, "stop_code AS focus_stop_code").distinct(),
        "trip_id",
        "focus_stop_code",
    )
    return pair_join(
        focus_stations, other_calls, _JOURNEY_KEY, where="stop_code != focus_stop_code"
    )


def related_stops(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the other stations that share a trip with each station, one row per distinct platform name."""
    return name_related_stops(
        _join_on_journey(calls, calls.select(*_JOURNEY_KEY, "stop_code").distinct()),
        stops,
    )


def related_stops_ranked(calls: DataFrame, stop_versions: DataFrame) -> DataFrame:
    """For each station and version, rank the other stops on its trips by call count; ties share a rank.

    A non-skewed station's pairs are shuffled once, then counted and ranked in one task. Only stations with more
    than ``PAIRS_PER_STATION`` pairs use the three-shuffle path that distributes them across tasks.
    """
    call_counts = summarize(
        _with_stop_name(calls, stop_versions),
        [*_JOURNEY_KEY, "stop_code", "stop_name"],
        n_calls="sum(n_calls)",
    )
    station_key = ["stop_code", "source"]
    journey_lengths = stage_for_size_estimate(
        summarize(calls, _JOURNEY_KEY, length="count(*)")
    )
    pair_counts = summarize(
        lookup_join(calls, journey_lengths, _JOURNEY_KEY),
        station_key,
        n_pairs="sum(length)",
    )
    skewed_stations, has_skew = stage_and_check_any(
        pair_counts.filter(f"n_pairs > {PAIRS_PER_STATION}").select(*station_key),
        "hubs",
        "true",
    )
    non_skewed_pairs = _join_on_journey(
        lookup_join(calls, skewed_stations.rows, station_key, "anti"), call_counts
    ).repartition(*_FOCUS_KEY)
    ranked = _count_visits(non_skewed_pairs).selectExpr(
        "*", f"rank() {over(_FOCUS_KEY, ['-visit_count'])} AS visit_rank"
    )
    if not has_skew:
        return ranked
    return ranked.unionByName(
        _rank_visits(
            _join_on_journey(
                lookup_join(calls, skewed_stations.rows, station_key, "semi"),
                call_counts,
            )
        )
    )


def find_related_platforms(arrivals: DataFrame, stops: DataFrame) -> DataFrame:
    """For each ``focus_stop_code`` and version, return other stations' platforms on its trips, with ``n_calls``.

    Callers should filter this plan to a few stations. Nothing is staged, so the filter is pushed down and selects
    their trips before calls are aggregated. For all stations, starting from :func:`journey_calls` is far cheaper.
    """
    stop_codes = stops.filter("stop_code IS NOT NULL").select("stop_id", "stop_code")
    calls = arrivals.select(*_JOURNEY_KEY, "stop_id")
    visits = (
        lookup_join(calls, stop_codes, ["stop_id"])
        .selectExpr(*_JOURNEY_KEY, "stop_code AS focus_stop_code")
        .distinct()
    )
    counts = summarize(
        lookup_join(calls, visits, _JOURNEY_KEY),
        [*_FOCUS_KEY, "stop_id"],
        n_calls="count(*)",
    )
    return lookup_join(
        counts, stop_codes, ["stop_id"], where="stop_code != focus_stop_code"
    )


def name_related_stops(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Build the :func:`related_stops` rows for the stations returned by :func:`find_related_platforms`."""
    names = stops.select("stop_code", "stop_name").distinct()
    return lookup_join(
        pairs.select("focus_stop_code", "stop_code").distinct(), names, ["stop_code"]
    )


def rank_related_stops(pairs: DataFrame, stop_versions: DataFrame) -> DataFrame:
    """Build the :func:`related_stops_ranked` rows for the stations returned by :func:`find_related_platforms`."""
    return _rank_visits(_with_stop_name(pairs, stop_versions))


def _with_stop_name(calls: DataFrame, stop_versions: DataFrame) -> DataFrame:
    return lookup_join(
        calls,
        stop_versions.select("source", "stop_id", "stop_name"),
        ["source", "stop_id"],
    )


def _count_visits(pairs: DataFrame) -> DataFrame:
    return summarize(
        pairs,
        [*_FOCUS_KEY, "stop_code", "stop_name"],
        visit_count="coalesce(sum(n_calls), 0)",
    )


def _rank_visits(pairs: DataFrame) -> DataFrame:
    ranked = count_preceding_rows(
        _count_visits(pairs), _FOCUS_KEY, ["-visit_count"], "n_busier", growth=None
    )
    return ranked.selectExpr("* EXCEPT (n_busier)", "int(n_busier + 1) AS visit_rank")
