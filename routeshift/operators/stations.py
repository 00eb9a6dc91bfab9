"""Normalization of platforms into stations: the canonical platform, name and location for each stop code.

``usage`` is always the output of :func:`routeshift.operators.arrivals.count_platform_arrivals`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.literals import literal
from routeshift.primitives.groups import first_per_group, number_rows, summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.sources.schemas import STOPS

PLACE = ("stop_name", "stop_lat", "stop_lon")
_VERSION_STATION_KEY = ("source", "stop_code")
_VERSION_PLATFORM_KEY = ("source", "stop_id")


def union_stop_lists(stops_by_version: Mapping[str, DataFrame]) -> DataFrame:
    """Build ``stop_versions`` from separately published stop lists."""
    tagged = (
        stops.selectExpr(*STOPS, f"{literal(source)} AS source")
        for source, stops in stops_by_version.items()
    )
    return union_all(tagged)


def stops_by_source(stops: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Build ``stop_versions`` from a single feed by assigning each version the stops it serves."""
    return lookup_join(
        arrivals.select(*_VERSION_PLATFORM_KEY).distinct(), stops, ["stop_id"]
    )


def normalize_stops(
    stops: DataFrame, usage: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the attributes of each served station's busiest platform, breaking ties by lowest ``stop_id``.

    To normalize each version separately, pass ``stop_versions`` as ``stops`` with ``scope=["source"]``.
    """
    served = lookup_join(
        usage,
        stops.filter("stop_code IS NOT NULL"),
        [*scope, "stop_id"],
        hot_keys=False,
    )
    platforms = served.selectExpr(*scope, "stop_code", "stop_id", *PLACE, "n_stops")
    busiest = first_per_group(platforms, [*scope, "stop_code"], ["-n_stops", "stop_id"])
    return busiest.selectExpr(
        *scope,
        "stop_code",
        *(f"{name} AS {name}_normalized" for name in ("stop_id", *PLACE)),
    )


def canonical_stop_ids(
    stops: DataFrame, usage: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``stop_id_normalized`` of each served station."""
    return normalize_stops(stops, usage, scope).select(
        *scope, "stop_code", "stop_id_normalized"
    )


def attach_canonical_stop(
    stops: DataFrame, stations: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join each served station's columns to all of its platforms, including unused ones."""
    return lookup_join(stops, stations, [*scope, "stop_code"])


def rank_platforms_by_usage(stop_versions: DataFrame, usage: DataFrame) -> DataFrame:
    """Rank served platforms by arrival count within each version and code; null codes are ranked as one group."""
    served = lookup_join(usage, stop_versions, _VERSION_PLATFORM_KEY).select(
        "stop_id", "stop_code", *PLACE, "source", "n_stops"
    )
    return number_rows(
        served, _VERSION_STATION_KEY, ["-n_stops", "stop_id"], "n_stops_rank"
    )


def find_renamed_stops(version_stations: DataFrame, study: Study) -> DataFrame:
    """Return stop codes whose station has different non-null names in the two versions."""
    aggregates = {
        f"name_{source}": f"min(stop_name_normalized) FILTER (WHERE source = {literal(source)})"
        for source in study.sources
    }
    return summarize(version_stations, ["stop_code"], **aggregates).filter(
        " != ".join(aggregates)
    )


def _count_arrivals_by_attributes(
    usage: DataFrame, stop_versions: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count arrivals per version, corrected code and platform ``attributes`` from that version's stop list."""
    with_attributes = lookup_join(
        usage,
        stop_versions.select(*_VERSION_PLATFORM_KEY, *attributes),
        _VERSION_PLATFORM_KEY,
    )
    return summarize(
        with_attributes, [*_VERSION_STATION_KEY, *attributes], stop_count="sum(n_stops)"
    )


def rank_stop_names(usage: DataFrame, stop_versions: DataFrame) -> DataFrame:
    """Rank each station's names by arrival count. ``usage`` must include ``source`` and ``stop_code``."""
    name_counts = _count_arrivals_by_attributes(usage, stop_versions, ["stop_name"])
    return number_rows(
        name_counts, _VERSION_STATION_KEY, ["-stop_count", "stop_name"], "rn"
    )


def _sort_by_arrivals(
    usage: DataFrame,
    stop_versions: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    top_attributes = first_per_group(
        _count_arrivals_by_attributes(usage, stop_versions, attributes),
        _VERSION_STATION_KEY,
        ["-stop_count", *attributes],
    )
    totals = summarize(usage, keys, n="sum(n_stops)")
    with_attributes = lookup_join(
        totals, top_attributes, _VERSION_STATION_KEY, "left"
    ).select(*keys, *attributes, "n")
    return with_attributes.orderBy(with_attributes["n"].desc(), *keys)


def busiest_stops(usage: DataFrame, stop_versions: DataFrame) -> DataFrame:
    """Return arrival counts per version, service day and station with its most used name, busiest first."""
    return _sort_by_arrivals(
        usage, stop_versions, ["source", "service_id", "stop_code"], ["stop_name"]
    )


def busiest_stop_locations(usage: DataFrame, stop_versions: DataFrame) -> DataFrame:
    """Return arrival counts per version and station with its most used name and location, busiest first."""
    return _sort_by_arrivals(usage, stop_versions, _VERSION_STATION_KEY, PLACE)


def _find_shared_codes(stop_versions: DataFrame) -> DataFrame:
    return summarize(
        stop_versions, _VERSION_STATION_KEY, n_platforms="count(*)"
    ).filter("n_platforms > 1")


def multiplatform_stops(stop_versions: DataFrame) -> DataFrame:
    """Return the platforms of each version's multi-platform stations, with ``n_platforms``."""
    platforms = stop_versions.select(*_VERSION_PLATFORM_KEY, "stop_code", *PLACE)
    return lookup_join(
        platforms, _find_shared_codes(stop_versions), _VERSION_STATION_KEY
    )


def multiplatform_codes(stop_versions: DataFrame) -> DataFrame:
    """Return the distinct codes, including null, shared by multiple platforms within a version."""
    return _find_shared_codes(stop_versions).select("stop_code").distinct()


def name_worksheet_by_source(
    stop_versions: DataFrame, version_stations: DataFrame
) -> DataFrame:
    """Build per-version name worksheet rows for stations that have multiple platforms in any version."""
    multiplatform_stations = lookup_join(
        version_stations,
        multiplatform_codes(stop_versions),
        ["stop_code"],
        "semi",
        hot_keys=False,
    )
    return multiplatform_stations.selectExpr(
        *_VERSION_STATION_KEY,
        "stop_id_normalized",
        "stop_name_normalized",
        "'' AS stop_name_corrected",
    )
