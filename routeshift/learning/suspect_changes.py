"""Distinguish real service changes from those caused by data quality faults.

Arrivals are counted as the model reports them, and again after each of four repairs. The fully repaired counts
define the baseline distribution of changes. An outlier in the reported changes is suspect if the repairs remove most
of its deviation from the baseline, and the repair with the largest effect identifies the likely fault.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.geo import distance_m
from routeshift.functions.literals import literal
from routeshift.operators.arrivals import with_service_windows
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate
from routeshift.primitives.proximity import nearest_within
from routeshift.workspace import stage

# Repairs are cumulative: each variant after the first fixes one more fault than the previous one.
_BASE_COUNT_VARIANTS = ("reported", "running", "single")
_COUNT_VARIANTS = (*_BASE_COUNT_VARIANTS, "coded", "repaired")
_FAULT_TYPES = (
    "mislabelled_calendar",
    "doubled_arrivals",
    "missing_code",
    "wrong_code",
)

# A new platform within this distance of a removed one with the same name is treated as the same platform.
_SAME_PLACE_M = 15
# Maximum distance between a station's main platform and its other platforms.
_SAME_STATION_M = 300

_SIDES = ("old", "new")
_PEER_GROUP_KEYS = ("entity_kind", "service_id")

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Prevents a change of a few percent from being an outlier when most entities do not change at all.
_MIN_SPREAD = 0.05


def _count_platform_arrivals(
    stop_times: DataFrame,
    reported_trips: DataFrame,
    running_trips: DataFrame,
    study: Study,
) -> DataFrame:
    """Count arrivals per day, route and platform: as reported, with the exact calendar, and after deduplication."""
    tagged_trips = reported_trips.selectExpr("*", "true AS as_reported").union(
        running_trips.selectExpr("*", "false")
    )
    trips = summarize(
        tagged_trips,
        ["trip_id", *LABEL_COLUMNS, "route_id", "direction_id"],
        reported="bool_or(as_reported)",
        running="bool_or(NOT as_reported)",
    )
    # Arrivals with the same route, direction, platform and second are duplicate records of one vehicle.
    arrivals = with_service_windows(
        lookup_join(stop_times, stage_for_size_estimate(trips), ["trip_id"]), study
    ).selectExpr("*", "coalesce(arrival_s, xxhash64(trip_id, stop_sequence)) AS moment")
    counts_by_time = summarize(
        arrivals,
        [*LABEL_COLUMNS, "route_id", "direction_id", "stop_id", "moment"],
        reported="count_if(reported)",
        running="count_if(running)",
        single="least(count_if(running), 1)",
    )
    aggregations = {
        f"{variant}_{side}": f"sum(if(source = {literal(source)}, {variant}, 0))"
        for variant in _BASE_COUNT_VARIANTS
        for side, source in zip(_SIDES, study.sources)
    }
    return summarize(
        counts_by_time, ["service_id", "route_id", "stop_id"], **aggregations
    )


def _find_miscoded_platforms(platforms: DataFrame, counts: DataFrame) -> DataFrame:
    """Return platforms whose ``station`` is likely wrong, with the corrected ``true_station``, or null if unknown.

    A platform is flagged if it is near a station whose code differs only in leading zeros, is far from its assigned
    station, or has the name and position, but not the code, of a valid platform that is no longer served.
    """
    stop_totals = summarize(
        counts, ["stop_id"], old="sum(single_old)", new="sum(single_new)"
    )
    complete_platforms = platforms.filter(
        "station IS NOT NULL AND stop_name IS NOT NULL AND (lat != 0 OR lon != 0)"
    )
    platform_totals = stage(
        lookup_join(stop_totals, complete_platforms, ["stop_id"], hot_keys=False),
        "platforms",
    )

    padding_mismatches = _add_main_platform(
        platform_totals, "trim(LEADING '0' FROM station)"
    ).filter("is_near AND station != main.station")
    location_mismatches = _add_main_platform(platform_totals, "station").filter(
        "NOT is_near AND stop_name != main.stop_name"
    )
    miscoded = padding_mismatches.selectExpr("stop_id", "main.station AS label").union(
        location_mismatches.selectExpr("stop_id", "NULL")
    )
    miscoded = stage(miscoded, "miscoded")

    labelled = platform_totals.withColumnRenamed("station", "label")
    removed = lookup_join(
        labelled.filter("old > 0 AND new = 0"), miscoded, ["stop_id"], "anti"
    )
    added = labelled.filter("old = 0 AND new > 0")
    unmatched = lookup_join(
        added, removed.select("label", "stop_name"), ["label", "stop_name"], "anti"
    ).drop("label")
    nearest = nearest_within(unmatched, removed, _SAME_PLACE_M, ["stop_name"])
    replacements = lookup_join(unmatched, nearest, ["stop_name", "lat", "lon"]).select(
        "stop_id", "label"
    )
    return summarize(
        miscoded.union(replacements),
        ["stop_id"],
        true_station="min(label)",
        miscoded="true",
    )


def _add_main_platform(platforms: DataFrame, key_expr: str) -> DataFrame:
    """Add ``main``, the platform with the most service in both versions for each key, and an ``is_near`` flag."""
    keyed = platforms.selectExpr("*", f"{key_expr} AS key")
    main_platforms = first_per_group(
        keyed, ["key"], ["-least(old, new)", "-old", "-new", "stop_id"]
    )
    joined = lookup_join(
        keyed,
        main_platforms.selectExpr(
            "key", "struct(station, stop_name, lat, lon) AS main"
        ),
        ["key"],
    )
    return joined.selectExpr(
        "*",
        f"{distance_m('lat', 'lon', 'main.lat', 'main.lon')} <= {_SAME_STATION_M} AS is_near",
    )


def service_counts(
    stop_times: DataFrame,
    reported_trips: DataFrame,
    running_trips: DataFrame,
    stops: DataFrame,
    study: Study,
) -> DataFrame:
    """Count arrivals for every route and station per service day, for each version and count variant.

    The two trip tables are ``arrival_trips`` of the model under review and of one with the exact calendar. The last
    two variants assign a platform with no code to the station of the same name, if that is unique. The last variant
    also reassigns platforms that are missing a leading zero or have another stop's code to the correct station.
    """
    codes_by_name = summarize(
        stops,
        ["stop_name"],
        sole_code="if(min(stop_code) = max(stop_code), min(stop_code), NULL)",
    )
    platforms = lookup_join(stops, codes_by_name, ["stop_name"], "left").selectExpr(
        "*",
        "stop_lat AS lat",
        "stop_lon AS lon",
        "coalesce(stop_code, sole_code) AS station",
    )
    counts = stage(
        _count_platform_arrivals(stop_times, reported_trips, running_trips, study),
        "platform-counts",
    )
    recoded = lookup_join(
        platforms,
        _find_miscoded_platforms(platforms, counts),
        ["stop_id"],
        "left",
        hot_keys=False,
    )
    entities = lookup_join(counts, recoded, ["stop_id"], "left").selectExpr(
        "*",
        """stack(3, 'route', route_id, true, true, true,
                    'station', station, stop_code IS NOT NULL, true, miscoded IS NULL,
                    'station', true_station, false, false, true)
           AS (entity_kind, entity_id, as_given, once_coded, once_repaired)""",
    )
    sum_specs = {variant: ("as_given", variant) for variant in _BASE_COUNT_VARIANTS}
    sum_specs |= {
        "coded": ("once_coded", "single"),
        "repaired": ("once_repaired", "single"),
    }
    return summarize(
        entities.filter("entity_id IS NOT NULL"),
        [*_PEER_GROUP_KEYS, "entity_id"],
        **{
            f"{variant}_{side}": f"sum(if({condition}, {base_variant}_{side}, 0))"
            for variant, (condition, base_variant) in sum_specs.items()
            for side in _SIDES
        },
    )


def _log_change(variant: str) -> str:
    return f"ln(({variant}_new + 1) / ({variant}_old + 1))"


def flag_suspect_changes(
    counts: DataFrame, study: Study, threshold: float = 3.0
) -> DataFrame:
    """Classify each row of :func:`service_counts` relative to the other routes, or stations, on its service day.

    ``score`` is the robust z-score of the reported change, and ``verdict`` is ``normal`` within the threshold.
    Beyond it, a change is ``suspect``, with a ``likely_fault``, if the repairs at least halve its deviation
    from the baseline. Otherwise it is probably real: ``added``, ``withdrawn`` or ``unusual``.
    """
    counts = stage(counts, "service-counts")
    # Round to limit the number of distinct values that the exact percentile has to track.
    baselines = summarize(
        counts.filter("repaired_old > 0 AND repaired_new > 0"),
        _PEER_GROUP_KEYS,
        quartiles=f"percentile(round({_log_change('repaired')}, 3), array(0.25, 0.5, 0.75))",
    )
    scored = lookup_join(counts, baselines, _PEER_GROUP_KEYS, "left").selectExpr(
        "*",
        *(
            f"{_log_change(variant)} - coalesce(quartiles[1], 0) AS {variant}"
            for variant in _COUNT_VARIANTS
        ),
        f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}D, {_MIN_SPREAD}D) AS spread",
    )
    verdict = f"""CASE WHEN abs(reported) <= {literal(float(threshold))} * spread THEN 'normal'
                       WHEN abs(repaired) <= abs(reported) / 2 THEN 'suspect'
                       WHEN reported_old = 0 AND reported_new > 0 THEN 'added'
                       WHEN reported_old > 0 AND reported_new = 0 THEN 'withdrawn'
                       ELSE 'unusual' END"""
    repair_effects = ", ".join(
        f"struct(abs({before} - {after}) AS effect, '{fault}' AS fault)"
        for fault, (before, after) in zip(_FAULT_TYPES, pairwise(_COUNT_VARIANTS))
    )
    return scored.selectExpr(
        "entity_kind",
        "entity_id",
        "service_id",
        *(
            f"reported_{side} AS n_{source}"
            for side, source in zip(_SIDES, study.sources)
        ),
        *(
            f"repaired_{side} AS n_{source}_repaired"
            for side, source in zip(_SIDES, study.sources)
        ),
        "reported / spread AS score",
        f"{verdict} AS verdict",
        f"if({verdict} = 'suspect', array_max(array({repair_effects})).fault, NULL) AS likely_fault",
    )
