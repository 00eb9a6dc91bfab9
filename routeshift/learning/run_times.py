"""Stop-to-stop run time model, trained on one schedule version and applied to another."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeshift.config import Study
from routeshift.functions.geo import distance_m, is_valid_position
from routeshift.operators.arrivals import service_window_sql
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.blocks import block_key
from routeshift.primitives.groups import summarize, with_next_value
from routeshift.primitives.joins import (
    apply_by_group,
    lookup_join,
    stage_for_size_estimate,
)
from routeshift.workspace import stage

MAX_RUN_S = 3600

# Ordered from coarse to fine. Predictions use the most granular combination with enough training examples.
_FEATURES = ("distance_band", "service_window", "service_id")
_MIN_EXAMPLES = 5

_STOP_TIME_COLUMNS = (
    "arrival_time",
    "departure_time",
    "stop_id",
    "pickup_type",
    "drop_off_type",
)
_TRIP_KEYS = ("trip_id", *LABEL_COLUMNS)


def _link_consecutive_stops(placed: DataFrame) -> DataFrame:
    """Deduplicate to one ``call`` per trip and stop sequence, add the ``next`` one and flag conflicts as ``ambiguous``."""
    trip_keys = [*_TRIP_KEYS, *block_key(placed)]
    content_hash = f"xxhash64({', '.join(f'isnull({name}), {name}' for name in _STOP_TIME_COLUMNS)})"
    stop_times = summarize(
        placed.selectExpr("*", f"{content_hash} AS content"),
        [*trip_keys, "stop_sequence"],
        call="struct(min(arrival_s) AS time, min(stop_lat) AS lat, min(stop_lon) AS lon)",
        ambiguous="min(content) != max(content)",
    )
    return with_next_value(stop_times, trip_keys, "stop_sequence", "call", "next")


def build_trip_segments(
    arrivals: DataFrame, stops: DataFrame, study: Study
) -> DataFrame:
    """Build one segment per pair of consecutive stops in a trip, with the target ``run_s`` and its features.

    Both stops need a valid time and position, and the run time must be from 0 to ``MAX_RUN_S`` seconds. Duplicate
    rows count once. Trips with conflicting rows for a stop sequence are excluded, as their stop order is ambiguous.
    """
    positions = stops.filter(is_valid_position("stop_lat", "stop_lon")).select(
        "stop_id", "stop_lat", "stop_lon"
    )
    stop_pairs = apply_by_group(
        lookup_join(arrivals, positions, ["stop_id"], "left"),
        ["trip_id"],
        _link_consecutive_stops,
    )
    ambiguous_trips = stage_for_size_estimate(
        stop_pairs.filter("ambiguous").select("trip_id").distinct()
    )
    distance_expr = distance_m("call.lat", "call.lon", "next.lat", "next.lon")
    return (
        lookup_join(stop_pairs, ambiguous_trips, ["trip_id"], "anti")
        .filter("call.lat IS NOT NULL AND next.lat IS NOT NULL")
        .selectExpr(
            *_TRIP_KEYS,
            "stop_sequence",
            "call.time AS arrival_s",
            "next.time - call.time AS run_s",
            f"floor(6 * log2(100 + {distance_expr})) AS distance_band",
        )
        .filter(f"run_s BETWEEN 0 AND {MAX_RUN_S}")
        .selectExpr("*", service_window_sql(study))
    )


def fit_run_times(segments: DataFrame) -> DataFrame:
    """Compute the median run time at each rollup level (``depth``) of the features; depth 0 is the global median.

    Medians per distance band make no assumption about speed and are robust to bad stop coordinates, which produce
    segments thousands of kilometres long. About a hundred bands cover any distance on Earth, bounding the model size.
    """
    depth_expr = " + ".join(f"(1 - grouping({name}))" for name in _FEATURES)
    histogram = summarize(segments, [*_FEATURES, "run_s"], n="count(*)")
    medians = histogram.rollup(*_FEATURES).agg(
        expr(f"{depth_expr} AS depth"),
        expr("percentile(run_s, 0.5, n) AS median_s"),
        expr("sum(n) AS n_examples"),
    )
    return stage(
        medians.filter(f"depth = 0 OR n_examples >= {_MIN_EXAMPLES}"), "run-time-model"
    )


def predict_run_times(segments: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_s`` to each segment without using its ``run_s``; null if the model had no training examples."""
    predictions = segments.withColumn(
        "predicted_s", model.filter("depth = 0").select("median_s").scalar()
    )
    for depth in range(1, len(_FEATURES) + 1):
        medians = model.filter(f"depth = {depth}").select(
            *_FEATURES[:depth], "median_s"
        )
        predictions = lookup_join(
            predictions, medians, _FEATURES[:depth], "left"
        ).selectExpr(
            "* EXCEPT (median_s, predicted_s)",
            "coalesce(median_s, predicted_s) AS predicted_s",
        )
    return predictions
