"""Enrich stop times with service window, schedule version, service day and station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeshift.config import Study
from routeshift.functions.clock import (
    parse_clock_seconds,
    to_decimal_hours,
    service_window,
)
from routeshift.functions.labels import normalize_route_id, get_published_source
from routeshift.operators.trips import LABEL_COLUMNS
from routeshift.primitives.blocks import block_key
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import apply_by_group, lookup_join, union_all
from routeshift.sources.schemas import STOP_TIMES

MODEL_COLUMNS = (
    *STOP_TIMES,
    "arrival_time_frac",
    "service_window",
    *LABEL_COLUMNS,
    "stop_code",
)


def with_service_windows(stop_times: DataFrame, study: Study) -> DataFrame:
    """Add ``arrival_s``, ``arrival_time_frac`` and ``service_window``."""
    return stop_times.selectExpr(
        "*", f"{parse_clock_seconds('arrival_time')} AS arrival_s"
    ).selectExpr(
        "*",
        f"{to_decimal_hours('arrival_s')} AS arrival_time_frac",
        service_window_sql(study),
    )


def service_window_sql(study: Study) -> str:
    """Return the SQL expression that derives ``service_window`` from ``arrival_s``."""
    return f"{service_window(to_decimal_hours('arrival_s'), study)} AS service_window"


def with_stop_code(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the ``stop_code`` of each row's platform, or null if the platform is unknown or has no code."""
    return lookup_join(
        df, stops.selectExpr("stop_id", "stop_code"), ["stop_id"], "left"
    )


def select_public_trip_columns(trips: DataFrame, study: Study) -> DataFrame:
    """Select the sampled trip columns used to enrich arrivals: labels, public route ID, direction and headsign."""
    route_expr = f"{normalize_route_id('route_id', study)} AS route_id"
    return trips.selectExpr(
        "trip_id", *LABEL_COLUMNS, route_expr, "direction_id", "trip_headsign"
    )


def enrich_stop_times(
    stop_times: DataFrame, trips: DataFrame, stops: DataFrame, study: Study
) -> DataFrame:
    """Return all stop times with ``MODEL_COLUMNS``. Rows with no match in ``trips`` get a null version and day."""
    labelled = lookup_join(
        stop_times, trips.selectExpr("trip_id", *LABEL_COLUMNS), ["trip_id"], "left"
    )
    return with_service_windows(with_stop_code(labelled, stops), study).selectExpr(
        *MODEL_COLUMNS, *block_key(stop_times)
    )


def split_used_stop_times(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split enriched stop times into ``(sampled, unsampled)`` DataFrames."""
    return enriched.filter("service_id IS NOT NULL"), enriched.filter(
        "service_id IS NULL"
    )


def deduplicate_calls(stop_times: DataFrame) -> DataFrame:
    """Drop duplicate rows. Duplicates share a ``trip_id``, so only trips that span multiple blocks are shuffled."""
    return apply_by_group(stop_times, ["trip_id"], lambda df: df.distinct())


def restore_unfiltered(*dfs: DataFrame) -> DataFrame:
    """Rebuild a table as the deduplicated union of its retained and filtered-out rows."""
    return deduplicate_calls(union_all(dfs))


def relabel_source(df: DataFrame, study: Study) -> DataFrame:
    """Replace the version names in ``source`` with their published names."""
    return df.withColumn("source", expr(get_published_source("source", study)))


def count_platform_arrivals(arrivals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count arrivals per platform and ``keys`` as ``n_stops``, including duplicates.

    Station metrics build on these counts. Pre-aggregating before any join on the stop keeps a busy terminal's rows
    out of the shuffle.
    """
    return summarize(arrivals, [*keys, "stop_id"], n_stops="count(*)")
