"""Service level metrics and comparisons before and after the redesign."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import (
    changes,
    effort,
    frequency,
    journeys,
    services,
    stations,
    trip_changes,
    trips,
    wards,
)
from routeshift.operators.arrivals import select_public_trip_columns, relabel_source
from routeshift.plans.model import Model
from routeshift.plans.reports import HEADLINE_DAYS, HEADLINE_WINDOWS, station_comparison
from routeshift.primitives.groups import summarize
from routeshift.queries.output import publish_csv_report
from routeshift.sources.feed import Feed
from routeshift.sources.geojson import parse_zones
from routeshift.workspace import stage


def compare_stop_frequency(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    windows: Sequence[str] = HEADLINE_WINDOWS,
    days: Sequence[str] = HEADLINE_DAYS,
) -> DataFrame:
    """Compare each station's arrival counts before and after the redesign for the given windows and service days.

    This is the study's main query. Stop times are deduplicated, and stations with no matching arrivals are
    retained with zero counts.
    """
    return station_comparison(Model.from_folder(spark, data_dir, study), windows, days)


def frequency_pivot(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    windows: Sequence[str] = HEADLINE_WINDOWS,
    days: Sequence[str] = HEADLINE_DAYS,
    fill: int | None = None,
) -> DataFrame:
    """Pivot arrival counts by version for the stop codes served in the given windows and service days."""
    model = Model.from_folder(spark, data_dir, study)
    counts_df = relabel_source(
        frequency.stop_frequency(model.arrivals, model.stops), study
    )
    return frequency.frequency_pivot(counts_df, windows, days, study, fill)


def raw_stop_frequency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count arrivals per version, service day, window and station, including duplicates."""
    model = Model.from_folder(spark, data_dir, study)
    return frequency.raw_stop_frequency(model.arrivals, model.stops)


def exact_stop_frequency(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count distinct arrivals per version, service day, window and station in exact calendar mode.

    A trip is counted for every version and service day on which it runs, so a service that runs all week or spans
    the cutover is not attributed to just one day of one version.
    """
    model = Model.from_folder(spark, data_dir, replace(study, calendar_mode="exact"))
    return relabel_source(frequency.stop_frequency(model.arrivals, model.stops), study)


def approx_ward_trips(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute approximate distinct trip counts per ward and across all wards.

    Station-level counts are not additive because one trip serves many stations. The grand total row has a null
    ward number.
    """
    model = Model.from_folder(spark, data_dir, study)
    return changes.approx_ward_trips(
        model.arrivals, model.stops, model.located_stations
    )


def station_service_change(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each version's first and last arrival, and the routes lost and gained, per station and service day."""
    model = Model.from_folder(spark, data_dir, study)
    return changes.station_service_change(model.arrivals, model.stops, study)


def lost_station_alternatives(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    walk_m: float = 1000,
) -> DataFrame:
    """For each station that loses a service day, find the nearest station within walking distance served that day."""
    model = Model.from_folder(spark, data_dir, study)
    usage_df = stage(model.usage(trips.LABEL_COLUMNS), "usage")
    stations_df = stations.normalize_stops(
        model.stops, summarize(usage_df, ["stop_id"], n_stops="sum(n_stops)")
    )
    return changes.lost_station_alternatives(usage_df, stations_df, study, walk_m)


def service_volume(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count trips and arrivals per version and service day as a sanity check."""
    model = Model.from_folder(spark, data_dir, study)
    return trips.service_volume(model.trips, model.arrivals)


def daily_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count services, trips and stop times for each date in the feed, to help choose representative days."""
    feed = Feed.from_folder(spark, data_dir)
    return services.daily_service_levels(
        feed.calendar, feed.calendar_dates, feed.trips, feed.stop_times
    )


def route_operating_effort(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate trips, vehicle hours, kilometres and peak concurrent vehicles per route, version and service day.

    Rows with a null route are network-wide rollups. They show whether the redesign reduces service or only
    redistributes it.
    """
    model = Model.from_folder(spark, data_dir, study).in_bulk()
    return effort.compute_operating_effort(
        select_public_trip_columns(model.trips, study),
        model.feed.stop_times,
        model.feed.stops,
    )


def trip_stop_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count stop times per sampled trip, excluding trips that have none."""
    model = Model.from_folder(spark, data_dir, study)
    return trips.trip_stop_counts(model.trips, model.feed.stop_times)


def trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop time count and start time of each trip in the feed, excluding trips with no stop times."""
    feed = Feed.from_folder(spark, data_dir)
    return trips.trip_stats(feed.trips, feed.stop_times)


def trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's distinct stop patterns, such as its main pattern, short turns and detours."""
    feed = Feed.from_folder(spark, data_dir)
    return journeys.trip_patterns(feed.trips, feed.stop_times)


def timetable_changes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    max_shift_s: int = 1800,
) -> DataFrame:
    """Match old and new trips by start time, and identify retimed, rerouted, removed and added trips."""
    model = Model.from_folder(spark, data_dir, study)
    return trip_changes.timetable_changes(
        model.trips, model.feed.stop_times, model.stops, study, max_shift_s
    )


def ward_walk_coverage(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    radius_m: float = 400,
) -> DataFrame:
    """Compute the share of each ward within walking distance of a served stop in each version, and the share lost."""
    model = Model.from_folder(spark, data_dir, study)
    return wards.walk_coverage(
        parse_zones(model.feed.wards), model.feed.stops, model.arrivals, study, radius_m
    )
