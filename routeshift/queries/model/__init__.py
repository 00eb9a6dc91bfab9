"""Queries for the individual tables of the before-and-after model."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import arrivals, services, stations, wards
from routeshift.plans.model import Model, read_model_table
from routeshift.queries.output import resolve_output_folder
from routeshift.sources.feed import Feed
from routeshift.sources.geojson import parse_zones
from routeshift.sources.releases import publishing


def model_services(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the services representing the sample dates, labelled by service day and version.

    In simple calendar mode, each calendar row gets one label, plus one per added-service exception on a sample date.
    A service is excluded if it has exceptions on those dates and all of them are removals.
    """
    return Model.from_folder(spark, data_dir, study).services


def calendar_labels(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the label of each active calendar row before calendar exceptions are applied."""
    return services.label_services(
        services.filter_active_services(
            Feed.from_folder(spark, data_dir).calendar, study
        ),
        study,
    )


def sampled_exceptions(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return calendar exceptions on the sample dates. A date with many exceptions is not representative."""
    return services.label_exceptions(
        Feed.from_folder(spark, data_dir).calendar_dates, study
    )


def exact_service_days(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the services active on each sample date under GTFS rules, flagging whether the model includes them.

    Rows where ``in_model`` is false are services that simple calendar mode omits or mislabels. If there are many,
    use exact calendar mode for this feed.
    """
    model = Model.from_folder(spark, data_dir, study)
    active_services_df = services.exact_service_days(
        model.feed.calendar, model.feed.calendar_dates, study
    )
    return services.mark_modelled(active_services_df, model.services)


def model_trips(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return sampled and manually listed trips, with one row per trip, service day and version.

    ``service_id`` holds the service day, and ``service_id_original`` keeps the feed's key. Listed trips on forced
    routes are included so that rural stops served once a week do not appear unserved.
    """
    return Model.from_folder(spark, data_dir, study).trips


def model_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stops with missing codes filled in and incorrect codes replaced.

    Only fixes for the study's version are used, each step runs once, and conflicts resolve to the minimum replacement.
    """
    return Model.from_folder(spark, data_dir, study).stops


def arrival_windows(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each stop time with its arrival time in seconds and hours, and its service window.

    Hours can exceed 24 and do not wrap. Missing or malformed times get null seconds and fall in the night window.
    """
    stop_times_df = Feed.from_folder(spark, data_dir).stop_times
    return arrivals.with_service_windows(
        stop_times_df.select("trip_id", "stop_id", "stop_sequence", "arrival_time"),
        study,
    )


def unused_stop_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stop times excluded from the sample, with their service window and corrected stop code."""
    return Model.from_folder(spark, data_dir, study).in_bulk().stop_times_unused


def restore_stop_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reconstruct the full feed's distinct stop times from the model's sampled and unused stop times."""
    return arrivals.restore_unfiltered(
        *Model.from_folder(spark, data_dir, study).in_bulk().call_tables
    )


def model_stations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return one station per served stop code, represented by its busiest platform, with its display name.

    Riders identify stations by code rather than platform id, so all comparisons use this grain. A display name
    applies only if the code, platform and original name recorded in its fix still match.
    """
    model = Model.from_folder(spark, data_dir, study)
    return model.with_display_names(model.stations)


def stop_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stop to the ward that strictly contains it.

    Boundaries and holes are excluded, and overlaps resolve to the lowest ward id. Unmatched stops get nulls.
    """
    feed = Feed.from_folder(spark, data_dir)
    return wards.assign_zones(feed.stops, parse_zones(feed.wards)).select(
        "stop_id", "ward_id", "ward_number"
    )


def stops_by_source(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Derive each schedule version's stop list from the stops it serves."""
    model = Model.from_folder(spark, data_dir, study)
    return stations.stops_by_source(model.stops, model.arrivals)
