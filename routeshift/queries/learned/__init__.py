"""Machine learning queries. These have no SQL definition; tests evaluate them on held-out data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.functions.literals import literal
from routeshift.learning import (
    run_times,
    station_kinds,
    station_names,
    stop_matcher,
    suspect_changes,
)
from routeshift.operators.arrivals import relabel_source
from routeshift.operators.frequency import stop_frequency
from routeshift.plans.model import Model
from routeshift.sources.feed import Feed
from routeshift.workspace import stage


def learned_run_times(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict the run time of each trip segment in the new schedule using a model trained on the old schedule.

    A large difference between ``run_s`` and ``predicted_s`` indicates an unusually short or long scheduled
    run time.
    """
    model = Model.from_folder(spark, data_dir, study).in_bulk()
    segments_df = run_times.build_trip_segments(model.arrivals, model.feed.stops, study)
    old_df, new_df = (
        segments_df.filter(f"source = {literal(source)}") for source in study.sources
    )
    predictions_df = run_times.predict_run_times(
        new_df, run_times.fit_run_times(old_df)
    )
    return predictions_df.select("trip_id", "stop_sequence", "run_s", "predicted_s")


def station_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    k: int = 6,
    max_starts: int = 8,
) -> DataFrame:
    """Cluster stations by their weekday service profile in each version, such as all-day or peak-only.

    Both versions are clustered together, so a change in a station's ``cluster_id`` means its service pattern changed.
    If none of the ``max_starts`` runs explains half of the variance, the best run is used with a warning.
    """
    model = Model.from_folder(spark, data_dir, study)
    profiles_df = station_kinds.build_daily_profiles(
        relabel_source(stop_frequency(model.arrivals, model.stops), study), study
    )
    return station_kinds.cluster_profiles(profiles_df, study, k, max_starts).select(
        "source", "stop_code", "n_stop_times", "cluster_id"
    )


def learned_stop_matcher(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    radius_m: float = 1000,
) -> DataFrame:
    """Match each removed stop id to its likely replacement by name, location and platform."""
    return stop_matcher.match_vanished_stops(
        Feed.from_folder(spark, data_dir).stop_versions, study, radius_m
    )


def suggest_station_names(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Suggest names for worksheet stations that have no fix yet, following the style of the existing fixes."""
    model = Model.from_folder(spark, data_dir, study)
    return station_names.suggest_station_names(
        stage(model.name_worksheet, "worksheet"), model.feed.station_name_fixes
    )


def flag_suspect_service_changes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    threshold: float = 3.0,
) -> DataFrame:
    """Classify each route's and station's change per service day as normal, unusual or a likely data error."""
    model = Model.from_folder(spark, data_dir, study)
    exact_model = Model(model.feed, replace(study, calendar_mode="exact"))
    counts_df = suspect_changes.service_counts(
        model.feed.stop_times,
        model.arrival_trips,
        exact_model.arrival_trips,
        model.stops,
        study,
    )
    return suspect_changes.flag_suspect_changes(counts_df, study, threshold)
