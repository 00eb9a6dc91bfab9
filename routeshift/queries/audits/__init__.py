"""Data quality audits for the feed and its sample, and maintenance of the correction sheets."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import audits, corrections, triage, trips
from routeshift.plans.model import Model
from routeshift.queries.output import resolve_output_folder, publish_csv_report
from routeshift.sources.csv_files import Report, publish_csv_reports
from routeshift.sources.feed import Feed
from routeshift.workspace import stage


def uncoded_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stops that still have no stop code after corrections are applied."""
    return audits.uncoded_stops(Model.from_folder(spark, data_dir, study).stops)


def unused_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stops with no service on the sample days, with their stop time counts on other days.

    A count of zero means the feed never serves the stop; any other count means sampling excluded it.
    """
    model = Model.from_folder(spark, data_dir, study)
    return audits.unused_stops(model.stops, model.feed.stop_times, model.selected_trips)


def orphan_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stop times that reference a trip missing from the feed."""
    feed = Feed.from_folder(spark, data_dir)
    return audits.find_orphan_stop_times(feed.stop_times, feed.trips)


def empty_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that have no stop times."""
    feed = Feed.from_folder(spark, data_dir)
    return audits.find_empty_trips(feed.trips, feed.stop_times)


def dropped_trips(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Return unsampled trips that serve stops with no sampled service, and write the stop and trip ids to CSV."""
    model = Model.from_folder(spark, data_dir, study)
    stranded_stops_df = stage(model.stranded_stops, "stranded-stops")
    dropped_trips_df = stage(
        audits.dropped_trips(
            stranded_stops_df, model.feed.stop_times, model.feed.trips
        ),
        "dropped-trips",
    )
    reports = {
        "stranded_stop_ids": Report(stranded_stops_df, ["stop_id"]),
        "dropped_trip_ids": Report(dropped_trips_df.select("trip_id"), ["trip_id"]),
    }
    publish_csv_reports(spark, reports, resolve_output_folder(spark, out_dir))
    return dropped_trips_df


def dropped_routes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the routes of the dropped trips, which are the candidates for a study's forced routes."""
    return audits.find_dropped_routes(
        Model.from_folder(spark, data_dir, study).dropped_trips()
    )


def recover_dropped_trips(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the sheet of trips to force into the sample: one dropped trip per route and start time."""
    model = Model.from_folder(spark, data_dir, study)
    forced_trips_df = audits.select_representative_trips(
        model.dropped_trips(), model.feed.stop_times
    )
    return publish_csv_report(
        forced_trips_df, "forced_trips", out_dir, ["route_id", "arrival_time"]
    )


def duplicate_trips(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find trips with the same route, direction, service day and start time.

    These are usually a single trip listed under multiple ids, which inflates frequency counts.
    """
    model = Model.from_folder(spark, data_dir, study)
    return trips.find_duplicate_trips(
        trips.trip_stats(model.trips, model.feed.stop_times)
    )


def triage_uncoded_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize service at each uncoded stop in the raw feed and flag likely lay-up points."""
    feed = Feed.from_folder(spark, data_dir)
    return audits.triage_uncoded_stops(feed.stops, feed.stop_times)


def suggest_stop_codes(
    spark: SparkSession, data_dir: str, nearby_m: float = 100
) -> DataFrame:
    """Suggest candidate codes for each uncoded stop by name match and proximity.

    Returns one row per pair of uncoded and coded stops that have the same name, have the same two streets in
    reverse order, or are within ``nearby_m`` of each other, with a flag for each match condition.
    """
    return audits.suggest_stop_codes(Feed.from_folder(spark, data_dir).stops, nearby_m)


def draft_null_code_fixes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    nearby_m: float = 100,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify stops that remain uncoded after corrections, and write a draft missing-code sheet for review.

    Lay-up points get the code ``LAYUP``, temporary stops get ``TEMP``, and duplicates of a coded stop get its code.
    """
    model = Model.from_folder(spark, data_dir, study)
    classified_df = stage(
        triage.classify_uncoded_stops(
            model.stops, model.feed.trips, model.feed.stop_times, nearby_m
        ),
        "triage",
    )
    report = Report(
        triage.draft_code_sheet(classified_df, study.fix_version), ["stop_id"]
    )
    publish_csv_reports(
        spark, {"null_code_fixes": report}, resolve_output_folder(spark, out_dir)
    )
    return classified_df


def stop_code_collisions(
    spark: SparkSession, data_dir: str, max_spread_m: float = 300
) -> DataFrame:
    """Find codes shared by stops that are too far apart to be one station.

    These are candidates for the errant-code sheet. ``spread_m`` is the maximum pairwise distance between the stops.
    """
    return audits.find_stop_code_collisions(
        Feed.from_folder(spark, data_dir).stops, max_spread_m
    )


def audit_code_fixes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report whether each row of the two code correction sheets applies to this feed, and if not, why.

    ``inactive`` rows belong to another version, ``unknown_stop`` and ``stale`` rows no longer match the feed, and
    ``overruled`` rows are superseded by another fix for the same stop. All other rows are ``applied``.
    """
    feed = Feed.from_folder(spark, data_dir)
    return corrections.audit_code_fixes(
        feed.stops, feed.null_code_fixes, feed.errant_code_fixes, study.fix_version
    )


def name_correction_worksheet(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the worksheet for manually naming multi-platform stations."""
    worksheet_df = Model.from_folder(spark, data_dir, study).name_worksheet
    return publish_csv_report(worksheet_df, "name_worksheet", out_dir, ["stop_code"])


def carry_forward_name_fixes(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the name correction sheet for this export, reusing corrected names where a station's platform changed.

    The merge is insert-only and idempotent: existing rows are unchanged, and new rows are flagged ``carried``.
    """
    model = Model.from_folder(spark, data_dir, study)
    merged_df = stage(
        corrections.carry_forward_name_fixes(
            model.feed.station_name_fixes, model.name_worksheet
        ),
        "names",
    )
    fixes_df = merged_df.drop("carried")
    publish_csv_reports(
        spark,
        {"station_name_fixes": Report(fixes_df, fixes_df.columns)},
        resolve_output_folder(spark, out_dir),
    )
    return merged_df
