"""Split a feed containing two schedule versions into two self-contained GTFS feeds."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from routeshift.functions.clock import parse_clock_seconds
from routeshift.functions.literals import literal
from routeshift.operators.arrivals import deduplicate_calls
from routeshift.operators.services import clip_calendars, count_service_days
from routeshift.plans.model import Model
from routeshift.primitives.concurrency import run_concurrently
from routeshift.primitives.joins import lookup_join, stage_for_size_estimate, union_all
from routeshift.sources.csv_files import write_csv_report
from routeshift.sources.feed import Feed
from routeshift.sources.releases import publishing
from routeshift.sources.schemas import GTFS_TABLES
from routeshift.workspace import stage

# One aggregate per table, used to reconcile its content in addition to its row count.
CONTROL_TOTALS = {
    "trips": "count(DISTINCT route_id)",
    "stop_times": f"sum({parse_clock_seconds('arrival_time')})",
    "stops": "count(DISTINCT nullif(stop_code, ''))",
    "calendar": "sum(datediff(end_date, start_date) + 1)",
    "calendar_dates": "sum(exception_type)",
}


class DanglingReferenceError(ValueError):
    """Raised when a written feed fails the referential integrity check and is not published."""


def feed_between(model: Model, first: date, last: date) -> Feed:
    """Filter the feed to trips that run in the date range and call at a known stop, plus the rows they depend on.

    Calendars are clipped to the range, calls and calendar exceptions are deduplicated, and stop codes are corrected.
    """
    feed = model.feed

    def semi_join(df: DataFrame, join_key: str, filter_df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            stage_for_size_estimate(filter_df.select(join_key).distinct()),
            [join_key],
            "semi",
        )

    calendar, exceptions = clip_calendars(
        feed.calendar, feed.calendar_dates, first, last
    )
    active_trips = semi_join(
        feed.trips, "service_id", count_service_days(calendar, exceptions)
    )
    calls = stage(
        deduplicate_calls(
            semi_join(
                semi_join(model.calls, "trip_id", active_trips), "stop_id", feed.stops
            )
        ),
        "calls",
    )
    trips = stage(semi_join(active_trips, "trip_id", calls), "trips")
    return Feed.from_tables(
        model.spark,
        trips=trips,
        stop_times=calls,
        stops=semi_join(model.stops, "stop_id", calls),
        calendar=semi_join(calendar, "service_id", trips),
        calendar_dates=semi_join(exceptions, "service_id", trips),
    )


def find_dangling_references(feed: Feed) -> DataFrame:
    """Return the ``column`` and ``id`` of every service, trip and stop that is referenced but missing from the feed."""
    services = feed.calendar.select("service_id").union(
        feed.calendar_dates.select("service_id")
    )
    foreign_keys = (feed.trips, "service_id", services), (
        feed.stop_times,
        "trip_id",
        feed.trips,
    )
    return union_all(
        lookup_join(
            child_df.select(key).distinct(),
            parent_df.select(key),
            [key],
            "anti",
            hot_keys=False,
        ).selectExpr(f"'{key}' AS column", f"{key} AS id")
        for child_df, key, parent_df in (
            *foreign_keys,
            (feed.stop_times, "stop_id", feed.stops),
        )
    )


def compute_control_totals(feed: Feed) -> DataFrame:
    """Return the row count (``n_rows``) and control ``total`` for each ``table_name``."""
    return union_all(
        feed.table(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS n_rows",
            f"nvl({total_expr}, 0) AS total",
        )
        for name, total_expr in CONTROL_TOTALS.items()
    )


def _write_version(model: Model, first: date, last: date, folder: str) -> DataFrame:
    """Write one version's feed, validate the files' referential integrity and stage their control totals."""
    spark = model.spark
    feed = feed_between(model, first, last)
    writes = {
        name: partial(write_csv_report, feed.raw_table(name), f"{folder}/{name}.txt")
        for name in GTFS_TABLES
    }
    run_concurrently(spark, writes)
    written_feed = Feed.from_files(spark, folder, keep_empty_text=True)
    written_feed.present(GTFS_TABLES)
    if dangling_refs := find_dangling_references(written_feed).limit(5).collect():
        raise DanglingReferenceError(
            f"The feed in {folder} lacks {[tuple(row) for row in dangling_refs]}"
        )
    return stage(compute_control_totals(written_feed), "totals")


def split_feed(model: Model, out_dir: str) -> DataFrame:
    """Publish each version as a GTFS feed in ``out_dir/VERSION`` and return the written files' control totals.

    The old version covers dates before the study's cutover and the new version covers the rest, so a trip whose service
    spans the cutover appears in both. The feeds are published together, and only if neither has dangling references.
    """
    study, bulk_model = model.study, model.in_bulk()
    date_ranges = zip(
        study.sources,
        ((date.min, study.cutover - timedelta(days=1)), (study.cutover, date.max)),
    )
    with publishing(model.spark, out_dir) as staging_dir:
        jobs = {
            source: partial(
                _write_version, bulk_model, *bounds, f"{staging_dir}/{source}"
            )
            for source, bounds in date_ranges
        }
        totals = run_concurrently(model.spark, jobs)
    return union_all(
        df.selectExpr(f"{literal(source)} AS source", "*")
        for source, df in totals.items()
    )
