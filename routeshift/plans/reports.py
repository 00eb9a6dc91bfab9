"""Generate the standard CSV reports from a stored model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routeshift.operators import audits, frequency, routes, stations, trips
from routeshift.operators.arrivals import relabel_source
from routeshift.plans.model import Model, StoredModel
from routeshift.primitives.groups import summarize
from routeshift.sources.csv_files import Report, publish_csv_reports, read_csv_report
from routeshift.workspace import stage

HEADLINE_WINDOWS = ("peak_afternoon",)
HEADLINE_DAYS = ("weekday", "saturday")


def station_comparison(
    model: Model, windows: Sequence[str], days: Sequence[str]
) -> DataFrame:
    """Compare each station's distinct arrival counts across versions for the given time windows and service days."""
    counts = relabel_source(
        frequency.stop_frequency(model.arrivals, model.stops), model.study
    )
    return frequency.compare_stop_frequency(
        model.stops_normalized, counts, windows, days, model.study
    )


def _unused_stops(model: Model) -> DataFrame:
    return audits.unused_stops(model.stops, model.feed.stop_times, model.selected_trips)


@dataclass
class _ReportInputs:
    """Shared report inputs. Arrival counts are computed once and reused by the station reports."""

    model: Model
    windows: Sequence[str]
    days: Sequence[str]

    @cached_property
    def usage(self) -> DataFrame:
        return stage(self.model.usage(trips.LABEL_COLUMNS), "usage")

    @cached_property
    def version_stations(self) -> DataFrame:
        usage = summarize(self.usage, ["source", "stop_id"], n_stops="sum(n_stops)")
        return stations.normalize_stops(self.model.stop_versions, usage, ["source"])


REPORTS: dict[str, Callable[[Model, _ReportInputs], Report]] = {
    "compare_stop_frequency": lambda model, inputs: Report(
        station_comparison(model, inputs.windows, inputs.days), ["stop_code"]
    ),
    "service_volume": lambda model, _: Report(
        trips.service_volume(model.trips, model.arrivals), trips.LABEL_COLUMNS
    ),
    "route_direction_counts": lambda model, _: Report(
        routes.route_direction_counts(model.trips), routes.ROUTE_DIRECTION
    ),
    "headsign_counts": lambda model, _: Report(
        routes.headsign_counts(model.trips), [*routes.ROUTE_DIRECTION, "trip_headsign"]
    ),
    "route_stop_pivot": lambda model, _: Report(
        routes.route_stop_pivot(
            trips.trip_stop_counts(model.trips, model.feed.stop_times), model.study
        ),
        ["route_id", "service_id"],
    ),
    "busiest_stops": lambda model, inputs: Report(
        stations.busiest_stops(inputs.usage, model.stop_versions)
    ),
    "unused_stops": lambda model, _: Report(
        _unused_stops(model.in_bulk()), ["stop_id"]
    ),
    "uncoded_stops": lambda model, _: Report(
        audits.uncoded_stops(model.stops), ["stop_id"]
    ),
    "renamed_stations": lambda model, inputs: Report(
        stations.find_renamed_stops(inputs.version_stations, model.study), ["stop_code"]
    ),
    "multiplatform_stops": lambda model, _: Report(
        stations.multiplatform_stops(model.stop_versions),
        ["stop_code", "source", "stop_name", "stop_id"],
    ),
    "name_worksheet_by_source": lambda model, inputs: Report(
        stations.name_worksheet_by_source(model.stop_versions, inputs.version_stations),
        ["stop_code", "source"],
    ),
}


class WrittenReport(NamedTuple):
    """A report's output path and the DataFrame read back from it."""

    path: str
    rows: DataFrame


def write_reports(
    spark: SparkSession,
    model_dir: str,
    out_dir: str,
    names: Sequence[str] = tuple(REPORTS),
    windows: Sequence[str] = HEADLINE_WINDOWS,
    days: Sequence[str] = HEADLINE_DAYS,
) -> dict[str, WrittenReport]:
    """Write or overwrite the selected :data:`REPORTS` as ``NAME.csv``, reading only from the model directory.

    Each report contains the result of the predefined query with the same name. ``windows`` and ``days`` select the
    time windows and service days for ``compare_stop_frequency``.
    """
    if unknown_names := sorted(set(names) - set(REPORTS)):
        raise ValueError(f"Not reports: {unknown_names}; choose from {list(REPORTS)}")
    model = StoredModel(spark, model_dir)
    inputs = _ReportInputs(model, windows, days)
    reports = {name: REPORTS[name](model, inputs) for name in names}
    return {
        name: WrittenReport(
            path, read_csv_report(spark, path, reports[name].rows.schema)
        )
        for name, path in publish_csv_reports(spark, reports, out_dir).items()
    }
