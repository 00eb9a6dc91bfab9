"""The before-and-after model of a feed, as lazy DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.functions.clock import parse_clock_seconds, to_decimal_hours
from routeshift.functions.literals import literal
from routeshift.operators import (
    arrivals,
    audits,
    corrections,
    journeys,
    services,
    stations,
    trips,
    wards,
)
from routeshift.primitives.blocks import (
    BLOCK_COLUMN,
    block_key,
    stage_in_blocks,
    is_block_session,
)
from routeshift.primitives.concurrency import run_concurrently
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.sources.feed import Feed
from routeshift.sources.geojson import parse_zones
from routeshift.sources.releases import latest_release, list_releases
from routeshift.sources.schemas import MODEL_TABLES, TABLES, to_ddl
from routeshift.workspace import exists, read_text, stage

STUDY_FILE = "study.json"

_SERVICE_DAY_COLUMN = {
    "service_ids_oi": "day_of_week",
    "trips": "service_id",
    "stop_times": "service_id",
}


class Model:
    """A feed filtered to its sample days, with corrected stops merged into stations.

    Every attribute is a lazy query plan over the raw tables and reads only the tables and columns it needs. To run
    many queries on one feed, materialize the model once with :func:`routeshift.plans.load.store_model`.
    """

    def __init__(self, feed: Feed, study: Study = DEFAULT_STUDY) -> None:
        self.feed = feed
        self.study = study
        self.spark = feed.spark
        self._storing_calls = Lock()

    @staticmethod
    def from_folder(
        spark: SparkSession, folder: str, study: Study = DEFAULT_STUDY
    ) -> Model:
        """Create a model from a feed in any layout, reusing a stored model if it was loaded for this study."""
        if read_stored_study(spark, folder) == study:
            return StoredModel(spark, folder)
        return Model(Feed.from_folder(spark, folder), study)

    def in_bulk(self) -> Model:
        """Return an equivalent model for full scans that joins calls to trips and stops without shuffling the calls.

        If trips and stops can be broadcast, this is a shallow copy. Otherwise the attributes that join calls stage
        them in blocks on first use, and may have a block column; see :mod:`routeshift.primitives.blocks`. Either way,
        this model keeps no reference to anything that the returned model stages.
        """
        feed = self.feed.in_bulk(self.trips, self.stops)
        return copy(self) if feed is self.feed else self._over(feed)

    def _over(self, feed: Feed) -> Model:
        return Model(feed, self.study)

    @property
    def calls(self) -> DataFrame:
        """The feed's ``stop_times`` rows. A model from :meth:`in_bulk` stages them in blocks, once for all threads."""
        with self._storing_calls:
            return self._calls

    @cached_property
    def _calls(self) -> DataFrame:
        return _stage_calls_in_blocks(self.feed.stop_times)

    @cached_property
    def _service_labels(self) -> DataFrame:
        return services.sampled_services(
            self.feed.calendar, self.feed.calendar_dates, self.study
        )

    @cached_property
    def services(self) -> DataFrame:
        """One row per sampled service, service day and version."""
        return self._service_labels.selectExpr("service_id", "inline(labels)").select(
            "service_id", "day_of_week", "source"
        )

    @cached_property
    def selected_trips(self) -> DataFrame:
        """One row per sampled trip, with all its ``labels``."""
        feed = self.feed
        extra_routes = feed.forced_routes if feed.has("forced_routes") else None
        return trips.select_trips(
            feed.trips,
            self._service_labels,
            feed.forced_trips,
            self.study,
            extra_routes,
        )

    @cached_property
    def trips(self) -> DataFrame:
        """One row per sampled trip and label."""
        return trips.explode_trip_labels(self.selected_trips)

    @cached_property
    def arrival_trips(self) -> DataFrame:
        """Trips with the labels used to count their arrivals: the minimum label, or all labels in exact mode."""
        labelled_trips = trips.explode_trip_labels(
            self.selected_trips, least_only=self.study.calendar_mode == "simple"
        )
        return arrivals.select_public_trip_columns(labelled_trips, self.study)

    @cached_property
    def stops(self) -> DataFrame:
        """All platforms, after filling in missing stop codes and then replacing incorrect ones."""
        filled_stops = corrections.fill_null_stop_codes(
            self.feed.stops, self.feed.null_code_fixes, self.study.fix_version
        )
        return corrections.fix_errant_stop_codes(
            filled_stops, self.feed.errant_code_fixes, self.study.fix_version
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        """The sampled calls with their trip's label, public route, direction and headsign, and parsed times."""
        return arrivals.with_service_windows(
            lookup_join(self.calls, self.arrival_trips, ["trip_id"]), self.study
        )

    @cached_property
    def coded_arrivals(self) -> DataFrame:
        """:attr:`arrivals` with ``stop_code``. Jobs that can aggregate per platform first avoid this join."""
        return arrivals.with_stop_code(self.arrivals, self.stops)

    @cached_property
    def coded_calls(self) -> DataFrame:
        """:attr:`coded_arrivals` for jobs that need only the columns of :attr:`stop_times`."""
        return self.coded_arrivals

    @cached_property
    def enriched_stop_times(self) -> DataFrame:
        """The union of :attr:`stop_times` and :attr:`stop_times_unused`, computed in one pass over the feed."""
        return arrivals.enrich_stop_times(
            self.calls, self.arrival_trips, self.stops, self.study
        )

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.coded_arrivals.selectExpr(*arrivals.MODEL_COLUMNS)

    @cached_property
    def stop_times_unused(self) -> DataFrame:
        return arrivals.split_used_stop_times(self.enriched_stop_times)[1].drop(
            BLOCK_COLUMN
        )

    @property
    def call_tables(self) -> tuple[DataFrame, ...]:
        """Tables that together contain :attr:`stop_times` and :attr:`stop_times_unused`."""
        return (self.enriched_stop_times,)

    def usage(self, keys: Sequence[str]) -> DataFrame:
        """Count arrivals per platform and ``keys``, and add the platform's corrected ``stop_code``."""
        return arrivals.with_stop_code(
            arrivals.count_platform_arrivals(self.arrivals, keys), self.stops
        )

    @cached_property
    def stations(self) -> DataFrame:
        """One row per served stop code, with its busiest platform's id, name and position."""
        return stations.normalize_stops(
            self.stops, arrivals.count_platform_arrivals(self.arrivals)
        )

    @cached_property
    def stop_versions(self) -> DataFrame:
        """Each version's published stop list if the feed has them, otherwise the stops that each version serves."""
        return (
            self.feed.stop_versions
            if self.feed.has("stop_versions")
            else stations.stops_by_source(self.stops, self.arrivals)
        )

    @cached_property
    def version_stations(self) -> DataFrame:
        """Like :attr:`stations`, but computed per version from that version's stop list."""
        return stations.normalize_stops(
            self.stop_versions,
            arrivals.count_platform_arrivals(self.arrivals, ["source"]),
            ["source"],
        )

    @cached_property
    def stop_wards(self) -> DataFrame:
        """The platform-to-ward mapping, for platforms inside a ward."""
        return wards.map_stops_to_wards(self.feed.stops, parse_zones(self.feed.wards))

    @cached_property
    def located_stations(self) -> DataFrame:
        """:attr:`stations` with ``ward_number``."""
        return wards.assign_station_wards(self.stations, self.stop_wards)

    def with_stations(
        self, df: DataFrame, count_expr: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` and :attr:`located_stations`, computed in one pass over the arrivals.

        ``df`` must account for all arrivals by ``stop_id``. It is staged unless it is already stored in blocks, and
        the sum of ``count_expr`` determines the busiest platforms.
        """
        staging_tasks = {
            "rows": lambda: df if block_key(df) else stage(df, "arrivals"),
            "wards": partial(stage, self.stop_wards, "stop-wards"),
        }
        staged = run_concurrently(self.spark, staging_tasks)
        arrival_counts = summarize(
            staged["rows"], ["stop_id"], n_stops=f"sum({count_expr})"
        )
        return staged["rows"], wards.assign_station_wards(
            stations.normalize_stops(self.stops, arrival_counts), staged["wards"]
        )

    @cached_property
    def stops_normalized(self) -> DataFrame:
        """The published stations table: code, display name, position and ward."""
        return self.with_display_names(self.located_stations).drop("stop_id_normalized")

    def with_display_names(self, stations_df: DataFrame) -> DataFrame:
        return corrections.correct_stop_names(
            stations_df, self.feed.station_name_fixes, self.study.fix_version
        )

    @cached_property
    def name_worksheet(self) -> DataFrame:
        """Blank name-correction worksheet rows for the stations with multiple platforms."""
        return corrections.build_name_correction_worksheet(
            self.stops, self.stations, self.study.fix_version
        )

    @cached_property
    def stranded_stops(self) -> DataFrame:
        """The ids of the stops that no sampled trip serves."""
        return audits.unused_stops(
            self.feed.stops, self.feed.stop_times, self.selected_trips
        ).select("stop_id")

    def dropped_trips(self) -> DataFrame:
        """Return the trips outside the sample that serve :attr:`stranded_stops`."""
        return audits.dropped_trips(
            self.stranded_stops, self.feed.stop_times, self.feed.trips
        )

    def journey_calls(self, keys: Sequence[str]) -> DataFrame:
        """Return the coded calls of one trip per distinct journey and ``keys``, staged for repeated reads."""
        return stage(
            journeys.journey_calls(
                self.feed.stop_times, self.arrival_trips, self.stops, keys
            ),
            "journeys",
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The six tables that make up a stored model, keyed by name."""
        return {
            "service_ids_oi": self.services,
            "trips": self.trips,
            "stops": self.stops,
            "stop_times": self.stop_times,
            "stop_times_unused": self.stop_times_unused,
            "stops_normalized": self.stops_normalized,
        }


def _stage_calls_in_blocks(calls: DataFrame) -> DataFrame:
    """Stage calls in blocks if the session uses them.

    Time columns dominate the stored size, so ``departure_time`` is stored only where it differs from ``arrival_time``.
    """
    if not is_block_session(calls.sparkSession):
        return calls
    other_columns = "* EXCEPT (departure_time)"
    flagged_calls = calls.selectExpr(
        "*", "departure_time <=> arrival_time AS _same_time"
    )
    staged_calls = stage_in_blocks(
        flagged_calls.selectExpr(
            other_columns, "if(_same_time, NULL, departure_time) AS departure_time"
        )
    )
    restored_calls = staged_calls.selectExpr(
        other_columns, "if(_same_time, arrival_time, departure_time) AS departure_time"
    )
    return restored_calls.select(*calls.columns, BLOCK_COLUMN)


def table_path(release: str, name: str) -> str:
    return f"{release}/table={name}"


def read_model_table(spark: SparkSession, release: str, name: str) -> DataFrame:
    return spark.read.schema(to_ddl(MODEL_TABLES[name])).parquet(
        table_path(release, name)
    )


def read_stored_study(spark: SparkSession, folder: str) -> Study | None:
    """Return the study of the latest release in ``folder``, or ``None`` if it is not a model folder."""
    releases = list_releases(spark, folder)
    if releases and exists(spark, path := f"{releases[-1].path}/{STUDY_FILE}"):
        return Study.from_json(read_text(spark, path))
    return None


class StoredModel(Model):
    """A model read from a folder's latest complete release. ``feed`` is the full raw feed stored with it."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        study = read_stored_study(spark, model_dir)
        if study is None:
            raise FileNotFoundError(f"No stored model in {model_dir}")
        self._open(
            Feed.from_folder(spark, model_dir), study, latest_release(spark, model_dir)
        )

    def _open(self, feed: Feed, study: Study, release: str) -> None:
        super().__init__(feed, study)
        spark, self.path = feed.spark, release
        self.services = read_model_table(spark, self.path, "service_ids_oi")
        self.trips = read_model_table(spark, self.path, "trips")
        self.stops = read_model_table(spark, self.path, "stops")
        self.stop_times = read_model_table(spark, self.path, "stop_times")
        self.stop_times_unused = read_model_table(spark, self.path, "stop_times_unused")
        self.stops_normalized = self.located_stations = read_model_table(
            spark, self.path, "stops_normalized"
        )

    def _over(self, feed: Feed) -> Model:
        # Bypass __init__ to stay on the same release; reopening the folder could pick up a newer one.
        model = StoredModel.__new__(StoredModel)
        model._open(feed, self.study, self.path)
        return model

    @cached_property
    def selected_trips(self) -> DataFrame:
        renamed_trips = self.trips.withColumnsRenamed(
            {"service_id": "day_of_week", "service_id_original": "service_id"}
        )
        return summarize(
            renamed_trips,
            list(TABLES["trips"]),
            labels="collect_set(struct(source, day_of_week))",
        )

    @property
    def call_tables(self) -> tuple[DataFrame, ...]:
        return self.stop_times, self.stop_times_unused

    @cached_property
    def enriched_stop_times(self) -> DataFrame:
        return union_all(self.call_tables)

    @cached_property
    def coded_calls(self) -> DataFrame:
        # arrival_time_frac is derived from arrival_time, so recompute it instead of storing it in blocks.
        calls = _stage_calls_in_blocks(self.stop_times.drop("arrival_time_frac"))
        decimal_hours_expr = f"{to_decimal_hours(parse_clock_seconds('arrival_time'))} AS arrival_time_frac"
        return calls.selectExpr("*", decimal_hours_expr).select(
            *self.stop_times.columns, *block_key(calls)
        )

    @cached_property
    def coded_arrivals(self) -> DataFrame:
        # Grouping changes no rows, but proves to Spark that the join key is unique, so it can eliminate an unused join.
        join_keys = ["trip_id", *trips.LABEL_COLUMNS]
        trip_aggs = {
            name: f"first({name})"
            for name in ("route_id", "direction_id", "trip_headsign")
        }
        labelled_trips = summarize(
            arrivals.select_public_trip_columns(self.trips, self.study),
            join_keys,
            **trip_aggs,
        )
        enriched_calls = lookup_join(
            self.coded_calls, labelled_trips, join_keys, "left"
        )
        return enriched_calls.selectExpr(
            "*", f"{parse_clock_seconds('arrival_time')} AS arrival_s"
        )

    @cached_property
    def arrivals(self) -> DataFrame:
        return self.coded_arrivals.drop("stop_code")

    def with_stations(
        self, df: DataFrame, count_expr: str
    ) -> tuple[DataFrame, DataFrame]:
        return df, self.located_stations

    def row_counts(self) -> DataFrame:
        """Count rows per table, broken down by version and service day where the table has those columns."""
        tagged_dfs = []
        for name, df in self.tables.items():
            source_expr, day_expr = (
                ("source", _SERVICE_DAY_COLUMN[name])
                if name in _SERVICE_DAY_COLUMN
                else ("NULL", "NULL")
            )
            tagged_dfs.append(
                df.selectExpr(
                    f"{literal(name)} AS table_name",
                    f"string({source_expr}) AS source",
                    f"string({day_expr}) AS service_day",
                )
            )
        return summarize(
            union_all(tagged_dfs),
            ["table_name", "source", "service_day"],
            n_rows="count(*)",
        )
