"""Access to a GTFS feed and its supplementary files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from routeshift.functions.clock import parse_feed_date
from routeshift.primitives.blocks import create_block_session, bind_to_session
from routeshift.primitives.concurrency import run_concurrently
from routeshift.primitives.joins import fits_broadcast, estimate_input_bytes
from routeshift.sources.csv_files import read_csv_table
from routeshift.sources.geojson import read_zones
from routeshift.sources.releases import list_releases
from routeshift.sources.schemas import (
    DATE_COLUMNS,
    GTFS_TABLES,
    SHEETS,
    TABLES,
    to_ddl,
    empty_table,
)
from routeshift.workspace import exists, list_names

_REQUIRED_TABLES = ("stops", "trips", "stop_times")
# A stored model splits the feed's stop times across these partition directories.
_STOP_TIMES_PARTITIONS = ("table=stop_times", "table=stop_times_unused")


class _TableDescriptor:
    """A descriptor that loads the feed table with the same name as the attribute."""

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, feed: Feed, owner: type | None = None) -> DataFrame:
        return self if feed is None else feed.table(self._name)


class Feed:
    """The input tables with their dates parsed. Tables are loaded lazily, and a missing table is returned as empty."""

    calendar = _TableDescriptor()
    calendar_dates = _TableDescriptor()
    stops = _TableDescriptor()
    trips = _TableDescriptor()
    stop_times = _TableDescriptor()
    stop_versions = _TableDescriptor()
    null_code_fixes = _TableDescriptor()
    errant_code_fixes = _TableDescriptor()
    station_name_fixes = _TableDescriptor()
    forced_trips = _TableDescriptor()
    forced_routes = _TableDescriptor()
    wards = _TableDescriptor()
    feed_files = _TableDescriptor()

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame | None]
    ) -> None:
        self.spark = spark
        self._open_table = cache(open_table)

    @classmethod
    def from_tables(cls, spark: SparkSession, **tables: DataFrame) -> Feed:
        """Build a feed from existing DataFrames, such as catalog tables. Date columns may be strings or dates."""
        unknown_tables = sorted(tables.keys() - TABLES.keys())
        if unknown_tables:
            raise ValueError(f"Not tables of a feed: {unknown_tables}")
        return cls(
            spark,
            lambda name: (
                _conform_to_schema(tables[name], name) if name in tables else None
            ),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Feed:
        """Read a folder of GTFS files or Parquet tables, or the output of an ingest or load job.

        Each table is resolved independently: first in the latest release, then as ``NAME.parquet``, and then as
        ``NAME.txt``, ``NAME.csv`` or ``wards.geojson``. Sheets and wards are therefore found with any feed layout.
        """
        search_dirs = [
            *(release.path for release in list_releases(spark, folder)[-1:]),
            folder,
        ]
        listings = {
            directory: set(list_names(spark, directory)) for directory in search_dirs
        }

        def open_table(name: str) -> DataFrame | None:
            for directory, names in listings.items():
                if f"{name}.parquet" in names:
                    return _read_parquet(
                        spark,
                        name,
                        f"{directory}/{name}.parquet",
                        typed_dates=directory != folder,
                    )
                if name == "stop_times" and names.issuperset(_STOP_TIMES_PARTITIONS):
                    used_df, unused_df = (
                        _read_parquet(spark, name, f"{directory}/{part}")
                        for part in _STOP_TIMES_PARTITIONS
                    )
                    return used_df.union(unused_df)
                if _file_name(name) in names:
                    return _read_file(spark, name, f"{directory}/{_file_name(name)}")
            if name in _REQUIRED_TABLES or not listings[folder]:
                raise FileNotFoundError(f"No table {name} in {folder}")
            return None

        return cls(spark, open_table)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        gtfs_dir: str,
        sheets_dir: str | None = None,
        wards_path: str | None = None,
        *,
        keep_empty_text: bool = False,
    ) -> Feed:
        """Read GTFS ``NAME.txt`` files, correction sheets named ``NAME.csv`` and a GeoJSON ward map.

        As GTFS allows, either calendar file may be missing. The sheets and ``stop_versions.csv`` in ``sheets_dir`` are
        also optional. ``keep_empty_text`` reads ``""`` in GTFS files as an empty string, as is always done for sheets.
        """
        if sheets_dir and not exists(spark, sheets_dir):
            raise FileNotFoundError(f"No folder of correction sheets at {sheets_dir}")

        def open_table(name: str) -> DataFrame | None:
            if name == "wards":
                return read_zones(spark, wards_path) if wards_path else None
            folder = gtfs_dir if name in GTFS_TABLES else sheets_dir
            if (
                name in _REQUIRED_TABLES
                or folder
                and exists(spark, f"{folder}/{_file_name(name)}")
            ):
                return _read_file(
                    spark, name, f"{folder}/{_file_name(name)}", keep_empty_text
                )
            return None

        return cls(spark, open_table)

    def replacing(self, **tables: DataFrame) -> Feed:
        """Return a copy of the feed with the given tables replaced, such as amended sheets."""
        replacements = Feed.from_tables(self.spark, **tables)
        return Feed(
            self.spark,
            lambda name: (replacements if name in tables else self)._open_table(name),
        )

    def in_bulk(self, *lookups: DataFrame) -> Feed:
        """Return a feed for joining ``lookups`` to all stop times, in a block session unless they can be broadcast."""
        if all(map(fits_broadcast, lookups)):
            return self
        session = create_block_session(
            self.spark, estimate_input_bytes(self.stop_times)
        )
        return Feed(
            session,
            lambda name: (
                bind_to_session(self.raw_table(name), session)
                if self.has(name)
                else None
            ),
        )

    def present(self, names: Iterable[str]) -> list[str]:
        """Return the given table names that exist. Checks run concurrently because opening a CSV file triggers jobs."""
        exists_by_name = run_concurrently(
            self.spark, {name: partial(self.has, name) for name in names}
        )
        return [name for name in exists_by_name if exists_by_name[name]]

    def has(self, name: str) -> bool:
        return self._open_table(name) is not None

    def raw_table(self, name: str) -> DataFrame:
        """Return a table with its date columns as unparsed strings."""
        return (
            self._open_table(name)
            if self.has(name)
            else empty_table(self.spark, TABLES[name])
        )

    def table(self, name: str) -> DataFrame:
        """Return a table with its date columns parsed. Invalid dates become null."""
        parsed_dates = {
            column: expr(parse_feed_date(column))
            for column in DATE_COLUMNS.get(name, ())
        }
        return (
            self.raw_table(name).withColumns(parsed_dates)
            if parsed_dates
            else self.raw_table(name)
        )


def _file_name(table: str) -> str:
    return f"{table}.{'txt' if table in GTFS_TABLES else 'geojson' if table == 'wards' else 'csv'}"


def _read_file(
    spark: SparkSession, table: str, path: str, keep_empty_text: bool = False
) -> DataFrame:
    if table == "wards":
        return read_zones(spark, path)
    return read_csv_table(
        spark, path, table, keep_empty_text=keep_empty_text or table in SHEETS
    )


def _read_parquet(
    spark: SparkSession, table: str, path: str, typed_dates: bool = False
) -> DataFrame:
    if typed_dates and table in DATE_COLUMNS:
        return _conform_to_schema(spark.read.parquet(path), table)
    return spark.read.schema(to_ddl(TABLES[table])).parquet(path)


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns and cast them to their raw types."""
    date_columns = {name for name, dtype in df.dtypes if dtype == "date"}
    return df.selectExpr(
        *(
            (
                f"date_format({name}, 'yyyyMMdd') AS {name}"
                if name in date_columns
                else f"cast({name} AS {dtype}) AS {name}"
            )
            for name, dtype in TABLES[table].items()
        )
    )
