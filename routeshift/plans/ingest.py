"""Raw feed ingestion: write typed Parquet copies of the feed's files and validate them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeshift.operators.timetable_repair import (
    REPAIRED_COLUMNS,
    find_rejected_rows,
    repair_calls,
)
from routeshift.operators.validation import count_violations, find_violations
from routeshift.primitives.concurrency import run_concurrently
from routeshift.sources.feed import Feed
from routeshift.sources.geojson import WHOLE_FILE_BYTES, parse_zones, read_zones
from routeshift.sources.parquet_files import publish_parquet, write_parquet
from routeshift.sources.releases import new_release, publishing
from routeshift.sources.schemas import GTFS_TABLES, TABLES


def ingest_feed(feed: Feed, out_dir: str) -> dict[str, DataFrame]:
    """Write all feed tables, typed and unfiltered, as a new release and return the five GTFS tables."""
    with new_release(feed.spark, out_dir) as release:

        def write_table(name: str) -> DataFrame:
            return write_parquet(
                feed.table(name), f"{release}/{name}.parquet", compression="snappy"
            )

        stored_tables = run_concurrently(
            feed.spark,
            {
                name: partial(write_table, name)
                for name in {*GTFS_TABLES, *feed.present(TABLES)}
            },
        )
    return {name: stored_tables[name] for name in GTFS_TABLES}


def ingest_wards(
    spark: SparkSession,
    geojson_path: str,
    out_dir: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse a GeoJSON ward map, write it as ``ward_shapes.parquet`` and return the stored table."""
    wards = read_zones(spark, geojson_path, whole_file_bytes=whole_file_bytes)
    return publish_parquet(parse_zones(wards), out_dir, "ward_shapes")


def validate_feed(feed: Feed, quarantine_dir: str) -> DataFrame:
    """Write the rows that break a rule as ``violations.parquet``, and count the violations per rule."""
    violations = find_violations(feed.in_bulk(feed.trips, feed.stops))
    return count_violations(publish_parquet(violations, quarantine_dir, "violations"))


def repair_timetable(feed: Feed, out_dir: str) -> DataFrame:
    """Publish ``repaired_stop_times.parquet`` together with ``overruled_stop_times.parquet``; return the former."""
    spark = feed.spark
    repaired_calls = repair_calls(feed.stop_times)
    tables = {
        "repaired": repaired_calls.select(*REPAIRED_COLUMNS),
        "overruled": find_rejected_rows(feed.stop_times, repaired_calls),
    }
    with publishing(spark, out_dir) as staging_dir:
        paths = {name: f"{staging_dir}/{name}_stop_times.parquet" for name in tables}
        run_concurrently(
            spark,
            {
                name: partial(df.write.parquet, paths[name])
                for name, df in tables.items()
            },
        )
    return spark.read.schema(tables["repaired"].schema).parquet(
        f"{out_dir}/repaired_stop_times.parquet"
    )
