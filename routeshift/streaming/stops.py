"""Streaming upserts of delivered stop files into the stop table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routeshift.plans.stop_updates import (
    LINEAGE_COLUMNS,
    merge_stop_lines,
    with_empty_lineage,
)
from routeshift.primitives.concurrency import run_concurrently
from routeshift.sources.deliveries import (
    QUARANTINE_COLUMNS,
    accepted,
    parse_stop_files,
    rejected,
)
from routeshift.sources.schemas import STOPS
from routeshift.sources.upserts import UpsertTable
from routeshift.streaming.files import AVAILABLE_NOW, StreamOptions
from routeshift.workspace import StagedTable


def stop_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    """Return the stop table, including each record's lineage and its count of accepted lines."""
    return UpsertTable(
        spark,
        f"{job_dir}/stops",
        {**STOPS, **LINEAGE_COLUMNS, "n_lines": "bigint"},
        ["stop_id"],
    )


def quarantine_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    """Return the quarantine table for rejected lines."""
    return UpsertTable(
        spark, f"{job_dir}/quarantine", QUARANTINE_COLUMNS, ["file_id", "line_no"]
    )


def start_stop_upsert_stream(
    files_df: DataFrame,
    initial_stops_df: DataFrame,
    job_dir: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that upserts stop files into the stop table and quarantines invalid lines.

    Micro-batch ``n`` is written as version ``n + 1`` of both tables, so replaying it after a failure is idempotent.
    """
    spark = initial_stops_df.sparkSession
    stops = stop_table(spark, job_dir)
    quarantine = quarantine_table(spark, job_dir)
    stops.upsert(
        with_empty_lineage(initial_stops_df).selectExpr("*", "0L AS n_lines"), version=0
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_lines = StagedTable(batch_df, "stop-lines")
        valid_df = accepted(staged_lines.rows).selectExpr("*", "1L AS n_lines")
        updates_df = merge_stop_lines(stops.read(), valid_df, n_lines="sum(n_lines)")
        run_concurrently(
            spark,
            {
                "stops": lambda: stops.upsert(updates_df, batch_id + 1),
                "quarantine": lambda: quarantine.upsert(
                    rejected(staged_lines.rows), batch_id + 1
                ),
            },
        )
        staged_lines.discard()

    return options.start(
        spark,
        parse_stop_files(files_df).writeStream.foreachBatch(upsert_batch),
        job_dir,
    )
