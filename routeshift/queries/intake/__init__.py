"""Feed validation and incremental file ingestion."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators.corrections import filter_active_fixes
from routeshift.plans import ingest, stop_updates
from routeshift.queries.output import resolve_output_folder
from routeshift.sources.feed import Feed
from routeshift.sources.parquet_files import publish_parquet
from routeshift.workspace import stage


def validate_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of each validation rule and quarantine the invalid rows.

    The rules are listed in :data:`routeshift.operators.validation.RULES`.
    """
    return ingest.validate_feed(
        Feed.from_folder(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def repair_stop_times(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated stop times that are non-decreasing within each trip, and quarantine the rejected rows.

    Midnight rollovers are corrected, and missing, malformed and out-of-order times are imputed from adjacent rows. See
    :func:`routeshift.operators.timetable_repair.repair_calls`.
    """
    return ingest.repair_timetable(
        Feed.from_folder(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
