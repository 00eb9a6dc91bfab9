"""Helpers for resolving query output paths and writing reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routeshift.sources.csv_files import Report, publish_csv_reports
from routeshift.workspace import new_persistent_path, stage


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new workspace path. Output paths are logged on publish."""
    return out_dir or new_persistent_path(spark, "output")


def publish_csv_report(
    df: DataFrame, name: str, out_dir: str | None, order_by: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` once, write it as the sorted report ``NAME.csv`` and return the staged DataFrame."""
    spark = df.sparkSession
    staged_df = stage(df, name)
    publish_csv_reports(
        spark,
        {name: Report(staged_df, order_by)},
        resolve_output_folder(spark, out_dir),
    )
    return staged_df
