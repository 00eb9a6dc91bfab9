"""Publish datasets individually or as a full export."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.plans import reports, split
from routeshift.plans.model import Model, StoredModel
from routeshift.queries.output import resolve_output_folder


def split_feed_by_version(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
    cutover: str | None = None,
) -> DataFrame:
    """Write one self-contained GTFS feed per schedule version, with corrected codes, and return control totals.

    ``cutover`` is an ISO date that overrides the study's cutover. Depending on the table, ``total`` is the route
    count, sum of arrival seconds, code count, total days across date ranges or sum of exception types.
    """
    study = replace(study, cutover=date.fromisoformat(cutover)) if cutover else study
    return split.split_feed(
        Model.from_folder(spark, data_dir, study), resolve_output_folder(spark, out_dir)
    )
