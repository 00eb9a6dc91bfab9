"""Reconcile the stop lists of the two schedule versions."""

from pyspark.sql import DataFrame, SparkSession

from routeshift.config import DEFAULT_STUDY, Study
from routeshift.operators import name_matching, reconcile
from routeshift.plans.model import Model
from routeshift.queries.output import resolve_output_folder
from routeshift.sources.feed import Feed
from routeshift.sources.parquet_files import publish_parquet


def singleton_code_stops(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    source: str | None = None,
) -> DataFrame:
    """Return stops whose code appears exactly once across both stop lists."""
    return reconcile.singleton_code_stops(
        Model.from_folder(spark, data_dir, study).stop_versions, source
    )


def source_exclusive_stops(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stops whose name appears in only one version."""
    return reconcile.source_exclusive_stops(
        Model.from_folder(spark, data_dir, study).stop_versions
    )


def exclusive_code_counts(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count stops whose name appears in only one version, grouped by stop code."""
    return reconcile.exclusive_code_counts(
        Model.from_folder(spark, data_dir, study).stop_versions
    )


def stop_presence_diff(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return stop ids present in only one of the two versions."""
    return reconcile.stop_presence_diff(
        Model.from_folder(spark, data_dir, study).stop_versions, study
    )


def similar_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stops in the feed whose names are fuzzy matches.

    Ignoring case, names must differ, share a first character, differ in length by at most three characters, and
    have at least 80% similarity and an edit distance of at most five. These pairs often indicate typos.
    """
    return name_matching.find_similar_stop_pairs(
        Feed.from_folder(spark, data_dir).stops
    )


def match_stops_across_sources(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all cross-version stop pairs with exact or fuzzy name matches to Parquet for review.

    Uses the same criteria as :func:`similar_stop_pairs`, but with an 85% threshold and exact matches included.
    This finds stops whose id or code changed in the new schedule.
    """
    pairs_df = name_matching.match_stops_across_sources(
        Model.from_folder(spark, data_dir, study).stop_versions
    )
    return publish_parquet(
        pairs_df, resolve_output_folder(spark, out_dir), "similar_stops"
    )


def classify_name_matches(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Classify cross-version pairs of same-name stops by whether their codes match.

    Different codes indicate either a recoded stop or two stops on opposite sides of the street.
    """
    stop_versions_df = Model.from_folder(spark, data_dir, study).stop_versions
    pairs_df = name_matching.match_stops_across_sources(
        stop_versions_df, name_matching.SAME_NAME
    )
    return name_matching.classify_name_matches(pairs_df)


def top_stop_matches(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY, k: int = 100
) -> DataFrame:
    """Return the top ``k`` name matches within the feed and the top ``k`` across versions."""
    model = Model.from_folder(spark, data_dir, study)
    return name_matching.top_stop_matches(model.feed.stops, model.stop_versions, k)


def approx_name_matches(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    min_jaccard: float = 0.6,
) -> DataFrame:
    """Find renamed stops that first-character blocking misses, such as intersections with swapped street names.

    Names are compared by the Jaccard similarity of their trigram sets. Matches may differ substantially, but the
    search is exact: every pair with a similarity of at least ``min_jaccard`` is returned.
    """
    return name_matching.approx_name_matches(
        Model.from_folder(spark, data_dir, study).stop_versions, study, min_jaccard
    )


def stop_identity_clusters(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Cluster stops from both versions by shared ids, shared codes and matching names.

    Matches are fully transitive, so renumbered stops can be compared. A cluster is identified by its minimum stop id.
    """
    return reconcile.cluster_stop_identities(
        Model.from_folder(spark, data_dir, study).stop_versions
    )
