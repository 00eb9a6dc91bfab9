"""Stop list reconciliation: differences between versions and entity resolution of stops."""

from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.literals import literal
from routeshift.operators.name_matching import (
    ACROSS_VERSIONS,
    match_names_across_sources,
)
from routeshift.primitives.graphs import connected_components
from routeshift.primitives.groups import summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.text_joins import EditRule
from routeshift.workspace import stage


def singleton_code_stops(
    stop_versions: DataFrame, source: str | None = None
) -> DataFrame:
    """Return stops whose code occurs exactly once across all versions, then optionally filter to one version."""
    singleton_codes = summarize(stop_versions, ["stop_code"], n="count(*)").filter(
        "n = 1"
    )
    stops = lookup_join(stop_versions, singleton_codes, ["stop_code"], "semi")
    return stops if source is None else stops.filter(f"source = {literal(source)}")


def source_exclusive_stops(stop_versions: DataFrame) -> DataFrame:
    """Return stops whose exact name occurs in only one version."""
    exclusive_names = summarize(
        stop_versions, ["stop_name"], exclusive="min(source) = max(source)"
    ).filter("exclusive")
    return lookup_join(stop_versions, exclusive_names, ["stop_name"], "semi")


def exclusive_code_counts(stop_versions: DataFrame) -> DataFrame:
    """Count :func:`source_exclusive_stops` per code. Null codes produce one row with a count of zero."""
    return summarize(
        source_exclusive_stops(stop_versions), ["stop_code"], n_stops="count(stop_code)"
    )


def stop_presence_diff(stop_versions: DataFrame, study: Study) -> DataFrame:
    """Return stop ids whose row count differs between the two versions."""
    aggregates = {
        f"n_{source}": f"count_if(source = {literal(source)})"
        for source in study.sources
    }
    return summarize(stop_versions, ["stop_id"], **aggregates).filter(
        " != ".join(aggregates)
    )


def cluster_stop_identities(
    stop_versions: DataFrame, rule: EditRule = ACROSS_VERSIONS
) -> DataFrame:
    """Cluster stops that are transitively connected by shared ids, shared codes or cross-version name matches.

    Stops that share a code, or a version and name, are linked to the group's lowest id rather than pairwise,
    so the edge count stays linear in the number of stops however common a code or name is.
    """
    code_anchors = summarize(stop_versions, ["stop_code"], anchor="min(stop_id)")
    code_edges = lookup_join(stop_versions, code_anchors, ["stop_code"]).selectExpr(
        "stop_id AS a", "anchor AS b"
    )

    matches = stage(match_names_across_sources(stop_versions, rule), "name-matches")
    name_anchors = matches.selectExpr(
        "stack(2, source1, name1, anchor1, source2, name2, anchor2) AS (source, stop_name, anchor)"
    )
    name_edges = lookup_join(
        stop_versions, name_anchors.distinct(), ["source", "stop_name"]
    ).select("stop_id", "anchor")

    components = connected_components(
        code_edges.union(name_edges).union(matches.select("anchor1", "anchor2"))
    )
    with_components = lookup_join(
        stop_versions,
        components.withColumnRenamed("node", "stop_id"),
        ["stop_id"],
        "left",
    )
    clustered = with_components.selectExpr(
        "source", "stop_id", "coalesce(component, stop_id) AS cluster_id"
    )
    return lookup_join(
        clustered,
        summarize(clustered, ["cluster_id"], cluster_size="count(*)"),
        ["cluster_id"],
    )
