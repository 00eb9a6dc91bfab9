"""Fuzzy matching of stop names. Distinct names are matched first, then joined back to their stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeshift.config import Study
from routeshift.functions.literals import literal
from routeshift.primitives.groups import over, summarize
from routeshift.primitives.joins import lookup_join, repartition_across_cores
from routeshift.primitives.skew import pair_join
from routeshift.primitives.text_joins import (
    EditRule,
    edit_distance_pairs,
    trigram_pairs,
)

WITHIN_FEED = EditRule(min_similarity=0.8)
ACROSS_VERSIONS = EditRule(min_similarity=0.85)
# The lowest similarity that rounds to 1.00. It allows no edits below 182 characters, so the join is very cheap.
SAME_NAME = EditRule(min_similarity=0.9945)

_FIELDS = {"name": "stop_name", "code": "stop_code", "id": "stop_id"}
_MATCH_ORDER = ("-similarity", "distance", "id1", "id2", "source1", "source2")


def _attach_stops(
    name_pairs: DataFrame, stops: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand name pairs into stop pairs by joining each side on its name and ``scope`` columns."""
    fields = {**_FIELDS, **{name: name for name in scope}}
    left_stops, right_stops = (
        stops.selectExpr(
            *(f"{column} AS {field}{side}" for field, column in fields.items())
        )
        for side in "12"
    )
    left_key, right_key = (
        [f"{field}{side}" for field in ("name", *scope)] for side in "12"
    )
    pairs = pair_join(
        repartition_across_cores(lookup_join(name_pairs, left_stops, left_key), "id1"),
        right_stops,
        right_key,
    )
    return pairs.selectExpr(
        *(f"{field}{side}" for side in "12" for field in fields),
        "distance",
        "similarity",
    )


def match_names_across_sources(stop_versions: DataFrame, rule: EditRule) -> DataFrame:
    """Match equal or similar names across versions; ``anchor1`` and ``anchor2`` hold each side's lowest stop id."""
    names = stop_versions.selectExpr("stop_name AS name").filter("name != ''")
    similar_pairs = edit_distance_pairs(names, rule).selectExpr(
        "stack(2, name1, name2, name2, name1) AS (name1, name2)",
        "distance",
        "similarity",
    )
    pairs = similar_pairs.union(names.distinct().selectExpr("name", "name", "0", "1D"))
    name_anchors = summarize(
        stop_versions, ["stop_name", "source"], anchor="min(stop_id)"
    )
    for side in "12":
        side_anchors = name_anchors.toDF(
            f"name{side}", f"source{side}", f"anchor{side}"
        )
        pairs = lookup_join(pairs, side_anchors, [f"name{side}"])
    return pairs.filter("source1 < source2")


def find_similar_stop_pairs(
    stops: DataFrame, rule: EditRule = WITHIN_FEED
) -> DataFrame:
    """Return pairs of stops within one feed whose names are similar but not identical."""
    return _attach_stops(
        edit_distance_pairs(stops.selectExpr("stop_name AS name"), rule), stops
    )


def match_stops_across_sources(
    stop_versions: DataFrame, rule: EditRule = ACROSS_VERSIONS
) -> DataFrame:
    """Return pairs of stops from different versions with equal or similar names."""
    return _attach_stops(
        match_names_across_sources(stop_versions, rule), stop_versions, ["source"]
    )


def classify_name_matches(pairs: DataFrame) -> DataFrame:
    """Keep pairs with similarity 1.00 and non-null codes, and label them ``same_code`` or ``different_code``."""
    return pairs.filter(
        "similarity = 1 AND code1 IS NOT NULL AND code2 IS NOT NULL"
    ).selectExpr(
        "* EXCEPT (distance, similarity)",
        "if(code1 = code2, 'same_code', 'different_code') AS code_status",
    )


def top_matches(pairs: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most similar pairs, breaking ties by ascending edit distance, ids and versions."""
    columns = set(pairs.columns)
    return pairs.orderBy(
        *(expr(term) for term in _MATCH_ORDER if term.lstrip("-") in columns)
    ).limit(k)


def top_stop_matches(
    stops: DataFrame, stop_versions: DataFrame, k: int = 100
) -> DataFrame:
    """Rank the top ``k`` pairs ``within`` the feed and the top ``k`` pairs ``across`` versions."""
    within = top_matches(
        find_similar_stop_pairs(_prune_top_k_candidates(stops, ["stop_name"], k)), k
    )
    across = top_matches(
        match_stops_across_sources(
            _prune_top_k_candidates(stop_versions, ["source", "stop_name"], k)
        ),
        k,
    )
    matches = across.selectExpr("'across' AS match_kind", "*").unionByName(
        within.selectExpr("'within' AS match_kind", "*"), allowMissingColumns=True
    )
    rank_sql = f"row_number() {over(['match_kind'], _MATCH_ORDER)} AS match_rank"
    return matches.selectExpr("match_kind", rank_sql, "* EXCEPT (match_kind)")


def _prune_top_k_candidates(
    stops: DataFrame, partition_keys: list[str], k: int
) -> DataFrame:
    """Keep the ``k`` lowest stop ids per ``partition_keys``; the rest lose the tie-break for the top ``k``.

    Spark applies this limit in every task before the shuffle, so a very common name cannot skew a partition.
    """
    ranked = stops.selectExpr(
        "*", f"row_number() {over(partition_keys, ['stop_id'])} AS place"
    )
    return ranked.filter(f"place <= {k}").drop("place")


def approx_name_matches(
    stop_versions: DataFrame, study: Study, min_jaccard: float = 0.6
) -> DataFrame:
    """Match old and new names by trigram Jaccard similarity, which catches swapped streets and added prefixes."""
    in_old_sql, in_new_sql = (
        f"bool_or(source = {literal(source)})" for source in study.sources
    )
    names = summarize(
        stop_versions.selectExpr("stop_name AS name", "source"),
        ["name"],
        on_left=in_old_sql,
        on_right=in_new_sql,
    )
    return trigram_pairs(names, min_jaccard).selectExpr(
        f"left_name AS name_{study.old_source}",
        f"right_name AS name_{study.new_source}",
        "jaccard",
    )
