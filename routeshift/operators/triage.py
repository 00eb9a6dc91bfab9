"""Classify stops that have no stop code and draft corrections for them."""

from pyspark.sql import DataFrame

from routeshift.functions.literals import literal
from routeshift.operators.audits import suggest_stop_codes, triage_uncoded_stops
from routeshift.operators.journeys import trip_patterns
from routeshift.primitives.groups import first_per_group, summarize
from routeshift.primitives.joins import lookup_join
from routeshift.primitives.proximity import TIE_TOLERANCE_M
from routeshift.workspace import stage

# Placeholder codes for layover locations and for temporary stops used during construction.
LAYUP_CODE, TEMPORARY_CODE = "LAYUP", "TEMP"


def classify_uncoded_stops(
    stops: DataFrame, trips: DataFrame, stop_times: DataFrame, nearby_m: float
) -> DataFrame:
    """Return each uncoded stop's ``verdict``, matching coded stop (``matched_stop_id``) and proposed ``stop_code``.

    ``verdict`` is the first rule below that applies, and the match is the closest stop that satisfies that rule:

    - ``layup``: the stop only ever starts trips, and a nearby coded stop directly follows it in some journey.
    - ``name_match``: a coded stop has the same name, or the same two streets in reverse order.
    - ``nearby``: a coded stop is within ``nearby_m``.
    - ``temporary``: it is an intermediate stop on a route's most common journey.
    - ``unresolved``: it needs manual review.
    """
    uncoded_stops = stage(
        triage_uncoded_stops(stops, stop_times).select("stop_id", "likely_layup"),
        "uncoded",
    )
    next_stops = stage(
        _find_next_stops(trip_patterns(trips, stop_times), uncoded_stops), "onward"
    )
    mid_route_flags = summarize(next_stops, ["stop_id"], mid_route="bool_or(mid_route)")
    matches = _select_best_candidates(
        lookup_join(suggest_stop_codes(stops, nearby_m), uncoded_stops, ["stop_id"]),
        next_stops,
    )
    enriched_stops = lookup_join(
        lookup_join(uncoded_stops, matches, ["stop_id"], "left"),
        mid_route_flags,
        ["stop_id"],
        "left",
    )
    return enriched_stops.selectExpr(
        "stop_id",
        """CASE reason WHEN 0 THEN 'layup' WHEN 1 THEN 'name_match' WHEN 2 THEN 'nearby'
                       ELSE if(mid_route, 'temporary', 'unresolved') END AS verdict""",
        "candidate_stop_id AS matched_stop_id",
        f"""CASE verdict WHEN 'layup' THEN {literal(LAYUP_CODE)} WHEN 'temporary' THEN {literal(TEMPORARY_CODE)}
                         ELSE candidate_stop_code END AS stop_code""",
    )


def _find_next_stops(patterns: DataFrame, uncoded_stops: DataFrame) -> DataFrame:
    """Return each uncoded stop's next stops, with ``mid_route`` set if it is intermediate on a most common journey."""
    stop_pairs_expr = """transform(stop_ids, (stop_id, place) -> struct(
        stop_id, get(stop_ids, place + 1) AS candidate_stop_id, place > 0 AND pattern_rank = 1 AS mid_route))"""
    stop_pairs = patterns.selectExpr(f"inline({stop_pairs_expr})").filter(
        "candidate_stop_id IS NOT NULL"
    )
    uncoded_pairs = lookup_join(stop_pairs, uncoded_stops, ["stop_id"], "semi")
    return summarize(
        uncoded_pairs, ["stop_id", "candidate_stop_id"], mid_route="bool_or(mid_route)"
    )


def _select_best_candidates(candidates: DataFrame, next_stops: DataFrame) -> DataFrame:
    """Select each stop's closest candidate with the highest-priority ``reason``, breaking near ties by smallest id."""
    joined_candidates = lookup_join(
        candidates, next_stops, ["stop_id", "candidate_stop_id"], "left"
    )
    scored_candidates = joined_candidates.selectExpr(
        "stop_id",
        "candidate_stop_id",
        "candidate_stop_code",
        """CASE WHEN likely_layup AND nearby AND mid_route IS NOT NULL THEN 0
                WHEN same_name OR flipped_name THEN 1 ELSE 2 END AS reason""",
        "coalesce(distance_m, double('inf')) AS distance_m",
    )
    scored_candidates = stage(scored_candidates, "candidates")
    best_scores = summarize(
        scored_candidates, ["stop_id"], best="min(struct(reason, distance_m))"
    )
    tie_condition = (
        f"reason = best.reason AND distance_m <= best.distance_m + {TIE_TOLERANCE_M}D"
    )
    tied_candidates = lookup_join(
        scored_candidates, best_scores, ["stop_id"], "semi", where=tie_condition
    )
    return first_per_group(tied_candidates, ["stop_id"], ["candidate_stop_id"])


def draft_code_sheet(classified_stops: DataFrame, version: str) -> DataFrame:
    """Format the stops with a proposed code as rows of the missing-code sheet, with the classification as notes."""
    return classified_stops.filter("stop_code IS NOT NULL").selectExpr(
        f"{literal(version)} AS source",
        "stop_id",
        "stop_code",
        "concat_ws(', see stop ', verdict, matched_stop_id) AS notes",
    )
