"""Match stops whose id was removed to their successors, using stops with retained ids as training data.

This is Fellegi-Sunter (1969) record linkage: each candidate pair is reduced to agreement levels for position, name
and platform code, and the training pairs give the match probability of each agreement pattern.
Ids are used only to label true matches and break ties; stop codes are not used.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.geo import distance_m, is_valid_position
from routeshift.functions.literals import is_in, literal
from routeshift.functions.text import jaccard, sort_name_words, trigrams
from routeshift.primitives.groups import first_per_group, number_rows, summarize
from routeshift.primitives.joins import lookup_join, union_all
from routeshift.primitives.proximity import nearest_within
from routeshift.workspace import stage

_DISTANCE_BOUNDS_M = (1, 5, 10, 15, 20, 30, 50, 100, 300)
_NAME_BOUNDS = (0.25, 0.5, 0.75, 0.999)
# Level counts for the distance, name, platform and closer-stop features. In the first three, 0 means a missing value.
_AGREEMENT_LEVEL_COUNTS = (len(_DISTANCE_BOUNDS_M) + 2, len(_NAME_BOUNDS) + 2, 4, 2)

_UNMATCHED_POOL = -1


def match_vanished_stops(
    stop_versions: DataFrame,
    study: Study,
    radius_m: float = 1000,
    min_score: float | None = None,
) -> DataFrame:
    """Return each old stop whose id was removed, with its most likely successor and a ``score``, or nulls if unmatched.

    Each new stop is assigned to its highest-scoring old stop, so a removed stop is not matched to the successor of
    the stop across the street. Matching repeats on the unmatched stops of both versions until an iteration adds no
    match, so a successor is found even when any number of closer stops belong to other matches.

    Args:
        radius_m: Radius of the spatial search. Stops with the same name are found at any distance.
        min_score: Minimum score for a match. Defaults to the threshold that best separates true from false pairs
            on held-out retained ids.
    """
    stops = stage(_extract_stop_features(stop_versions, study), "matcher-stops")
    pairs = _add_closer_stop_feature(
        stage(
            _add_comparison_features(_generate_candidate_pairs(stops, radius_m), stops),
            "matcher-pairs",
        )
    )
    pattern_counts = _record(pairs.filter(f"pool != {_UNMATCHED_POOL}"))
    scores = _fit_match_probabilities(pattern_counts.sum(axis=0)).tolist()
    if min_score is None:
        min_score = _find_best_threshold(pattern_counts)
    score_expr = f"array({', '.join(map(literal, scores))})[pattern] AS score"
    pairs = pairs.filter(f"pool = {_UNMATCHED_POOL}")
    unmatched = _rank_duplicate_stops(stops.filter("NOT kept"))
    match_dfs = []
    while True:
        scored = pairs.selectExpr("old_id", "new_id", "distance_m", score_expr)
        accepted = scored.filter(f"score >= {literal(float(min_score))}")
        best_per_new_stop = first_per_group(
            accepted, ["new_id"], ["-score", "distance_m", "old_id"]
        )
        best_matches = stage(
            first_per_group(
                best_per_new_stop, ["old_id"], ["-score", "distance_m", "new_id"]
            ),
            "matcher-claims",
        )
        if best_matches.isEmpty():
            break
        match_dfs.append(
            stage(_match_duplicate_stops(best_matches, unmatched), "matcher-matches")
        )
        matched_ids = match_dfs[-1].selectExpr(
            "explode(array(old_id, new_id)) AS stop_id"
        )
        unmatched = stage(
            lookup_join(unmatched, matched_ids, ["stop_id"], "anti"), "matcher-waiting"
        )
        if unmatched.select("is_old").distinct().count() < 2:
            break
        pairs = _add_closer_stop_feature(
            stage(
                _add_comparison_features(
                    _generate_candidate_pairs(unmatched, radius_m), unmatched
                ),
                "matcher-pairs",
            )
        )
    matches = union_all(match_dfs or [best_matches])
    removed_stops = stops.filter("is_old AND NOT kept").selectExpr("stop_id AS old_id")
    return lookup_join(removed_stops, matches, ["old_id"], "left").selectExpr(
        f"old_id AS {study.old_source}_stop_id",
        f"new_id AS {study.new_source}_stop_id",
        "score",
    )


def _extract_stop_features(stop_versions: DataFrame, study: Study) -> DataFrame:
    """Extract each stop's features and flag ids present in both versions. Position (0, 0) is treated as missing."""
    stops = stop_versions.filter(is_in("source", study.sources))
    has_position = f"{is_valid_position('stop_lat', 'stop_lon')} AND (stop_lat != 0 OR stop_lon != 0)"
    return lookup_join(
        stops,
        summarize(stops, ["stop_id"], kept="min(source) != max(source)"),
        ["stop_id"],
    ).selectExpr(
        "stop_id",
        "kept",
        f"source = {literal(study.old_source)} AS is_old",
        f"nullif({sort_name_words('stop_name')}, '') AS name",
        f"if({has_position}, stop_lat, NULL) AS lat",
        f"if({has_position}, stop_lon, NULL) AS lon",
        "platform_code AS platform",
    )


def _rank_duplicate_stops(stops: DataFrame) -> DataFrame:
    """Add ``looks``, a key shared by stops with the same version and features, and ``twin``, their rank by id."""
    keyed = stops.selectExpr(
        "*", "to_json(struct(is_old, name, lat, lon, platform)) AS looks"
    )
    return stage(number_rows(keyed, ["looks"], ["stop_id"], "twin"), "matcher-waiting")


def _match_duplicate_stops(matches: DataFrame, stops: DataFrame) -> DataFrame:
    """Extend each match to the duplicates of both stops, paired by rank, to avoid one iteration per duplicate."""
    for side in ("old", "new"):
        side_stops = stops.selectExpr(
            f"stop_id AS {side}_id", f"looks AS {side}_looks", f"twin AS {side}_twin"
        )
        matches = lookup_join(matches, side_stops, [f"{side}_id"])
    old_duplicates = lookup_join(
        stops, matches.withColumnRenamed("old_looks", "looks"), ["looks"]
    ).selectExpr(
        "stop_id AS old_id",
        "new_looks AS looks",
        "twin - old_twin + new_twin AS twin",
        "score",
    )
    return lookup_join(old_duplicates, stops, ["looks", "twin"]).selectExpr(
        "old_id", "stop_id AS new_id", "score"
    )


def _generate_candidate_pairs(stops: DataFrame, radius_m: float) -> DataFrame:
    """Pair each old stop with new stops in its pool: the nearest, the nearest per blocking key, and same-name stops.

    The blocking keys are the name, the platform code, both combined, and each word of the name. Among co-located
    platforms, each one that uniquely shares a key with the old stop is therefore a candidate, while the cost stays
    linear in the number of stops however many share a position. Same-name candidates have no distance limit.

    The old and new rows of a retained id are hashed into two pools independently. Half of the training stops therefore
    have no true match, just as a removed stop may have no successor and a new one no predecessor.
    """
    pooled = stops.selectExpr(
        "*", f"if(kept, pmod(hash(stop_id, is_old), 2), {_UNMATCHED_POOL}) AS pool"
    )
    old_stops = pooled.filter("is_old")
    new_stops = pooled.filter("NOT is_old").selectExpr("*", "stop_id AS label")
    blocking_keys = "array('', '=' || name, '#' || platform, name || '#' || platform)"
    explode_expr = f"explode(array_compact(array_union({blocking_keys}, split(coalesce(name, ''), ' ')))) AS trait"
    queries, targets = (
        side.selectExpr("*", explode_expr).selectExpr(
            "* EXCEPT (trait)", "xxhash64(pool, trait) AS block"
        )
        for side in (old_stops, new_stops)
    )
    queries, targets = (
        stage(side.drop("name", "platform"), "matcher-blocks")
        for side in (queries, targets)
    )
    nearest = nearest_within(queries, targets, radius_m, ["block"])
    by_position = lookup_join(queries, nearest, ["lat", "lon", "block"])

    # When distance is uninformative, stops with the same name and platform code are equivalent, so one is enough.
    name_lookup = summarize(
        new_stops.selectExpr("*", "lat IS NULL AS lost"),
        ["name", "pool", "platform", "lost"],
        label="min(label)",
    )
    by_name = lookup_join(
        old_stops, name_lookup, ["name", "pool", "platform"], match_nulls=["platform"]
    )
    pair_columns = ("pool", "stop_id AS old_id", "label AS new_id")
    return (
        by_position.selectExpr(*pair_columns)
        .union(by_name.selectExpr(*pair_columns))
        .distinct()
    )


def _add_comparison_features(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``distance_m`` and ``pattern``, an integer that encodes the pair's agreement levels."""
    for side, condition in (("old", "is_old"), ("new", "NOT is_old")):
        features = stops.filter(condition).selectExpr(
            f"stop_id AS {side}_id", f"struct(name, lat, lon, platform) AS {side}"
        )
        pairs = lookup_join(pairs, features, [f"{side}_id"])

    def bucketize(value: str, bounds: tuple[float, ...]) -> str:
        return f"coalesce(1 + {' + '.join(f'int({value} > {literal(float(bound))})' for bound in bounds)}, 0)"

    platform_level = """CASE WHEN old.platform = new.platform THEN 1 WHEN old.platform != new.platform THEN 2
                       WHEN old.platform <=> new.platform THEN 3 ELSE 0 END"""
    return pairs.selectExpr(
        "*",
        f"{distance_m('old.lat', 'old.lon', 'new.lat', 'new.lon')} AS distance_m",
        f"if(old.name = new.name, 1D, {jaccard(trigrams('old.name'), trigrams('new.name'))}) AS likeness",
    ).selectExpr(
        "pool",
        "old_id",
        "new_id",
        "distance_m",
        f"({bucketize('distance_m', _DISTANCE_BOUNDS_M)} * {_AGREEMENT_LEVEL_COUNTS[1]} + {bucketize('likeness', _NAME_BOUNDS)})"
        f" * {_AGREEMENT_LEVEL_COUNTS[2]} + {platform_level} AS pattern",
    )


def _add_closer_stop_feature(pairs: DataFrame) -> DataFrame:
    """Extend the pattern with a flag for whether another old stop is closer to the new stop."""
    min_distances = summarize(pairs, ["new_id"], closest_m="min(distance_m)")
    return lookup_join(pairs, min_distances, ["new_id"]).selectExpr(
        "* EXCEPT (pattern, closest_m)",
        f"pattern * {_AGREEMENT_LEVEL_COUNTS[3]} + int((distance_m > closest_m) IS TRUE) AS pattern",
    )


def _record(pairs: DataFrame) -> np.ndarray:
    """Count training pairs into an array indexed by pool, match label and pattern."""
    pattern_counts = np.zeros((2, 2, int(np.prod(_AGREEMENT_LEVEL_COUNTS))))
    counts_df = summarize(
        pairs,
        ["pool", "pattern"],
        wrong="count_if(old_id != new_id)",
        right="count_if(old_id = new_id)",
    )
    for row in counts_df.collect():
        pattern_counts[row.pool, :, row.pattern] = row.wrong, row.right
    return pattern_counts


def _find_best_threshold(pattern_counts: np.ndarray) -> float:
    """Return the threshold with the best F1, cross-validated over the two pools. Ties go to the lowest threshold."""
    scores = np.concatenate(
        [
            _fit_match_probabilities(pattern_counts[1]),
            _fit_match_probabilities(pattern_counts[0]),
        ]
    )
    negatives, positives = np.concatenate(pattern_counts, axis=1)
    thresholds = np.linspace(0.05, 0.95, 19)
    accepted = scores >= thresholds[:, None]
    return float(
        thresholds[
            np.argmax(
                accepted
                @ positives
                / np.maximum(accepted @ (positives + negatives) + positives.sum(), 1)
            )
        ]
    )


def _fit_match_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate each pattern's match probability from its counts of false and true pairs.

    Frequent patterns follow their observed match rate. Rare ones are smoothed toward a prior that assumes the
    fields are conditionally independent.
    """
    negatives, positives = counts.reshape(2, *_AGREEMENT_LEVEL_COUNTS)
    if not positives.any():
        return np.zeros(counts.shape[1])

    def estimate_counts(observed: np.ndarray) -> np.ndarray:
        expected = np.full(_AGREEMENT_LEVEL_COUNTS, observed.sum() + 1)
        for other_axes in combinations(
            range(len(_AGREEMENT_LEVEL_COUNTS)), len(_AGREEMENT_LEVEL_COUNTS) - 1
        ):
            marginal = observed.sum(axis=other_axes, keepdims=True) + 0.5
            expected = expected * marginal / marginal.sum()
        return expected

    prior = estimate_counts(positives) / (
        estimate_counts(positives) + estimate_counts(negatives)
    )
    return ((positives + 2 * prior) / (positives + negatives + 2)).ravel()
