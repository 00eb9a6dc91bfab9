"""K-means clustering of stations by the distribution of their daily arrivals across service windows."""

import warnings
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from routeshift.config import Study
from routeshift.functions.literals import literal
from routeshift.primitives.groups import summarize
from routeshift.workspace import stage


class PoorFitWarning(UserWarning):
    """The unexplained variance of the fitted clusters exceeds the requested threshold."""


class StationClusters(NamedTuple):
    """A clustering result: the fraction of profile variance left ``unexplained`` and the cluster ``centres``."""

    unexplained: float
    centres: list[tuple[float, ...]]


def _get_share_columns(study: Study) -> dict[str, str]:
    window_names = dict.fromkeys(
        [*(window.name for window in study.windows), study.other_window]
    )
    return {f"share_{index}": name for index, name in enumerate(window_names)}


def build_daily_profiles(
    frequency: DataFrame, study: Study, day: str = "weekday"
) -> DataFrame:
    """Compute the day's ``n_stop_times`` and each window's share of it (``share_N``) per version and station."""
    share_exprs = {
        column: f"sum(if(service_window = {literal(window)}, n, 0)) / sum(n)"
        for column, window in _get_share_columns(study).items()
    }
    counts = frequency.withColumnRenamed("n_stop_times", "n")
    day_counts = counts.filter(f"service_id = {literal(day)} AND stop_code IS NOT NULL")
    return summarize(
        day_counts, ["source", "stop_code"], n_stop_times="sum(n)", **share_exprs
    )


def fit_station_clusters(
    profiles: DataFrame,
    study: Study,
    k: int,
    max_starts: int = 8,
    max_unexplained: float = 0.5,
) -> StationClusters:
    """Fit up to ``k`` clusters with k-means over all profiles. The input is scanned multiple times.

    Restarts with a new seed until the fraction of unexplained variance is at most ``max_unexplained``. If none of the
    ``max_starts`` attempts achieves this, returns the best fit and emits a :class:`PoorFitWarning`.
    """
    feature_columns = list(_get_share_columns(study))
    total_sum_of_squares = profiles.selectExpr(
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in feature_columns)})"
    ).first()[0]
    if total_sum_of_squares is None:
        return StationClusters(0.0, [])
    vectors = profiles.selectExpr(
        f"array({', '.join(feature_columns)}) AS shares"
    ).select(array_to_vector("shares").alias("features"))
    fits = []
    for seed in range(max_starts):
        model = KMeans(k=k, seed=seed, tol=0.002).fit(vectors)
        centres = sorted(tuple(map(float, centre)) for centre in model.clusterCenters())
        fits.append(
            StationClusters(
                (
                    model.summary.trainingCost / total_sum_of_squares
                    if total_sum_of_squares
                    else 0.0
                ),
                centres,
            )
        )
        if fits[-1].unexplained <= max_unexplained:
            return fits[-1]
    best_fit = min(fits)
    message = f"After {max_starts} starts, {k} kinds leave {best_fit.unexplained:.0%} of the variance unexplained"
    warnings.warn(message, PoorFitWarning, stacklevel=2)
    return best_fit


def cluster_profiles(
    profiles: DataFrame, study: Study, k: int = 6, max_starts: int = 8
) -> DataFrame:
    """Add ``cluster_id``, the index of the nearest centre. Both versions share the clusters, so ids are comparable."""
    profiles = stage(profiles, "profiles")
    squared_distances = ", ".join(
        " + ".join(
            f"pow({name} - {literal(share)}, 2)"
            for name, share in zip(_get_share_columns(study), centre)
        )
        for centre in fit_station_clusters(profiles, study, k, max_starts).centres
    )
    return profiles.selectExpr(
        "*", f"array({squared_distances or '0D'}) AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances)) - 1) AS cluster_id",
    )
