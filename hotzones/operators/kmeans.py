"""K-means fitting with MLlib, and warm-start refinement of existing centers.

Fitting passes every row to MLlib because its initialization ignores weights. Refinement over many
iterations uses distinct, weighted points. Pickups are recorded on a grid of about ten meters, so
the number of distinct points in a city is bounded regardless of trip volume.

MLlib's DataFrame API cannot start from given centers or report per-iteration results. Refinement
therefore runs each iteration as one aggregation and collects only one row per center.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hotzones.defaults import ITERATIONS, SEED, ZONES
from hotzones.functions.distance import Features, feature_columns
from hotzones.operators.centers import Centers
from hotzones.operators.features import assemble_features, filter_valid_features
from hotzones.runtime import cached, run_concurrently
from hotzones.schemas import COORDINATES

# k-means|| init steps: MLlib's default, then more in case it samples only distant outliers.
_SEEDING_PASSES = (2, 16)

_POINTS_PER_TASK = 50_000

# Deduplicating the points costs about as much as this many scans of the rows.
_PASSES_PER_SHUFFLE = 6


def weighted_points(
    rows: DataFrame, *groups: str, features: Features = COORDINATES
) -> DataFrame:
    """Aggregate rows with valid features into distinct points, with the row count as `weight`."""
    keys = [*groups, *feature_columns(features)]
    return (
        filter_valid_features(rows, features)
        .groupBy(*keys)
        .agg(F.count("*").alias("weight"))
    )


def to_unit_weight_points(
    rows: DataFrame, features: Features = COORDINATES
) -> DataFrame:
    """Convert each row with valid features to a point with `weight` 1."""
    return filter_valid_features(rows, features).select(
        *feature_columns(features), lit(1).alias("weight")
    )


def _to_feature_vectors(rows: DataFrame, features: Features) -> DataFrame:
    vectors = assemble_features(rows, features).select("features")
    if vectors.isEmpty():
        raise ValueError("there are no rows with finite features to fit a model to")
    return vectors


def _fit(vectors: DataFrame, k: int, iterations: int, seed: int) -> KMeansModel:
    for init_steps in _SEEDING_PASSES:
        model = KMeans(k=k, maxIter=iterations, initSteps=init_steps, seed=seed).fit(
            vectors
        )
        # Zero training cost means every distinct point is already a center.
        if len(model.clusterCenters()) == k or not model.summary.trainingCost:
            break
    return model


def fit_kmeans(
    rows: DataFrame,
    features: Features = COORDINATES,
    k: int = ZONES,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> KMeansModel:
    """Fit `k` centers to rows with valid features, or fewer if there are fewer distinct points."""
    return _fit(_to_feature_vectors(rows, features), k, iterations, seed)


def fit_kmeans_for_each_k(
    pickups: DataFrame,
    k_values: Sequence[int],
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> dict[int, Centers]:
    """Fit one model per value of k concurrently, reading the input only once."""
    with cached(_to_feature_vectors(pickups, COORDINATES), eager=True) as vectors:
        fit_jobs = [partial(_fit, vectors, k, iterations, seed) for k in k_values]
        models = run_concurrently(pickups.sparkSession, *fit_jobs)
    return {
        k: Centers.of_model(model) for k, model in zip(k_values, models, strict=True)
    }


class ClusterStats(NamedTuple):
    """Pickup count, sum of squared distances and mean position of one cluster."""

    pickups: int
    cost: float
    mean: tuple[float, ...]


@dataclass(frozen=True)
class LloydIteration:
    """Result of one Lloyd iteration, which assigns all pickups to the `before` centers."""

    before: Centers
    clusters: Mapping[int, ClusterStats]

    @property
    def after(self) -> Centers:
        """The centers updated to their cluster means; those of empty clusters are unchanged."""
        return Centers.of(
            {center_id: stats.mean for center_id, stats in self.clusters.items()}
        )

    @property
    def largest_move(self) -> float:
        """The maximum distance any center moved between `before` and `after`."""
        return max(map(math.dist, self.before.points, self.after.points))


def run_lloyd_iteration(points: DataFrame, centers: Centers) -> LloydIteration:
    """Assign points with a `weight` column to their nearest centers and aggregate each cluster."""
    weight = col("weight")
    cluster_sums = (
        centers.assign(points)
        .groupBy("prediction")
        .agg(
            F.sum(weight),
            *[F.sum(weight * col(name)) for name in ("cost", *COORDINATES)],
        )
    )
    clusters = {
        center_id: ClusterStats(0, 0.0, point) for center_id, point in centers.items()
    }
    for center_id, count, cost, *totals in cluster_sums.collect():
        clusters[center_id] = ClusterStats(
            count, cost, tuple(total / count for total in totals)
        )
    return LloydIteration(centers, clusters)


def refine_centers(
    pickups: DataFrame,
    initial_centers: Centers,
    iterations: int,
    tolerance: float | None = None,
) -> list[LloydIteration]:
    """Run Lloyd's algorithm from `initial_centers`, keeping their ids, and return every iteration.

    If `tolerance` is set, stop after the first iteration in which no center moves more than that.
    """

    def run_iterations(points: DataFrame) -> list[LloydIteration]:
        history = []
        for _ in range(iterations):
            history.append(
                run_lloyd_iteration(
                    points, history[-1].after if history else initial_centers
                )
            )
            if tolerance is not None and history[-1].largest_move <= tolerance:
                break
        return history

    if iterations <= _PASSES_PER_SHUFFLE:
        return run_iterations(to_unit_weight_points(pickups))
    with cached(weighted_points(pickups)) as points:
        return run_iterations(points.coalesce(1 + points.count() // _POINTS_PER_TASK))
