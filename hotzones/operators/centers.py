"""Clustering models represented by their cluster centers, and cluster assignment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, get, lit, stack, when

from hotzones.functions.distance import (
    MAX_INLINE_TERMS,
    Features,
    Point,
    nearest_center,
)
from hotzones.operators.features import has_valid_features, filter_valid_features
from hotzones.schemas import COORDINATES
from hotzones.sources.tables import create_local_df

# Centers are embedded in query plans, so limit how many can be loaded at once.
MAX_CENTERS = 100_000


@dataclass(frozen=True)
class Centers:
    """The cluster centers of one model, in ascending order of cluster ID."""

    numbers: tuple[int, ...]
    points: tuple[tuple[float, ...], ...]

    @classmethod
    def of(cls, points: Mapping[int, Point]) -> Centers:
        """Build a model from a mapping of cluster ID to center coordinates."""
        cluster_ids = tuple(sorted(points))
        return cls(
            cluster_ids,
            tuple(tuple(map(float, points[cluster_id])) for cluster_id in cluster_ids),
        )

    @classmethod
    def of_model(cls, model: KMeansModel) -> Centers:
        """Extract the centers of an MLlib model, preserving its cluster IDs."""
        return cls.of(dict(enumerate(model.clusterCenters())))

    def items(self) -> list[tuple[int, tuple[float, ...]]]:
        """Return a `(cluster_id, point)` pair for each center."""
        return list(zip(self.numbers, self.points, strict=True))

    def nearest(
        self, features: Features = COORDINATES, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> tuple[Column, Column]:
        """Return the nearest center's ID and squared distance for rows with valid features."""
        closest = nearest_center(features, self.points, max_inline_terms)
        cluster_ids = expr(f"array({', '.join(map(str, self.numbers))})")
        # The ID is never null, and coalesce marks it non-nullable. Otherwise a join on it would add
        # a null check that repeats the whole nearest-center search.
        return (
            coalesce(get(cluster_ids, closest["index"]), lit(self.numbers[0])),
            closest["cost"],
        )

    def predict(self, features: Features = COORDINATES) -> Column:
        """Return the ID of the nearest center, or null if the row's features are invalid."""
        return when(has_valid_features(features), self.nearest(features)[0]).alias(
            "prediction"
        )

    def assign(self, rows: DataFrame, features: Features = COORDINATES) -> DataFrame:
        """Keep the batch or streaming rows with valid features and add `prediction` and `cost`.

        `prediction` is the nearest center, with ties broken by lowest ID, and `cost` is the squared
        distance to it. This is a projection, so it needs no join or shuffle.
        """
        prediction, cost = self.nearest(features)
        return filter_valid_features(rows, features).withColumns(
            {"prediction": prediction, "cost": cost}
        )

    def table(self, spark: SparkSession, names: Features = COORDINATES) -> DataFrame:
        """Return the centers keyed by `prediction`, with one column per name or one array column."""
        if isinstance(names, str):
            return create_local_df(
                spark, self.items(), f"prediction int, {names} array<double>"
            )
        schema = ", ".join(["prediction int", *[f"{name} double" for name in names]])
        return create_local_df(
            spark, [(cluster_id, *point) for cluster_id, point in self.items()], schema
        )

    def locate(self, scored: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Add the coordinates of each row's cluster center as `center_lat` and `center_lon`."""
        centers = self.table(scored.sparkSession, ("center_lat", "center_lon"))
        # Safe to broadcast: one row per center, so the size depends on the model and not the data.
        lookup = broadcast(centers.withColumnRenamed("prediction", prediction))
        return scored.join(lookup, prediction, "left")


def load_models(saved_centers: DataFrame) -> dict[str, Centers]:
    """Load all models from a table with columns `model_name`, `cluster_no`, `lat` and `lon`."""
    rows = saved_centers.select("model_name", "cluster_no", *COORDINATES).take(
        MAX_CENTERS + 1
    )
    if len(rows) > MAX_CENTERS:
        raise ValueError(
            f"more than {MAX_CENTERS} centers; load fewer models at a time"
        )
    points_by_model = defaultdict(dict)
    for name, cluster_id, *point in rows:
        points_by_model[name][cluster_id] = point
    return {name: Centers.of(points_by_model[name]) for name in sorted(points_by_model)}


def load_model(saved_centers: DataFrame, name: str) -> Centers:
    """Load one model by name. See `load_models` for the expected schema."""
    models = load_models(saved_centers.filter(col("model_name") == name))
    if not models:
        raise LookupError(f"there is no saved model named {name!r}")
    return models[name]


def assign_clusters_per_model(
    rows: DataFrame, models: Mapping[str | int, Centers], model_col: str
) -> DataFrame:
    """Score pickups against multiple models in one pass; `model_col` identifies the model."""
    inline_budget = MAX_INLINE_TERMS
    scores, stack_args = {}, []
    for i, (name, model) in enumerate(
        sorted(models.items(), key=lambda item: len(item[1].numbers))
    ):
        scores[f"_prediction{i}"], scores[f"_cost{i}"] = model.nearest(
            COORDINATES, inline_budget
        )
        inline_budget -= len(model.numbers) * len(COORDINATES)
        stack_args += [lit(name), f"_prediction{i}", f"_cost{i}"]
    stacked = stack(lit(len(models)), *stack_args).alias(
        model_col, "prediction", "cost"
    )
    return (
        filter_valid_features(rows).withColumns(scores).select(*rows.columns, stacked)
    )
