"""Distributed fitting of one k-means model per group.

The number of groups is unbounded and their sizes may be heavily skewed, so no group is ever
collected. Centers are stored in a table with one row per group, and each k-means++ initialization
step or Lloyd iteration is a lookup join followed by an aggregation over all points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    log,
    max_by,
    nvl,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hotzones.defaults import ITERATIONS, SEED, ZONES
from hotzones.functions.distance import argmin_cost, squared_distance_sql
from hotzones.operators.kmeans import weighted_points
from hotzones.operators.lookup import LookupTable
from hotzones.runtime import cached, job_settings
from hotzones.schemas import COORDINATES


def fit_per_group(
    pickups: DataFrame,
    group: str,
    k: int = ZONES,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Fit `k` centers per non-null `group` value, or one per distinct point if there are fewer.

    Returns one row per group and center with `prediction`, `lat`, `lon`, the number of assigned
    `pickups`, and their sum of squared distances as `cost`.
    """
    new_coords = [coalesce(f"mean_{name}", name).alias(name) for name in COORDINATES]
    metrics = [coalesce(name, lit(0)).alias(name) for name in ("pickups", "cost")]
    distinct_points = weighted_points(pickups.filter(col(group).isNotNull()), group)
    with job_settings(pickups.sparkSession), cached(distinct_points) as points:
        models = _init_group_centers(points, group, k, seed)
        # The final pass computes cluster metrics without updating the centers.
        for fields in [new_coords] * iterations + [[*COORDINATES, *metrics]]:
            with models:
                clusters = _aggregate_clusters(points, models, k).select(
                    group, "prediction", *fields
                )
                centers = sort_array(collect_list(struct(*clusters.columns[1:])))
                models = _build_centers_lookup(
                    clusters.groupBy(group).agg(centers.alias("centers")), group, k
                )
    return models.table.select(group, inline("centers"))


def _init_group_centers(
    points: DataFrame, group: str, k: int, seed: int
) -> LookupTable:
    """Run k-means++ per group, sampling by weight times squared distance to the nearest center."""

    def sample_center(center_id: Column, log_weight: Column) -> Column:
        # The Gumbel-max trick gives an exact weighted sample without normalizing the weights.
        uniform = (
            pmod(xxhash64(lit(seed), center_id, *COORDINATES), 2**40) + 0.5
        ) / 2**40
        center = struct(center_id.alias("prediction"), *COORDINATES)
        return array_compact(array(max_by(center, log_weight - log(-log(uniform)))))

    first_center = sample_center(lit(0), log("weight"))
    models = _build_centers_lookup(
        points.groupBy(group).agg(first_center.alias("centers")), group, k
    )
    # An existing center has zero cost, so its log weight is null and it cannot be sampled again.
    next_center = sample_center(
        size("centers"), log("weight") + log(_nearest_group_center(k)["cost"])
    )
    for _ in range(k - 1):
        with models:
            samples = (
                models.attach_to(points, COORDINATES)
                .groupBy(group)
                .agg(next_center.alias("pick"))
            )
            centers = concat("centers", "pick").alias("centers")
            models = _build_centers_lookup(
                samples.join(models.table, group).select(group, centers), group, k
            )
    return models


def _build_centers_lookup(models: DataFrame, group: str, k: int) -> LookupTable:
    """Build a lookup table of each group's array of up to `k` `centers`.

    Coordinates are also flattened into columns (`lat0`, `lon0`, ...), which are several times
    faster to search. Smaller models are padded with their first center; ties go to the original.
    """
    coord_exprs = [
        f"coalesce(get(centers, {i}).{name}, centers[0].{name}, 0) AS {name}{i}"
        for i in range(k)
        for name in COORDINATES
    ]
    return LookupTable(models.selectExpr("*", *coord_exprs), group)


def _nearest_group_center(k: int) -> Column:
    centers_sql = [[f"{name}{i}" for name in COORDINATES] for i in range(k)]
    return argmin_cost(
        [squared_distance_sql(COORDINATES, center) for center in centers_sql]
    )


def _aggregate_clusters(points: DataFrame, models: LookupTable, k: int) -> DataFrame:
    """Return each center with aggregates of its assigned points, or nulls for an empty cluster."""
    nearest = _nearest_group_center(k)
    weight = col("weight")
    cluster_stats = (
        models.attach_to(points, spread_by=COORDINATES)
        .withColumns(
            {"prediction": nvl(nearest["index"], lit(0)), "cost": nearest["cost"]}
        )
        .groupBy(models.key, "prediction")
        .agg(
            F.sum(weight).alias("pickups"),
            F.sum(weight * col("cost")).alias("cost"),
            *[
                (F.sum(weight * col(x)) / F.sum(weight)).alias(f"mean_{x}")
                for x in COORDINATES
            ],
        )
    )
    centers = models.table.select(models.key, inline("centers"))
    return centers.join(cluster_stats, [models.key, "prediction"], "left")
