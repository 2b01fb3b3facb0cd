"""Cluster quality metrics for pickup zones, computed from the output of `Centers.assign`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    hypot,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from hotzones.functions.clock import utc_month
from hotzones.functions.distance import double_sql, squared_distance_sql
from hotzones.operators.demand import drop_null_timestamps
from hotzones.operators.features import TEST, TRAIN
from hotzones.operators.lookup import LookupTable
from hotzones.schemas import COORDINATES

RADIUS_QUANTILES = {"r50": 0.5, "r90": 0.9, "r99": 0.99}


def compute_cluster_stats(centers: DataFrame, scored: DataFrame) -> DataFrame:
    """Add each cluster's size (`pickups`) and total `cost` to `centers`."""
    cluster_stats = scored.groupBy("prediction").agg(
        count("*").alias("pickups"), F.sum("cost").alias("cost")
    )
    return centers.join(cluster_stats, "prediction", "left").fillna(
        0, ["pickups", "cost"]
    )


def compute_cluster_stats_by_split(
    centers: DataFrame, scored: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute cluster sizes and costs for the train and test splits; `keys` identify a center."""
    agg_exprs = {}
    for split in (TRAIN, TEST):
        cost = when(col("split") == split, col("cost"))
        agg_exprs |= {f"{split}_pickups": count(cost), f"{split}_cost": F.sum(cost)}
    cluster_stats = scored.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return centers.join(cluster_stats, keys, "left").fillna(0, list(agg_exprs))


def profile_clusters(
    centers: DataFrame, scored: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute cluster sizes and costs, plus mean position and max distance (null if empty)."""
    cluster_stats = scored.groupBy(*keys).agg(
        count("*").alias("pickups"),
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon"),
        sqrt(F.max("cost")).alias("max_distance"),
        F.sum("cost").alias("cost"),
    )
    return centers.join(cluster_stats, keys, "left").fillna(0, ["pickups", "cost"])


def compute_monthly_cost(scored: DataFrame, model_col: str) -> DataFrame:
    """Compute the pickup count, mean cost and number of clusters used per model and month."""
    return (
        drop_null_timestamps(scored)
        .groupBy(model_col, utc_month("dt").alias("month_start"))
        .agg(
            count("*").alias("pickups"),
            avg("cost").alias("mean_cost"),
            count_distinct("prediction").cast("int").alias("clusters_used"),
        )
    )


def covering_radii(scored: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the `RADIUS_QUANTILES` of the pickup-to-center distance for each cluster."""
    cost_quantiles = percentile_approx(
        "cost", list(RADIUS_QUANTILES.values()), int(1 / rank_error)
    )
    return scored.groupBy("prediction").agg(
        count("*").alias("pickups"),
        *[
            sqrt(cost_quantiles[i]).alias(name)
            for i, name in enumerate(RADIUS_QUANTILES)
        ],
    )


def find_outliers(scored: DataFrame, radius_multiplier: float = 3.0) -> DataFrame:
    """Return pickups whose `distance` exceeds `radius_multiplier` times the cluster's RMS radius."""
    cluster_radii = scored.groupBy("prediction").agg(sqrt(avg("cost")).alias("radius"))
    return (
        LookupTable(cluster_radii, "prediction")
        .attach_to(scored.withColumn("distance", sqrt("cost")), spread_by=COORDINATES)
        .filter(col("distance") > radius_multiplier * col("radius"))
    )


def silhouettes(scored: DataFrame) -> DataFrame:
    """Compute each cluster's exact mean silhouette score using squared Euclidean distance.

    This takes two passes and no pairwise comparisons: a point's mean squared distance to a
    cluster's points equals its squared distance to their mean plus their variance.
    """
    cluster_stats = (
        scored.groupBy("prediction")
        .agg(count("*"), var_pop("lat") + var_pop("lon"), avg("lat"), avg("lon"))
        .collect()
    )
    intra_exprs = ["double(NULL)"]
    inter_exprs = ["double(NULL)"]
    for cluster_id, size, variance, *centroid in cluster_stats:
        centroid_dist = squared_distance_sql(
            COORDINATES, [double_sql(x) for x in centroid]
        )
        mean_dist = f"({centroid_dist} + {double_sql(variance)})"
        inter_exprs.append(f"IF(prediction = {cluster_id}, NULL, {mean_dist})")
        if size > 1:
            leave_one_out_factor = double_sql(size / (size - 1))
            intra_exprs.append(
                f"IF(prediction = {cluster_id}, {mean_dist} * {leave_one_out_factor}, NULL)"
            )
    intra_dist = col("own")
    inter_dist = col("other")
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return (
        scored.withColumn("own", F.expr(f"coalesce({', '.join(intra_exprs)})"))
        .withColumn("other", F.expr(f"array_min(array({', '.join(inter_exprs)}))"))
        .groupBy("prediction")
        .agg(count("*").alias("pickups"), avg(score).alias("silhouette"))
    )


def compute_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compute per-cluster drift between two sets of pickups scored by the same model.

    Each period has a `pickups` count and its `share` of that period's total. `shift` is the
    distance between the two mean positions, or null if the cluster is empty in either period.
    """

    def summarize_clusters(scored: DataFrame, prefix: str) -> DataFrame:
        share = count("*") / F.sum(count("*")).over(Window.partitionBy())
        return scored.groupBy("prediction").agg(
            count("*").alias(f"{prefix}_pickups"),
            share.alias(f"{prefix}_share"),
            *[avg(axis).alias(f"{prefix}_{axis}") for axis in COORDINATES],
        )

    size_columns = ["earlier_pickups", "earlier_share", "later_pickups", "later_share"]
    shift = hypot(
        *[col(f"later_{axis}") - col(f"earlier_{axis}") for axis in COORDINATES]
    )
    return (
        summarize_clusters(earlier, "earlier")
        .join(summarize_clusters(later, "later"), "prediction", "full")
        .select("prediction", *size_columns, shift.alias("shift"))
        .fillna(0, size_columns)
    )


def count_zone_transitions(rescored: DataFrame) -> DataFrame:
    """Count pickups for each (`old_prediction`, `new_prediction`) pair."""
    old_zone_total = F.sum("pickups").over(Window.partitionBy("old_prediction"))
    return (
        rescored.groupBy("old_prediction", "new_prediction")
        .agg(count("*").alias("pickups"))
        .withColumn("share_of_old", col("pickups") / old_zone_total)
    )
