"""Queries that train and retrain k-means zone models on `trips`."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, size

from hotzones.jobs.monthly_refresh import MonthlyZones
from hotzones.operators import demand, features, kmeans, zone_quality
from hotzones.operators.centers import Centers, assign_clusters_per_model
from hotzones.operators.grouped_kmeans import fit_per_group
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import PREVIOUS_MODEL, new_output_folder, load_saved_model
from hotzones.schemas import CENTERS_SCHEMA
from hotzones.sinks.versions import load_kmeans, save_kmeans
from hotzones.sources.tables import create_local_df, read_table

CANDIDATE_SIZES = (2, 5, 10, 20)
EMBEDDING_DIMENSIONS = 64

# Convergence tolerance: stop when no center moves more than this many degrees (about ten meters).
SETTLED = 0.0001
MAX_ITERATIONS_TO_SETTLE = 20


def _split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_by_key(read_table(spark, data_dir, "trips"), "trip_id")


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each trip's coordinates into a feature vector and return its size and elements."""
    elements = col("elements")
    return (
        features.assemble_features(read_table(spark, data_dir, "trips"))
        .withColumn("elements", vector_to_array(col("features")))
        .select(
            "trip_id",
            size(elements).alias("dimensions"),
            elements[0].alias("feature_0"),
            elements[1].alias("feature_1"),
        )
    )


TRIP_FEATURES_SQL = f"""
WITH {sql.LOCATED_CTE}
SELECT trip_id, 2 AS dimensions, lat AS feature_0, lon AS feature_1 FROM located"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips 70:30 by ID hash, which is stable across Spark clusters and as data grows."""
    return _split_trips(spark, data_dir).select("trip_id", "bucket", "split")


TRAIN_TEST_SPLIT_SQL = """
SELECT trip_id, (('0x' || md5('5043:' || trip_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
       if(bucket < 70, 'train', 'test') AS split
FROM trips"""


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten clusters on the training set and return their centers, sizes and costs."""
    train_trips = features.training_rows(_split_trips(spark, data_dir))
    centers = Centers.of_model(kmeans.fit_kmeans(train_trips))
    cluster_stats = zone_quality.compute_cluster_stats(
        centers.table(spark), centers.assign(train_trips)
    )
    return cluster_stats.withColumnRenamed("pickups", "train_pickups")


def holdout_demand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training set and return its centers and all test set demand reports."""
    trips = _split_trips(spark, data_dir)
    centers = Centers.of_model(kmeans.fit_kmeans(features.training_rows(trips)))
    reports = demand.all_reports(centers.assign(features.held_out_rows(trips)))
    centers_df = centers.table(spark, ("center_lat", "center_lon"))
    center_report = centers_df.withColumn("report", lit("center"))
    return reports.unionByName(center_report, allowMissingColumns=True)


def model_reload_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted model, then score trips with both the original and the copy."""
    trips = _split_trips(spark, data_dir)
    model = kmeans.fit_kmeans(features.training_rows(trips))
    model_dir = f"{new_output_folder(spark)}/model"
    save_kmeans(spark, model, model_dir)
    reloaded = Centers.of_model(load_kmeans(spark, model_dir))
    scored = Centers.of_model(model).assign(trips)
    rescored = scored.withColumn("reloaded_prediction", reloaded.predict())
    return reloaded.locate(rescored, "reloaded_prediction").select(
        "trip_id",
        "split",
        "prediction",
        "reloaded_prediction",
        "center_lat",
        "center_lon",
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test costs for several values of k to help choose the number of zones."""
    trips = _split_trips(spark, data_dir)
    models = kmeans.fit_kmeans_for_each_k(
        features.training_rows(trips), CANDIDATE_SIZES
    )
    centers_df = create_local_df(
        spark,
        [
            (k, cluster_id, *center)
            for k, model in models.items()
            for cluster_id, center in model.items()
        ],
        "k int, prediction int, lat double, lon double",
    )
    scored = assign_clusters_per_model(trips, models, "k")
    return zone_quality.compute_cluster_stats_by_split(
        centers_df, scored, keys=["k", "prediction"]
    )


def kmeans_per_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate k-means model for each dispatch base, regardless of its size."""
    return fit_per_group(read_table(spark, data_dir, "trips"), "base")


def wide_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and assign clusters on the 64-dimensional vectors in `embeddings`."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.filter(size("embedding") == EMBEDDING_DIMENSIONS)
    centers = Centers.of_model(kmeans.fit_kmeans(vectors, "embedding"))
    scored = centers.assign(vectors, "embedding")
    return zone_quality.compute_cluster_stats(
        centers.table(spark, "center"), scored
    ).select(
        "prediction",
        posexplode("center").alias("dimension", "coordinate"),
        col("pickups").alias("members"),
        "cost",
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the `previous` model for three iterations on all trips, keeping cluster IDs."""
    initial_centers = load_saved_model(spark, data_dir, PREVIOUS_MODEL)
    # The extra iteration is only used to compute sizes and costs for its input centers.
    last_iter = kmeans.refine_centers(
        read_table(spark, data_dir, "trips"), initial_centers, kmeans.ITERATIONS + 1
    )[-1]
    rows = [
        (
            cluster_id,
            *center,
            last_iter.clusters[cluster_id].pickups,
            last_iter.clusters[cluster_id].cost,
        )
        for cluster_id, center in last_iter.before.items()
    ]
    return create_local_df(
        spark, rows, f"{CENTERS_SCHEMA}, pickups bigint, cost double"
    )


def kmeans_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the current model until convergence and return per-iteration cluster statistics.

    `pickups` and `cost` are measured before the iteration updates the center to `lat` and `lon`.
    """
    trips = read_table(spark, data_dir, "trips")
    initial_centers = load_saved_model(spark, data_dir)
    history = kmeans.refine_centers(
        trips, initial_centers, MAX_ITERATIONS_TO_SETTLE, tolerance=SETTLED
    )
    rows = [
        (step, cluster_id, *cluster.mean, cluster.pickups, cluster.cost)
        for step, iteration in enumerate(history, start=1)
        for cluster_id, cluster in iteration.clusters.items()
    ]
    return create_local_df(
        spark, rows, f"round_no int, {CENTERS_SCHEMA}, pickups bigint, cost double"
    )


def kmeans_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current model with each month of trips, halving the weight of older months."""
    refresh_job = MonthlyZones(
        spark, new_output_folder(spark), load_saved_model(spark, data_dir)
    )
    refresh_job.catch_up(read_table(spark, data_dir, "trips"))
    return refresh_job.history()
