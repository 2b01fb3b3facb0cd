"""Queries that evaluate the `saved_centers` models on `trips` and assess model changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotzones.jobs.rescoring import ScoredTrips
from hotzones.operators import zone_quality
from hotzones.operators.centers import assign_clusters_per_model, load_models
from hotzones.operators.pickups import parse_pickups
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import (
    PREVIOUS_MODEL,
    new_output_folder,
    load_saved_model,
    scored_trips,
)
from hotzones.sources.tables import read_table
from hotzones.sources.trip_files import parse_archived_lines


def _score_with_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models = load_models(read_table(spark, data_dir, "saved_centers"))
    return assign_clusters_per_model(
        read_table(spark, data_dir, "trips"), models, "model_name"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, spread and mean pickup location of each zone in every saved model."""
    zones_df = read_table(spark, data_dir, "saved_centers").select(
        "model_name", "cluster_no"
    )
    scored_df = _score_with_all_models(spark, data_dir).withColumnRenamed(
        "prediction", "cluster_no"
    )
    return zone_quality.profile_clusters(zones_df, scored_df, keys=zones_df.columns)


CLUSTER_PROFILE_SQL = f"""
WITH {sql.SCORED_BY_ALL_MODELS_CTE}
SELECT c.model_name, cluster_no, count(trip_id) AS pickups, avg(s.lat) AS mean_lat,
       avg(s.lon) AS mean_lon, sqrt(max(cost)) AS max_distance, coalesce(sum(cost), 0) AS cost
FROM saved_centers c
LEFT JOIN scored s ON s.model_name = c.model_name AND s.prediction = c.cluster_no
GROUP BY c.model_name, cluster_no"""


def model_cost_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved models' clustering cost by month to detect drift and plan retraining."""
    return zone_quality.compute_monthly_cost(
        _score_with_all_models(spark, data_dir), "model_name"
    )


MODEL_COST_BY_MONTH_SQL = f"""
WITH {sql.SCORED_BY_ALL_MODELS_CTE}
SELECT model_name, date_trunc('month', dt)::DATE AS month_start, count(*) AS pickups,
       avg(cost) AS mean_cost, count(DISTINCT prediction)::INTEGER AS clusters_used
FROM scored WHERE dt IS NOT NULL GROUP BY ALL"""


def cluster_radius_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii around each center that cover 50%, 90% and 99% of its pickups."""
    return zone_quality.covering_radii(scored_trips(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickups more than three RMS radii from their cluster center.

    These may indicate location errors or unserved areas.
    """
    outliers_df = zone_quality.find_outliers(scored_trips(spark, data_dir))
    return outliers_df.select(
        "trip_id", "lat", "lon", "prediction", "distance", "radius"
    )


CLUSTER_OUTLIERS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT trip_id, lat, lon, prediction, sqrt(cost) AS distance,
       sqrt(avg(cost) OVER (PARTITION BY prediction)) AS radius
FROM scored QUALIFY distance > 3 * radius"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's silhouette score over all pickups to measure cluster separation."""
    return zone_quality.silhouettes(scored_trips(spark, data_dir))


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-zone drift between stored trips and incoming files that are not yet loaded."""
    model = load_saved_model(spark, data_dir)
    baseline_df = read_table(spark, data_dir, "trips")
    incoming_df = parse_pickups(
        parse_archived_lines(read_table(spark, data_dir, "trip_lines"))
    )
    return zone_quality.compute_drift(
        model.assign(baseline_df), model.assign(incoming_df)
    )


CLUSTER_DRIFT_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, {sql.LOCATED_CTE}, sides AS (
    SELECT false AS later, lat, lon FROM located
    UNION ALL SELECT true, lat, lon FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL
), zones AS (
    SELECT prediction, count(*) FILTER (NOT later) AS n, count(*) FILTER (later) AS m,
           favg(lat) FILTER (later) - favg(lat) FILTER (NOT later) AS north,
           favg(lon) FILTER (later) - favg(lon) FILTER (NOT later) AS east
    FROM {sql.nearest("sides", sql.saved_centers_sql("current"))} GROUP BY ALL
)
SELECT prediction, n AS earlier_pickups, n / greatest(sum(n) OVER (), 1) AS earlier_share,
       m AS later_pickups, m / greatest(sum(m) OVER (), 1) AS later_share,
       sqrt(north * north + east * east) AS shift
FROM zones"""


def model_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a stored trip table with the current model and count pickups per zone transition."""
    table = ScoredTrips(spark, new_output_folder(spark))
    table.create(
        read_table(spark, data_dir, "trips"),
        load_saved_model(spark, data_dir, PREVIOUS_MODEL),
    )
    table.merge(scored_trips(spark, data_dir))
    return zone_quality.count_zone_transitions(table.read())


MODEL_MIGRATION_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT earlier.prediction AS old_prediction, scored.prediction AS new_prediction,
       count(*) AS pickups,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.prediction) AS share_of_old
FROM {sql.nearest("located", sql.saved_centers_sql(PREVIOUS_MODEL))} earlier JOIN scored USING (trip_id)
GROUP BY earlier.prediction, scored.prediction"""
