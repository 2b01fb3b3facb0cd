"""Tests for k-means fitting, refitting and model quality against brute-force NumPy references."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hotzones.jobs.monthly_refresh import MonthlyZones
from hotzones.jobs.rescoring import ScoredTrips
from hotzones.operators import centers as centers_module
from hotzones.operators import lookup
from hotzones.operators.centers import Centers, load_models
from hotzones.operators.grouped_kmeans import fit_per_group
from hotzones.operators.kmeans import fit_kmeans
from hotzones.operators.zone_quality import silhouettes
from hotzones.plans import fitting, sql_parts, zone_quality
from hotzones.plans.inputs import load_saved_model
from hotzones.sinks.versions import load_kmeans, save_kmeans
from hotzones.sources.tables import create_local_df, read_table
from tests import geometry
from tests.support import assert_same_rows, at, collect_rows, run_sql

POINTS_SCHEMA = "lat double, lon double"
TRAIN, TEST = "split = 'train'", "split = 'test'"


def assert_fitted(rows, points, k=10, at_most=1 / 3):
    """Assert that a model, given as (prediction, *center, size, cost) rows, fits `points`."""
    centers = [row[1:-2] for row in sorted(rows)]
    num_distinct_points = len(np.unique(points, axis=0))
    assert len(set(centers)) == len(centers) == min(k, num_distinct_points)
    stats = geometry.compute_cluster_stats(points, centers)
    assert_same_rows(rows, [(i, *centers[i], *stats[i]) for i in range(len(centers))])
    if num_distinct_points > 1:
        assert geometry.unexplained_variance_ratio(points, centers) <= at_most


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_ten_clusters_explain_train_and_holdout_variance(spark, data_dir):
    rows = collect_rows(fitting.cluster_centers(spark, data_dir))
    assert_fitted(rows, geometry.load_trip_coordinates(data_dir, TRAIN))
    test_points = geometry.load_trip_coordinates(data_dir, TEST)
    assert (
        geometry.unexplained_variance_ratio(test_points, [row[1:3] for row in rows])
        <= 0.5
    )


def test_holdout_reports_are_consistent_with_returned_centers(spark, data_dir):
    reports = group_rows(collect_rows(fitting.holdout_demand_reports(spark, data_dir)))
    centers = [row[5:] for row in sorted(reports.pop("center"), key=lambda row: row[3])]
    assert len(centers) == 10
    assert (
        geometry.unexplained_variance_ratio(
            geometry.load_trip_coordinates(data_dir, TRAIN), centers
        )
        <= 1 / 3
    )
    time_parts = run_sql(
        f"WITH {sql_parts.LOCATED_CTE} SELECT month(dt), day(dt), hour(dt) FROM located "
        f"JOIN ({fitting.TRAIN_TEST_SPLIT_SQL}) USING (trip_id) WHERE {TEST} ORDER BY trip_id",
        data_dir,
    )
    zones = geometry.nearest(geometry.load_trip_coordinates(data_dir, TEST), centers)
    expected = Counter()
    for (month, day, hour), zone in zip(collect_rows(time_parts), zones, strict=True):
        expected["calendar", month, day, hour, zone] += 1
        expected["hour_cluster", None, None, hour, zone] += 1
        expected["cluster", None, None, None, zone] += 1
        expected["hour", None, None, hour, None] += 1
    assert_same_rows(
        [(name, *row) for name, rows in reports.items() for row in rows],
        [(*key, count, None, None) for key, count in expected.items()],
    )


def test_reloaded_model_gives_same_predictions(spark, data_dir):
    rows = sorted(collect_rows(fitting.model_reload_assign(spark, data_dir)))
    centers = [center for _, *center in sorted({row[3:] for row in rows})]
    nearest = geometry.nearest(
        geometry.load_trip_coordinates(data_dir), centers
    ).tolist()
    assert [row[2] for row in rows] == [row[3] for row in rows] == nearest


def test_save_replaces_previous_model(spark, tmp_path):
    points_df = create_local_df(
        spark, [(0.0, 0.0), (0.0, 1.0), (5.0, 5.0)], POINTS_SCHEMA
    )
    for k in (2, 3):
        save_kmeans(spark, fit_kmeans(points_df, k=k), str(tmp_path))
    loaded = Centers.of_model(load_kmeans(spark, str(tmp_path)))
    assert sorted(loaded.points) == [(0.0, 0.0), (0.0, 1.0), (5.0, 5.0)]


def test_k_sweep_fits_and_evaluates_each_k(spark, data_dir):
    models = group_rows(collect_rows(fitting.kmeans_k_sweep(spark, data_dir)))
    assert sorted(models) == [2, 5, 10, 20]
    train_points, test_points = (
        geometry.load_trip_coordinates(data_dir, split) for split in (TRAIN, TEST)
    )
    for k, rows in models.items():
        rows.sort()
        assert_fitted(
            [row[:5] for row in rows], train_points, k, at_most=1 / 3 if k >= 10 else 1
        )
        expected = geometry.compute_cluster_stats(
            test_points, [row[1:3] for row in rows]
        )
        assert np.allclose([row[5:] for row in rows], expected)


def test_fits_high_dimensional_features(spark, data_dir):
    vectors = [
        vector
        for (vector,) in collect_rows(
            run_sql("SELECT embedding FROM embeddings", data_dir)
        )
        if vector
        and len(vector) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centers = group_rows(
        sorted(collect_rows(fitting.wide_feature_clusters(spark, data_dir)))
    )
    assert all([row[0] for row in rows] == list(range(64)) for rows in centers.values())
    pivoted = [
        (cluster_id, *[row[1] for row in rows], *rows[0][2:])
        for cluster_id, rows in centers.items()
    ]
    assert_fitted(pivoted, np.array(vectors), at_most=1)


def assert_fitted_per_base(spark, data_dir):
    statement = f"WITH {sql_parts.LOCATED_CTE} SELECT base, lat, lon FROM located WHERE base NOT NULL"
    points_by_base = group_rows(collect_rows(run_sql(statement, data_dir)))
    models = group_rows(collect_rows(fitting.kmeans_per_base(spark, data_dir)))
    assert models.keys() == points_by_base.keys()
    for base, rows in models.items():
        assert_fitted(rows, np.array(points_by_base[base]))


def test_fits_one_model_per_base(spark, data_dir):
    assert_fitted_per_base(spark, data_dir)


def test_fits_per_base_above_broadcast_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    assert_fitted_per_base(spark, awkward_dir)


def test_extreme_outliers_get_centers_without_collapsing_other_clusters(spark):
    inliers = np.random.default_rng(0).normal([36.5, -41.5], 0.1, (5000, 2))
    points = np.vstack([inliers, [[0, 0], [1e4, 0], [1e8, 0], [0, 1e12]]])
    points_df = create_local_df(spark, points.tolist(), POINTS_SCHEMA)
    per_group_df = fit_per_group(points_df.withColumn("group", lit(1)), "group").select(
        "lat", "lon"
    )
    for centers in (
        Centers.of_model(fit_kmeans(points_df)).points,
        collect_rows(per_group_df),
    ):
        assert len(set(centers)) == 10
        assert geometry.unexplained_variance_ratio(points, centers) < 1e-9


@pytest.mark.parametrize("seed", range(2))
def test_high_frequency_points_get_centers_in_skewed_data(spark, seed):
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [rng.uniform(0, 1, (20_000, 2)), rng.uniform(0.45, 0.55, (5, 2))]
    )
    weights = np.repeat([1, 600_000], [20_000, 5])
    points_df = create_local_df(
        spark, zip(*points.T, weights, strict=True), f"{POINTS_SCHEMA}, weight int"
    )
    trips_df = points_df.repartition(4).selectExpr(
        "*", "explode(array_repeat('huge', weight)) AS base"
    )
    tiny_df = create_local_df(
        spark, [(0.0, 0.0, 1, "tiny"), (1.0, 1.0, 1, "tiny")], trips_df.schema
    )
    per_base = group_rows(
        collect_rows(
            fit_per_group(trips_df.union(tiny_df), "base")[["base", "lat", "lon"]]
        )
    )
    assert len(per_base["tiny"]) == 2

    total_sum_squares = (
        weights
        @ geometry.squared_distances(points, [np.average(points, 0, weights)])[:, 0]
    )
    for centers in (Centers.of_model(fit_kmeans(trips_df)).points, per_base["huge"]):
        assert len(centers) == 10
        assert (
            weights @ geometry.squared_distances(points, centers).min(axis=1)
            <= total_sum_squares / 3
        )


def test_fit_raises_without_valid_rows(spark):
    with pytest.raises(ValueError, match="no rows"):
        fit_kmeans(
            create_local_df(spark, [(float("nan"), 1.0), (None, 1.0)], POINTS_SCHEMA)
        )


def test_warm_start(spark, data_dir):
    points, centers = geometry.load_trip_coordinates(
        data_dir
    ), geometry.load_saved_centers(data_dir, "previous")
    for _ in range(3):
        centers = geometry.lloyd_step(points, centers)
    stats = geometry.compute_cluster_stats(points, centers)
    expected = [(i, *center, *stats[i]) for i, center in enumerate(centers)]
    assert_same_rows(fitting.kmeans_warm_start(spark, data_dir), expected)


def test_convergence_trace(spark, data_dir):
    points, centers = geometry.load_trip_coordinates(
        data_dir
    ), geometry.load_saved_centers(data_dir, "current")
    expected = []
    for step in range(1, 21):
        stats, previous_centers = (
            geometry.compute_cluster_stats(points, centers),
            centers,
        )
        centers = geometry.lloyd_step(points, centers)
        expected += [(step, i, *center, *stats[i]) for i, center in enumerate(centers)]
        if np.linalg.norm(centers - previous_centers, axis=1).max() <= 0.0001:
            break
    assert_same_rows(fitting.kmeans_converge(spark, data_dir), expected)


def reference_monthly_refresh(data_dir) -> list[tuple]:
    statement = f"""
        WITH {sql_parts.LOCATED_CTE}
        SELECT date_trunc('month', dt)::DATE, lat, lon FROM located WHERE dt IS NOT NULL"""
    centers = geometry.load_saved_centers(data_dir, "current")
    weights, history = np.zeros(len(centers)), []
    for month, points in sorted(
        group_rows(collect_rows(run_sql(statement, data_dir))).items()
    ):
        zones = geometry.nearest(points, centers)
        weights /= 2
        for i in range(len(centers)):
            cluster_points = np.array(points)[zones == i]
            if len(cluster_points):
                weighted_sum = weights[i] * centers[i] + cluster_points.sum(axis=0)
                weights[i] += len(cluster_points)
                centers[i] = weighted_sum / weights[i]
            history.append((month, i, *centers[i], weights[i], len(cluster_points)))
    return history


def test_monthly_refresh(spark, data_dir):
    assert_same_rows(
        fitting.kmeans_monthly_refresh(spark, data_dir),
        reference_monthly_refresh(data_dir),
    )


def test_monthly_refresh_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "trips")
    initial_model = load_saved_model(spark, awkward_dir)
    assert MonthlyZones(spark, str(tmp_path), initial_model).history().count() == 0
    for input_df in (trips_df.filter(col("dt") < at(0)), trips_df, trips_df):
        MonthlyZones(spark, str(tmp_path), initial_model).catch_up(input_df)
    history_df = MonthlyZones(spark, str(tmp_path), initial_model).history()
    assert_same_rows(history_df, reference_monthly_refresh(awkward_dir))


def reference_silhouettes(points, centers) -> list[tuple]:
    zones = geometry.nearest(points, centers)
    distances = geometry.squared_distances(points, points)
    scores = defaultdict(list)
    for zone, point_distances in zip(zones, distances, strict=True):
        num_peers = sum(zones == zone) - 1
        inter_means = [
            point_distances[zones == other].mean() for other in set(zones) - {zone}
        ]
        if num_peers and inter_means:
            intra_mean = point_distances[zones == zone].sum() / num_peers
            scores[zone].append(
                (min(inter_means) - intra_mean) / max(min(inter_means), intra_mean)
            )
        else:
            scores[zone].append(0.0)
    return [
        (zone, len(values), float(np.mean(values))) for zone, values in scores.items()
    ]


def test_silhouettes_match_pairwise_reference(spark, data_dir):
    points = geometry.load_trip_coordinates(data_dir)
    centers = geometry.load_saved_centers(data_dir, "current")
    result_df = zone_quality.cluster_silhouette(spark, data_dir)
    assert_same_rows(result_df, reference_silhouettes(points, centers))


@pytest.mark.parametrize(
    "lats", [[0.0, 1.0], [0.0, 1.0, 9.0], [0.0, 0.0, 9.0, 9.0], []]
)
def test_silhouettes_handle_singletons_and_single_cluster(spark, lats):
    points = [(lat, 0.0) for lat in lats]
    centers = [(0.0, 0.0), (10.0, 0.0)]
    scored_df = Centers.of(dict(enumerate(centers))).assign(
        create_local_df(spark, points, POINTS_SCHEMA)
    )
    assert_same_rows(
        silhouettes(scored_df), reference_silhouettes(points, centers) if points else []
    )


def test_nearest_center_implementations_match_exactly(spark, awkward_dir):
    model = load_saved_model(spark, awkward_dir, "current")
    model = Centers.of(
        {7 * cluster_id + 3: point for cluster_id, point in model.items()}
    )
    trips_df = model.assign(read_table(spark, awkward_dir, "trips"))
    rows = collect_rows(
        trips_df.select("prediction", "cost", *model.nearest(max_inline_terms=0))
    )
    assert all(row[:2] == row[2:] for row in rows)


def test_large_model_predicts_null_without_valid_coordinates(spark, awkward_dir):
    trips_df = read_table(spark, awkward_dir, "trips")
    scored_df = trips_df.select(
        load_saved_model(spark, awkward_dir, "fine").predict()
    ).dropna()
    assert (
        scored_df.count()
        == len(geometry.load_trip_coordinates(awkward_dir))
        < trips_df.count()
    )


def test_rejects_missing_and_oversized_models(spark, awkward_dir, monkeypatch):
    with pytest.raises(LookupError, match="'Current'"):
        load_saved_model(spark, awkward_dir, "Current")
    monkeypatch.setattr(centers_module, "MAX_CENTERS", 10)
    with pytest.raises(ValueError, match="more than 10 centers"):
        load_models(read_table(spark, awkward_dir, "saved_centers"))


def test_merging_predictions_is_idempotent(spark, awkward_dir, tmp_path):
    trips_df = read_table(spark, awkward_dir, "trips")
    predictions_df = load_saved_model(spark, awkward_dir).assign(trips_df)
    table = ScoredTrips(spark, str(tmp_path))
    table.create(trips_df, load_saved_model(spark, awkward_dir, "previous"))
    table.merge(predictions_df.filter("trip_id % 2 = 0"))
    assert table.read().filter("new_prediction IS NULL").count() > 0
    table.merge(predictions_df.filter("trip_id % 2 <> 0"))
    merged_rows = collect_rows(table.read())
    table.merge(predictions_df)
    assert_same_rows(table.read(), merged_rows)
