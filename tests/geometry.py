"""Brute-force k-means reference calculations for verifying the distributed results."""

from __future__ import annotations

import numpy as np

from hotzones.plans import fitting, sql_parts
from tests.support import collect_rows, run_sql


def load_trip_coordinates(data_dir, condition: str = "true") -> np.ndarray:
    """Load the valid coordinates of trips matching `condition`, which may reference `split`."""
    statement = f"""
        WITH {sql_parts.LOCATED_CTE}
        SELECT lat, lon FROM located JOIN ({fitting.TRAIN_TEST_SPLIT_SQL}) USING (trip_id)
        WHERE {condition} ORDER BY trip_id"""
    return np.array(collect_rows(run_sql(statement, data_dir))).reshape(-1, 2)


def load_saved_centers(data_dir, model: str) -> np.ndarray:
    statement = (
        f"SELECT lat, lon FROM {sql_parts.saved_centers_sql(model)} ORDER BY cluster_no"
    )
    return np.array(collect_rows(run_sql(statement, data_dir)))


def squared_distances(points, other_points) -> np.ndarray:
    return (
        (np.asarray(points, float)[:, None] - np.asarray(other_points, float)) ** 2
    ).sum(axis=2)


def nearest(points, centers) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def compute_cluster_stats(points, centers) -> list[tuple[int, float]]:
    """Return the point count and sum of squared distances for each cluster."""
    costs = squared_distances(points, centers).min(axis=1)
    labels = nearest(points, centers)
    return [
        (int(sum(labels == i)), float(costs[labels == i].sum()))
        for i in range(len(centers))
    ]


def lloyd_step(points, centers) -> np.ndarray:
    """Return the centers after one iteration of Lloyd's algorithm."""
    labels = nearest(points, centers)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centers)
        ]
    )


def unexplained_variance_ratio(points, centers) -> float:
    """Return the within-cluster sum of squares divided by the total sum of squares."""
    points = np.asarray(points, float)
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    return squared_distances(points, centers).min(axis=1).sum() / total_sum_of_squares
