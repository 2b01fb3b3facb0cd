"""Incrementally update the zone model with each month's trips, using exponential decay."""

from __future__ import annotations

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hotzones import files
from hotzones.functions.clock import utc_month
from hotzones.operators.centers import Centers
from hotzones.operators.demand import drop_null_timestamps
from hotzones.operators.features import filter_valid_features
from hotzones.operators.kmeans import (
    ClusterStats,
    run_lloyd_iteration,
    to_unit_weight_points,
)

_COORDINATES_SCHEMA = "lat double, lon double"
_HISTORY_SCHEMA = f"month_start date, cluster_no int, {_COORDINATES_SCHEMA}, weight double, pickups bigint"


class _Zone(NamedTuple):
    cluster_no: int
    lat: float
    lon: float
    weight: float = 0.0
    pickups: int = 0

    def updated(self, stats: ClusterStats, decay: float) -> _Zone:
        """Return the zone at the weighted mean of its decayed center and the month's pickups."""
        weight = self.weight * decay + stats.pickups
        step_size = stats.pickups / weight if stats.pickups else 0.0
        mean_lat, mean_lon = stats.mean
        lat = self.lat + step_size * (mean_lat - self.lat)
        lon = self.lon + step_size * (mean_lon - self.lon)
        return _Zone(self.cluster_no, lat, lon, weight, stats.pickups)


class MonthlyZones:
    """A zone model that checkpoints its centers and weights to `folder` after each month.

    Centers are initialized from `start` with zero weight. Weights are multiplied by `decay` monthly.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: Centers, decay: float = 0.5
    ):
        self._spark = spark
        self._folder = folder
        self._start = start
        self._decay = decay

    def catch_up(self, trips_df: DataFrame) -> None:
        """Update the model with each month in `trips_df` after the last checkpoint, in order.

        Months are never reprocessed, so pass only complete months.
        """
        last_month, zones = self._last_saved()
        points_df = filter_valid_features(drop_null_timestamps(trips_df)).select(
            utc_month("dt").alias("month"), "lat", "lon"
        )
        if last_month is not None:
            points_df = points_df.filter(col("month") > last_month)
        # Each update depends on the previous one. Partition by month so each scans only its own data.
        with files.new_scratch_folder(self._spark, "months") as staging_path:
            points_df.write.partitionBy("month").parquet(staging_path)
            for path in files.glob(self._spark, staging_path, "month=*"):
                pickups_df = self._spark.read.schema(_COORDINATES_SCHEMA).parquet(
                    files.escape_glob(path)
                )
                centers = Centers.of(
                    {zone.cluster_no: (zone.lat, zone.lon) for zone in zones}
                )
                cluster_stats = run_lloyd_iteration(
                    to_unit_weight_points(pickups_df), centers
                ).clusters
                zones = [
                    zone.updated(cluster_stats[zone.cluster_no], self._decay)
                    for zone in zones
                ]
                self._save(path.rpartition("=")[2], zones)

    def history(self) -> DataFrame:
        """Return the monthly snapshots of each center, with that month's `pickups` count."""
        return self._spark.read.schema(_HISTORY_SCHEMA).json(self._saved_files())

    def _saved_files(self) -> list[str]:
        return files.glob(self._spark, self._folder, "*.json")

    def _save(self, month: str, zones: list[_Zone]) -> None:
        lines = [
            json.dumps({"month_start": month, **zone._asdict()}) + "\n"
            for zone in zones
        ]
        files.write_text(self._spark, f"{self._folder}/{month}.json", "".join(lines))

    def _last_saved(self) -> tuple[date | None, list[_Zone]]:
        checkpoint_paths = self._saved_files()
        if not checkpoint_paths:
            return None, [
                _Zone(cluster_no, *center) for cluster_no, center in self._start.items()
            ]
        rows = [
            json.loads(line)
            for line in files.read_text(self._spark, checkpoint_paths[-1]).splitlines()
        ]
        zones = [_Zone(*(row[name] for name in _Zone._fields)) for row in rows]
        return date.fromisoformat(rows[0]["month_start"]), zones
