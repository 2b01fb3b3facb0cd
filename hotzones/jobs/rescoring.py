"""A versioned table of scored trips that can be rescored with a new zone model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotzones.operators.centers import Centers
from hotzones.schemas import PICKUP_COLUMNS, TABLE_SCHEMAS
from hotzones.sinks.versions import VersionedOutput

_SCHEMA = f"{TABLE_SCHEMAS['trips']}, old_prediction int, new_prediction int"


class ScoredTrips:
    """Trips with zone predictions from an earlier model and, after a merge, from a newer one."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, folder)

    def create(self, trips_df: DataFrame, model: Centers) -> None:
        """Write trips that have coordinates, with the zone from `model` as `old_prediction`."""
        scored_df = model.assign(trips_df).withColumnRenamed(
            "prediction", "old_prediction"
        )
        self._replace(scored_df.select("trip_id", *PICKUP_COLUMNS, "old_prediction"))

    def merge(self, predictions_df: DataFrame) -> None:
        """Update `new_prediction` from a DataFrame of `trip_id` and `prediction`, one row per trip.

        Unmatched trips are left unchanged, and predictions for unknown trips are ignored. The
        merge is idempotent.
        """
        existing_df = self.read()
        merged_df = existing_df.join(
            predictions_df.select("trip_id", "prediction"), "trip_id", "left"
        )
        passthrough_columns = [
            name for name in existing_df.columns if name != "new_prediction"
        ]
        self._replace(
            merged_df.selectExpr(
                *passthrough_columns,
                "nvl(prediction, new_prediction) AS new_prediction",
            )
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._spark.read.schema(_SCHEMA).parquet(self._versions.latest())

    def _replace(self, df: DataFrame) -> None:
        with self._versions.replace() as path:
            df.write.parquet(path)
