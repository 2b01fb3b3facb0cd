"""Streaming jobs that ingest, score and aggregate pickups."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, window
from pyspark.sql.streaming import DataStreamWriter

from hotzones.defaults import TOP_N
from hotzones.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    time_bucket_sql,
    utc_month,
)
from hotzones.functions.fields import ANY_TIME
from hotzones.operators.centers import Centers
from hotzones.operators.demand import (
    count_by_window_and_zone,
    rank_zones,
    drop_null_timestamps,
)
from hotzones.operators.pickups import (
    QUARANTINED_PICKUP_COLUMNS,
    validate_pickups,
    validated_pickups_schema,
)
from hotzones.operators.windows import WINDOW_SCHEMA, WINDOW_COLUMNS, SlidingWindows
from hotzones.runtime import BALANCED_SCAN_CONF
from hotzones.schemas import PICKUP_COLUMNS
from hotzones.sinks.keyed_table import KeyedTable, AggregateTable
from hotzones.sinks.quarantine import TableWithQuarantine
from hotzones.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    MicroBatchJob,
    StreamJob,
    with_optional_watermark,
)

DEMAND_WINDOWS = SlidingWindows(length=HOUR, slide=10 * MINUTE)


@dataclass
class TripLoadJob(StreamJob):
    """Loads each pickup file once into a table partitioned by pickup month."""

    _SPARK_DEFAULTS = BALANCED_SCAN_CONF

    def __post_init__(self):
        schema = f"{validated_pickups_schema()}, pickup_month date"
        path = f"{self.folder}/trips"
        self._table = TableWithQuarantine(self.spark, path, schema, ["pickup_month"])

    def read(self) -> DataFrame:
        """Read the loaded pickups with their `file_name` and `pickup_month`."""
        return self._table.accepted().drop("fields")

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines, which lack a valid timestamp or coordinate."""
        return self._table.quarantined().select(*QUARANTINED_PICKUP_COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        pickups = validate_pickups(
            stream, required=("dt", "lat", "lon"), time_formats=ANY_TIME
        )
        month = when(col("reason").isNull(), utc_month("dt"))
        return self._table.appender(pickups.withColumn("pickup_month", month))


@dataclass
class TripScoringJob(StreamJob):
    """Assigns each pickup in incoming files to a zone using the given model."""

    centers: Centers

    _SPARK_DEFAULTS = BALANCED_SCAN_CONF

    def __post_init__(self):
        schema = f"{validated_pickups_schema()}, prediction int"
        self._table = TableWithQuarantine(self.spark, f"{self.folder}/scored", schema)

    def read(self) -> DataFrame:
        """Read the scored pickups."""
        return self._table.accepted().select(*PICKUP_COLUMNS, "prediction")

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines, which lack a valid coordinate."""
        return self._table.quarantined().select(*QUARANTINED_PICKUP_COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        scored = validate_pickups(stream).withColumn(
            "prediction", self.centers.predict()
        )
        return self._table.appender(scored)


@dataclass
class HourlyDemandJob(MicroBatchJob):
    """Maintains pickup counts per hour and zone from a trip stream; late trips update past hours.

    Without `allowed_lateness`, the state store grows by one row per hour and zone.
    """

    centers: Centers
    allowed_lateness: timedelta | None = None

    _SPARK_DEFAULTS = ROCKSDB_STATE_STORE_CONF

    def __post_init__(self):
        self._table = KeyedTable(
            self.spark,
            f"{self.folder}/demand",
            "hour_start timestamp, prediction int, pickups bigint, last_pickup timestamp",
            key=["hour_start", "prediction"],
            bucket=time_bucket_sql("hour_start", 28 * DAY),
        )

    def read(self) -> DataFrame:
        """Read one row per hour and zone that has pickups."""
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            self.centers.assign(
                with_optional_watermark(
                    drop_null_timestamps(stream), "dt", self.allowed_lateness
                )
            )
            .groupBy(window("dt", to_interval_string(HOUR)), "prediction")
            .agg(count("*").alias("pickups"), F.max("dt").alias("last_pickup"))
            .withColumn("hour_start", col("window.start"))
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)


@dataclass
class BusiestZonesJob(MicroBatchJob):
    """Ranks zones by pickup count within each sliding window; late trips update the ranking."""

    centers: Centers
    windows: SlidingWindows = DEMAND_WINDOWS
    places: int = TOP_N

    def __post_init__(self):
        path = f"{self.folder}/counts"
        schema = f"{WINDOW_SCHEMA}, prediction int, pickups bigint"
        week_bucket = time_bucket_sql("window_start", 7 * DAY)
        self._table = AggregateTable(self.spark, path, schema, rank_zones, week_bucket)

    def read(self) -> DataFrame:
        """Read the top `places` zones per window. All zones are stored to rerank on late trips."""
        top_zones = self._table.read().filter(col("rank") <= self.places)
        return top_zones.select(*WINDOW_COLUMNS, "rank", "prediction", "pickups")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return self.centers.assign(drop_null_timestamps(stream)).select(
            "dt", "prediction"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(count_by_window_and_zone(batch, self.windows), batch_id)
