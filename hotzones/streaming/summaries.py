"""Aggregate tables maintained incrementally from a stream of readings.

Jobs with small state (one row per sensor or batch interval) use Spark's state store. The other
jobs merge each micro-batch into their own table. They hold no in-memory state between
micro-batches, so a reading is included no matter how late it arrives.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hll_sketch_estimate

from hotzones.defaults import BATCH_INTERVAL, THRESHOLD
from hotzones.functions.clock import HOUR, time_bucket_sql
from hotzones.operators import summaries
from hotzones.operators.readings import (
    first_per_batch,
    filter_hot_readings,
    latest_per_sensor,
)
from hotzones.operators.windows import (
    HEAT_WINDOWS,
    WINDOW_SCHEMA,
    WINDOW_COLUMNS,
    SlidingWindows,
)
from hotzones.schemas import READINGS_SCHEMA
from hotzones.sinks.keyed_table import KeyedTable, AggregateTable
from hotzones.streaming.job import (
    ROCKSDB_STATE_STORE_CONF,
    MicroBatchJob,
    with_optional_watermark,
)

_SENSOR_STATE_SCHEMA = (
    "sensor_id string, last_ts timestamp, temperature int, status string, "
    "is_hot boolean, last_hot_ts timestamp"
)
_WINDOW_HOUR = time_bucket_sql("window_start", HOUR)


@dataclass
class HeartbeatJob(MicroBatchJob):
    """Tracks the first hot reading of every batch interval.

    Without `allowed_lateness`, the state store grows by one row per interval.
    """

    threshold: int = THRESHOLD
    batch: timedelta = BATCH_INTERVAL
    allowed_lateness: timedelta | None = None

    _SPARK_DEFAULTS = ROCKSDB_STATE_STORE_CONF

    def __post_init__(self):
        self._table = KeyedTable(
            self.spark,
            f"{self.folder}/heartbeat",
            f"batch_end timestamp, {READINGS_SCHEMA}",
            key=["batch_end"],
            bucket=time_bucket_sql("batch_end", HOUR),
        )

    def read(self) -> DataFrame:
        """Read one reading per `batch_end`."""
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        readings = with_optional_watermark(stream, "arrival_ts", self.allowed_lateness)
        return first_per_batch(
            filter_hot_readings(readings, self.threshold), self.batch
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)


@dataclass
class SensorStateJob(MicroBatchJob):
    """Tracks the latest reading per sensor; an older reading never overwrites a newer one."""

    threshold: int = THRESHOLD

    _SPARK_DEFAULTS = ROCKSDB_STATE_STORE_CONF

    def __post_init__(self):
        path = f"{self.folder}/sensors"
        self._table = KeyedTable(self.spark, path, _SENSOR_STATE_SCHEMA, ["sensor_id"])

    def read(self) -> DataFrame:
        """Read one row per sensor."""
        return self._table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return latest_per_sensor(stream, self.threshold)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch, batch_id)


@dataclass
class WindowStatsJob(MicroBatchJob):
    """Maintains summary statistics of non-null temperatures per sliding window."""

    threshold: int = THRESHOLD
    windows: SlidingWindows = HEAT_WINDOWS

    def __post_init__(self):
        path = f"{self.folder}/windows"
        schema = f"{WINDOW_SCHEMA}, {summaries.TEMPERATURE_SUMMARY_SCHEMA}"
        merge_fn = partial(summaries.merge_summaries, keys=WINDOW_COLUMNS)
        self._table = AggregateTable(self.spark, path, schema, merge_fn, _WINDOW_HOUR)

    def read(self) -> DataFrame:
        """Read one row per window."""
        return summaries.with_mean_temperature(self._table.read()).drop("measured")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("arrival_ts", "temperature").filter(
            col("temperature").isNotNull()
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(
            summaries.window_summaries(batch, self.windows, self.threshold), batch_id
        )


@dataclass
class MinuteRollupJob(MicroBatchJob):
    """Maintains a per-minute rollup of each sensor's readings."""

    threshold: int = THRESHOLD

    def __post_init__(self):
        self._table = AggregateTable(
            self.spark,
            f"{self.folder}/minutes",
            f"sensor_id string, minute_start timestamp, {summaries.TEMPERATURE_SUMMARY_SCHEMA}",
            partial(summaries.merge_summaries, keys=["sensor_id", "minute_start"]),
            time_bucket_sql("minute_start", HOUR),
        )

    def read(self) -> DataFrame:
        """Read one row per sensor and minute."""
        return summaries.with_mean_temperature(self._table.read())

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sensor_id", "arrival_ts", "temperature")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(summaries.minute_summaries(batch, self.threshold), batch_id)


@dataclass
class HotSensorCountJob(MicroBatchJob):
    """Maintains an approximate distinct count of hot sensors per sliding window."""

    threshold: int = THRESHOLD
    windows: SlidingWindows = HEAT_WINDOWS

    def __post_init__(self):
        path = f"{self.folder}/windows"
        schema = f"{WINDOW_SCHEMA}, {summaries.SENSOR_SKETCH_SCHEMA}"
        merge_fn = summaries.merge_sensor_sketches
        self._table = AggregateTable(self.spark, path, schema, merge_fn, _WINDOW_HOUR)

    def read(self) -> DataFrame:
        """Read each window's exact `hot_readings` and estimated `hot_sensors`."""
        return self._table.read().select(
            *WINDOW_COLUMNS,
            col("readings").alias("hot_readings"),
            hll_sketch_estimate("sensors").alias("hot_sensors"),
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_hot_readings(stream, self.threshold).select(
            "arrival_ts", "sensor_id"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(
            summaries.window_sensor_sketches(batch, self.windows), batch_id
        )
