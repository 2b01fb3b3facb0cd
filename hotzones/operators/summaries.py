"""Mergeable aggregates of readings, for rolling up panes into windows and micro-batches into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_union_agg,
    try_divide,
    xxhash64,
)

from hotzones.defaults import THRESHOLD
from hotzones.functions.clock import MINUTE, floor_time
from hotzones.operators.readings import drop_null_sensor_ids, is_hot
from hotzones.operators.windows import HEAT_WINDOWS, WINDOW_COLUMNS, SlidingWindows

# Summing 32-bit fault codes can overflow a bigint, so the sum is a double (exact up to 2**53).
TEMPERATURE_SUMMARY_SCHEMA = (
    "readings bigint, measured bigint, hot_readings bigint, "
    "min_temperature int, max_temperature int, temperature_sum double"
)
SENSOR_SKETCH_SCHEMA = "readings bigint, sensors binary"

# 2**12 HyperLogLog registers give a standard error of 1.6%; low cardinalities are exact.
_SKETCH_BITS = 12


def summarize_temperatures(
    readings: DataFrame, keys: Sequence[str], threshold: int = THRESHOLD
) -> DataFrame:
    """Aggregate readings into one `TEMPERATURE_SUMMARY_SCHEMA` row per key."""
    return readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        count("temperature").alias("measured"),
        count_if(is_hot(threshold)).alias("hot_readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.sum(col("temperature").cast("double")).alias("temperature_sum"),
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries by key."""
    return summaries.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("readings", "measured", "hot_readings")],
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("temperature_sum").alias("temperature_sum"),
    )


def with_mean_temperature(summaries: DataFrame) -> DataFrame:
    """Replace `temperature_sum` with `mean_temperature`, which is null if `measured` is zero."""
    mean = try_divide("temperature_sum", "measured")
    return summaries.withColumn("mean_temperature", mean).drop("temperature_sum")


def window_summaries(
    readings: DataFrame,
    windows: SlidingWindows = HEAT_WINDOWS,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Aggregate temperatures across all sensors for each sliding window."""
    pane_summaries = summarize_temperatures(
        readings.withColumn("pane", windows.pane("arrival_ts")), ["pane"], threshold
    )
    return merge_summaries(windows.spread(pane_summaries, "pane"), WINDOW_COLUMNS)


def minute_summaries(readings: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Aggregate temperatures per sensor and minute."""
    with_minute = drop_null_sensor_ids(readings).withColumn(
        "minute_start", floor_time("arrival_ts", MINUTE)
    )
    return summarize_temperatures(with_minute, ["sensor_id", "minute_start"], threshold)


def window_sensor_sketches(
    readings: DataFrame, windows: SlidingWindows = HEAT_WINDOWS
) -> DataFrame:
    """Compute each window's row count and HLL sketch of sensor IDs (`SENSOR_SKETCH_SCHEMA`)."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), _SKETCH_BITS)
    pane_sketches = (
        drop_null_sensor_ids(readings)
        .groupBy(windows.pane("arrival_ts").alias("pane"))
        .agg(count("*").alias("readings"), sketch.alias("sensors"))
    )
    return merge_sensor_sketches(windows.spread(pane_sketches, "pane"))


def merge_sensor_sketches(sketches: DataFrame) -> DataFrame:
    """Union the HLL sketches and sum the row counts for each window."""
    return sketches.groupBy(*WINDOW_COLUMNS).agg(
        F.sum("readings").alias("readings"), hll_union_agg("sensors").alias("sensors")
    )
