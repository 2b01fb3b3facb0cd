"""Sessionization of sensor readings into spans, to detect heat episodes and inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, when

from hotzones.defaults import THRESHOLD
from hotzones.functions.clock import floor_time, add_duration
from hotzones.operators.readings import drop_null_sensor_ids, is_hot

SPANS_SCHEMA = (
    "sensor_id string, first_ts timestamp, last_ts timestamp, "
    "readings bigint, peak_temperature int, last_hot_ts timestamp"
)

EPISODE_GAP = timedelta(seconds=20)
SILENCE_GAP = timedelta(seconds=120)


def _combine(spans: DataFrame, session_key: Column) -> DataFrame:
    return (
        spans.withColumn("_run", session_key)
        .groupBy("sensor_id", "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.max("peak_temperature").alias("peak_temperature"),
            F.max("last_hot_ts").alias("last_hot_ts"),
        )
        .drop("_run")
    )


def preaggregate_spans(
    readings: DataFrame, gap: timedelta, threshold: int = THRESHOLD
) -> DataFrame:
    """Aggregate readings into one span per sensor and tumbling window of length `gap`.

    Such a window cannot contain a session gap, so one row per sensor suffices at any input volume.
    """
    single_reading_spans = readings.select(
        "sensor_id",
        col("arrival_ts").alias("first_ts"),
        col("arrival_ts").alias("last_ts"),
        lit(1).alias("readings"),
        col("temperature").alias("peak_temperature"),
        when(is_hot(threshold), col("arrival_ts")).alias("last_hot_ts"),
    )
    return _combine(single_reading_spans, floor_time("first_ts", gap))


def join_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each sensor's spans that overlap or are at most `gap` apart."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("first_ts")
    max_prev_end = F.max("last_ts").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_after_gap", col("first_ts") > add_duration(max_prev_end, gap)
    )
    return _combine(flagged, count_if("_after_gap").over(sensor_window))


def find_spans(
    readings: DataFrame, gap: timedelta, threshold: int = THRESHOLD
) -> DataFrame:
    """Sessionize each sensor's readings into `SPANS_SCHEMA` rows, split at gaps exceeding `gap`."""
    return join_spans(preaggregate_spans(readings, gap, threshold), gap)


def find_silences_between_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Return the inactivity period after each span, and whether the span's last reading was hot.

    `resumed_at` is null for a sensor last seen more than `gap` before the latest reading overall.
    Spans with a null sensor id are used only to determine that latest timestamp.
    """
    latest_ts = spans.agg(F.max("last_ts")).scalar()
    resumed_at = lead("first_ts").over(
        Window.partitionBy("sensor_id").orderBy("first_ts")
    )
    return (
        drop_null_sensor_ids(spans)
        .select(
            "sensor_id",
            col("last_ts").alias("last_seen"),
            resumed_at.alias("resumed_at"),
            col("last_hot_ts").eqNullSafe(col("last_ts")).alias("was_hot"),
        )
        .filter(add_duration("last_seen", gap) < latest_ts)
    )
