"""Filters and per-sensor aggregations for readings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    min_by,
    percentile_approx,
    struct,
    when,
    window,
)

from hotzones.defaults import ALERT_TEMPLATE, BATCH_INTERVAL, THRESHOLD
from hotzones.functions.clock import to_interval_string, to_micros
from hotzones.schemas import ARRIVAL_ORDER, READING_COLUMNS

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def is_hot(threshold: int = THRESHOLD) -> Column:
    """Return whether the temperature exceeds the threshold, or null if the temperature is null."""
    return col("temperature") > threshold


def filter_hot_readings(readings: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Filter batch or streaming readings to those above the threshold, regardless of status."""
    return readings.filter(is_hot(threshold))


def drop_null_sensor_ids(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `sensor_id`. An empty string is a valid id."""
    return readings.filter(col("sensor_id").isNotNull())


def format_alert_message(template: str = ALERT_TEMPLATE) -> Column:
    """Format an alert message from a row's sensor id and temperature."""
    return format_string(template, "sensor_id", "temperature")


def first_per_batch(
    readings: DataFrame, batch: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Return the first reading per batch interval, keyed by `batch_end`. Supports streaming."""
    first_reading = min_by(struct(*READING_COLUMNS), struct(*ARRIVAL_ORDER))
    return (
        readings.groupBy(window("arrival_ts", to_interval_string(batch)))
        .agg(first_reading.alias("first"))
        .select(col("window.end").alias("batch_end"), "first.*")
    )


def latest_per_sensor(readings: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return each sensor's latest non-null reading and when it was last hot. Supports streaming."""
    return (
        drop_null_sensor_ids(readings)
        .filter(col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.max(struct(*ARRIVAL_ORDER, "temperature", "status")).alias("latest"),
            F.max(when(is_hot(threshold), col("arrival_ts"))).alias("last_hot_ts"),
        )
        .select(
            "sensor_id",
            col("latest.arrival_ts").alias("last_ts"),
            "latest.temperature",
            "latest.status",
            (col("latest.temperature") > threshold).alias("is_hot"),
            "last_hot_ts",
        )
    )


def get_retention_bounds(
    latest_us: int, retention: timedelta, batch: timedelta
) -> tuple[int, int]:
    """Return the retention range ending with the batch of `latest_us`, in epoch microseconds."""
    end_us = (latest_us // to_micros(batch) + 1) * to_micros(batch)
    return end_us - to_micros(retention), end_us


def temperature_quantiles(
    readings: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate temperature quantiles per sensor with a mergeable, fixed-size sketch.

    Each estimate is an observed temperature whose rank is off by at most `rank_error` x `readings`.
    """
    estimates = percentile_approx(
        "temperature", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        drop_null_sensor_ids(readings)
        .filter(col("temperature").isNotNull())
        .groupBy("sensor_id")
        .agg(
            count("*").alias("readings"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )
