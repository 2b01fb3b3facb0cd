"""Backtest alternative alert thresholds against historical readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, nvl2, when

from hotzones.functions.clock import timestamp_literal
from hotzones.operators.readings import filter_hot_readings
from hotzones.operators.windows import HEAT_WINDOWS, SlidingWindows
from hotzones.sources.tables import create_local_df

CANDIDATE_THRESHOLDS = range(80, 141, 5)

_COUNT_COLUMNS = ("hot_readings", "hot_sensors", "hot_windows")


def sweep_thresholds(
    readings: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
    windows: SlidingWindows = HEAT_WINDOWS,
) -> DataFrame:
    """Count the readings, sensors and windows that exceed each threshold, including zero counts.

    A sensor or window exceeds a threshold if and only if its maximum temperature does. All three
    are first aggregated into a histogram of maxima in a single scan, so the cost does not grow
    with the number of thresholds.
    """
    grouping_keys = ["level", "sensor_id", "pane"]
    max_temperature = F.max("temperature").alias("temperature")
    group_maxima = (
        filter_hot_readings(readings, min(thresholds))
        .withColumns({"level": col("temperature"), "pane": windows.pane("arrival_ts")})
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(max_temperature, count("*").alias("readings"))
    )
    # Only pane rows get a window key; the groupBy deduplicates the exploded copies of other rows.
    exploded = windows.spread(
        group_maxima.withColumn("time", coalesce("pane", timestamp_literal(0))), "time"
    )
    window_key = when(col("pane").isNotNull(), col("window_start")).alias("window")
    count_exprs = (
        F.sum(nvl2("level", "readings", lit(0))),
        count("sensor_id"),
        count("window"),
    )
    exceedances = (
        exploded.groupBy("level", "sensor_id", window_key)
        .agg(max_temperature, F.max("readings").alias("readings"))
        .groupBy("temperature")
        .agg(
            *[
                expr.alias(name)
                for expr, name in zip(count_exprs, _COUNT_COLUMNS, strict=True)
            ]
        )
        .withColumn("threshold", explode(lit(sorted(set(thresholds)))))
        .filter(col("temperature") > col("threshold"))
    )
    all_thresholds = create_local_df(
        readings.sparkSession, zip(thresholds), "threshold int"
    )
    return (
        all_thresholds.unionByName(exceedances, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS])
    )
