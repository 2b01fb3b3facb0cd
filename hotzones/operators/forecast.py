"""Hourly demand forecasts per zone, based on the same hour in previous weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    col,
    collect_set,
    explode,
    lit,
    size,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from hotzones.functions.clock import DAY, HOUR, floor_time, to_micros
from hotzones.operators.demand import drop_null_timestamps

WEEKS_OF_HISTORY = 4


def forecast_demand(scored: DataFrame, weeks: int = WEEKS_OF_HISTORY) -> DataFrame:
    """Return actual (`pickups`) and forecast (`expected`) demand per zone and hour.

    The forecast is the zone's mean for the same hour over the previous `weeks` weeks. It excludes
    the target hour, so historical rows are a backtest and rows beyond the data are the forecast.

    An hour with no pickups in any zone is treated as missing data rather than zero demand: its
    `pickups` value is null, and it is excluded from later means.
    """
    weeks_back = col("weeks_back")
    count = col("count")
    target_ts = timestamp_micros(
        unix_micros("counted_hour") + weeks_back * to_micros(7 * DAY)
    )
    hour_window = Window.partitionBy("hour_start")
    # Pre-aggregation limits each hour to one row per zone and week, regardless of pickup volume.
    lagged_counts = (
        drop_null_timestamps(scored)
        .groupBy(floor_time("dt", HOUR).alias("counted_hour"), "prediction")
        .count()
        .withColumn("weeks_back", explode(lit(list(range(weeks + 1)))))
        .withColumn("hour_start", target_ts)
        .withColumn("weeks_seen", collect_set("weeks_back").over(hour_window))
        .withColumn("is_seen", array_contains("weeks_seen", 0))
        .withColumn("past_weeks", size(array_remove("weeks_seen", 0)))
    )
    actual_count = F.sum(when(weeks_back == 0, count).otherwise(0))
    return lagged_counts.groupBy("hour_start", "prediction").agg(
        when(F.max("is_seen"), actual_count).alias("pickups"),
        try_divide(F.sum(count) - actual_count, F.max("past_weeks")).alias("expected"),
    )
