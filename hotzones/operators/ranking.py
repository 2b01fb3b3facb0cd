"""Top-N rankings of readings and sensors by temperature, overall and per sliding window.

These operators apply no threshold; filter their input with `readings.filter_hot_readings(...)`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    max_by,
    row_number,
    struct,
    unix_micros,
)

from hotzones.defaults import TOP_N, TOP_N_SHOWN
from hotzones.operators.readings import drop_null_sensor_ids
from hotzones.operators.windows import HEAT_WINDOWS, WINDOW_COLUMNS, SlidingWindows
from hotzones.schemas import ARRIVAL_ORDER


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    places: int,
) -> DataFrame:
    """Return the top `places` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so each task shuffles at most `places` rows
    per group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= places)


def _hottest_first() -> list[Column | str]:
    return [desc("temperature"), *ARRIVAL_ORDER]


def rank_hottest_readings(readings: DataFrame, places: int = TOP_N) -> DataFrame:
    """Rank the hottest readings, breaking ties by earliest arrival. Sensors may repeat."""
    rank = row_number().over(Window.orderBy(*_hottest_first()))
    return (
        readings.orderBy(*_hottest_first())
        .limit(places)
        .select(rank.alias("rank"), "*")
    )


def select_window_candidates(
    readings: DataFrame,
    windows: SlidingWindows = HEAT_WINDOWS,
    places: int = TOP_N,
    cutoff_col: str | None = None,
) -> DataFrame:
    """Return the top `places` readings per pane, the only ones that can reach a window's top N.

    A reading with a timestamp in `cutoff_col` counts only in windows that end after that time, so
    it is ranked only against readings with the same cutoff.
    """
    group_by = [windows.pane("arrival_ts"), *([cutoff_col] if cutoff_col else [])]
    return top_n_per_group(readings, group_by, _hottest_first(), places).drop("rank")


def rank_candidates(
    candidates: DataFrame,
    windows: SlidingWindows = HEAT_WINDOWS,
    places: int = TOP_N,
    cutoff_col: str | None = None,
) -> DataFrame:
    """Rank the output of one or more `select_window_candidates` runs within each window."""
    windowed = windows.spread(candidates)
    if cutoff_col:
        windowed = windowed.filter(f"{cutoff_col} IS NULL OR window_end > {cutoff_col}")
    ranked = top_n_per_group(windowed, ["window_start"], _hottest_first(), places)
    return ranked.select(*WINDOW_COLUMNS, "rank", *candidates.columns)


def hottest_per_window(
    readings: DataFrame, windows: SlidingWindows = HEAT_WINDOWS, places: int = TOP_N
) -> DataFrame:
    """Rank readings as `rank_hottest_readings` does, within each non-empty sliding window."""
    return rank_candidates(
        select_window_candidates(readings, windows, places), windows, places
    )


def headlines(rankings: DataFrame, limit: int = TOP_N_SHOWN) -> DataFrame:
    """Cut window rankings down to their first places, and tell whether more follow."""
    has_more = F.max("rank").over(Window.partitionBy("window_start")) > limit
    return rankings.select(
        *WINDOW_COLUMNS,
        "rank",
        "sensor_id",
        "temperature",
        "status",
        has_more.alias("has_more"),
    ).filter(col("rank") <= limit)


def count_leaderboard_appearances(rankings: DataFrame) -> DataFrame:
    """Count how often each sensor appears in and leads window rankings."""
    return rankings.groupBy("sensor_id").agg(
        count("*").alias("places"),
        count_distinct("window_end").alias("windows_listed"),
        count_if(col("rank") == 1).alias("windows_led"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
    )


def hottest_sensors_per_window(
    readings: DataFrame, windows: SlidingWindows = HEAT_WINDOWS, places: int = TOP_N
) -> DataFrame:
    """Return the top distinct sensors per window by peak temperature, with their reading counts.

    A sensor in a window's top N is also in the top N of the pane containing its peak. So only each
    pane's top N is expanded to windows, and counts are joined only to each window's top N.
    """
    order_by = [desc("peak_temperature"), "peak_ts", "sensor_id"]
    peak_aggs = [
        F.max("peak_temperature").alias("peak_temperature"),
        max_by("peak_ts", struct("peak_temperature", -unix_micros("peak_ts"))).alias(
            "peak_ts"
        ),
    ]
    by_pane = (
        drop_null_sensor_ids(readings)
        .withColumn("pane", windows.pane("arrival_ts"))
        .withColumnsRenamed(
            {"temperature": "peak_temperature", "arrival_ts": "peak_ts"}
        )
        .groupBy("pane", "sensor_id")
    )
    top_per_pane = top_n_per_group(by_pane.agg(*peak_aggs), ["pane"], order_by, places)
    candidates = (
        windows.spread(top_per_pane, "pane")
        .repartition("window_start")
        .groupBy(*WINDOW_COLUMNS, "sensor_id")
        .agg(*peak_aggs)
    )
    return (
        top_n_per_group(candidates, ["window_start"], order_by, places)
        .withColumn("pane", explode(windows.panes("window_start")))
        .join(by_pane.count(), ["pane", "sensor_id"])
        .groupBy(*WINDOW_COLUMNS, "rank", "sensor_id", "peak_temperature", "peak_ts")
        .agg(F.sum("count").alias("hot_readings"))
    )
