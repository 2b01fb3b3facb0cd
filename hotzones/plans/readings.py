"""Batch queries over the historical readings in `sensor_readings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotzones.operators import ranking
from hotzones.operators.readings import filter_hot_readings, temperature_quantiles
from hotzones.operators.thresholds import sweep_thresholds
from hotzones.operators.windows import HEAT_WINDOWS
from hotzones.plans import sql_parts as sql
from hotzones.sources.tables import read_table

_TABLE = "sensor_readings"


def hot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the readings above the alert threshold of 100."""
    return filter_hot_readings(read_table(spark, data_dir, _TABLE))


HOT_READINGS_SQL = f"SELECT * FROM {sql.HOT_READINGS_SUBQUERY}"


def hottest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five hottest readings across the full history."""
    return ranking.rank_hottest_readings(hot_readings(spark, data_dir))


HOTTEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.HOTTEST_FIRST})::INTEGER AS rank, *
FROM {sql.HOT_READINGS_SUBQUERY} QUALIFY rank <= 5"""


def sliding_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each hot reading into the ten 20-second sliding windows that contain it."""
    return HEAT_WINDOWS.spread(hot_readings(spark, data_dir))


SLIDING_WINDOW_READINGS_SQL = f"SELECT window_start, window_end, {sql.READING_SELECT_LIST} FROM {sql.explode_windows_sql(sql.HOT_READINGS_SUBQUERY)}"


def window_top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five hottest readings of every sliding window."""
    return ranking.hottest_per_window(hot_readings(spark, data_dir))


WINDOW_TOP_READINGS_SQL = sql.top_five_sql(sql.HOT_READINGS_SUBQUERY)


def window_top_readings_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's two hottest readings and a flag indicating whether there are more."""
    top_n = ranking.TOP_N_SHOWN + 1
    rankings_df = ranking.hottest_per_window(
        hot_readings(spark, data_dir), places=top_n
    )
    return ranking.headlines(rankings_df)


WINDOW_TOP_READINGS_HEAD_SQL = f"""
SELECT window_start, window_end, rank, sensor_id, temperature, status,
       count(*) OVER (PARTITION BY window_start) > 2 AS has_more
FROM ({WINDOW_TOP_READINGS_SQL}) QUALIFY rank <= 2"""


def window_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five hottest distinct sensors per window so one noisy device cannot dominate."""
    return ranking.hottest_sensors_per_window(hot_readings(spark, data_dir))


WINDOW_TOP_SENSORS_SQL = f"""
WITH peaks AS (
    SELECT window_start, window_end, sensor_id, max(temperature) AS peak_temperature,
           first(arrival_ts ORDER BY temperature DESC, arrival_ts) AS peak_ts,
           count(*) AS hot_readings
    FROM {sql.explode_windows_sql(sql.HOT_READINGS_SUBQUERY)} WHERE sensor_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, row_number() OVER (
           PARTITION BY window_start ORDER BY peak_temperature DESC, peak_ts, sensor_id
       )::INTEGER AS rank, sensor_id, peak_temperature, peak_ts, hot_readings
FROM peaks QUALIFY rank <= 5"""


def leaderboard_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's top-five and first-place rankings to detect persistent overheating."""
    return ranking.count_leaderboard_appearances(window_top_readings(spark, data_dir))


LEADERBOARD_TENURE_SQL = f"""
SELECT sensor_id, count(*) AS places, count(DISTINCT window_end) AS windows_listed,
       count(*) FILTER (rank = 1) AS windows_led,
       min(window_end) AS first_window_end, max(window_end) AS last_window_end
FROM ({WINDOW_TOP_READINGS_SQL}) GROUP BY ALL"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings, sensors and windows that would alert at thresholds from 80 to 140."""
    return sweep_thresholds(read_table(spark, data_dir, _TABLE))


THRESHOLD_SWEEP_SQL = f"""
SELECT threshold::INTEGER AS threshold, count(seq) // 10 AS hot_readings,
       count(DISTINCT sensor_id) AS hot_sensors, count(DISTINCT window_start) AS hot_windows
FROM range(80, 141, 5) candidates(threshold)
LEFT JOIN {sql.explode_windows_sql("sensor_readings")} ON temperature > threshold
GROUP BY ALL"""


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature quantiles per sensor to assess the alert threshold."""
    return temperature_quantiles(read_table(spark, data_dir, _TABLE))
