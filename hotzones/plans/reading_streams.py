"""Streaming jobs over a replay of `sensor_readings`. Each query returns its job's final table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hotzones.operators.windows import WINDOW_COLUMNS
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import (
    installments,
    new_output_folder,
    replay,
    replay_in_order,
    replay_parts,
)
from hotzones.schemas import READINGS_SCHEMA
from hotzones.sources.replay import split_by_stored_order, with_delivery_order
from hotzones.sources.tables import read_table
from hotzones.streaming import summaries
from hotzones.streaming.alerts import ThrottledAlertJob
from hotzones.streaming.archive import ArchiveJob
from hotzones.streaming.history import BoundedHistoryJob, HistoryJob
from hotzones.streaming.job import ZERO_TRIGGER_INTERVAL, stopping
from hotzones.streaming.leaderboard import FinalRankingsJob, RevisedRankingsJob
from hotzones.streaming.spans import HotEpisodesJob, SensorSilencesJob
from hotzones.streaming.statements import BatchQueryJob, WindowQueryJob

_TABLE = "sensor_readings"

HOT_BY_STATUS = """
SELECT status, count(*) AS hot_readings, max(temperature) AS max_temperature
FROM hot_sensors GROUP BY status"""

HOT_BY_WINDOW_AND_STATUS = """
SELECT window_start, window_end, status, count(*) AS hot_readings,
       max(temperature) AS max_temperature
FROM hot_sensors GROUP BY window_start, window_end, status"""

RECENT_BY_SENSOR = """
SELECT as_of, sensor_id, count(*) AS readings, max(temperature) AS max_temperature
FROM recent_readings GROUP BY as_of, sensor_id"""


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream across two restarts without losing or duplicating rows."""
    job = ArchiveJob(spark, new_output_folder(spark), "archiver", READINGS_SCHEMA)
    replay_in_order(job, data_dir, _TABLE, runs=3)
    return job.read()


STREAM_RESUME_SQL = "SELECT * FROM sensor_readings"


def stream_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hot readings by status with SQL on each micro-batch, then combine the results."""
    job = BatchQueryJob(spark, new_output_folder(spark), "by-status", HOT_BY_STATUS)
    replay_in_order(job, data_dir, _TABLE, runs=3)
    return (
        job.read()
        .groupBy("status")
        .agg(
            F.sum("hot_readings").alias("hot_readings"),
            F.max("max_temperature").alias("max_temperature"),
        )
    )


STREAM_BATCH_SQL_SQL = (
    f"WITH hot_sensors AS {sql.HOT_READINGS_SUBQUERY} {HOT_BY_STATUS}"
)


def stream_window_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a SQL aggregate of hot readings by status for each sliding window."""
    job = WindowQueryJob(
        spark, new_output_folder(spark), "by-window", HOT_BY_WINDOW_AND_STATUS
    )
    replay(job, data_dir, _TABLE)
    return job.read()


STREAM_WINDOW_SQL_SQL = f"WITH hot_sensors AS {sql.explode_windows_sql(sql.HOT_READINGS_SUBQUERY)} {HOT_BY_WINDOW_AND_STATUS}"


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to a history table and query its last minute through a SQL view."""
    job = HistoryJob(spark, new_output_folder(spark), "history")
    replay(job, data_dir, _TABLE)
    return job.sql("SELECT * FROM recent_readings")


RECENT_READINGS_SQL = f"""
SELECT *, (
    SELECT {sql.floor_time("max(arrival_ts)", 2)} + INTERVAL 2 SECOND FROM sensor_readings
) AS as_of
FROM sensor_readings
WHERE epoch_us(arrival_ts) >= (
    SELECT (max(epoch_us(arrival_ts)) // 2000000 - 29) * 2000000 FROM sensor_readings)"""


def recent_readings_live_sql(
    spark: SparkSession, data_dir: str, statement: str = RECENT_BY_SENSOR
) -> DataFrame:
    """Run an ad hoc SQL statement on the last minute of data three times while the stream runs.

    Return the union of the results, numbered by `answer_no`.
    """
    job = HistoryJob(spark, new_output_folder(spark), "history")
    results = []
    with installments(
        split_by_stored_order(read_table(spark, data_dir, _TABLE), 3)
    ) as source:
        with stopping(job.start(source.stream, ZERO_TRIGGER_INTERVAL)) as query:
            for part_index in source.deliver():
                query.processAllAvailable()
                result_df = job.sql(statement).select(
                    lit(part_index + 1).alias("answer_no"), "*"
                )
                path = f"{job.folder}/answers/{part_index + 1}"
                result_df.write.parquet(path)
                results.append(spark.read.schema(result_df.schema).parquet(path))
    return reduce(lambda acc, df: acc.unionByName(df), results)


def stream_history_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the stream's last minute and count stored and expired rows per 2-second period."""
    job = BoundedHistoryJob(spark, new_output_folder(spark), "bounded-history")
    replay_in_order(job, data_dir, _TABLE, runs=3)
    job.finish()
    return job.read()


STREAM_HISTORY_EXPIRY_SQL = f"""
SELECT period_end, if(period_end + INTERVAL 60 SECOND > max(period_end) OVER (), n, 0) AS stored,
       n - stored AS expired
FROM (
    SELECT {sql.floor_time("arrival_ts", 2)} + INTERVAL 2 SECOND AS period_end, count(*) AS n
    FROM sensor_readings GROUP BY ALL)"""


def batch_first_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each 2-second batch's end time and first hot reading as a heartbeat."""
    job = summaries.HeartbeatJob(spark, new_output_folder(spark), "heartbeat")
    replay(job, data_dir, _TABLE)
    return job.read()


BATCH_FIRST_READING_SQL = f"""
SELECT {sql.floor_time("arrival_ts", 2)} + INTERVAL 2 SECOND AS batch_end, * FROM {sql.HOT_READINGS_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY batch_end ORDER BY arrival_ts, shard_id, seq) = 1"""


def stream_window_top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a table of window rankings current, revising windows when late readings change them."""
    job = RevisedRankingsJob(spark, new_output_folder(spark), "rankings")
    replay_in_order(job, data_dir, _TABLE, runs=2)
    return job.read()


STREAM_WINDOW_TOP_READINGS_SQL = sql.top_five_sql(sql.HOT_READINGS_SUBQUERY)


def stream_late_cutoff(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Rank readings with bounded state, finalizing each window one minute after it ends.

    Rows are replayed in stored order, with files sorted by name, in `batches` equal micro-batches.
    Lateness is measured against the maximum timestamp of all preceding rows, including those in
    the same micro-batch. Readings past the cutoff go to the job's side table and are counted per
    window in `missed_readings`. A window that missed all its hot readings has one unranked row.
    """
    job = FinalRankingsJob(spark, new_output_folder(spark), "final-rankings")
    readings_df = with_delivery_order(read_table(spark, data_dir, _TABLE))
    replay_parts(job, split_by_stored_order(readings_df, batches))
    job.finish()
    return (
        job.read()
        .join(job.missed(), list(WINDOW_COLUMNS), "full")
        .fillna(0, "missed_readings")
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide temperature statistics per sliding window, even with no hot readings."""
    job = summaries.WindowStatsJob(spark, new_output_folder(spark), "window-stats")
    replay(job, data_dir, _TABLE)
    return job.read()


_TEMPERATURE_STATS = """
       count(*) FILTER (temperature > 100) AS hot_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature"""

STREAM_WINDOW_STATS_SQL = f"""
SELECT window_start, window_end, count(*) AS readings, {_TEMPERATURE_STATS}
FROM {sql.explode_windows_sql("sensor_readings")} WHERE temperature IS NOT NULL GROUP BY ALL"""


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream by sensor and minute, merging late readings into the stored rollups."""
    job = summaries.MinuteRollupJob(spark, new_output_folder(spark), "minute-rollup")
    replay_in_order(job, data_dir, _TABLE, runs=2)
    return job.read()


STREAM_MINUTE_ROLLUP_SQL = f"""
SELECT sensor_id, {sql.floor_time("arrival_ts", 60)} AS minute_start, count(*) AS readings,
       count(temperature) AS measured, {_TEMPERATURE_STATS}
FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY ALL"""


def stream_sensor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest reading to show which sensors are currently hot."""
    job = summaries.SensorStateJob(spark, new_output_folder(spark), "sensor-state")
    replay_in_order(job, data_dir, _TABLE, runs=2)
    return job.read()


STREAM_SENSOR_STATE_SQL = """
SELECT sensor_id, arrival_ts AS last_ts, temperature, status, temperature > 100 AS is_hot,
       max(arrival_ts) FILTER (temperature > 100) OVER (PARTITION BY sensor_id) AS last_hot_ts
FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY arrival_ts DESC, shard_id DESC, seq DESC) = 1"""


def window_hot_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hot sensors per window to separate isolated from widespread faults."""
    job = summaries.HotSensorCountJob(spark, new_output_folder(spark), "hot-sensors")
    replay(job, data_dir, _TABLE)
    return job.read()


def stream_hot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's hot readings into episodes, splitting on gaps over 20 seconds."""
    job = HotEpisodesJob(spark, new_output_folder(spark), "episodes")
    replay(job, data_dir, _TABLE)
    return job.read()


STREAM_HOT_EPISODES_SQL = f"""
WITH gaps AS (
    SELECT *, epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (
        PARTITION BY sensor_id ORDER BY arrival_ts) AS gap
    FROM {sql.HOT_READINGS_SUBQUERY} WHERE sensor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 20000000) OVER (
        PARTITION BY sensor_id ORDER BY arrival_ts) AS episode
    FROM gaps
)
SELECT sensor_id, min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts,
       count(*) AS hot_readings, max(temperature) AS peak_temperature
FROM numbered GROUP BY sensor_id, episode"""


def stream_sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors inactive for over two minutes, since missing data can hide overheating."""
    job = SensorSilencesJob(spark, new_output_folder(spark), "silences")
    replay(job, data_dir, _TABLE)
    return job.read()


STREAM_SENSOR_SILENCES_SQL = """
WITH signs AS (
    SELECT sensor_id, arrival_ts AS last_seen,
           lead(arrival_ts) OVER (PARTITION BY sensor_id ORDER BY arrival_ts) AS resumed_at,
           coalesce(max(temperature) > 100, false) AS was_hot
    FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id, arrival_ts
)
SELECT * FROM signs
WHERE epoch_us(coalesce(resumed_at, (SELECT max(arrival_ts) FROM sensor_readings)))
      - epoch_us(last_seen) > 120000000"""


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle heat alerts to one per sensor per minute and count the suppressed alerts."""
    job = ThrottledAlertJob(spark, new_output_folder(spark), "throttled-alerts")
    replay(job, data_dir, _TABLE)
    return job.read()


STREAM_ALERT_THROTTLE_SQL = f"""
WITH RECURSIVE used AS (
    SELECT *, epoch_us(arrival_ts) AS us FROM {sql.HOT_READINGS_SUBQUERY} WHERE sensor_id IS NOT NULL
), alerts AS (
    SELECT sensor_id, min(us) AS us FROM used GROUP BY sensor_id
    UNION ALL
    SELECT a.sensor_id, min(r.us)
    FROM alerts a JOIN used r ON r.sensor_id = a.sensor_id AND r.us >= a.us + 60000000
    GROUP BY a.sensor_id
)
SELECT a.sensor_id, make_timestamp(a.us) AS alert_ts,
       first(temperature ORDER BY r.us, shard_id, seq) AS temperature, count(*) - 1 AS suppressed
FROM used r ASOF JOIN alerts a ON r.sensor_id = a.sensor_id AND r.us >= a.us
GROUP BY a.sensor_id, a.us"""
