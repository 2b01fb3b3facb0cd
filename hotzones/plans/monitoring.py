"""Temperature monitoring and alerting queries that replay the stored raw stream."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import new_output_folder, replay
from hotzones.sources.records import RecordSource
from hotzones.sources.replay import split_by_time
from hotzones.sources.tables import read_table
from hotzones.streaming.alerts import AlertJob
from hotzones.streaming.archive import ConsumerJob
from hotzones.streaming.job import stopping
from hotzones.streaming.monitor import SensorMonitorJob
from hotzones.streaming.positions import StartPoint

APP_NAME = "heat-monitor"
RESTART_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)

# Number of equal splits used to simulate a live stream; the oldest is the pre-existing backlog.
LIVE_PARTS = 7


def _restart_point(spark: SparkSession, data_dir: str) -> StartPoint:
    return StartPoint(read_table(spark, data_dir, "read_positions"), RESTART_TIME)


def _unread_sql(rows: str) -> str:
    return f"""(
    SELECT r.*, if(p.seq IS NULL, 'latest', 'saved') AS started_from
    FROM {rows} r
    LEFT JOIN read_positions p ON p.shard_id = r.shard_id AND p.app_name = '{APP_NAME}'
    WHERE coalesce(r.seq > p.seq, r.arrival_ts >= TIMESTAMPTZ '{RESTART_TIME}')
)"""


_HOT_DECODED = "(SELECT * FROM decoded WHERE temperature > 100)"


def sensor_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest readings per 20-second window, from the start of the stream."""
    monitor = SensorMonitorJob(spark, new_output_folder(spark), APP_NAME)
    replay(monitor, data_dir, "sensor_records")
    monitor.finish()
    return monitor.read()


SENSOR_MONITOR_SQL = f"WITH {sql.DECODED_CTE} {sql.top_five_sql(_HOT_DECODED)}"


def sensor_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the monitor from its saved offsets with empty window state."""
    start_point = _restart_point(spark, data_dir)
    monitor = SensorMonitorJob(
        spark, new_output_folder(spark), APP_NAME, start_point=start_point
    )
    replay(monitor, data_dir, "sensor_records")
    monitor.finish()
    return monitor.read()


SENSOR_MONITOR_RESTART_SQL = (
    f"WITH {sql.DECODED_CTE} {sql.top_five_sql(_unread_sql(_HOT_DECODED))}"
)


def sensor_monitor_live(
    spark: SparkSession,
    data_dir: str,
    source: RecordSource | None = None,
    run_for: timedelta | None = None,
    root: str | None = None,
) -> DataFrame:
    """Monitor a stream from its latest offset, ranking readings every 2 seconds of arrival time.

    If given, `source` is consumed in processing time for `run_for` (indefinitely by default).
    Otherwise the stored records are replayed: the oldest are treated as backlog, and the rest are
    windowed by `arrival_ts` regardless of replay speed. Output tables are written under `root`.
    """

    def create_monitor(start_time: datetime | None) -> SensorMonitorJob:
        output_dir = root or new_output_folder(spark)
        start_point = StartPoint(time=start_time)
        return SensorMonitorJob(
            spark,
            output_dir,
            APP_NAME,
            wall_clock=source is not None,
            start_point=start_point,
        )

    if source is not None:
        monitor = create_monitor(None)
        with stopping(monitor.start(source.read(spark))) as query:
            query.awaitTermination(run_for and run_for.total_seconds())
    else:
        records = read_table(spark, data_dir, "sensor_records")
        splits = split_by_time(records, "arrival_ts", LIVE_PARTS)
        monitor = create_monitor(splits.cuts[0][0] if splits.cuts else None)
        replay(monitor, data_dir, "sensor_records")
    monitor.finish()
    return monitor.read()


def hot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert message for every reading above 100 in the raw stream."""
    alert_job = AlertJob(spark, new_output_folder(spark), "alerts")
    replay(alert_job, data_dir, "sensor_records")
    return alert_job.read()


HOT_ALERTS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT * EXCLUDE (status), 'Sensor id ' || sensor_id || ' has temp of ' || temperature AS message
FROM {_HOT_DECODED}"""


def stream_start_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a restarted consumer reads from its saved offsets, defaulting to latest."""
    consumer = ConsumerJob(
        spark, new_output_folder(spark), APP_NAME, _restart_point(spark, data_dir)
    )
    replay(consumer, data_dir, "sensor_records")
    return consumer.read().drop("data")


STREAM_START_POSITION_SQL = (
    f"SELECT * EXCLUDE (data) FROM {_unread_sql('sensor_records')}"
)
