"""Test that job output is unaffected by row order, micro-batch boundaries, restarts and crashes."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col

from hotzones.operators.centers import Centers
from hotzones.plans import demand, monitoring, reading_streams, records
from hotzones.plans.inputs import replay
from hotzones.schemas import READINGS_SCHEMA, RECORDS_SCHEMA, TABLE_SCHEMAS
from hotzones.streaming import summaries
from hotzones.streaming.alerts import AlertJob, ThrottledAlertJob
from hotzones.streaming.archive import ArchiveJob, LandingJob
from hotzones.streaming.deliveries import DeliveryLandingJob
from hotzones.streaming.history import BoundedHistoryJob
from hotzones.streaming.job import MicroBatchJob
from hotzones.streaming.leaderboard import RevisedRankingsJob
from hotzones.streaming.records import DeduplicationJob
from hotzones.streaming.spans import HotEpisodesJob, SensorSilencesJob
from hotzones.streaming.statements import BatchQueryJob, WindowQueryJob
from hotzones.streaming.trips import BusiestZonesJob, HourlyDemandJob
from tests import awkward_data
from tests.support import (
    FileStreamFeeder,
    assert_matches_sql,
    at,
    fail_after_writing,
    get_physical_plan,
    collect_rows,
    count_rows_on_disk,
)

CURRENT_CENTERS = Centers.of(
    {
        no: point
        for name, no, *point in awkward_data.TABLES["saved_centers"]
        if name == "current"
    }
)

FIRST_DELIVERIES_SQL = """
SELECT * FROM sensor_records
QUALIFY row_number() OVER (PARTITION BY shard_id, seq ORDER BY arrival_ts) = 1"""
LANDING_SQL = """
SELECT *, date_trunc('hour', make_timestamp(epoch_us(arrival_ts))) AS arrival_hour
FROM sensor_records"""

STREAMING_JOBS = {
    "sensor_records": {
        "alerts": (AlertJob, monitoring.HOT_ALERTS_SQL),
        "landing": (LandingJob, LANDING_SQL),
        "unique": (DeduplicationJob, FIRST_DELIVERIES_SQL),
    },
    "sensor_readings": {
        "archive": (
            partial(ArchiveJob, schema=READINGS_SCHEMA),
            reading_streams.STREAM_RESUME_SQL,
        ),
        "rankings": (
            RevisedRankingsJob,
            reading_streams.STREAM_WINDOW_TOP_READINGS_SQL,
        ),
        "heartbeat": (summaries.HeartbeatJob, reading_streams.BATCH_FIRST_READING_SQL),
        "sensors": (summaries.SensorStateJob, reading_streams.STREAM_SENSOR_STATE_SQL),
        "stats": (summaries.WindowStatsJob, reading_streams.STREAM_WINDOW_STATS_SQL),
        "minutes": (
            summaries.MinuteRollupJob,
            reading_streams.STREAM_MINUTE_ROLLUP_SQL,
        ),
        "episodes": (HotEpisodesJob, reading_streams.STREAM_HOT_EPISODES_SQL),
        "silences": (SensorSilencesJob, reading_streams.STREAM_SENSOR_SILENCES_SQL),
        "window-sql": (
            partial(WindowQueryJob, statement=reading_streams.HOT_BY_WINDOW_AND_STATUS),
            reading_streams.STREAM_WINDOW_SQL_SQL,
        ),
        "throttle": (ThrottledAlertJob, reading_streams.STREAM_ALERT_THROTTLE_SQL),
        "history": (BoundedHistoryJob, reading_streams.STREAM_HISTORY_EXPIRY_SQL),
    },
    "sensor_deliveries": {
        "deliveries": (DeliveryLandingJob, records.STREAM_LONG_POSITIONS_SQL)
    },
    "trips": {
        "demand": (
            partial(HourlyDemandJob, centers=CURRENT_CENTERS),
            demand.STREAM_CLUSTER_DEMAND_SQL,
        ),
        "zones": (
            partial(BusiestZonesJob, centers=CURRENT_CENTERS),
            demand.STREAM_TOP_CLUSTERS_SQL,
        ),
    },
}


@pytest.mark.usefixtures("frequent_compaction")
@pytest.mark.parametrize(
    ("table", "name"), [(t, name) for t in STREAMING_JOBS for name in STREAMING_JOBS[t]]
)
def test_result_is_independent_of_order_and_restarts(
    spark, awkward_dir, tmp_path, table, name
):
    job_factory, expected_sql = STREAMING_JOBS[table][name]
    new_job = partial(job_factory, spark, str(tmp_path), name)
    # Two batches in stored order, an empty batch, then a random third of the rows as late data.
    rng = random.Random(name)
    rows = awkward_data.TABLES[table]
    batches = [[], [], [], []]
    for row_index, row in enumerate(rows):
        batches[3 if rng.random() < 1 / 3 else 2 * row_index // len(rows)].append(row)

    feeder = FileStreamFeeder(spark, tmp_path / "inbox", TABLE_SCHEMAS[table])
    for batch_index, batch in enumerate(batches):
        feeder.send(batch)
        if batch_index == 1 and isinstance(failing_job := new_job(), MicroBatchJob):
            fail_after_writing(failing_job, feeder.stream)
        new_job().catch_up(feeder.stream)
    new_job().catch_up(feeder.stream)

    assert_matches_sql(new_job().read(), expected_sql, awkward_dir)


def test_restart_reads_only_new_input(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    rows_read = []
    for count in (3, 2):
        feeder.send([(seq, "shard", at(0), "s", 1, "OK") for seq in range(count)])
        query = ArchiveJob(spark, str(tmp_path), "archive", READINGS_SCHEMA).catch_up(
            feeder.stream
        )
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert rows_read == [3, 2]


def test_duplicate_delivery_is_not_rewritten(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    for second in (10, 10, 10**7):
        feeder.send([(1, "shard", at(second), "key", b"payload")])
        DeduplicationJob(spark, str(tmp_path), "unique").catch_up(feeder.stream)
    assert count_rows_on_disk(spark, f"{tmp_path}/unique/records") == 1


def test_deduplication_keeps_earliest_delivery_and_reads_without_shuffle(
    spark, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    job = DeduplicationJob(spark, str(tmp_path), "unique")
    for second in (30, 20, 25, 10):
        feeder.send([(1, "shard", at(second), "key", b"payload")])
        job.catch_up(feeder.stream)
    assert collect_rows(job.read()) == [(1, "shard", at(10), "key", b"payload")]
    assert "hashpartitioning" not in get_physical_plan(job.read())


def test_replayed_micro_batch_overwrites_its_sql_result(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    new_job = partial(BatchQueryJob, spark, str(tmp_path), "sql")
    feeder.send(
        [(1, "shard", at(0), "a", 101, "OK"), (2, "shard", at(0), "b", 100, "OK")]
    )
    fail_after_writing(
        new_job("SELECT 'first try' AS note FROM hot_sensors"), feeder.stream
    )
    job = new_job("SELECT sensor_id AS note FROM hot_sensors")
    job.catch_up(feeder.stream)
    feeder.send([(3, "shard", at(0), "c", 102, "OK")])
    job.catch_up(feeder.stream)
    assert collect_rows(job.read().orderBy(col("batch_id"))) == [("a", 0), ("c", 1)]


def test_empty_result_overwrites_previous_window_result(spark, tmp_path):
    single_reading_sql = (
        "SELECT window_start FROM hot_sensors GROUP BY window_start HAVING count(*) = 1"
    )
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    job = WindowQueryJob(spark, str(tmp_path), "sql", single_reading_sql)
    for seq, second in enumerate([20, 18]):
        feeder.send([(seq, "shard", at(second), "a", 101, "OK")])
        job.catch_up(feeder.stream)
    assert sorted(collect_rows(job.read())) == [(at(0),), (at(20),)]


def test_window_query_is_evaluated_per_window(spark, awkward_dir, tmp_path):
    top_five_sql = "SELECT * FROM hot_sensors ORDER BY temperature DESC, arrival_ts, shard_id, seq LIMIT 5;"
    job = WindowQueryJob(spark, str(tmp_path), "sql", top_five_sql)
    replay(job, awkward_dir, "sensor_readings")
    expected = f"SELECT * EXCLUDE (rank) FROM ({reading_streams.STREAM_WINDOW_TOP_READINGS_SQL})"
    assert_matches_sql(job.read(), expected, awkward_dir)


def test_invalid_window_query_is_rejected_at_construction(spark, tmp_path):
    with pytest.raises(ValueError, match="each window"):
        WindowQueryJob(spark, str(tmp_path), "sql", "SELECT humidity FROM hot_sensors")
