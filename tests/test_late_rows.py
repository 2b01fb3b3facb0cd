"""Tests for late-arriving data: reprocessing cost, watermark cutoffs and history retention."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import pytest

from hotzones.functions.clock import HOUR, MINUTE
from hotzones.operators.centers import Centers
from hotzones.operators.shards import build_seq_range_filter
from hotzones.plans import reading_streams
from hotzones.plans.inputs import replay_in_order
from hotzones.schemas import READINGS_SCHEMA, RECORDS_SCHEMA, TABLE_SCHEMAS
from hotzones.sinks.batch_log import BatchLog
from hotzones.sources.tables import create_local_df
from hotzones.streaming import clock, summaries
from hotzones.streaming.alerts import ThrottledAlertJob
from hotzones.streaming.history import BoundedHistoryJob
from hotzones.streaming.leaderboard import (
    FinalRankingsJob,
    Leaderboard,
    RevisedRankingsJob,
)
from hotzones.streaming.monitor import SensorMonitorJob
from hotzones.streaming.spans import HotEpisodesJob
from hotzones.streaming.statements import WindowQueryJob
from hotzones.streaming.trips import BusiestZonesJob
from tests import awkward_data
from tests.support import (
    BASE_TIME,
    FileStreamFeeder,
    assert_same_rows,
    at,
    fail_after_writing,
    collect_rows,
    write_parquet,
)
from tests.test_monitor import ranked_seqs_by_window, make_reading, record

WEEK, YEAR = 7 * 86400, 365 * 86400

JOBS = {
    "minutes": summaries.MinuteRollupJob,
    "stats": summaries.WindowStatsJob,
    "episodes": HotEpisodesJob,
    "rankings": RevisedRankingsJob,
    "throttle": ThrottledAlertJob,
    "window-sql": partial(
        WindowQueryJob, statement="SELECT count(*) AS n FROM hot_sensors"
    ),
    "zones": partial(BusiestZonesJob, centers=Centers.of({0: (0, 0)})),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_with_new_and_late_rows_reads_only_nearby_state(
    spark, tmp_path, monkeypatch, name
):
    def make_row(seq, second):
        return (
            (seq, at(second), 0.0, 0.0, "B")
            if name == "zones"
            else make_reading(seq, second, 120)
        )

    feeder = FileStreamFeeder(
        spark,
        tmp_path / "inbox",
        TABLE_SCHEMAS["trips"] if name == "zones" else READINGS_SCHEMA,
    )
    job = JOBS[name](spark, str(tmp_path), name)
    feeder.send([make_row(week, week * WEEK) for week in range(20)])
    job.catch_up(feeder.stream)

    loaded_dfs, load = [], BatchLog._load
    monkeypatch.setattr(
        BatchLog, "_load", lambda *args: loaded_dfs.append(load(*args)) or load(*args)
    )
    feeder.send([make_row(100, 1), make_row(101, 19 * WEEK + 1)])
    job.catch_up(feeder.stream)
    assert max((df.count() for df in loaded_dfs), default=0) <= 4


def test_seq_range_filter_skips_gap_between_old_and_new_records(spark):
    batch_df = create_local_df(spark, [(-(2**63),), (7,), (9000,), (9001,)], "seq long")
    stored_df = spark.range(10_000).toDF("seq")
    assert_same_rows(
        stored_df.filter(build_seq_range_filter(batch_df.filter("seq > 0"))),
        [(7,), (9000,), (9001,)],
    )
    assert_same_rows(
        batch_df.filter(build_seq_range_filter(batch_df, most=1)), batch_df
    )


def test_late_alert_shifts_throttled_alerts_across_hours(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    job = ThrottledAlertJob(spark, str(tmp_path), "app")
    for seconds in (range(30, 6 * 3600, 30), [0]):
        feeder.send([make_reading(second, second, 120) for second in seconds])
        job.catch_up(feeder.stream)
    assert_same_rows(
        job.read(), [("sensor", at(n), 120, 1) for n in range(0, 6 * 3600, 60)]
    )


def test_late_record_below_threshold_does_not_rerank_windows(
    spark, tmp_path, monkeypatch
):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    monitor = SensorMonitorJob(spark, str(tmp_path), "app")
    feeder.send([record(1, 0, 120), record(2, 9000, 50)])
    monitor.catch_up(feeder.stream)
    revised_dfs, revise = [], Leaderboard.revise
    monkeypatch.setattr(
        Leaderboard,
        "revise",
        lambda *args: revised_dfs.append(revise(*args)) or revised_dfs[-1],
    )
    feeder.send([record(3, 0, 50)])
    monitor.catch_up(feeder.stream)
    assert [df.inputFiles() for df in revised_dfs] == [[]]
    with pytest.raises(ValueError, match="only the last"):
        SensorMonitorJob(spark, str(tmp_path), "app", keep=HOUR).recent()


def reference_late_cutoff(rows, num_batches):
    """Return brute-force rankings with per-window late counts, and the list of late readings."""
    rows_by_window, late_counts, late_rows, max_event_time = (
        defaultdict(list),
        Counter(),
        [],
        BASE_TIME,
    )
    for batch_id in range(num_batches):
        batch = rows[
            batch_id
            * len(rows)
            // num_batches : (batch_id + 1)
            * len(rows)
            // num_batches
        ]
        for row in [row for row in batch if (row[4] or 0) > 100]:
            first_end = (row[2] - BASE_TIME) // timedelta(seconds=2) * 2 + 2
            window_ends = [at(first_end + 2 * step) for step in range(10)]
            late_counts.update(
                closed := [end for end in window_ends if end <= max_event_time - MINUTE]
            )
            late_rows += [row] if closed else []
            for end in window_ends[len(closed) :]:
                rows_by_window[end].append(row)
        max_event_time = max(max_event_time, *(row[2] for row in batch))
    rankings = []
    for end in {*rows_by_window, *late_counts}:
        top_rows = sorted(
            rows_by_window[end], key=lambda row: (-row[4], row[2], row[1], row[0])
        )[:5]
        entries = [(rank, *row) for rank, row in enumerate(top_rows, 1)] or [
            (None,) * 7
        ]
        rankings += [
            (end - timedelta(seconds=20), end, *entry, late_counts[end])
            for entry in entries
        ]
    return rankings, late_rows


def test_late_cutoff_depends_on_row_order_not_file_layout(spark, tmp_path):
    rows = awkward_data.TABLES["sensor_readings"]
    rows = [row for i, row in enumerate(rows) if i % 9] + rows[::9]
    expected, late_rows = reference_late_cutoff(rows, 3)
    for name, start, end in (("a", 0, 5), ("b", 5, 300), ("c", 300, None)):
        path = tmp_path / f"50% [many]/sensor_readings.parquet/{name}.parquet"
        write_parquet(path, rows[start:end], READINGS_SCHEMA)
        os.utime(path, (10**9 - start,) * 2)
    input_dir = str(tmp_path / r"50% \[many\]")
    expected_row_by_row, _ = reference_late_cutoff(rows, len(rows))
    assert_same_rows(
        reading_streams.stream_late_cutoff(spark, input_dir, batches=3),
        expected_row_by_row,
    )

    write_parquet(tmp_path / "one/sensor_readings.parquet", rows, READINGS_SCHEMA)
    job = FinalRankingsJob(spark, str(tmp_path), "app")
    replay_in_order(job, str(tmp_path / "one"), "sensor_readings", runs=3)
    job.finish()
    assert_same_rows(job.read(), [row[:-1] for row in expected if row[2]])
    assert len(late_rows) > 10
    assert_same_rows(job.late_readings().drop("closed_until", "reason"), late_rows)


@pytest.mark.parametrize("batches", [1, 2])
def test_late_cutoff_applies_within_micro_batch(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(clock, "_ROWS_PER_RANGE", 4)
    # The late readings outrank the first reading in its pane, but must not displace it from
    # windows that closed before they arrived.
    rows = [
        make_reading(0, 0, 101),
        make_reading(1, 70, 50),
        *(make_reading(n, 1, 120) for n in range(2, 8)),
    ]
    rows += [
        make_reading(8, 75, 110),
        make_reading(9, 0, 130),
        make_reading(10, 300, 50),
        make_reading(11, 99, 140),
    ]
    write_parquet(tmp_path / "sensor_readings.parquet", rows, READINGS_SCHEMA)
    expected, late_rows = reference_late_cutoff(rows, len(rows))
    assert len(late_rows) == 8
    assert_same_rows(
        reading_streams.stream_late_cutoff(spark, str(tmp_path), batches), expected
    )


def test_closed_windows_survive_restarts_and_watermark_ignores_outliers(
    spark, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    make_job = partial(FinalRankingsJob, spark, str(tmp_path), "app")
    for batch in (
        [make_reading(1, 0, 120)],
        [make_reading(2, YEAR, 120)],
        [make_reading(3, 1, 130), make_reading(4, 100, 120), make_reading(5, YEAR, 50)],
        [make_reading(seq, WEEK, 95 + seq) for seq in (4, 5, 6)],
    ):
        feeder.send(batch)
        make_job().catch_up(feeder.stream)
        make_job().finish()
    ranked = (1, 0), (4, 100), (6, WEEK)
    expected = {
        second + end: [seq] for seq, second in ranked for end in range(2, 22, 2)
    }
    assert ranked_seqs_by_window(make_job().read()) == expected
    assert_same_rows(
        make_job().late_readings().select("seq", "reason"), [(2, "ahead"), (3, "late")]
    )


def test_expired_readings_are_deleted_and_cannot_be_queried(spark, tmp_path):
    def read_stored_seqs():
        stored_df = spark.read.parquet(
            f"{job.folder}/readings", recursiveFileLookup=True
        )
        return {seq for (seq,) in collect_rows(stored_df.select("seq"))}

    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    job = BoundedHistoryJob(spark, str(tmp_path), "app", keep=timedelta(seconds=10))
    for seconds in ([0, 2], [10, 1], [11]):
        feeder.send([make_reading(second, second, 50) for second in seconds])
        job.catch_up(feeder.stream)
    assert read_stored_seqs() == {2, 10, 11}
    assert collect_rows(job.sql("SELECT count(*) FROM recent_readings")) == [(3,)]

    feeder.send([make_reading(12, 12, 50)])
    fail_after_writing(
        BoundedHistoryJob(spark, str(tmp_path), "app", job.keep), feeder.stream
    )
    job.catch_up(feeder.stream)
    assert_same_rows(
        job.read(), [(at(2), 0, 2), (at(4), 0, 1), (at(12), 2, 0), (at(14), 1, 0)]
    )
    with pytest.raises(ValueError, match="only the last 0:00:10"):
        BoundedHistoryJob(spark, str(tmp_path), "app").sql("TABLE recent_readings")
