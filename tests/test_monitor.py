"""Tests for window emission timing and side outputs of the monitor and related streaming jobs."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.sql.functions import col

from hotzones.functions.sequence import decode_sequence_key
from hotzones.operators.decoding import decode_records
from hotzones.plans import monitoring, reading_streams, readings, sql_parts
from hotzones.plans.inputs import installments
from hotzones.schemas import (
    POSITIONS_SCHEMA,
    READINGS_SCHEMA,
    RECORDS_SCHEMA,
    with_seq_type,
)
from hotzones.sources.records import RecordSource
from hotzones.sources.replay import split_by_time
from hotzones.sources.tables import create_local_df, read_table
from hotzones.streaming.alerts import AlertJob
from hotzones.streaming.archive import ConsumerJob
from hotzones.streaming.history import HistoryJob
from hotzones.streaming.job import await_drained, await_next_batch, stopping
from hotzones.streaming.leaderboard import FinalRankingsJob
from hotzones.streaming.monitor import SensorMonitorJob
from hotzones.streaming.positions import StartPoint
from hotzones.streaming.summaries import HeartbeatJob
from tests import awkward_data
from tests.support import (
    BASE_TIME,
    FileStreamFeeder,
    assert_matches_sql,
    assert_same_rows,
    at,
    fail_after_writing,
    collect_rows,
    count_rows_on_disk,
    run_sql,
    write_parquet,
)


def record(seq, second, temperature, shard="shard"):
    return seq, shard, at(second), "key", f"sensor,{temperature},OK".encode()


def make_reading(seq, second, temperature):
    return seq, "shard", at(second), "sensor", temperature, "OK"


def ranked_seqs_by_window(rankings) -> dict[int, list[int]]:
    """Map each window end, in seconds since `BASE_TIME`, to its `seq` values in rank order."""
    seqs_by_end = defaultdict(list)
    for end, _, seq in sorted(
        collect_rows(rankings.select("window_end", "rank", "seq"))
    ):
        seqs_by_end[int((end - BASE_TIME).total_seconds())].append(seq)
    return dict(seqs_by_end)


def with_decoded_cte(statement: str) -> str:
    return f"WITH {sql_parts.DECODED_CTE}, sensor_readings AS (FROM decoded) FROM ({statement})"


def test_windows_are_emitted_once_even_without_new_hot_readings(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)

    def process_batch(*records):
        feeder.send(records)
        monitor = SensorMonitorJob(spark, str(tmp_path), "app")
        monitor.catch_up(feeder.stream)
        return ranked_seqs_by_window(monitor.read())

    def count_written_rows():
        return count_rows_on_disk(spark, f"{tmp_path}/app/rankings")

    first = process_batch(
        record(1, 0, 101), record(2, 1, 100), record(3, 1, 150), record(4, 2, 150)
    )
    assert first == {2: [3, 1]}
    second = process_batch(
        record(5, 5, 120), record(6, 9, 130), record(7, 19, 110), record(8, 20, 105)
    )
    assert max(second) == 20
    expected = {
        2: [3, 1],
        4: [3, 4, 1],
        **dict.fromkeys([6, 8], [3, 4, 5, 1]),
        **dict.fromkeys(range(10, 20, 2), [3, 4, 6, 5, 1]),
        20: [3, 4, 6, 5, 7],
        22: [4, 6, 5, 7, 8],
        24: [6, 5, 7, 8],
        **dict.fromkeys([26, 28], [6, 7, 8]),
        **dict.fromkeys(range(30, 40, 2), [7, 8]),
        40: [8],
    }
    assert process_batch(record(9, 60, 50)) == expected
    assert count_written_rows() == 69

    # A late record updates only the four windows in which it ranks in the top five.
    revised = {end: [*expected[end], 10] for end in (2, 4, 6, 8)}
    assert process_batch(record(10, 1, 101)) == expected | revised
    assert count_written_rows() == 69 + sum(map(len, revised.values()))


@pytest.mark.usefixtures("frequent_compaction")
def test_outputs_match_sql_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path
):
    rows = awkward_data.TABLES["sensor_records"]
    rows = random.Random(0).sample(rows, len(rows))
    new_monitor = partial(SensorMonitorJob, spark, str(tmp_path), "app")
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    feeder.send(rows[:20])
    new_monitor().catch_up(feeder.stream)
    new_monitor().finish()
    feeder.send(rows[20:])
    fail_after_writing(new_monitor(), feeder.stream)
    new_monitor().catch_up(feeder.stream)
    new_monitor().finish()

    monitor = new_monitor()
    recent_sql = (
        f"SELECT * EXCLUDE (as_of) FROM ({reading_streams.RECENT_READINGS_SQL})"
    )
    invalid_sql = "SELECT * EXCLUDE (fields) FROM checked WHERE reason IS NOT NULL"
    max_seq_sql = "SELECT 'app' AS app_name, shard_id, max(seq) AS seq FROM sensor_records GROUP BY ALL"
    for output, statement in [
        (monitor.read(), monitoring.SENSOR_MONITOR_SQL),
        (monitor.headlines(), with_decoded_cte(readings.WINDOW_TOP_READINGS_HEAD_SQL)),
        (
            monitor.heartbeat(),
            with_decoded_cte(reading_streams.BATCH_FIRST_READING_SQL),
        ),
        (monitor.sql("SELECT * FROM recent_readings"), with_decoded_cte(recent_sql)),
        (monitor.quarantine(), with_decoded_cte(invalid_sql)),
        (monitor.positions(), max_seq_sql),
    ]:
        assert output.count() > 0
        assert_matches_sql(output, statement, awkward_dir)


def test_positions_advance_in_copy_without_affecting_other_apps(spark, tmp_path):
    saved = [("app", "a", 5), ("app", "b", None), ("app", "idle", 9), ("other", "a", 1)]
    start = StartPoint(create_local_df(spark, saved, POSITIONS_SCHEMA), at(100))
    monitor = SensorMonitorJob(spark, str(tmp_path), "app", start_point=start)
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    feeder.send(
        [record(5, 200, 120, "a"), record(8, 0, 120, "a"), record(3, 99, 120, "b")]
    )
    monitor.catch_up(feeder.stream)
    feeder.send(
        [
            record(6, 0, 120, "a"),
            record(2, 100, 120, "b"),
            record(1, 100, "junk", "new"),
        ]
    )
    monitor.catch_up(feeder.stream)
    monitor.finish()

    assert {
        seq for seqs in ranked_seqs_by_window(monitor.read()).values() for seq in seqs
    } == {2, 6, 8}
    expected_positions = [
        ("app", "a", 8),
        ("app", "b", 2),
        ("app", "new", 1),
        *saved[2:],
    ]
    assert_same_rows(monitor.positions(), expected_positions)


def test_latest_start_position_persists_across_restarts(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    new_consumer = partial(ConsumerJob, spark, str(tmp_path), "app", StartPoint())
    feeder.send([(1, "shard", datetime.now(timezone.utc), "key", b"backlog")])
    new_consumer().catch_up(feeder.stream)
    feeder.send(
        [(2, "shard", datetime.now(timezone.utc), "key", b"sent while stopped")]
    )
    new_consumer().catch_up(feeder.stream)
    assert collect_rows(new_consumer().read().select("seq", "started_from")) == [
        (2, "latest")
    ]


def test_checkpoint_takes_precedence_over_start_point(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    for seq, start_point in enumerate([None, StartPoint()]):
        feeder.send([record(seq, 2 * seq, 120)])
        monitor = SensorMonitorJob(spark, str(tmp_path), "app", start_point=start_point)
        monitor.catch_up(feeder.stream)
    assert_same_rows(monitor.heartbeat().select("seq"), [(0,), (1,)])


def test_wall_clock_windows_close_without_new_input(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    monitor = SensorMonitorJob(spark, str(tmp_path), "app", wall_clock=True)
    start_ts = datetime.now(timezone.utc)
    feeder.send([record(1, 0, 120)])
    with stopping(monitor.start(feeder.stream)) as query:
        for _ in range(4):
            await_next_batch(query)
        emitted_rows = collect_rows(monitor.read().select("seq", "arrival_ts"))
        assert collect_rows(monitor.positions()) == [("app", "shard", 1)]
        assert monitor.quarantine().count() == 0
    monitor.finish()

    assert len(emitted_rows) >= 2
    assert all(seq == 1 and arrival_ts >= start_ts for seq, arrival_ts in emitted_rows)
    assert monitor.read().count() == 10


def test_live_monitor_skips_backlog_and_ranks_new_records(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "sensor_records")
    [(start_ts,), *_] = split_by_time(
        records_df, "arrival_ts", monitoring.LIVE_PARTS
    ).cuts
    unread_sql = f"(FROM decoded WHERE temperature > 100 AND arrival_ts >= TIMESTAMPTZ '{start_ts}')"
    expected = f"WITH {sql_parts.DECODED_CTE} {sql_parts.top_five_sql(unread_sql)}"
    assert_matches_sql(
        monitoring.sensor_monitor_live(spark, awkward_dir), expected, awkward_dir
    )


def test_wall_clock_assigns_batch_time_to_records_after_start_point(
    spark, awkward_dir, tmp_path
):
    records_df = read_table(spark, awkward_dir, "sensor_records")
    splits = split_by_time(records_df, "arrival_ts", monitoring.LIVE_PARTS)
    [(start_ts,), *_] = splits.cuts
    start = StartPoint(time=start_ts)
    monitor = SensorMonitorJob(
        spark, str(tmp_path), "app", wall_clock=True, start_point=start
    )
    with installments(splits) as feed:
        deliveries = feed.deliver()
        next(deliveries)
        with stopping(monitor.start(feed.stream)) as query:
            for _ in deliveries:
                await_next_batch(query)
            await_drained(query)
    monitor.finish()
    rankings = monitor.read()
    batch_glob = f"{monitor.folder}/recent/batch*"
    received_df = spark.read.parquet(batch_glob, recursiveFileLookup=True).drop(
        "batch_id"
    )
    assert records_df.filter(col("arrival_ts") < start_ts).count() > 10
    expected_df = decode_records(
        records_df.filter(col("arrival_ts") >= start_ts), "drop"
    )
    assert_same_rows(received_df.drop("arrival_ts"), expected_df.drop("arrival_ts"))

    assert (
        received_df.select("arrival_ts").distinct().count() == monitoring.LIVE_PARTS - 1
    )
    write_parquet(
        tmp_path / "received/sensor_readings.parquet",
        collect_rows(received_df),
        READINGS_SCHEMA,
    )
    assert_matches_sql(
        rankings, readings.WINDOW_TOP_READINGS_SQL, tmp_path / "received"
    )


def test_live_monitor_reads_custom_source_from_latest(spark, tmp_path):
    future_ts = datetime.now(timezone.utc) + timedelta(hours=1)
    rows = [record(1, 0, 150), (2, "shard", future_ts, "key", b"sensor,120,OK")]
    write_parquet(tmp_path / "inbox/1.parquet", rows, RECORDS_SCHEMA)
    source = RecordSource(path=f"{tmp_path}/inbox")
    rankings = monitoring.sensor_monitor_live(
        spark, "unused", source, timedelta(seconds=3)
    )
    assert_same_rows(rankings.select("rank", "seq"), [(1, 2)] * 10)


def test_long_sequence_numbers_sort_numerically_in_rankings_and_positions(
    spark, tmp_path
):
    seqs = ["00" + "9" * 30, "1" + "0" * 30, "1" + "0" * 29 + "1"]
    schema = with_seq_type(RECORDS_SCHEMA, long_seq=True)
    write_parquet(
        tmp_path / "inbox/1.parquet", [record(n, 0, 120) for n in seqs[::-1]], schema
    )
    monitor = SensorMonitorJob(spark, str(tmp_path), "app", long_seq=True)
    monitor.catch_up(RecordSource(path=f"{tmp_path}/inbox", long_seq=True).read(spark))
    monitor.finish()
    decoded_seq = decode_sequence_key(col("seq"))
    expected = [(rank, seq.lstrip("0")) for rank, seq in enumerate(seqs, 1)]
    assert_same_rows(monitor.read().select("rank", decoded_seq).distinct(), expected)
    assert collect_rows(monitor.positions().select(decoded_seq)) == [(seqs[-1],)]


@pytest.mark.usefixtures("frequent_compaction")
def test_final_rankings_route_late_readings_to_side_output(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    new_job = partial(
        FinalRankingsJob, spark, str(tmp_path), "app", timedelta(seconds=10)
    )
    feeder.send([make_reading(1, 0, 110), make_reading(2, 16, 50)])
    new_job().catch_up(feeder.stream)
    assert ranked_seqs_by_window(new_job().read()) == dict.fromkeys([2, 4, 6], [1])

    feeder.send(
        [
            make_reading(3, 5, 130),
            make_reading(4, 6, 120),
            make_reading(5, -60, 140),
            make_reading(6, 0, 50),
        ]
    )
    fail_after_writing(new_job(), feeder.stream)
    new_job().catch_up(feeder.stream)
    new_job().finish()
    assert ranked_seqs_by_window(new_job().read()) == {
        **dict.fromkeys([2, 4, 6], [1]),
        **dict.fromkeys(range(8, 22, 2), [3, 4, 1]),
        **dict.fromkeys([22, 24], [3, 4]),
        26: [4],
    }
    late_df = new_job().late_readings().select("seq", "closed_until")
    assert_same_rows(late_df, [(3, at(6)), (5, at(6))])


def test_readings_beyond_allowed_lateness_are_dropped(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    job = HeartbeatJob(
        spark, str(tmp_path), "app", allowed_lateness=timedelta(seconds=10)
    )
    for rows in (
        [make_reading(1, 100, 120)],
        [make_reading(2, 0, 120), make_reading(3, 95, 120)],
    ):
        feeder.send(rows)
        job.catch_up(feeder.stream)
    assert_same_rows(job.read().select("seq"), [(1,), (3,)])


def test_alert_job_quarantines_invalid_records_with_raw_payload(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    feeder.send([record(1, 0, "+0120"), record(2, 0, "12.5"), record(3, 0, 100)])
    alerts = AlertJob(spark, str(tmp_path), "app")
    alerts.catch_up(feeder.stream)
    assert collect_rows(alerts.read().select("message")) == [
        ("Sensor id sensor has temp of 120",)
    ]
    assert collect_rows(alerts.quarantine()) == [(*record(2, 0, "12.5"), "not_integer")]


def test_history_lookback_is_configurable_and_spans_time_buckets(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    feeder.send(
        [
            make_reading(seq, second, 50)
            for seq, second in enumerate([0, 841.9, 842, 899, 900])
        ]
    )
    history = HistoryJob(spark, str(tmp_path), "app")
    history.catch_up(feeder.stream)
    statement = "SELECT seq FROM recent_readings ORDER BY seq"
    assert collect_rows(history.sql(statement)) == [(2,), (3,), (4,)]
    assert collect_rows(history.sql(statement, keep=timedelta(seconds=2))) == [(4,)]


def test_live_sql_results_advance_to_last_minute_of_stream(spark, data_dir):
    results_df = reading_streams.recent_readings_live_sql(spark, data_dir)
    snapshots = sorted(set(collect_rows(results_df.select("answer_no", "as_of"))))
    assert [answer_no for answer_no, _ in snapshots] == [1, 2, 3]
    assert snapshots[0][1] < snapshots[1][1] < snapshots[2][1]
    expected = run_sql(
        f"WITH recent_readings AS ({reading_streams.RECENT_READINGS_SQL})"
        + reading_streams.RECENT_BY_SENSOR,
        data_dir,
    )
    assert_same_rows(results_df.filter("answer_no = 3").drop("answer_no"), expected)
