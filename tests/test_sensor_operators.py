"""Test sensor reading operators against brute-force results, using non-default settings."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotzones.operators import lookup, ranking, spans, throttle
from hotzones.operators.decoding import strict_stops
from hotzones.operators.readings import filter_hot_readings
from hotzones.operators.windows import SlidingWindows
from hotzones.plans import records
from hotzones.plans.catalog import all_queries
from hotzones.plans.readings import window_top_readings
from hotzones.schemas import READINGS_SCHEMA
from hotzones.sources.tables import create_local_df, read_table
from tests import awkward_data
from tests.support import (
    BASE_TIME,
    assert_matches_sql,
    assert_same_rows,
    at,
    configured,
    get_physical_plan,
)

HIGH_TEMPERATURE_ROWS = [
    row for row in awkward_data.TABLES["sensor_readings"] if (row[4] or 0) > 100
]


def seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


def arrival_order(row):
    seq, shard, arrival_ts, *_ = row
    return arrival_ts, shard, seq


def generate_dense_readings(num_rows: int, duration: int) -> list[tuple]:
    """Generate readings skewed toward one sensor, at 10 ms resolution so timestamps often tie."""
    rng = random.Random(num_rows)
    return [
        (
            seq,
            "shard",
            at(rng.randrange(100 * duration) / 100),
            sensor,
            rng.randint(101, 200),
            "",
        )
        for seq, sensor in enumerate(rng.choices(["busy", "calm"], [50, 1], k=num_rows))
    ]


@pytest.mark.parametrize(
    ("length", "slide", "places"), [(10, 4, 3), (6, 6, 1), (15, 10, 8)]
)
def test_window_length_need_not_be_multiple_of_slide(spark, length, slide, places):
    rows_by_window = defaultdict(list)
    for row in HIGH_TEMPERATURE_ROWS:
        latest_start = (row[2] - BASE_TIME) // seconds(slide) * slide
        for start in range(latest_start, latest_start - length - slide, -slide):
            if row[2] < at(start + length):
                rows_by_window[at(start), at(start + length)].append(row)
    expected = [
        (*window, rank, *row)
        for window, rows in rows_by_window.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda r: (-r[4], arrival_order(r))), 1
        )
        if rank <= places
    ]
    readings = create_local_df(spark, HIGH_TEMPERATURE_ROWS, READINGS_SCHEMA)
    windows = SlidingWindows(seconds(length), seconds(slide))
    assert_same_rows(ranking.hottest_per_window(readings, windows, places), expected)

    first_ends = (
        windows.spread(readings)
        .groupBy("arrival_ts")
        .agg(F.min("window_end").alias("end"))
    )
    assert first_ends.filter(col("end") != windows.first_end("arrival_ts")).count() == 0


@pytest.mark.parametrize(("length", "slide"), [(20, 2), (7, 3), (5, 5)])
def test_sliding_windows_match_spark_including_before_epoch(spark, length, slide):
    timestamps = spark.range(-30, 30).selectExpr(
        "timestamp_millis(nullif(id, 9) * 500) AS arrival_ts"
    )
    window = F.window("arrival_ts", f"{length} seconds", f"{slide} seconds")
    expected = timestamps.select(window, "arrival_ts").select("window.*", "arrival_ts")
    assert_same_rows(
        SlidingWindows(seconds(length), seconds(slide)).spread(timestamps), expected
    )


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(seconds(2), seconds(3))


def test_rankings_push_down_filter_and_limit_before_each_shuffle(spark, sample_dir):
    plan = get_physical_plan(window_top_readings(spark, sample_dir))
    assert "GreaterThan(temperature,100)" in plan
    assert plan.count("Exchange") == plan.count("row_number(), 5, Partial") == 2


@pytest.mark.parametrize(
    ("wait", "lanes", "short_run"),
    [(60, 240, 0), (7, 240, 1000), (2.5, 3, 0), (60, 1, 1000), (0.1, 4, 10)],
)
def test_partitioned_throttling_matches_sequential_pass(spark, wait, lanes, short_run):
    rows = generate_dense_readings(30_000, duration=900)
    alerts = defaultdict(list)
    for _, _, arrival_ts, sensor, temperature, _ in sorted(rows, key=arrival_order):
        if alerts[sensor] and arrival_ts < alerts[sensor][-1][1] + seconds(wait):
            alerts[sensor][-1][3] += 1
        else:
            alerts[sensor].append([sensor, arrival_ts, temperature, 0])
    readings = create_local_df(spark, rows, READINGS_SCHEMA)
    result = throttle.throttle_alerts(readings, seconds(wait), lanes, short_run)
    assert_same_rows(
        result, [tuple(alert) for group in alerts.values() for alert in group]
    )


def test_gap_equal_to_threshold_does_not_split_span(spark):
    offsets = [0, 20, 40, 60.000001, 61, 200]
    rows = [
        (seq, "shard", at(offset), "s", 100 + seq, "OK")
        for seq, offset in enumerate(offsets)
    ]
    result = spans.find_spans(
        create_local_df(spark, rows, READINGS_SCHEMA), seconds(20)
    )
    expected = [
        (at(0), at(40), 3, 102),
        (at(60.000001), at(61), 2, 104),
        (at(200), at(200), 1, 105),
    ]
    assert_same_rows(
        result.select("first_ts", "last_ts", "readings", "peak_temperature"), expected
    )


def test_skewed_sensor_is_preaggregated_before_sorting(spark):
    readings = filter_hot_readings(
        create_local_df(
            spark, generate_dense_readings(30_000, duration=100), READINGS_SCHEMA
        )
    )
    assert (
        spans.preaggregate_spans(readings, seconds(20))
        .filter("sensor_id = 'busy'")
        .count()
        == 5
    )
    assert ranking.select_window_candidates(readings).count() == 50 * ranking.TOP_N


@pytest.mark.parametrize(
    "name", ["stream_start_position", "consumer_backlog", "cluster_outliers"]
)
def test_queries_match_sql_with_broadcast_disabled(
    spark, monkeypatch, awkward_dir, name
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 1)
    query = all_queries()[name]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query.run(spark, awkward_dir), query.sql, awkward_dir)


def test_lookup_too_large_to_broadcast_salts_hot_key(spark, monkeypatch, awkward_dir):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 2)
    stops = strict_stops(read_table(spark, awkward_dir, "sensor_records"))
    assert_matches_sql(stops, records.SENSOR_DECODE_STRICT_SQL, awkward_dir)

    table = lookup.LookupTable(
        spark.range(3).selectExpr("id AS key", "10 * id AS value"), "key"
    )
    skewed_df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "IF(id < 5, id, 1) AS key", "id"
    )
    assert not table.is_small
    counts = Counter(
        map(tuple, table.attach_to(skewed_df, spread_by=["id"]).drop("id").collect())
    )
    assert counts == {(0, 0): 1, (1, 10): 996, (2, 20): 1}


def test_lookup_size_is_checked_before_collecting(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    oversized_df = spark.range(2).selectExpr("id AS key", "repeat('x', 600) AS value")
    monkeypatch.setattr(type(oversized_df), "toArrow", None)
    with lookup.LookupTable(oversized_df, "key") as table:
        assert not table.is_small
