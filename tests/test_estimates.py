"""Tests that approximate results stay within their documented error bounds."""

import bisect
import math
import random
from collections import Counter

from hotzones.plans import (
    demand,
    reading_streams,
    readings,
    records,
    sql_parts,
    zone_quality,
)
from hotzones.schemas import READINGS_SCHEMA, RECORDS_SCHEMA
from hotzones.streaming.records import HeavyHittersJob
from hotzones.streaming.summaries import HotSensorCountJob
from tests.support import (
    FileStreamFeeder,
    at,
    fail_after_writing,
    collect_rows,
    run_sql,
    write_parquet,
)


def assert_quantiles(result_df, exact_values, probabilities, rank_error):
    """Assert that the quantile estimates are within `rank_error` of their target ranks.

    `result_df` has (key, count, *estimates) rows; `exact_values` has (key, sorted values) rows.
    """
    values_by_key = dict(collect_rows(exact_values))
    rows = collect_rows(result_df)
    assert {key for key, *_ in rows} == values_by_key.keys()
    for key, count, *estimates in rows:
        values = values_by_key[key]
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            tolerance = rank_error * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_temperature_quantiles(spark, data_dir):
    exact = run_sql(
        "SELECT sensor_id, list(temperature ORDER BY temperature) FROM sensor_readings "
        "WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    result_df = readings.temperature_quantiles_approx(spark, str(data_dir))
    assert_quantiles(result_df, exact, (0.5, 0.95, 0.99), rank_error=0.01)


def assert_heavy_keys(result_df, keys: list[str]):
    exact, total = Counter(keys), len(keys)
    estimates = {key: estimate for key, estimate, _ in collect_rows(result_df)}
    assert {row[2] for row in collect_rows(result_df)} == {total}
    assert {key for key in exact if exact[key] >= 0.01 * total} <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.009 * total
        assert 0 <= exact[key] - estimate <= 0.001 * total


def test_temperature_quantiles(spark, data_dir):
    assert_temperature_quantiles(spark, data_dir)


def test_temperature_quantiles_above_sketch_capacity(spark, tmp_path):
    rng = random.Random(0)
    for part in range(3):
        rows = [
            (0, "shard", at(0), "s", rng.randrange(10**6), "OK") for _ in range(20_000)
        ]
        write_parquet(
            tmp_path / "sensor_readings.parquet" / f"{part}.parquet",
            rows,
            READINGS_SCHEMA,
        )
    assert_temperature_quantiles(spark, tmp_path)


def test_cluster_radius_quantiles(spark, data_dir):
    exact = run_sql(
        f"WITH {sql_parts.SCORED_CTE} "
        "SELECT prediction, list(sqrt(cost) ORDER BY cost) FROM scored GROUP BY prediction",
        data_dir,
    )
    result_df = zone_quality.cluster_radius_approx(spark, data_dir)
    assert_quantiles(result_df, exact, (0.5, 0.9, 0.99), rank_error=0.002)


def test_heavy_hitters(spark, data_dir):
    keys = run_sql("SELECT partition_key FROM sensor_records", data_dir)[0].to_pylist()
    assert_heavy_keys(records.heavy_partition_keys_approx(spark, data_dir), keys)


def test_heavy_hitters_with_more_keys_than_counters(spark, tmp_path):
    keys = [f"rare-{i % 6000}" for i in range(17_640)]
    keys += ["flood"] * 2000 + ["just heavy"] * 200 + ["not heavy"] * 160
    random.Random(0).shuffle(keys)
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", RECORDS_SCHEMA)
    job = HeavyHittersJob(spark, str(tmp_path), "keys")
    for part in range(4):
        feeder.send([(0, "shard", at(0), key, None) for key in keys[part::4]])
        if part == 2:
            fail_after_writing(
                HeavyHittersJob(spark, str(tmp_path), "keys"), feeder.stream
            )
        job.catch_up(feeder.stream)
    assert_heavy_keys(job.read(), keys)


def test_hot_sensors_per_window(spark, data_dir):
    exact = run_sql(
        "SELECT window_start, window_end, count(*), count(DISTINCT sensor_id) "
        f"FROM {sql_parts.explode_windows_sql(sql_parts.HOT_READINGS_SUBQUERY)} WHERE sensor_id IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    result_df = reading_streams.window_hot_sensors_approx(spark, data_dir)
    for actual, expected in zip(
        sorted(collect_rows(result_df)), sorted(collect_rows(exact)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] >= 1 and abs(actual[3] - expected[3]) <= max(
            3, 0.1 * expected[3]
        )


def test_high_cardinality_sensor_counts_merge_across_micro_batches(spark, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "inbox", READINGS_SCHEMA)
    job = HotSensorCountJob(spark, str(tmp_path), "sensors")
    for sensor_ids in (range(20_000), range(10_000, 30_000)):
        feeder.send([(i, "shard", at(0), f"sensor-{i}", 120, "OK") for i in sensor_ids])
        job.catch_up(feeder.stream)
    windows = collect_rows(job.read().select("hot_readings", "hot_sensors"))
    assert len(windows) == 10
    assert all(
        count == 40_000 and abs(num_sensors - 30_000) < 1500
        for count, num_sensors in windows
    )


def test_demand_estimate_from_sample(spark, data_dir):
    exact = collect_rows(run_sql(demand.PICKUPS_BY_HOUR_CLUSTER_SQL, data_dir))
    group_sizes = {
        (hour, zone): count for hour, zone, count, _ in exact if hour is not None
    }
    rows = collect_rows(demand.holdout_demand_estimate(spark, data_dir))
    sample_sizes = {(hour, zone): sampled for hour, zone, sampled, _ in rows}
    assert sample_sizes.keys() <= group_sizes.keys()
    assert all(
        math.isclose(estimate, sampled / 0.3) for _, _, sampled, estimate in rows
    )
    groups = [(sample_sizes.get(key, 0), size) for key, size in group_sizes.items()]
    for sampled, size in [
        *groups,
        (sum(sample_sizes.values()), sum(group_sizes.values())),
    ]:
        assert sampled <= size and abs(sampled - 0.3 * size) <= 2 + 5 * math.sqrt(
            0.21 * size
        )
