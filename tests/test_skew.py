"""Test that data skewed to a single sensor, shard or location is reduced before any shuffle."""

import re
from datetime import timedelta
from functools import partial

import pytest

from hotzones.operators import (
    decoding,
    demand,
    forecast,
    heavy_keys,
    kmeans,
    pickups,
    ranking,
    readings,
    shards,
    spans,
    summaries,
    thresholds,
    throttle,
    zone_quality,
)
from hotzones.schemas import POSITIONS_SCHEMA
from hotzones.sources.tables import create_local_df

NUM_ROWS = 100_000


def backlog(records):
    return shards.compute_consumer_lag(
        records,
        create_local_df(records.sparkSession, [("a", "s", 0)], POSITIONS_SCHEMA),
    )


# These transforms aggregate, so they must handle a hot key whose rows are all distinct.
HOT_KEY_TRANSFORMS = {
    "window rankings": ranking.hottest_per_window,
    "sensor rankings": ranking.hottest_sensors_per_window,
    "heartbeat": readings.first_per_batch,
    "latest readings": readings.latest_per_sensor,
    "quantiles": readings.temperature_quantiles,
    "thresholds": thresholds.sweep_thresholds,
    "window summaries": summaries.window_summaries,
    "minute summaries": summaries.minute_summaries,
    "sensor sketches": summaries.window_sensor_sketches,
    "spans": partial(spans.find_spans, gap=timedelta(seconds=20)),
    "load profile": shards.load_profile,
    "producer errors": decoding.producer_errors,
    "strict stops": decoding.strict_stops,
    "key counts": heavy_keys.count_keys,
    "demand reports": demand.all_reports,
    "base shares": demand.base_shares,
    "cube": demand.cube_by_zone_and_time,
    "cells": demand.busiest_cells,
    "forecast": forecast.forecast_demand,
    "radii": zone_quality.covering_radii,
    "silhouettes": zone_quality.silhouettes,
    "points to fit": kmeans.weighted_points,
}

# These transforms have to shuffle every distinct row, but must reduce duplicates first.
DUPLICATE_ROW_TRANSFORMS = {
    "first deliveries": shards.first_deliveries,
    "delivery audit": shards.delivery_audit,
    "backlog": backlog,
    "throttle": throttle.throttle_alerts,
    "repeated pickups": pickups.repeated_pickups,
}


def create_skewed_table(spark, path, seq_expr: str):
    """Build a Parquet table usable as records, readings and scored trips from a SQL expression."""
    ts_expr = f"timestamp_micros({seq_expr})"
    columns = {
        "seq": seq_expr,
        "shard_id": "'s'",
        "arrival_ts": ts_expr,
        "partition_key": "'k'",
        "data": f"binary(IF({seq_expr} % 1000 = 999, 'k,warm,OK', 'k,120,OK'))",
        "sensor_id": "'k'",
        "temperature": f"int(101 + {seq_expr} % 3)",
        "status": "'OK'",
        "trip_id": "id",
        "dt": ts_expr,
        "lat": "36.5D",
        "lon": "-41.5D",
        "base": "'B'",
        "prediction": "0",
        "cost": "0.0D",
    }
    df = spark.range(NUM_ROWS, numPartitions=4)
    df.selectExpr([f"{sql} AS {name}" for name, sql in columns.items()]).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def one_key(spark, tmp_path_factory):
    return create_skewed_table(spark, f"{tmp_path_factory.mktemp('key')}/rows", "id")


@pytest.fixture(scope="module")
def one_row(spark, tmp_path_factory):
    return create_skewed_table(spark, f"{tmp_path_factory.mktemp('row')}/rows", "7L")


def measure_max_shuffle_rows(df, capsys) -> float:
    """Execute `df` and return the largest shuffle stage row count in its final plan."""
    assert df.collect()
    df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", capsys.readouterr().out
    )
    return max(map(float, counts))


def test_shuffle_measurement_detects_full_shuffle(one_key, capsys):
    assert (
        measure_max_shuffle_rows(one_key.select("seq").distinct(), capsys) == NUM_ROWS
    )


@pytest.mark.parametrize("name", HOT_KEY_TRANSFORMS)
def test_hot_key_is_reduced_before_shuffle(one_key, capsys, name):
    assert measure_max_shuffle_rows(HOT_KEY_TRANSFORMS[name](one_key), capsys) <= 100


@pytest.mark.parametrize("name", DUPLICATE_ROW_TRANSFORMS)
def test_duplicates_are_reduced_before_shuffle(one_row, capsys, name):
    assert (
        measure_max_shuffle_rows(DUPLICATE_ROW_TRANSFORMS[name](one_row), capsys) <= 100
    )
