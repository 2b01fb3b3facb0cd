"""Throttle alerts to at most one per sensor per cooldown interval (`wait`).

Each alert is the first reading at least `wait` after the previous alert. This chain is sequential,
but it resets after any gap of at least `wait`. Each sensor's readings are therefore sessionized
into runs at those gaps, and short runs are throttled with a single array expression.

A long, dense run can cause data skew, so it is first pruned in parallel without changing the
result:

Time is bucketed into short cells, and cells that are a multiple of `wait` apart form a lane. The
next alert is either in the next cell of the same lane or the first reading of a later cell. Every
alert is therefore reachable from the first reading of some cell without leaving that cell's lane.
Each lane keeps only the reachable readings and adds the others to their counts. The size of a
pruned run is bounded by its duration rather than by its number of readings.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from hotzones.functions.clock import MINUTE, floor_time, to_micros, add_duration
from hotzones.operators.readings import drop_null_sensor_ids

INSTANTS_SCHEMA = (
    "sensor_id string, arrival_ts timestamp, shard_id string, seq bigint, "
    "temperature int, readings bigint"
)
THROTTLED_ALERTS_SCHEMA = (
    "sensor_id string, alert_ts timestamp, temperature int, suppressed bigint"
)

# Maximum number of tasks per run, and the row count above which a run is split into lanes.
NUM_LANES = 240
SHORT_RUN_MAX_ROWS = 1000

_RUN_KEYS = ["sensor_id", "run"]


def deduplicate_instants(readings: DataFrame) -> DataFrame:
    """Return the first reading and the row count per sensor and timestamp (`INSTANTS_SCHEMA`)."""
    return (
        drop_null_sensor_ids(readings)
        .groupBy("sensor_id", "arrival_ts")
        .agg(
            F.min(struct("shard_id", "seq", "temperature")).alias("first"),
            F.count("*").alias("readings"),
        )
        .select("sensor_id", "arrival_ts", "first.*", "readings")
    )


def sessionize_periods(
    instants: DataFrame, wait: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each sensor's rows into periods of length `wait` and assign each a `run` ID.

    A period never spans two runs. Each has `first_ts`, `last_ts`, a row count (`size`) and any
    `extra_aggs`.
    """
    periods = instants.groupBy(
        "sensor_id", floor_time("arrival_ts", wait).alias("period")
    ).agg(
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
        F.count("*").alias("size"),
        *extra_aggs,
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("period")
    is_new_run = col("first_ts") >= add_duration(
        lag("last_ts").over(sensor_window), wait
    )
    flagged = periods.withColumn("run", is_new_run)
    return flagged.withColumn("run", count_if("run").over(sensor_window))


def throttle_instants(
    instants: DataFrame,
    wait: timedelta = MINUTE,
    lanes: int = NUM_LANES,
    short_run: int = SHORT_RUN_MAX_ROWS,
) -> DataFrame:
    """Select alerts from `deduplicate_instants` output, which may span several micro-batches."""
    is_short = F.sum("size").over(Window.partitionBy(*_RUN_KEYS)) <= short_run
    runs = sessionize_periods(instants, wait).select(
        *_RUN_KEYS, "period", is_short.alias("is_short")
    )
    time_columns = {
        "at": unix_micros("arrival_ts"),
        "period": floor_time("arrival_ts", wait),
    }
    sessionized = instants.withColumns(time_columns).join(runs, ["sensor_id", "period"])
    short_run_alerts = _throttle_short_runs(sessionized.where("is_short"), wait)
    return short_run_alerts.unionByName(
        _throttle_long_runs(sessionized.where("NOT is_short"), wait, lanes)
    ).select(
        "sensor_id",
        timestamp_micros("at").alias("alert_ts"),
        "temperature",
        (col("readings") - 1).alias("suppressed"),
    )


def throttle_alerts(
    readings: DataFrame,
    wait: timedelta = MINUTE,
    lanes: int = NUM_LANES,
    short_run: int = SHORT_RUN_MAX_ROWS,
) -> DataFrame:
    """Throttle hot readings into alerts with a `suppressed` count (`THROTTLED_ALERTS_SCHEMA`)."""
    return throttle_instants(deduplicate_instants(readings), wait, lanes, short_run)


def _throttle_short_runs(df: DataFrame, wait: timedelta) -> DataFrame:
    def merge_reading(alerts: Column, reading: Column) -> Column:
        last_alert = try_element_at(alerts, lit(-1))
        updated_alert = last_alert.withField(
            "readings", last_alert["readings"] + reading["readings"]
        )
        merged_alerts = array_append(
            F.slice(alerts, 1, size(alerts) - 1), updated_alert
        )
        in_cooldown = reading["at"] < last_alert["at"] + to_micros(wait)
        return when(in_cooldown, merged_alerts).otherwise(array_append(alerts, reading))

    reading_struct = struct("at", "shard_id", "seq", "temperature", "readings")
    runs = df.groupBy(*_RUN_KEYS).agg(
        sort_array(collect_list(reading_struct)).alias("rows")
    )
    alerts = runs.select(
        *_RUN_KEYS, inline(aggregate("rows", F.slice("rows", 1, 0), merge_reading))
    )
    return alerts.drop("shard_id", "seq")


def _throttle_long_runs(df: DataFrame, wait: timedelta, lanes: int) -> DataFrame:
    cell_length = timedelta(
        microseconds=to_micros(wait) // math.gcd(to_micros(wait), lanes)
    )
    cell_start = unix_micros(floor_time("arrival_ts", cell_length))
    partitioned_by_lane = (
        df.withColumn("lane", pmod(cell_start, to_micros(wait)))
        .repartition(*_RUN_KEYS, "lane")
        .sortWithinPartitions("lane", *_RUN_KEYS, "at", "shard_id", "seq")
    )
    candidates = _traverse_alert_chains(
        partitioned_by_lane, col("lane"), cell_start, to_micros(wait)
    )
    sorted_candidates = candidates.repartition(*_RUN_KEYS).sortWithinPartitions(
        *_RUN_KEYS, "at"
    )
    return _traverse_alert_chains(sorted_candidates, lit(0), lit(0), to_micros(wait))


def _traverse_alert_chains(
    df: DataFrame, lane: Column, cell: Column, wait: int
) -> DataFrame:
    """Keep the rows reachable from any cell's first row, and add the others to their counts.

    Rows are processed incrementally, so each run and lane must be contiguous and sorted by time.
    """
    output_columns = [*_RUN_KEYS, "at", "temperature", "readings"]

    def prune_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        cooldown_ends = deque()
        prev_key = None
        prev_cell = None
        for batch in batches:
            columns = [batch[name].tolist() for name in batch]
            for (
                sensor_id,
                run_id,
                ts_micros,
                temperature,
                count,
                lane_id,
                cell_id,
            ) in zip(*columns):
                if (sensor_id, run_id, lane_id) != prev_key:
                    cooldown_ends.clear()
                    prev_key = (sensor_id, run_id, lane_id)
                    prev_cell = None
                if cell_id == prev_cell and ts_micros < cooldown_ends[0]:
                    buffer[-1][-1] += count
                    continue
                while cooldown_ends and cooldown_ends[0] <= ts_micros:
                    cooldown_ends.popleft()
                cooldown_ends.append(ts_micros + wait)
                buffer.append([sensor_id, run_id, ts_micros, temperature, count])
                prev_cell = cell_id
            # Keep the last row buffered because the next batch may still add to its count.
            if len(buffer) > 1:
                yield pd.DataFrame(buffer[:-1], columns=output_columns)
                del buffer[:-1]
        if buffer:
            yield pd.DataFrame(buffer, columns=output_columns)

    return df.select(
        *output_columns, lane.alias("lane"), cell.alias("cell")
    ).mapInPandas(
        prune_partition,
        "sensor_id string, run bigint, at bigint, temperature int, readings bigint",
    )
