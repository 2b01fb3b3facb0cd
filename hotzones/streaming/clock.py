"""Stream time tracking, for jobs that need it inside `foreachBatch`.

Spark's watermark is not available there. It would also only see rows that pass the query's
filters, so it would stall whenever there are no hot readings.
"""

from __future__ import annotations

import json
from collections import deque
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, unix_micros, when

from hotzones import files
from hotzones.functions.clock import timestamp_literal, to_micros, time_bucket_sql
from hotzones.schemas import DELIVERY_ORDER

# Sentinels in epoch microseconds, far outside any real time but with headroom against overflow.
START_OF_TIME = -(2**60)
END_OF_TIME = 2**60

# Clock entries to retain. A replay needs the last two; the rest are for readers in other processes.
_KEPT = 16

# Minimum number of rows in a micro-batch to accept a large time jump as a real gap in the stream.
_QUORUM = 3

_ROWS_PER_RANGE = 2**18


class BatchTimes(NamedTuple):
    """Stream time `before` and after (`now`) a micro-batch, and its `earliest` row timestamp."""

    batch_id: int
    before: int
    now: int
    earliest: int


class StreamClock:
    """Tracks the maximum `arrival_ts` so far, in epoch microseconds, persisted per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/clock"
        self._own_files: deque[files.ManagedPath] = deque()

    def measure(self, time_range: tuple[int, int] | None, batch_id: int) -> BatchTimes:
        """Compute batch times from a `compute_time_range` result; deterministic on replay."""
        previous = self.last(before=batch_id)
        before = previous.now if previous else START_OF_TIME
        earliest, latest = time_range or (before, before)
        return BatchTimes(batch_id, before, max(before, latest), earliest)

    def record(self, batch_times: BatchTimes) -> None:
        """Persist a micro-batch's times. Call this after all its other writes have finished."""
        file = files.ManagedPath(
            self._spark, self._folder, f"batch-{batch_times.batch_id:012d}"
        )
        files.write_text(self._spark, file.path, json.dumps(batch_times._asdict()))
        self._own_files.append(file)
        if len(self._own_files) > _KEPT:
            self._own_files.popleft().remove()

    def last(self, before: int | None = None) -> BatchTimes | None:
        """Read the latest persisted batch times, or the latest `before` a micro-batch."""
        for path in reversed(files.glob(self._spark, self._folder, "batch-*")):
            if before is None or int(path.split("-")[-2]) < before:
                return BatchTimes(**json.loads(files.read_text(self._spark, path)))
        return None


def with_prior_stream_time(batch: DataFrame, batch_times: BatchTimes) -> DataFrame:
    """Add `time_before`: the stream time just before each row, in `schemas.DELIVERY_ORDER`.

    The running maximum is computed within row ranges and then across them, so that no task sorts
    a whole micro-batch. Timestamps after `batch_times.now` are outliers and do not advance it.
    """
    file_col, row_col = DELIVERY_ORDER
    valid_micros = when(
        col("arrival_ts") <= timestamp_literal(batch_times.now),
        unix_micros("arrival_ts"),
    )
    ranged_df = batch.withColumn("_range", expr(f"{row_col} div {_ROWS_PER_RANGE}"))
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    # This unpartitioned window processes only one row per range.
    max_across_ranges = F.max("_latest").over(
        preceding_rows.orderBy(file_col, "_range")
    )
    range_max_df = ranged_df.groupBy(file_col, "_range").agg(
        F.max(valid_micros).alias("_latest")
    )
    max_within_range = F.max(valid_micros).over(
        preceding_rows.partitionBy(file_col, "_range").orderBy(row_col)
    )
    return (
        ranged_df.join(
            range_max_df.withColumn("_latest", max_across_ranges), [file_col, "_range"]
        )
        .withColumn(
            "time_before",
            greatest(lit(batch_times.before), "_latest", max_within_range),
        )
        .drop("_range", "_latest")
    )


def find_valid_time_range(
    batch: DataFrame, now: int, max_jump: timedelta
) -> tuple[int, int] | None:
    """Return the range of a micro-batch's `arrival_ts`, excluding far-future outliers.

    Stream time advances from `now` as long as no gap between timestamps exceeds `max_jump`.
    It also advances to the median row, so that it recovers after a longer outage.
    """
    arrival_micros = unix_micros("arrival_ts")
    by_bucket = batch.groupBy(
        expr(time_bucket_sql("arrival_ts", max_jump)).alias("span")
    )
    bucket_stats = sorted(
        by_bucket.agg(F.min(arrival_micros), F.max(arrival_micros), count("*"))
        .drop("span")
        .collect()
    )
    if not bucket_stats:
        return None
    min_times, max_times, counts = zip(*bucket_stats, strict=True)
    median_rank = (
        sum(counts) / 2 if now == START_OF_TIME or sum(counts) >= _QUORUM else 0
    )
    for min_time, max_time, rows_before in zip(
        min_times, max_times, accumulate(counts, initial=0)
    ):
        if rows_before < median_rank or min_time <= now + to_micros(max_jump):
            now = max(now, max_time)
    return min_times[0], now
