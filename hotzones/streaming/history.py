"""Store reading history and expose the last minute to SQL, even while the stream is running."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotzones import files
from hotzones.defaults import BATCH_INTERVAL, RETENTION
from hotzones.functions.clock import (
    HOUR,
    timestamp_literal,
    interval_end,
    to_micros,
    time_bucket_sql,
)
from hotzones.operators.readings import get_retention_bounds
from hotzones.operators.windows import compute_time_range
from hotzones.runtime import cached, run_concurrently
from hotzones.schemas import READING_COLUMNS, READINGS_SCHEMA
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import AggregateTable
from hotzones.streaming.clock import START_OF_TIME, StreamClock
from hotzones.streaming.job import MicroBatchJob

RECENT_VIEW = "recent_readings"


class RetentionMarker:
    """Persists a job's retention period in its folder for readers in other processes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/kept_micros"

    def declare(self, keep: timedelta) -> None:
        """Record the retention period at startup. Readers get the shortest one ever recorded."""
        if not files.is_file(self._spark, path := f"{self._folder}/{to_micros(keep)}"):
            files.write_text(self._spark, path, "")

    def check(self, lookback: timedelta) -> None:
        """Raise `ValueError` if `lookback` exceeds the retention period."""
        for path in files.glob(self._spark, self._folder, "[0-9]*"):
            if lookback > (
                retention := timedelta(microseconds=int(path.rpartition("/")[2]))
            ):
                raise ValueError(
                    f"only the last {retention} of readings are kept, not {lookback}"
                )


@dataclass
class HistoryJob(MicroBatchJob):
    """Stores all readings, partitioned by arrival period, and exposes the most recent to SQL."""

    period: timedelta = HOUR

    def __post_init__(self):
        bucket_expr = time_bucket_sql("arrival_ts", self.period)
        self._readings = BatchLog(
            self.spark, f"{self.folder}/readings", READINGS_SCHEMA, bucket_expr
        )

    def read(self) -> DataFrame:
        """Read the full history."""
        return self._readings.read().drop("batch_id")

    def recent(
        self, keep: timedelta = RETENTION, batch_interval: timedelta = BATCH_INTERVAL
    ) -> DataFrame:
        """Read the `keep` period ending at `as_of`, the end of the latest reading's batch interval.

        The result is a snapshot. Only the partitions it overlaps are listed and scanned.
        """
        next_batch_id = self._readings.batches().stop
        latest_bucket = max(self._readings.buckets(before=next_batch_id), default=0)
        _, latest_ts = compute_time_range(
            self._readings.read(next_batch_id, {latest_bucket}), "arrival_ts"
        ) or (0, 0)
        since, as_of = get_retention_bounds(latest_ts, keep, batch_interval)
        buckets = range(since // to_micros(self.period), latest_bucket + 1)
        return _select_readings_since(
            self._readings.read(next_batch_id, buckets), since, as_of
        )

    def sql(self, statement: str, keep: timedelta = RETENTION) -> DataFrame:
        """Refresh the `recent_readings` temp view and run a SQL statement."""
        self.recent(keep).createOrReplaceTempView(RECENT_VIEW)
        return self.spark.sql(statement)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*READING_COLUMNS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._readings.write(batch, batch_id)


@dataclass
class BoundedHistoryJob(MicroBatchJob):
    """Keeps only the latest readings, deletes older ones as time moves on, and counts them.

    Time is the end of the newest reading's `batch` interval. An interval expires when that is
    `keep` past its own end, and what comes for it afterwards is counted without being stored.

    Files are deleted `grace` micro-batches after their readings expire. A replay needs one, and
    slow questions need more. The library deletes only what the same job object wrote, so the last
    folders of an earlier process stay behind, unlisted, until they are removed by hand.
    """

    keep: timedelta = RETENTION
    batch: timedelta = BATCH_INTERVAL
    grace: int = 1

    def __post_init__(self):
        if self.keep <= timedelta(0) or self.keep % self.batch:
            raise ValueError(
                "the time kept must be a positive multiple of the batch interval"
            )
        spark, folder = self.spark, self.folder
        self._clock = StreamClock(spark, folder)
        self._kept_time = RetentionMarker(spark, folder)
        self._readings = BatchLog(
            spark, f"{folder}/readings", READINGS_SCHEMA, bucket="batch_id"
        )
        self._expired = AggregateTable(
            spark,
            f"{folder}/expired",
            "period_end timestamp, count bigint",
            lambda counts: counts.groupBy("period_end").agg(
                F.sum("count").alias("count")
            ),
            time_bucket_sql("period_end", HOUR),
        )

    def finish(self) -> None:
        """Delete the readings that expired in the final micro-batch, after the stream has ended."""
        self._readings.vacuum(keep=1)

    def read(self) -> DataFrame:
        """Count the `stored` and `expired` readings per interval."""
        next_batch_id, _ = self._snapshot()
        stored_counts = self._by_period(self._readings.read(next_batch_id))
        return (
            stored_counts.selectExpr("period_end", "count AS stored", "0L AS expired")
            .union(
                self._expired.read(next_batch_id).selectExpr(
                    "period_end", "0L", "count"
                )
            )
            .groupBy("period_end")
            .agg(F.sum("stored").alias("stored"), F.sum("expired").alias("expired"))
        )

    def recent(self, keep: timedelta | None = None) -> DataFrame:
        """Read retained readings with `as_of`. `keep` limits the lookback; exceeding retention raises."""
        self._kept_time.check(lookback := self.keep if keep is None else keep)
        next_batch_id, now = self._snapshot()
        return _select_readings_since(
            self._readings.read(next_batch_id),
            *get_retention_bounds(now, lookback, self.batch),
        )

    def sql(self, statement: str, keep: timedelta | None = None) -> DataFrame:
        """Refresh the `recent_readings` temp view and run a SQL statement."""
        self.recent(keep).createOrReplaceTempView(RECENT_VIEW)
        return self.spark.sql(statement)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        self._kept_time.declare(self.keep)
        return stream.select(*READING_COLUMNS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._by_period(batch)) as batch_counts:
            first_end, last_end = compute_time_range(batch_counts, "period_end") or (
                START_OF_TIME,
                START_OF_TIME,
            )
            batch_times = self._clock.measure((first_end - 1, last_end - 1), batch_id)
            cutoff = timestamp_literal(
                get_retention_bounds(batch_times.now, self.keep, self.batch)[0]
            )
            is_retained = col("arrival_ts") >= cutoff
            expired_rows = self._readings.read(before=batch_id).filter(~is_retained)
            affected_buckets = [
                row.batch_id
                for row in expired_rows.select("batch_id").distinct().collect()
            ]
            expired_counts = batch_counts.filter(col("period_end") <= cutoff).union(
                self._by_period(expired_rows)
            )
            run_concurrently(
                self.spark,
                lambda: self._expired.merge(expired_counts, batch_id),
                lambda: self._readings.write(
                    batch.filter(is_retained),
                    batch_id,
                    lambda df: df.filter(is_retained),
                    affected_buckets,
                ),
            )
        self._clock.record(batch_times)
        self._readings.vacuum(keep=1 + max(self.grace, 1))

    def _snapshot(self) -> tuple[int, int]:
        """Return the first uncommitted micro-batch ID and the stream time before that batch."""
        batch_times = self._clock.last()
        return (
            (batch_times.batch_id + 1, batch_times.now)
            if batch_times
            else (0, START_OF_TIME)
        )

    def _by_period(self, readings: DataFrame) -> DataFrame:
        return readings.groupBy(
            interval_end("arrival_ts", self.batch).alias("period_end")
        ).count()


def _select_readings_since(readings: DataFrame, since: int, as_of: int) -> DataFrame:
    recent_readings = readings.filter(col("arrival_ts") >= timestamp_literal(since))
    return recent_readings.select(
        *READING_COLUMNS, timestamp_literal(as_of).alias("as_of")
    )
