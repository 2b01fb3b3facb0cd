"""End-to-end sensor monitor: decode raw records and rank the hottest readings per window."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from hotzones.defaults import TOP_N, TOP_N_SHOWN, RETENTION, THRESHOLD
from hotzones.functions.clock import HOUR, timestamp_literal, to_micros, time_bucket_sql
from hotzones.operators.decoding import decode_records, is_hot_or_invalid
from hotzones.operators.readings import (
    first_per_batch,
    filter_hot_readings,
    get_retention_bounds,
)
from hotzones.operators.shards import compute_shard_bounds
from hotzones.operators.windows import (
    HEAT_WINDOWS,
    WINDOW_COLUMNS,
    SlidingWindows,
    compute_time_range,
)
from hotzones.runtime import cached, job_settings, run_concurrently
from hotzones.schemas import (
    ARRIVAL_ORDER,
    READINGS_SCHEMA,
    RECORD_COLUMNS,
    RECORDS_SCHEMA,
    with_seq_type,
)
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import SINGLE_BUCKET, KeyedTable
from hotzones.sources.records import is_record, with_processing_time
from hotzones.streaming.clock import START_OF_TIME, StreamClock, BatchTimes
from hotzones.streaming.history import RECENT_VIEW, RetentionMarker
from hotzones.streaming.job import MicroBatchJob
from hotzones.streaming.leaderboard import Leaderboard
from hotzones.streaming.positions import ReadPositions, StartPoint


@dataclass
class SensorMonitorJob(MicroBatchJob):
    """Ranks the hottest readings per sliding window, directly from raw records.

    A window is published once any record, even a non-hot or invalid one, advances stream time past
    the window end plus the delay. It is updated only if a late reading enters its top N, so the
    table holds one ranking per window and no reading is ever dropped for being late.

    Attributes:
        threshold: Temperature above which a reading is hot.
        windows: The windows to rank. Their slide is also the heartbeat interval.
        places: Maximum number of readings in a ranking.
        shown: Maximum number of readings in a ranking's summary.
        delay: How long to wait for late data after a window ends before publishing it.
        keep: Retention period during which readings can be queried.
        wall_clock: Use processing time instead of each record's `arrival_ts`, and publish a
            ranking on every slide even when the source is idle.
        echo: Print the summary of the latest ranking after every micro-batch.
        start_point: Starting position for the first run. Defaults to all available data.
        long_seq: Whether the records come from a `RecordSource` with `long_seq` enabled.
    """

    threshold: int = THRESHOLD
    windows: SlidingWindows = HEAT_WINDOWS
    places: int = TOP_N
    shown: int = TOP_N_SHOWN
    delay: timedelta = timedelta(0)
    keep: timedelta = RETENTION
    wall_clock: bool = False
    echo: bool = False
    start_point: StartPoint | None = None
    long_seq: bool = False

    def __post_init__(self):
        spark, folder = self.spark, self.folder
        records_schema = with_seq_type(RECORDS_SCHEMA, self.long_seq)
        readings_schema = with_seq_type(READINGS_SCHEMA, self.long_seq)
        self._writing = threading.Lock()
        self._clock = StreamClock(spark, folder)
        self._kept_time = RetentionMarker(spark, folder)
        self._positions = ReadPositions(spark, folder, self.app_name, self.long_seq)
        self._board = Leaderboard(
            spark, folder, self.windows, self.places, readings_schema, self.shown
        )
        self._quarantine = BatchLog(
            spark, f"{folder}/quarantine", f"{records_schema}, reason string"
        )
        self._recent = BatchLog(
            spark, f"{folder}/recent", readings_schema, SINGLE_BUCKET
        )
        self._heartbeat = KeyedTable(
            spark,
            f"{folder}/heartbeat",
            f"batch_end timestamp, {readings_schema}",
            key=["batch_end"],
            prefer=ARRIVAL_ORDER,
            bucket=time_bucket_sql("batch_end", 6 * HOUR),
        )

    def finish(self) -> None:
        """Publish the windows that are still open, after the stream has ended or been stopped.

        They are written under the next micro-batch ID. If the monitor restarts, that micro-batch
        overwrites the partial results, and the windows are published again once complete.
        """
        # Take the lock, because stopping a query does not wait for the interrupted micro-batch.
        with self._writing, job_settings(self.spark):
            if batch_times := self._clock.last():
                open_rankings = self._board.rank(
                    batch_times.now - to_micros(self.delay)
                )
                self._board.publish(open_rankings, batch_times.batch_id + 1)

    def read(self) -> DataFrame:
        """Read the ranking of every published window."""
        return self._board.read()

    def headlines(self, newest_hours: bool = False) -> DataFrame:
        """Read the top rows per published window. `newest_hours` reads only the latest bucket."""
        columns = (
            *WINDOW_COLUMNS,
            "rank",
            "sensor_id",
            "temperature",
            "status",
            "has_more",
        )
        return self._board.read_shown(newest_hours).select(*columns)

    def heartbeat(self) -> DataFrame:
        """Read the first hot reading of each batch interval."""
        return self._heartbeat.read()

    def quarantine(self) -> DataFrame:
        """Read the invalid records, each with its `reason`."""
        return self._quarantine.read().drop("batch_id")

    def positions(self) -> DataFrame:
        """Read the last processed position per shard, in the format `StartPoint` accepts."""
        return self._positions.read()

    def recent(self) -> DataFrame:
        """Read valid readings from the last `keep`. Raise if that exceeds the stored retention."""
        self._kept_time.check(self.keep)
        batch_times = self._clock.last()
        is_recent = self._is_recent(batch_times.now if batch_times else START_OF_TIME)
        return self._recent.read().filter(is_recent).drop("batch_id")

    def sql(self, statement: str) -> DataFrame:
        """Register snapshots of the monitor's tables as temp views and run a SQL statement."""
        views = {
            RECENT_VIEW: self.recent(),
            "rankings": self.read(),
            "headlines": self.headlines(),
            "heartbeat": self.heartbeat(),
            "quarantine": self.quarantine(),
            "positions": self.positions(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        self._kept_time.declare(self.keep)
        if self.start_point is not None and self._clock.last() is None:
            self._positions.begin(self.start_point)
        stream = self._positions.unread(stream)
        if self.wall_clock:
            stream = with_processing_time(stream)
        return stream.select(*RECORD_COLUMNS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Scan the records twice: once for their timestamps and positions, once to decode them.

        Computing stream time first lets the second pass filter out non-hot readings outside the
        retention period. This is much cheaper than caching every record.
        """
        with self._writing, cached(compute_shard_bounds(batch)) as shard_bounds:
            batch_times = self._clock.measure(
                compute_time_range(shard_bounds, "first_ts", "last_ts"), batch_id
            )
            self._store_readings(batch, batch_times)
            run_concurrently(
                self.spark,
                lambda: self._publish(batch_times),
                lambda: self._positions.advance(
                    shard_bounds.filter(is_record()), batch_id
                ),
            )
            self._clock.record(batch_times)

    def _store_readings(self, batch: DataFrame, batch_times: BatchTimes) -> None:
        """Decode and write the retained records. Must complete before read positions advance."""
        batch_id = batch_times.batch_id
        is_recent = self._is_recent(batch_times.now)
        records_to_decode = batch.filter(is_record()).filter(
            is_recent | is_hot_or_invalid(self.threshold)
        )

        def filter_recent(readings: DataFrame) -> DataFrame:
            return readings.filter(is_recent)

        with cached(decode_records(records_to_decode, "keep"), eager=True) as decoded:
            hot_readings = filter_hot_readings(decoded, self.threshold)
            slide = self.windows.slide
            run_concurrently(
                self.spark,
                lambda: self._board.enter(hot_readings, batch_id),
                lambda: self._heartbeat.upsert(
                    first_per_batch(hot_readings, slide), batch_id
                ),
                lambda: self._recent.write(
                    filter_recent(decoded.filter("reason IS NULL")),
                    batch_id,
                    filter_recent,
                ),
                lambda: self._quarantine.write(
                    decoded.filter("reason IS NOT NULL"), batch_id
                ),
            )

    def _publish(self, batch_times: BatchTimes) -> None:
        """Publish newly completed windows and those updated by late data."""
        published_until = batch_times.before - to_micros(self.delay)
        rankings = self._board.rank(
            published_until, batch_times.now - to_micros(self.delay)
        )
        if batch_times.earliest < published_until:
            rankings = rankings.unionByName(
                self._board.revise(batch_times.batch_id, published_until)
            )
        self._board.publish(rankings, batch_times.batch_id)
        if self.echo:
            latest_summaries = self.headlines(newest_hours=True).orderBy(
                desc("window_end"), "rank"
            )
            latest_summaries.limit(self.shown).show()

    def _is_recent(self, now: int) -> Column:
        since, _ = get_retention_bounds(now, self.keep, self.windows.slide)
        return col("arrival_ts") >= timestamp_literal(since)
