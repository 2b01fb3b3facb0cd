"""Streaming top-N ranking of the hottest readings per sliding window.

Spark cannot rank a stream, and collecting each open window's readings in the state store would
route all data through about ten tasks. Instead, each micro-batch is pruned in parallel to the few
readings per pane that can still reach the top N. Those candidates are stored and used to rank the
windows. This bounds the state to a few rows per pane and micro-batch, regardless of input volume.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, timestamp_micros, when

from hotzones.defaults import TOP_N, THRESHOLD
from hotzones.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_literal,
    to_micros,
    add_duration,
    time_bucket_sql,
)
from hotzones.operators.ranking import rank_candidates, select_window_candidates
from hotzones.operators.readings import filter_hot_readings
from hotzones.operators.windows import (
    HEAT_WINDOWS,
    WINDOW_SCHEMA,
    WINDOW_COLUMNS,
    SlidingWindows,
    compute_time_range,
)
from hotzones.runtime import cached, run_concurrently
from hotzones.schemas import DELIVERY_ORDER, READING_COLUMNS, READINGS_SCHEMA
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import KeyedTable
from hotzones.streaming.clock import (
    END_OF_TIME,
    START_OF_TIME,
    StreamClock,
    BatchTimes,
    find_valid_time_range,
    with_prior_stream_time,
)
from hotzones.streaming.job import MicroBatchJob


class Leaderboard:
    """Stores top-N candidates and published rankings. Times are in epoch microseconds.

    The top `shown` rows of each ranking are stored in separate files, in the odd buckets, so a
    single write produces both the rankings and their summaries. `cutoff` names an extra column of
    the input readings, as in `ranking.select_window_candidates`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: SlidingWindows,
        places: int,
        schema: str = READINGS_SCHEMA,
        shown: int = 0,
        cutoff: str | None = None,
    ):
        self._windows = windows
        self._places = places
        self._shown = shown
        self._cutoff = cutoff
        # Ensure that a window spans at most two adjacent buckets.
        self._bucket_length = max(HOUR, windows.length)
        candidate_schema = f"{schema}, {cutoff} timestamp" if cutoff else schema
        self._candidates = BatchLog(
            spark,
            f"{folder}/candidates",
            candidate_schema,
            time_bucket_sql("arrival_ts", self._bucket_length),
        )
        self._rankings = KeyedTable(
            spark,
            f"{folder}/rankings",
            f"{WINDOW_SCHEMA}, rank int, {schema}, has_more boolean",
            key=["window_start", "rank"],
            bucket=f"2 * ({time_bucket_sql('window_start', 6 * HOUR)}) + int(rank <= {shown})",
        )

    def enter(
        self, readings: DataFrame, batch_id: int, final_until: int = START_OF_TIME
    ) -> None:
        """Store a micro-batch's candidates, eventually pruning those that cannot reach the top N.

        If `final_until` is given, candidates whose windows all end by then are also pruned.
        """

        def select_candidates(df: DataFrame) -> DataFrame:
            open_window_rows = df.filter(self._in_window_after(final_until))
            return select_window_candidates(
                open_window_rows, self._windows, self._places, self._cutoff
            )

        expired_buckets = []
        if final_until > START_OF_TIME:
            active_buckets = self._buckets_for(final_until, END_OF_TIME)
            expired_buckets = [
                b
                for b in self._candidates.buckets(before=batch_id)
                if b not in active_buckets
            ]
        self._candidates.write(
            select_candidates(readings),
            batch_id,
            select_candidates,
            rewrite=expired_buckets,
        )

    def newest_entry(self) -> int | None:
        """Return the latest candidate's arrival time, or None if there are no candidates."""
        last_bucket = sorted(self._candidates.buckets())[-1:]
        time_range = compute_time_range(
            self._candidates.read(buckets=last_bucket), "arrival_ts"
        )
        return time_range and time_range[1]

    def rank(self, after: int, until: int = END_OF_TIME) -> DataFrame:
        """Rank the windows that end in (`after`, `until`]."""
        candidates = self._candidates.read(buckets=self._buckets_for(after, until))
        ranked = self._ranked(candidates.filter(self._in_window_after(after)))
        return ranked.filter(~self._ends_by(after) & self._ends_by(until))

    def revise(self, batch_id: int, until: int = END_OF_TIME) -> DataFrame:
        """Re-rank the windows ending by `until` whose top N changed in this micro-batch.

        Only windows containing the batch's candidates are ranked, using the surrounding buckets.
        """
        affected_windows = self._windows.spread(
            self._candidates.read_batch(batch_id).select("arrival_ts")
        )
        candidates = self._candidates.read(
            buckets=self._candidates.touched(batch_id, margin=1)
        )
        return (
            self._ranked(candidates)
            .join(
                affected_windows.filter(self._ends_by(until)),
                "window_start",
                "left_semi",
            )
            .selectExpr(
                "*", "max(batch_id) OVER (PARTITION BY window_start) AS changed_in"
            )
            .filter(f"changed_in = {batch_id}")
            .drop("changed_in")
        )

    def publish(self, rankings: DataFrame, batch_id: int) -> None:
        """Upsert rankings, replacing earlier ones for the same windows."""
        self._rankings.upsert(rankings, batch_id)

    def read(self) -> DataFrame:
        """Read the published rankings, with one row per window and rank."""
        return self._rankings.read().drop("has_more")

    def read_shown(self, latest_bucket_only: bool = False) -> DataFrame:
        """Read the top `shown` rows per window, with `has_more` flagging truncated rankings."""
        buckets = sorted(bucket for bucket in self._rankings.buckets() if bucket % 2)
        return self._rankings.read(
            buckets=set(buckets[-1:] if latest_bucket_only else buckets)
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        has_more = (
            f"max(rank) OVER (PARTITION BY window_start) > {self._shown} AS has_more"
        )
        ranked = rank_candidates(candidates, self._windows, self._places, self._cutoff)
        return ranked.selectExpr("*", has_more)

    def _buckets_for(self, after: int, until: int) -> range:
        bucket_micros = to_micros(self._bucket_length)
        return range(
            (after - to_micros(self._windows.length)) // bucket_micros,
            until // bucket_micros + 1,
        )

    def _ends_by(self, ts_micros: int) -> Column:
        # Filter on `window_start`, the grouping key, so the predicate is pushed below the shuffle.
        return expr(
            f"unix_micros(window_start) <= {ts_micros - to_micros(self._windows.length)}"
        )

    def _in_window_after(self, ts_micros: int) -> Column:
        return col("arrival_ts") > timestamp_literal(
            ts_micros - to_micros(self._windows.length)
        )


@dataclass
class RevisedRankingsJob(MicroBatchJob):
    """Publishes a window's ranking on its first hot reading and updates it on every change."""

    threshold: int = THRESHOLD
    windows: SlidingWindows = HEAT_WINDOWS
    places: int = TOP_N

    def __post_init__(self):
        self._board = Leaderboard(self.spark, self.folder, self.windows, self.places)

    def read(self) -> DataFrame:
        """Read the current rankings."""
        return self._board.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_hot_readings(stream, self.threshold).select(*READING_COLUMNS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        leaderboard = self._board
        leaderboard.enter(batch, batch_id)
        leaderboard.publish(
            (
                leaderboard.revise(batch_id)
                if batch_id
                else leaderboard.rank(START_OF_TIME)
            ),
            batch_id,
        )


@dataclass
class FinalRankingsJob(MicroBatchJob):
    """Publishes each window's final ranking once, `delay` after its end, then evicts its state.

    Stream time is the maximum `arrival_ts` seen so far, across all readings. A hot reading that
    arrives after one of its windows has closed still counts in the open ones, and is also written
    to a side table. Readings that `clock.find_valid_time_range` finds more than `max_jump` ahead of
    the stream also go to that table, but count in no window and do not advance stream time.

    If the stream has the `schemas.DELIVERY_ORDER` columns, stream time advances per row, so
    lateness is independent of micro-batch boundaries. Otherwise it advances once per micro-batch.
    """

    delay: timedelta = MINUTE
    threshold: int = THRESHOLD
    windows: SlidingWindows = HEAT_WINDOWS
    places: int = TOP_N
    max_jump: timedelta = DAY

    def __post_init__(self):
        self._clock = StreamClock(self.spark, self.folder)
        self._board = Leaderboard(
            self.spark, self.folder, self.windows, self.places, cutoff="closed_until"
        )
        schema = f"{READINGS_SCHEMA}, closed_until timestamp, reason string"
        self._diverted = BatchLog(self.spark, f"{self.folder}/late", schema)

    def finish(self) -> None:
        """Permanently close all windows that contain a hot reading, after the stream has ended."""
        # Micro-batches write with even commit IDs, so they cannot overwrite this odd-numbered one.
        if (last_times := self._clock.last()) and last_times.batch_id % 2 == 0:
            if (latest_ts := self._board.newest_entry()) is not None:
                end_ts = latest_ts + to_micros(self.windows.length + self.delay)
                self._close(
                    self._clock.measure((end_ts, end_ts), last_times.batch_id + 1)
                )

    def read(self) -> DataFrame:
        """Read the rankings of the closed windows."""
        return self._board.read()

    def late_readings(self) -> DataFrame:
        """Read the hot readings in the side table, with a `reason` of `late` or `ahead`.

        A late reading is excluded from the windows that end at or before its `closed_until`.
        """
        return self._diverted.read().drop("batch_id")

    def missed(self) -> DataFrame:
        """Count the hot readings excluded from each window's ranking as `late` or `ahead`."""
        windowed_readings = self.windows.spread(self.late_readings())
        excluded_readings = windowed_readings.filter(
            "window_end <= closed_until OR reason = 'ahead'"
        )
        return excluded_readings.groupBy(*WINDOW_COLUMNS).agg(
            count("*").alias("missed_readings")
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        order_columns = DELIVERY_ORDER if _has_delivery_order(stream) else ()
        return stream.select(*READING_COLUMNS, *order_columns)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        commit_id = 2 * batch_id
        prior_time = self._clock.measure(None, commit_id).before
        batch_times = self._clock.measure(
            find_valid_time_range(batch, prior_time, self.max_jump), commit_id
        )
        watermark = prior_time - to_micros(self.delay)
        is_ahead = col("arrival_ts") > timestamp_literal(batch_times.now)
        reason = when(is_ahead, "ahead").otherwise("late")
        with cached(
            filter_hot_readings(self._with_cutoff(batch, batch_times), self.threshold),
            eager=True,
        ) as readings:
            is_late = col("closed_until").isNotNull()
            side_output = readings.filter(is_ahead | is_late).withColumn(
                "reason", reason
            )
            run_concurrently(
                self.spark,
                lambda: self._board.enter(
                    readings.filter(~is_ahead), commit_id, final_until=watermark
                ),
                lambda: self._diverted.write(side_output, commit_id),
            )
        self._close(batch_times)

    def _with_cutoff(self, batch: DataFrame, batch_times: BatchTimes) -> DataFrame:
        """Add `closed_until`: for late rows, the end of the last window closed before arrival."""
        if _has_delivery_order(batch):
            batch = with_prior_stream_time(batch, batch_times)
            prior_time = timestamp_micros("time_before")
        else:
            prior_time = timestamp_literal(batch_times.before)
        closed_until = add_duration(
            self.windows.first_end(add_duration(prior_time, -self.delay)),
            -self.windows.slide,
        )
        is_late = self.windows.first_end("arrival_ts") <= closed_until
        return batch.select(
            *READING_COLUMNS, when(is_late, closed_until).alias("closed_until")
        )

    def _close(self, batch_times: BatchTimes) -> None:
        delay = to_micros(self.delay)
        self._board.publish(
            self._board.rank(batch_times.before - delay, batch_times.now - delay),
            batch_times.batch_id,
        )
        self._clock.record(batch_times)


def _has_delivery_order(df: DataFrame) -> bool:
    return set(DELIVERY_ORDER) <= set(df.columns)
