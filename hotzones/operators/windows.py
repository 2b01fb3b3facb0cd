"""Sliding time windows with pane-based pre-aggregation.

A pane is the longest interval that never crosses a window boundary. Operators aggregate by pane
first and explode only the aggregates into overlapping windows, so input rows are never replicated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from hotzones.defaults import BATCH_INTERVAL, WINDOW_LENGTH
from hotzones.functions.clock import floor_time, interval_end, to_micros, add_duration

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"
WINDOW_COLUMNS = ("window_start", "window_end")


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned, half-open windows of a fixed `length` that start every `slide`."""

    length: timedelta
    slide: timedelta

    def __post_init__(self):
        if not timedelta(0) < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane_length(self) -> timedelta:
        """The pane duration: the greatest common divisor of `length` and `slide`."""
        return timedelta(
            microseconds=math.gcd(to_micros(self.length), to_micros(self.slide))
        )

    def pane(self, ts: Column | str) -> Column:
        """Return the start of the pane containing `ts`."""
        return floor_time(ts, self.pane_length)

    def panes(self, window_start: Column | str) -> Column:
        """Return an array of the pane start times in a window."""
        num_panes = self.length // self.pane_length
        return array(
            *[
                add_duration(window_start, i * self.pane_length)
                for i in range(num_panes)
            ]
        )

    def first_end(self, ts: Column | str) -> Column:
        """Return the end of the earliest window containing `ts`."""
        return add_duration(
            interval_end(add_duration(ts, -self.length), self.slide), self.length
        )

    def spread(self, df: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
        """Explode each row into every window containing its timestamp, prepending the bounds.

        This produces the same rows as `F.window`, which plans and compiles one projection per
        overlapping window in every micro-batch. A single generator is faster.
        """
        length = to_micros(self.length)
        slide = to_micros(self.slide)
        start_expr = (
            f"unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {slide}) - _back"
        )
        return (
            df.selectExpr(
                f"explode(sequence(0L, {length - 1}L, {slide}L)) AS _back", "*"
            )
            .selectExpr(
                f"timestamp_micros({start_expr}) AS window_start",
                f"timestamp_micros({start_expr} + {length}) AS window_end",
                "* EXCEPT (_back)",
            )
            .filter(f"{ts_col} < window_end")
        )


HEAT_WINDOWS = SlidingWindows(length=WINDOW_LENGTH, slide=BATCH_INTERVAL)


def compute_time_range(
    df: DataFrame, ts_col: str, end_ts_col: str | None = None
) -> tuple[int, int] | None:
    """Return the min and max timestamps in epoch microseconds, or None if `df` is empty.

    For rows that represent intervals, `ts_col` is the start column and `end_ts_col` the end column.
    """
    bounds = df.selectExpr(
        f"unix_micros(min({ts_col}))", f"unix_micros(max({end_ts_col or ts_col}))"
    )
    [(min_micros, max_micros)] = bounds.collect()
    return None if min_micros is None else (min_micros, max_micros)
