"""Streaming sessionization of sensor readings into hot episodes and silences.

Spark's session windows emit a session only after the watermark closes it, and drop later rows.
These jobs also expose open spans, and allow late readings to extend or merge stored ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from hotzones.defaults import THRESHOLD
from hotzones.functions.clock import HOUR, time_bucket_sql
from hotzones.operators import spans
from hotzones.operators.readings import filter_hot_readings, drop_null_sensor_ids
from hotzones.sinks.keyed_table import AggregateTable
from hotzones.streaming.job import MicroBatchJob


@dataclass
class _SpanJob(MicroBatchJob):
    """Incrementally maintains the result of `spans.find_spans`."""

    gap: timedelta
    threshold: int = THRESHOLD

    def __post_init__(self):
        merge_spans = partial(spans.join_spans, gap=self.gap)
        bucket_expr = time_bucket_sql("first_ts", HOUR)
        self._spans = AggregateTable(
            self.spark,
            f"{self.folder}/spans",
            spans.SPANS_SCHEMA,
            merge_spans,
            bucket_expr,
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sensor_id", "arrival_ts", "temperature")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._spans.merge(spans.find_spans(batch, self.gap, self.threshold), batch_id)


@dataclass
class HotEpisodesJob(_SpanJob):
    """Groups each sensor's hot readings into episodes separated by more than `gap`."""

    gap: timedelta = spans.EPISODE_GAP

    def read(self) -> DataFrame:
        """Read all episodes, including open ones."""
        episodes = self._spans.read().withColumnRenamed("readings", "hot_readings")
        return episodes.drop("last_hot_ts")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return super()._prepare(
            drop_null_sensor_ids(filter_hot_readings(stream, self.threshold))
        )


@dataclass
class SensorSilencesJob(_SpanJob):
    """Reports every period longer than `gap` in which a sensor sent no readings, hot or not."""

    gap: timedelta = spans.SILENCE_GAP

    def read(self) -> DataFrame:
        """Read the silences computed by `spans.find_silences_between_spans`."""
        return spans.find_silences_between_spans(self._spans.read(), self.gap)
