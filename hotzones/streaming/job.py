"""Base classes and query lifecycle helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hotzones.defaults import BATCH_INTERVAL
from hotzones.functions.clock import to_interval_string
from hotzones.runtime import job_settings

# Pass to `StreamJob.start` to trigger a micro-batch as soon as input is available.
ZERO_TRIGGER_INTERVAL = timedelta(0)

# Keeps state on disk instead of the JVM heap, for jobs whose state grows with time or sensor count.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 0.02


@dataclass
class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in `root/app_name`.

    A job started under the same name resumes where the previous run stopped, in any process.
    Subclasses add their settings as fields.
    """

    spark: SparkSession
    root: str
    app_name: str

    # Job-specific Spark settings, applied on top of `runtime.SPARK_DEFAULTS`.
    _SPARK_DEFAULTS: ClassVar[dict[str, str]] = {}

    @property
    def folder(self) -> str:
        """The base directory for all of the job's output."""
        return f"{self.root.rstrip('/')}/{self.app_name}"

    def start(
        self, stream: DataFrame, trigger_interval: timedelta = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Run the query in the background on a processing-time trigger until it is stopped."""
        return self._start(stream, processingTime=to_interval_string(trigger_interval))

    def catch_up(self, stream: DataFrame) -> StreamingQuery:
        """Process all currently available data and return the terminated query."""
        # A file source takes its settings from the caller's session, not from the query's copy.
        with (
            job_settings(stream.sparkSession, self._SPARK_DEFAULTS),
            stopping(self._start(stream, availableNow=True)) as query,
        ):
            query.awaitTermination()
        return query

    def finish(self) -> None:
        """Flush pending output after the stream has ended. A no-op for most jobs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's main table. Works from any process, even while the job is running."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the query and its sink."""

    def _start(self, stream: DataFrame, **trigger_kwargs) -> StreamingQuery:
        spark = stream.sparkSession
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session's settings at startup.
        with job_settings(spark, self._SPARK_DEFAULTS):
            return writer.trigger(**trigger_kwargs).start()


class MicroBatchJob(StreamJob):
    """A job that writes its tables using `foreachBatch`.

    Spark cannot push filters or column pruning from a micro-batch down to the source, so both
    belong in `_prepare`. If `_prepare` aggregates, `_handle` receives only the updated groups.
    """

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows that `_handle` needs."""

    @abstractmethod
    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Implementations must be idempotent."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._handle)
        )


def with_optional_watermark(
    stream: DataFrame, ts_col: str, allowed_lateness: timedelta | None
) -> DataFrame:
    """Add a watermark so Spark can drop old state and late rows. None keeps all late rows."""
    return (
        stream
        if allowed_lateness is None
        else stream.withWatermark(ts_col, to_interval_string(allowed_lateness))
    )


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop a query gracefully on exit, once its current micro-batch completes.

    If the block raises, the query is stopped immediately. Both cases are safe, because an
    interrupted micro-batch is replayed on restart.
    """
    try:
        yield query
        if query.isActive:
            previous_batch_start = _last_batch_start(query)
            _wait_until(
                query,
                lambda: _is_idle(query)
                or _last_batch_start(query) > previous_batch_start,
            )
        elif error := query.exception():
            raise error
    finally:
        query.stop()


def await_next_batch(query: StreamingQuery) -> None:
    """Wait for a micro-batch started after this call to complete. The query must never be idle."""
    called_at = datetime.now(timezone.utc).timestamp()
    _wait_until(query, lambda: _last_batch_start(query) > called_at)


def await_drained(query: StreamingQuery) -> None:
    """Wait for a micro-batch with no rows from the first source. Call after `await_next_batch`."""
    _wait_until(query, lambda: not query.lastProgress.sources[0].numInputRows)


def _is_idle(query: StreamingQuery) -> bool:
    return not query.status["isTriggerActive"]


def _last_batch_start(query: StreamingQuery) -> float:
    """Return the last completed micro-batch's start time in epoch seconds, or 0 if none exists."""
    progress = query.lastProgress
    return datetime.fromisoformat(progress.timestamp).timestamp() if progress else 0


def _wait_until(query: StreamingQuery, condition: Callable[[], object]) -> None:
    """Poll until `condition` holds or the query terminates; raise its error if it failed."""
    while not condition() and not query.awaitTermination(_POLL_SECONDS):
        pass
