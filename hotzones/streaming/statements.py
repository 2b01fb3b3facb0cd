"""Run user-supplied SQL on a stream's hot readings, per micro-batch or per sliding window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, inline, struct

from hotzones.defaults import HOT_VIEW, THRESHOLD
from hotzones.functions.clock import MINUTE, time_bucket_sql
from hotzones.operators.lookup import LookupTable
from hotzones.operators.readings import filter_hot_readings
from hotzones.operators.windows import (
    HEAT_WINDOWS,
    WINDOW_SCHEMA,
    WINDOW_COLUMNS,
    SlidingWindows,
)
from hotzones.schemas import READING_COLUMNS, READINGS_SCHEMA
from hotzones.sinks.batch_log import BatchLog
from hotzones.sources.tables import create_local_df
from hotzones.streaming.job import MicroBatchJob


@dataclass
class _StatementJob(MicroBatchJob):
    """Runs `statement` on `view`. The SQL is analyzed up front to fail before the stream starts."""

    statement: str
    threshold: int = THRESHOLD
    view: str = HOT_VIEW

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return filter_hot_readings(stream, self.threshold).select(*READING_COLUMNS)


@dataclass
class BatchQueryJob(_StatementJob):
    """Runs a statement on a temp view of each micro-batch's hot readings and stores the result."""

    def __post_init__(self):
        schema = self._run(
            create_local_df(self.spark, [], READINGS_SCHEMA)
        ).schema.toNullable()
        self._results = BatchLog(self.spark, f"{self.folder}/results", schema)

    def read(self) -> DataFrame:
        """Read the results of all micro-batches, each row with its `batch_id`."""
        return self._results.read()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._results.write(self._run(batch), batch_id)

    def _run(self, readings: DataFrame) -> DataFrame:
        readings.createOrReplaceTempView(self.view)
        return readings.sparkSession.sql(self.statement)


@dataclass
class WindowQueryJob(_StatementJob):
    """Maintains the result of a SQL statement for every sliding window of hot readings.

    Write the statement as if the view held a single window, with `window_start` and `window_end` as
    its first columns: `ORDER BY temperature DESC LIMIT 5` returns five rows per window. The window
    columns are prepended to results that lack `window_start`. The statement runs as one lateral
    subquery over all windows affected by a micro-batch, so late readings are included. Statements
    that Spark cannot run as a lateral subquery are rejected.
    """

    windows: SlidingWindows = HEAT_WINDOWS

    def __post_init__(self):
        spark, folder = self.spark, self.folder
        empty_df = create_local_df(spark, [], f"{WINDOW_SCHEMA}, {READINGS_SCHEMA}")
        try:
            schema = self._run(
                create_local_df(spark, [], WINDOW_SCHEMA), empty_df
            ).schema.toNullable()
        except AnalysisException as error:
            raise ValueError(
                f"the statement cannot be run on each window: {error}"
            ) from error
        bucket = time_bucket_sql("arrival_ts", max(10 * MINUTE, self.windows.length))
        self._readings = BatchLog(
            spark, f"{folder}/hot_readings", READINGS_SCHEMA, bucket
        )
        self._answers = BatchLog(spark, f"{folder}/answers", schema)
        self._answered = BatchLog(spark, f"{folder}/answered", "window_start timestamp")

    def read(self) -> DataFrame:
        """Read the latest result for every window; a result may have any number of rows."""
        max_batch_id = F.max("batch_id").alias("batch_id")
        latest_batches = self._answered.read().groupBy("window_start").agg(max_batch_id)
        results = self._answers.read().join(
            latest_batches, latest_batches.columns, "left_semi"
        )
        return results.select(*self._answers.columns)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._readings.write(batch, batch_id)
        pane = self.windows.pane("arrival_ts").alias("pane")
        batch_panes = self._readings.read_batch(batch_id).select(pane)
        candidates = self._readings.read(
            buckets=self._readings.touched(batch_id, margin=1)
        )
        with LookupTable(self._touched_windows(batch_panes), "pane") as lookup:
            windows = lookup.table.select(inline("windows")).distinct()
            joined = lookup.attach_to(
                candidates.select(pane, *READING_COLUMNS), spread_by=["seq"]
            )
            results = self._run(
                windows, joined.select(inline("windows"), *READING_COLUMNS)
            )
            self._answers.write(results, batch_id)
            # Log the recomputed windows so that an empty result still supersedes the previous one.
            self._answered.write(windows, batch_id)

    def _run(self, windows: DataFrame, windowed_readings: DataFrame) -> DataFrame:
        windows.createOrReplaceTempView(f"{self.view}_windows")
        windowed_readings.createOrReplaceTempView(f"{self.view}_members")
        results = windowed_readings.sparkSession.sql(f"""
            SELECT * FROM {self.view}_windows each_window, LATERAL (
                WITH {self.view} AS (
                    SELECT * FROM {self.view}_members WHERE window_start = each_window.window_start
                )
                SELECT * FROM ({self.statement.strip().rstrip(";")}
                )
            ) answer""")
        result_cols = results.columns[len(WINDOW_COLUMNS) :]
        missing_cols = [
            f"each_window.{name}" for name in WINDOW_COLUMNS if name not in result_cols
        ]
        return results.select(
            *([] if "window_start" in result_cols else missing_cols), "answer.*"
        )

    def _touched_windows(self, panes: DataFrame) -> DataFrame:
        """Find the windows that contain the given panes, grouped by each `pane` they cover."""
        affected = (
            self.windows.spread(panes.distinct(), "pane")
            .select(*WINDOW_COLUMNS)
            .distinct()
        )
        return (
            affected.withColumn("pane", explode(self.windows.panes("window_start")))
            .groupBy("pane")
            .agg(collect_list(struct(*WINDOW_COLUMNS)).alias("windows"))
        )
