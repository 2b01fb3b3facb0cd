"""Ingest a stream whose sequence numbers overflow every integer type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hotzones.functions.clock import HOUR, time_bucket_sql
from hotzones.functions.sequence import encode_sequence_key, decode_sequence_key
from hotzones.runtime import cached, run_concurrently
from hotzones.schemas import DELIVERIES_SCHEMA
from hotzones.sinks.batch_log import BY_ARRIVAL, BatchLog
from hotzones.sinks.keyed_table import AggregateTable
from hotzones.streaming.job import MicroBatchJob
from hotzones.streaming.positions import ReadPositions

_PROGRESS_SCHEMA = (
    "shard_id string, batch_ts timestamp, seq string, landed bigint, rejected bigint"
)


@dataclass
class DeliveryLandingJob(MicroBatchJob):
    """Writes deliveries to a landing table and saves each shard's read position after every batch.

    Rows with a non-numeric `source_seq` are quarantined. They are stored in separate files, in the
    odd buckets, so a single write and a single pass over the stream produce both outputs.
    """

    def __post_init__(self):
        spark, folder = self.spark, self.folder
        bucket_expr = f"2 * ({BY_ARRIVAL}) + int(seq IS NULL)"
        self._rows = BatchLog(
            spark,
            f"{folder}/deliveries",
            f"{DELIVERIES_SCHEMA}, seq string",
            bucket_expr,
        )
        self._positions = ReadPositions(spark, folder, self.app_name, long_seq=True)
        self._progress = AggregateTable(
            spark,
            f"{folder}/progress",
            _PROGRESS_SCHEMA,
            _aggregate_by_batch,
            time_bucket_sql("batch_ts", HOUR),
        )

    def read(self) -> DataFrame:
        """Read the `position` and the `landed` and `rejected` row counts per shard and batch."""
        # Window partitions hold only one row per batch, regardless of the shard's volume.
        running_max_seq = F.max("seq").over(
            Window.partitionBy("shard_id").orderBy("batch_ts")
        )
        progress = self._progress.read().withColumn("reached", running_max_seq)
        position = decode_sequence_key(col("reached")).alias("position")
        return progress.select("shard_id", "batch_ts", position, "landed", "rejected")

    def landed(self) -> DataFrame:
        """Read the valid rows, where `seq` is `source_seq` encoded by `encode_sequence_key`."""
        return self._side(0)

    def quarantine(self) -> DataFrame:
        """Read the rows without a valid sequence number."""
        return self._side(1).drop("seq")

    def positions(self) -> DataFrame:
        """Read the latest positions, in the format `StartPoint` accepts."""
        return self._positions.read()

    def _side(self, parity: int) -> DataFrame:
        buckets = {bucket for bucket in self._rows.buckets() if bucket % 2 == parity}
        return self._rows.read(buckets=buckets).drop("batch_id")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("seq", encode_sequence_key(col("source_seq")))

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._rows.write(batch, batch_id)
        flagged_rows = self._rows.read_batch(batch_id).selectExpr(
            "*", "int(seq IS NOT NULL) AS landed", "int(seq IS NULL) AS rejected"
        )
        with cached(_aggregate_by_batch(flagged_rows), eager=True) as progress:
            max_seq_by_shard = progress.groupBy("shard_id").agg(
                F.max("seq").alias("seq")
            )
            run_concurrently(
                self.spark,
                lambda: self._progress.merge(progress, batch_id),
                lambda: self._positions.advance(max_seq_by_shard, batch_id),
            )


def _aggregate_by_batch(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("shard_id", "batch_ts").agg(
        F.max("seq").alias("seq"),
        *(F.sum(name).alias(name) for name in ("landed", "rejected")),
    )
