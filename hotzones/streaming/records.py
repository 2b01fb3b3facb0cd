"""Streaming jobs that process raw records without decoding their payloads."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hotzones.operators.heavy_keys import (
    KEY_COUNTS_SCHEMA,
    count_keys,
    find_heavy_hitters,
    merge_key_counts,
)
from hotzones.operators.shards import first_deliveries, build_seq_range_filter
from hotzones.runtime import cached
from hotzones.schemas import RECORD_COLUMNS, RECORDS_SCHEMA
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import KeyedTable
from hotzones.streaming.job import MicroBatchJob

_DEDUP_KEYS = ["seq", "shard_id"]
_DELIVERIES_SCHEMA = "seq bigint, shard_id string, arrival_ts timestamp"


@dataclass
class DeduplicationJob(MicroBatchJob):
    """Deduplicates records, keeping the earliest delivery however far apart the duplicates are.

    `dropDuplicates` would hold every key in the state store indefinitely and keep whichever
    delivery it processed first. This job uses the output table as its state instead: a delivery is
    written only if the table has no row for that record with the same or an earlier arrival time.

    In the rare case that the stored row is later, the delivery is also written to a small
    corrections table. Readers use it to exclude superseded rows without shuffling the records.
    """

    def __post_init__(self):
        spark, folder = self.spark, self.folder
        self._records = BatchLog(
            spark, f"{folder}/records", f"{RECORDS_SCHEMA}, corrects boolean"
        )
        self._corrections = BatchLog(spark, f"{folder}/corrections", _DELIVERIES_SCHEMA)

    def read(self) -> DataFrame:
        """Read the deduplicated records with their payloads."""
        # A micro-batch becomes visible once its corrections are written; the first one has none.
        next_batch_id = max(1, self._corrections.batches().stop)
        records = self._records.read(next_batch_id)
        corrections = self._corrections.read(next_batch_id)
        is_superseded = [
            *[records[name] == corrections[name] for name in _DEDUP_KEYS],
            records.arrival_ts > corrections.arrival_ts,
        ]
        return records.join(corrections, is_superseded, "left_anti").select(
            *RECORD_COLUMNS
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*RECORD_COLUMNS)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        deduped_batch = first_deliveries(batch)
        if batch_id == 0:
            self._records.write(
                deduped_batch.withColumn("corrects", lit(False)), batch_id
            )
            return
        with cached(deduped_batch):
            records_to_write = (
                deduped_batch.join(
                    self._known_near(deduped_batch, batch_id), _DEDUP_KEYS, "left"
                )
                .filter("known_ts IS NULL OR arrival_ts < known_ts")
                .withColumn("corrects", col("known_ts").isNotNull())
            )
            self._records.write(records_to_write, batch_id)
        self._corrections.write(
            self._records.read_batch(batch_id).filter("corrects"), batch_id
        )

    def _known_near(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the earliest arrival (`known_ts`) per stored record in the batch's `seq` ranges.

        Records are stored sorted by `seq`, so the scan skips pages outside those ranges.
        """
        existing_records = self._records.read(before=batch_id).filter(
            build_seq_range_filter(batch)
        )
        return existing_records.groupBy(*_DEDUP_KEYS).agg(
            F.min("arrival_ts").alias("known_ts")
        )


@dataclass
class HeavyHittersJob(MicroBatchJob):
    """Tracks partition keys that account for at least `share` of all records, in constant space.

    Counts are underestimated by at most `error` times the number of records. There are no false
    negatives, and no key below `share - error` is reported.
    """

    share: float = 0.01
    error: float = 0.001

    def __post_init__(self):
        if not 0 < self.error < self.share:
            raise ValueError("the error must be positive and smaller than the share")
        self._counters = math.ceil(1 / self.error)
        self._summary = KeyedTable(
            self.spark,
            f"{self.folder}/summary",
            KEY_COUNTS_SCHEMA,
            ["partition_key", "is_total"],
        )

    def read(self) -> DataFrame:
        """Read the heavy hitters with their estimated `records` and the exact `total_records`."""
        return find_heavy_hitters(self._summary.read(), self.share, self._counters)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("partition_key")

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        previous_counts = self._summary.read(before=batch_id)
        merged_counts = merge_key_counts(
            count_keys(batch).unionByName(previous_counts), self._counters
        )
        self._summary.upsert(merged_counts, batch_id, replacing=previous_counts)
