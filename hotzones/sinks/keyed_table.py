"""Upserts and running aggregates on plain Parquet, for clusters without a table format."""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from hotzones.sinks.batch_log import BatchLog

SINGLE_BUCKET = "0"


class KeyedTable:
    """A merge-on-read table with one row per key; each micro-batch writes only its changed rows.

    Rows are deduplicated by key, keeping the first in `prefer` order and breaking ties by latest
    batch. A key has at most two rows per micro-batch, so hot keys cannot cause skew. The `bucket`
    expression (see `BatchLog`) must be determined by the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        prefer: Sequence[Column | str] = (),
        bucket: str = SINGLE_BUCKET,
    ):
        self._log = BatchLog(spark, path, f"{schema}, deleted boolean", bucket)
        self._key = list(key)
        self._precedence = [*prefer, desc("batch_id"), "deleted"]
        self.columns = self._log.columns[:-1]

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have at most one row per key.

        Existing rows listed in `replacing` are deleted, unless their key is also in `df`.
        """
        changes_df = df.selectExpr(*self.columns, "false AS deleted")
        if replacing is not None and not self.is_new(batch_id):
            changes_df = changes_df.union(
                replacing.selectExpr(*self.columns, "true AS deleted")
            )
        self._log.write(changes_df, batch_id, retain=self._winners)

    def is_new(self, batch_id: int) -> bool:
        """Return True if nothing was written before the given micro-batch."""
        return not self._log.batches(before=batch_id)

    def read(
        self, before: int | None = None, buckets: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one `before` a micro-batch, optionally from `buckets`."""
        log_df = self._log.read(before, buckets)
        snapshot_df = (
            self._winners(log_df) if len(self._log.batches(before)) > 1 else log_df
        )
        return snapshot_df.filter("NOT deleted").selectExpr(*self.columns)

    def buckets(self) -> set[int]:
        """Return the non-empty buckets."""
        return self._log.buckets()

    def _winners(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(*self._precedence)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") == 1)
            .drop("_place")
        )


class AggregateTable:
    """A table of partial aggregates, merged by an associative and commutative `combine`.

    A micro-batch only appends its own aggregates and reads nothing, however late its rows are. They
    are merged with the existing ones on read, and permanently when their bucket is next compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        bucket: str,
    ):
        self._log = BatchLog(spark, path, schema, bucket)
        self._combine = combine

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's aggregates. A replay replaces those of the earlier attempt."""

        def compact(existing_df: DataFrame) -> DataFrame:
            return self._combine(existing_df).withColumn("batch_id", lit(batch_id - 1))

        self._log.write(df, batch_id, retain=compact)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the merged aggregates, optionally as they were `before` a micro-batch."""
        return self._combine(self._log.read(before))
