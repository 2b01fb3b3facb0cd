"""Sharded record streams from any Structured Streaming connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from hotzones.functions.sequence import encode_sequence_key
from hotzones.schemas import RECORDS_SCHEMA, with_seq_type


@dataclass(frozen=True)
class RecordSource:
    """A source of raw records, with a mapping from connector columns to `schemas.RECORDS_SCHEMA`.

    Attributes:
        format: A file format, or the name of a connector on Spark's classpath.
        path: The directory or glob to watch; only for file formats. A glob over one directory per
            shard is listed again for every micro-batch, so new shards are discovered automatically.
        options: Connector options: endpoint, stream name, start position, rate limits.
            Files with glob characters in their paths need `tables.RECURSIVE_LOOKUP_OPTIONS`, and
            files with old modification times need `tables.UNLIMITED_FILE_AGE_OPTIONS`.
        columns: A SQL expression for each record column that the connector names differently.
        long_seq: Whether sequence numbers are decimal strings that may exceed 64 bits. If so, `seq`
            is the order-preserving key from `encode_sequence_key`, or null for non-numeric input.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    long_seq: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all shards as one stream."""
        reader = spark.readStream.format(self.format).options(**self.options)
        schema = with_seq_type(RECORDS_SCHEMA, self.long_seq)
        raw_df = reader.schema(schema).load(self.path) if self.path else reader.load()
        records = raw_df.select(
            [
                expr(self.columns.get(column.name, column.name))
                .cast(column.dataType)
                .alias(column.name)
                for column in StructType.fromDDL(schema)
            ]
        )
        return (
            records.withColumn("seq", encode_sequence_key(records.seq))
            if self.long_seq
            else records
        )


def split_stream_by_shard(records: DataFrame, num_streams: int) -> list[DataFrame]:
    """Hash-partition a stream by shard into `num_streams` streams, including future shards."""
    stream_index = pmod(xxhash64("shard_id"), num_streams)
    return [records.filter(stream_index == i) for i in range(num_streams)]


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams with the same columns, without deduplicating."""
    return reduce(lambda acc, stream: acc.unionByName(stream), streams)


def with_processing_time(records: DataFrame) -> DataFrame:
    """Set `arrival_ts` to the micro-batch's processing time, which advances even when idle.

    Spark triggers no micro-batch without input, so a heartbeat is added every second: a row with
    only `arrival_ts` set. A micro-batch's timestamp is part of its checkpoint, so it stays the same
    when the batch is replayed after a failure.
    """
    heartbeats = records.sparkSession.readStream.format("rate").load(
        rowsPerSecond=1, numPartitions=1
    )
    merged_df = records.unionByName(heartbeats.select(), allowMissingColumns=True)
    return merged_df.withColumn("arrival_ts", current_timestamp())


def is_record() -> Column:
    """Return a predicate that matches records but not heartbeats from `with_processing_time`."""
    return col("shard_id").isNotNull()
