"""Jobs that append a stream to a table, exactly once, through Spark's file sink."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_seconds, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from hotzones.functions.clock import HOUR, floor_time
from hotzones.schemas import RECORDS_SCHEMA
from hotzones.streaming.job import StreamJob
from hotzones.streaming.positions import ReadPositions, StartPoint


@dataclass
class ArchiveJob(StreamJob):
    """Archives every row of a stream with the given `schema`, unchanged.

    If `period` is set, the table is partitioned by arrival period. Partition values are epoch
    seconds, so they are independent of the time zone.
    """

    schema: str
    period: timedelta | None = None

    def read(self) -> DataFrame:
        """Read all committed rows."""
        schema = f"{self.schema}, period bigint" if self.period else self.schema
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        partition_by = []
        if self.period:
            period = unix_seconds(floor_time("arrival_ts", self.period))
            stream = stream.withColumn("period", period)
            partition_by = ["period"]
        writer = stream.writeStream.format("parquet").partitionBy(partition_by)
        return writer.option("path", f"{self.folder}/table")


@dataclass
class LandingJob(ArchiveJob):
    """Lands raw records byte for byte, partitioned by arrival hour, for later replay."""

    schema: str = field(default=RECORDS_SCHEMA, init=False)
    period: timedelta = field(default=HOUR, init=False)

    def read(self) -> DataFrame:
        """Read the records with their `arrival_hour`; filtering on it prunes partitions."""
        landed_df = super().read()
        return landed_df.withColumn("arrival_hour", timestamp_seconds("period")).drop(
            "period"
        )


@dataclass
class ConsumerJob(ArchiveJob):
    """Archives raw records from a start position, tagging each with the start rule it matched."""

    schema: str = field(default=f"{RECORDS_SCHEMA}, started_from string", init=False)
    period: None = field(default=None, init=False)
    start_point: StartPoint = StartPoint()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        positions = ReadPositions(self.spark, self.folder, self.app_name)
        positions.begin(self.start_point)
        return super()._writer(positions.unread(stream))
