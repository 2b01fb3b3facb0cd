"""A table that stores accepted and quarantined rows in a single write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter


class TableWithQuarantine:
    """Parquet partitioned by `outcome`: `quarantined` for rows with a `reason`, else `accepted`.

    Writing both partitions together means that the input is parsed once and that, on a stream,
    both are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, outcome string"
        self._partition_by = ["outcome", *partition_by]

    def write(self, df: DataFrame) -> None:
        """Create the table from a batch DataFrame."""
        self._routed(df).write.partitionBy(*self._partition_by).parquet(self._path)

    def appender(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once, through Spark's file sink."""
        writer = self._routed(df).writeStream.format("parquet")
        return writer.partitionBy(*self._partition_by).option("path", self._path)

    def accepted(self) -> DataFrame:
        """Read the valid rows."""
        return self._read("accepted").drop("reason")

    def quarantined(self) -> DataFrame:
        """Read the quarantined rows."""
        return self._read("quarantined")

    @staticmethod
    def _routed(df: DataFrame) -> DataFrame:
        outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
        return df.withColumn("outcome", outcome)

    def _read(self, outcome: str) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(self._path)
        return df.filter(col("outcome") == outcome).drop("outcome")
