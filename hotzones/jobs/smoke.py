"""Minimal smoke test to verify that a cluster can run this library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def incremented_range(spark: SparkSession, start: int = 1, end: int = 100) -> DataFrame:
    """Add one to each integer from `start` (inclusive) to `end` (exclusive)."""
    return spark.range(start, end).select((col("id") + 1).alias("value"))
