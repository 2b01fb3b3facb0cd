"""Helpers to materialize intermediate tables in shared storage and filter documents by ID."""

from __future__ import annotations

from itertools import count
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from hotzones.files import new_scratch_folder

MAX_BROADCAST_IDS = 1_000_000


def doc_id() -> Column:
    """Return the `doc_id` column cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def column_refs(df: DataFrame) -> list[Column]:
    """Return a reference to each column, quoted to allow special characters in its name."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


class ScratchDir:
    """A new folder under `spark.checkpoint.dir`. A `with` block removes it at its end.

    Storing a table cuts its lineage, and the rows outlive any executor.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = new_scratch_folder(spark, label)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write `df` to Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Store `df` in a directory that is not cleaned up, because the caller reads it lazily."""
    return ScratchDir(df.sparkSession, f"query-{label}").store(df)


def select_by_id(
    docs: DataFrame, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the documents whose `doc_id` is in a materialized table.

    The IDs are counted first, and a small set is broadcast to avoid shuffling the documents.
    """
    ids = ids.select("doc_id")
    lookup = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(lookup, "doc_id", how).select(*column_refs(docs))
