"""Stored tables replayed as streams, for backfills and for testing a job on historical data.

Tables are always read in place; nothing is copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, percentile_approx

from hotzones import files
from hotzones.runtime import get_parallelism
from hotzones.schemas import DELIVERY_ORDER, TABLE_SCHEMAS
from hotzones.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    RECURSIVE_LOOKUP_OPTIONS,
    read_table,
    table_path,
)

# A micro-batch of this many files per core keeps the cluster busy, regardless of table size.
_FILES_PER_CORE = 16


def files_per_batch(spark: SparkSession, file_count: int, min_batches: int = 1) -> int:
    """Size micro-batches to the cluster, capped so that `file_count` files yield `min_batches`."""
    return max(
        1, min(_FILES_PER_CORE * get_parallelism(spark), file_count // min_batches)
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, min_batches: int = 1
) -> DataFrame:
    """Stream a table file by file, with no ordering guarantee."""
    path = table_path(folder, name)
    if files.is_file(spark, path):
        # The file stream source requires a directory or a glob, so match a single file by glob.
        parent, _, file_name = path.rpartition("/")
        path = f"{files.escape_glob(parent)}/{{{file_name}}}"
        file_count = 1
    else:
        file_count = files.count_input_files(read_table(spark, folder, name))
    reader = (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .format("parquet")
        .options(**UNLIMITED_FILE_AGE_OPTIONS)
    )
    return reader.load(
        path, maxFilesPerTrigger=files_per_batch(spark, file_count, min_batches)
    )


class TableSplits(NamedTuple):
    """A table, its sort columns (`order`), and the boundary values that start a split (`cuts`)."""

    table: DataFrame
    order: list[Column]
    cuts: list[tuple]


def split_by_stored_order(df: DataFrame, num_splits: int) -> TableSplits:
    """Split a table into `num_splits` equal row ranges, ordered by file path and row index.

    The same rows in the same order produce the same splits, regardless of file layout.
    """
    path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    row_counts = df.groupBy(path.alias("path")).agg(count("*").alias("size"))
    # These unpartitioned windows process only one row per file.
    file_offsets = row_counts.withColumns(
        {
            "first": F.sum("size").over(Window.orderBy("path")) - col("size"),
            "total": F.sum("size").over(Window.partitionBy()),
        }
    )
    boundaries_df = (
        file_offsets.withColumn("part", explode(lit(list(range(num_splits)))))
        .selectExpr("*", f"part * total div {num_splits} - first AS row")
        .filter("part > 0 AND row >= 0 AND row < size")
    )
    boundaries = sorted(boundaries_df.select("part", "path", "row").collect())
    return TableSplits(df, [path, row_index], [boundary[1:] for boundary in boundaries])


def with_delivery_order(df: DataFrame) -> DataFrame:
    """Add the `schemas.DELIVERY_ORDER` columns, which sort rows as `split_by_stored_order` does."""
    return df.withColumns({name: col(f"_metadata.{name}") for name in DELIVERY_ORDER})


def split_by_time(df: DataFrame, ts_col: str, num_splits: int) -> TableSplits:
    """Split a table into time ranges with similar row counts. Equal timestamps share a split."""
    quantiles = percentile_approx(
        ts_col, [i / num_splits for i in range(1, num_splits + 1)]
    )
    [timestamps] = df.agg(quantiles).toArrow().column(0).to_pylist()
    return TableSplits(df, [col(ts_col)], [(ts,) for ts in (timestamps or [])[:-1]])


class ReplayStream:
    """A stream that replays a stored table on demand, one split at a time.

    Only split IDs are written to `folder` and tracked by the checkpoint. Each micro-batch fetches
    the rows for the split ID that it reads.
    """

    def __init__(self, splits: TableSplits, folder: str):
        self._parts = splits
        self._folder = folder
        reader = splits.table.sparkSession.readStream.options(
            **RECURSIVE_LOOKUP_OPTIONS
        )
        self._numbers = reader.schema("_part int").csv(
            f"{files.escape_glob(folder)}/part-*"
        )
        self.stream = self._stream(splits.table)

    def deliver(self) -> Iterator[int]:
        """Publish the next split to the stream on each iteration and yield its ID."""
        for split_id in range(len(self._parts.cuts) + 1):
            files.write_text(
                self.stream.sparkSession,
                f"{self._folder}/part-{split_id}",
                str(split_id),
            )
            yield split_id

    def stream_of(self, split_id: int) -> DataFrame:
        """Return the `stream` for a run that processes one split, skipping other splits' files."""
        df, (leading_col, *_), boundaries = self._parts
        if split_id > 0:
            df = df.filter(leading_col >= boundaries[split_id - 1][0])
        if split_id < len(boundaries):
            df = df.filter(leading_col <= boundaries[split_id][0])
        return self._stream(df)

    def _stream(self, df: DataFrame) -> DataFrame:
        _, sort_cols, boundaries = self._parts
        split_id = sum(
            (
                _is_at_or_after(sort_cols, boundary).cast("int")
                for boundary in boundaries
            ),
            lit(0),
        )
        # There is one ID per split, so the broadcast size does not grow with the table.
        requested_splits = broadcast(self._numbers)
        return (
            df.withColumn("_part", split_id)
            .join(requested_splits, "_part")
            .drop("_part")
        )


def _is_at_or_after(sort_cols: list[Column], boundary: tuple) -> Column:
    (column, *columns), (value, *values) = sort_cols, boundary
    if not columns:
        return column >= value
    return (column > value) | ((column == value) & _is_at_or_after(columns, values))
