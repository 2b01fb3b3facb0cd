"""Helpers for running NumPy and Arrow code on executors in size-bounded slices of rows."""

from __future__ import annotations

import typing
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotzones.llm import ragged

# Processing a slice uses about 40x its size in memory. Rows are never split, regardless of size.
SLICE_BYTES = 2**20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(), ragged.lengths_to_offsets(lengths)


def iter_slices(
    columns: Sequence[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield row slices with about `limit` bytes or list elements in the first column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_starts = ragged.lengths_to_offsets(
        length_fn(columns[0]).fill_null(0).to_numpy()
    )[:-1]
    boundaries = ragged.run_offsets(row_starts // limit)
    for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
        yield [column[start:end] for column in columns]


def rebatch_arrays(
    batches: Iterable[Sequence[np.ndarray]], rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches of equal-length arrays until they have at least `rows` rows.

    The last batch may be smaller.
    """
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch[0])
        if row_count >= rows:
            combined = [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, row_count = [], 0
            yield combined
    if row_count:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def sort_for_determinism(docs: DataFrame) -> DataFrame:
    """Sort within partitions, for steps whose shuffle keys depend on `rebatch_arrays` batching.

    This ensures a task retried after executor loss sends every row to the same partition as before.
    """
    return docs.sortWithinPartitions("doc_id", "text")


def with_computed_columns(
    rows: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to slices of `inputs`.

    `compute` must return one row per input row. `inputs` defaults to `text_or_empty()`. Only the
    input columns are transferred out of the JVM.
    """
    _prepare(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    # Spark infers the UDF type from these hints and only recognizes `typing.Iterator`.
    def evaluate(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch if isinstance(batch, tuple) else [batch]):
                yield _to_record_batch(
                    compute(*columns), arrow_schema
                ).to_struct_array()
            _release_memory()

    # Mark as nondeterministic so Spark doesn't inline the UDF into filters and evaluate it twice.
    udf = arrow_udf(evaluate, spark_schema).asNondeterministic()
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, udf(*(inputs or [text_or_empty()])))
    return rows.withColumns(
        {name: col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_slices(
    rows: DataFrame,
    transform: Callable[[Iterator[list[pa.Array]]], Iterable[Sequence]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `transform` to each partition, passed as column slices from `iter_slices`.

    `transform` may yield any number of output batches.
    """
    _prepare(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches):
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in iter_slices(batch.columns, limit)
        )
        for columns in transform(slices):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(evaluate, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `compute` to each group. The caller must bound the group sizes."""
    _prepare(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(group):
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(evaluate, schema)


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since other operators reuse the Python worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare(spark: SparkSession) -> None:
    """Limit the Arrow batch size and make a source checkout importable by local workers.

    The limit stays set because evaluation is lazy. An existing session value is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 * SLICE_BYTES)
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        return
    if not any(path.rstrip("/").endswith(f"/{_PACKAGE.name}") for path in sc.listFiles):
        sc.addFile(str(_PACKAGE), recursive=True)
