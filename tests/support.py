"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotzones.streaming.job import MicroBatchJob

BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` seconds after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write rows to a single Parquet file."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session configs for the duration of a `with` block and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def count_rows_on_disk(spark: SparkSession, table_dir: str) -> int:
    """Count the rows in all files under a table's directory, including superseded files."""
    return spark.read.parquet(table_dir, recursiveFileLookup=True).count()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact_keys = [
        (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
    ]
    float_keys = [f"{v:.6e}" if isinstance(v, float) else "" for v in row]
    return exact_keys, float_keys


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two results or row lists are equal as multisets, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same column names and rows as a DuckDB query's result."""
    expected = run_sql(statement, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


class FileStreamFeeder:
    """A streaming file source that tests feed one Parquet file at a time."""

    def __init__(self, spark: SparkSession, source_dir: Path, schema: str):
        source_dir.mkdir(parents=True)
        self._folder = source_dir
        self._schema = schema
        self._sent = 0
        self.stream = spark.readStream.schema(schema).parquet(str(source_dir))

    def send(self, rows: Iterable[Sequence]) -> None:
        self._sent += 1
        temp_path = self._folder / f".{self._sent}.parquet"
        write_parquet(temp_path, rows, self._schema)
        temp_path.rename(self._folder / f"{self._sent}.parquet")


def fail_after_writing(job: MicroBatchJob, stream_df: DataFrame) -> None:
    """Run a job and simulate a crash between its next micro-batch write and checkpoint commit."""
    original_handler = job._handle

    def handle_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        original_handler(batch_df, batch_id)
        raise RuntimeError("simulated crash")

    job._handle = handle_then_fail
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job.catch_up(stream_df)
