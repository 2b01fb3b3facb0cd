"""Stored Parquet tables, and small DataFrames built from local values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hotzones.schemas import TABLE_SCHEMAS

# By default a file stream silently skips a new file that is a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# If a streamed file's path contains any of the characters *?[]{}, Spark 4.1 reads all files in its
# micro-batch again. This option prevents that, at the cost of disabling partition discovery.
RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def table_path(folder: str, name: str) -> str:
    """Return a table's path under `folder`. It may be one Parquet file or a directory of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables in `schemas.TABLE_SCHEMAS` from a data directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that Spark can use it without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
