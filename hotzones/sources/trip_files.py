"""Directories of headerless pickup CSV files: `dt,lat,lon,base`, one pickup per line.

An upload is complete once its name ends in `.csv`. It may be a single file or a directory of part
files, as written by Spark and Hadoop. Uploads may also be archived in a table of `file_name` and
`line`. In both cases they are read as lines and parsed by the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    left,
    lit,
    ltrim,
    md5,
    octet_length,
    replace,
    right,
    size,
    struct,
    substr,
    substring_index,
    trim,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from hotzones import files
from hotzones.functions.fields import split_csv_fields, unquote_field
from hotzones.runtime import job_settings
from hotzones.schemas import PICKUP_COLUMNS
from hotzones.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    RECURSIVE_LOOKUP_OPTIONS,
    create_local_df,
)

TEXT_FIELDS_SCHEMA = "dt string, lat string, lon string, base string"

_COMPLETED_UPLOAD_GLOB = "*.csv"

# The partition directory prefix that Spark adds to uploads written by `restore_trip_files`.
_RESTORED_DIR_PREFIX = "file_name="

# Directory names are limited to 255 bytes, and Spark may escape one character as three.
_MAX_RESTORED_NAME_BYTES = (255 - len(_RESTORED_DIR_PREFIX)) // 3


def count_uploads(spark: SparkSession, folder: str) -> int:
    """Count the completed uploads in a directory."""
    return files.count_glob_matches(spark, folder, _COMPLETED_UPLOAD_GLOB)


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the four fields of every line as strings, named by position, plus `file_name`."""
    if not count_uploads(spark, folder):
        return create_local_df(spark, [], f"{TEXT_FIELDS_SCHEMA}, file_name string")
    return _load(spark, spark.read, folder)


def stream_trip_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the same rows as `read_trip_files`, processing each new file once."""
    reader = spark.readStream.options(
        **UNLIMITED_FILE_AGE_OPTIONS, **RECURSIVE_LOOKUP_OPTIONS
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load(spark, reader, folder)


def filter_completed_upload_lines(lines: DataFrame) -> DataFrame:
    """Keep the non-blank archived lines from `.csv` files, as reading their directory would."""
    return lines.filter(col("file_name").endswith(".csv") & _is_non_blank())


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse each `line` into the `TEXT_FIELDS_SCHEMA` columns and add `has_all_fields`.

    A line may have any number of fields; `has_all_fields` is true only if the count matches
    exactly. A leading byte order mark is stripped.
    """
    num_fields = len(PICKUP_COLUMNS)
    field_cols = [
        unquote_field(get("_fields", i)).alias(name)
        for i, name in enumerate(PICKUP_COLUMNS)
    ]
    fields = struct(
        *field_cols, (size("_fields") == num_fields).alias("has_all_fields")
    )
    # As generators, both steps are evaluated once per line and not inlined into downstream filters.
    split_df = lines.withColumn(
        "_fields", explode(array(split_csv_fields(_strip_bom(), num_fields)))
    )
    return split_df.select(*lines.columns, inline(array(fields)))


def parse_archived_lines(lines: DataFrame) -> DataFrame:
    """Parse a table or stream of archived lines into the same rows as `read_trip_files`."""
    return with_fields(filter_completed_upload_lines(lines)).select(
        *PICKUP_COLUMNS, "file_name"
    )


def restore_trip_files(lines: DataFrame, folder: str) -> None:
    """Restore archived lines to a new directory of uploads.

    Each task writes its own part file for an upload, so there is no shuffle and a huge file is not
    a bottleneck. Line order is not preserved. A name that exceeds the directory name limit has its
    middle replaced by a hash, so it stays unique.
    """
    name = col("file_name")
    short_name = concat_ws("~", left(name, lit(32)), md5(name), right(name, lit(8)))
    safe_name = when(
        octet_length(name) > _MAX_RESTORED_NAME_BYTES, short_name
    ).otherwise(name)
    lines.select("line", safe_name.alias("file_name")).write.partitionBy(
        "file_name"
    ).text(folder)


def _strip_bom() -> Column:
    line, bom = col("line"), "\N{BYTE ORDER MARK}"
    return when(line.startswith(bom), ltrim(line, lit(bom))).otherwise(line)


def _is_non_blank() -> Column:
    return trim(_strip_bom()) != ""


def _load(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    with job_settings(spark):
        lines = reader.schema("line string").text(
            f"{files.escape_glob(folder)}/{_COMPLETED_UPLOAD_GLOB}"
        )
    raw_df = lines.select(
        "line", _path_segment(files.depth(spark, folder)).alias("file_name")
    )
    decoded_df = raw_df.withColumn("file_name", _decode_upload_name(col("file_name")))
    return with_fields(decoded_df.filter(_is_non_blank())).select(
        *PICKUP_COLUMNS, "file_name"
    )


def _path_segment(depth: int) -> Column:
    """Extract the segment of a row's file URI that follows the directory at `depth`."""
    uri = col("_metadata.file_path")
    # `file:/a` has one segment before its first directory, and `hdfs://host/a` has three.
    prefix_segments = when(substring_index(uri, "/", 2).endswith("/"), 3).otherwise(1)
    upload_uri = call_function(
        "substring_index", uri, lit("/"), prefix_segments + depth + 1
    )
    return substring_index(upload_uri, "/", -1)


def _decode_upload_name(segment: Column) -> Column:
    """URL-decode a path segment, also undoing the partition encoding of a restored upload."""
    restored_name = substr(segment, lit(len(_RESTORED_DIR_PREFIX) + 1))
    return when(
        segment.startswith(_RESTORED_DIR_PREFIX), _unescape(restored_name, 2)
    ).otherwise(_unescape(segment))


def _unescape(text: Column, num_passes: int = 1) -> Column:
    decoded = text
    for _ in range(num_passes):
        decoded = try_url_decode(replace(decoded, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)
