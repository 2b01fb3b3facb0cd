"""Parsing, validation and data quality checks for pickup files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from hotzones.functions.fields import (
    ANY_TIME,
    ISO_TIME,
    TimeFormat,
    parse_leading_date,
    parse_number,
    parse_time,
    parse_whole_number,
)
from hotzones.operators.features import filter_valid_features
from hotzones.operators.lookup import LookupTable
from hotzones.schemas import (
    COORDINATES,
    PICKUP_COLUMNS,
    PICKUPS_SCHEMA,
    TRUNCATED_PICKUPS_SCHEMA,
)
from hotzones.sources.trip_files import TEXT_FIELDS_SCHEMA, with_fields

QUARANTINED_PICKUP_COLUMNS = ("file_name", "fields", "reason")

_REJECT_REASONS = {"dt": "bad_time", "lat": "bad_lat", "lon": "bad_lon"}


def _build_parse_exprs(
    time_formats: Sequence[TimeFormat], truncate: bool
) -> dict[str, Column]:
    dt = col("dt")
    parse_coordinate = parse_whole_number if truncate else parse_number
    return {
        "dt": parse_leading_date(dt) if truncate else parse_time(dt, time_formats),
        **{name: parse_coordinate(col(name)) for name in COORDINATES},
    }


def _first_reject_reason(values: dict[str, Column]) -> Column:
    return coalesce(
        *[when(value.isNull(), _REJECT_REASONS[name]) for name, value in values.items()]
    )


def parse_pickups(
    raw_df: DataFrame,
    time_formats: Sequence[TimeFormat] = (ISO_TIME,),
    truncate: bool = False,
) -> DataFrame:
    """Parse batch or streaming text fields to `schemas.PICKUPS_SCHEMA`; bad values become null.

    With `truncate`, timestamps are truncated to dates and coordinates to whole degrees, giving
    `schemas.TRUNCATED_PICKUPS_SCHEMA`. This reduces a city to a few points, so it is only useful
    for comparing with results that were truncated the same way.
    """
    schema = StructType.fromDDL(
        TRUNCATED_PICKUPS_SCHEMA if truncate else PICKUPS_SCHEMA
    )
    return raw_df.withColumns(_build_parse_exprs(time_formats, truncate)).to(schema)


def validated_pickups_schema(truncate: bool = False) -> str:
    """Return the output schema of `validate_pickups` for rows from `sources.trip_files`."""
    parsed_schema = TRUNCATED_PICKUPS_SCHEMA if truncate else PICKUPS_SCHEMA
    return f"{parsed_schema}, file_name string, fields struct<{TEXT_FIELDS_SCHEMA}>, reason string"


def validate_pickups(
    raw_df: DataFrame,
    required: Sequence[str] = COORDINATES,
    time_formats: Sequence[TimeFormat] = (ISO_TIME,),
    truncate: bool = False,
) -> DataFrame:
    """Parse fields as `parse_pickups` does, and flag rows where a `required` value is null.

    Invalid rows get a `reason` and keep their raw text in `fields`; both are null in valid rows.
    """
    return (
        raw_df.withColumn("fields", struct(*PICKUP_COLUMNS))
        .withColumns(_build_parse_exprs(time_formats, truncate))
        .withColumn(
            "reason", _first_reject_reason({name: col(name) for name in required})
        )
        .withColumn("fields", when(col("reason").isNotNull(), col("fields")))
    )


def find_invalid_lines(
    lines: DataFrame, time_formats: Sequence[TimeFormat] = ANY_TIME
) -> DataFrame:
    """Return the rows whose `line` is not a valid pickup, with the first applicable `reason`.

    The reasons are `field_count`, `bad_time`, `bad_lat` and `bad_lon`. `base` is not validated.
    """
    parse_error = _first_reject_reason(_build_parse_exprs(time_formats, truncate=False))
    reason = when(col("has_all_fields"), parse_error).otherwise("field_count")
    return (
        with_fields(lines)
        .select(*lines.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find archived files that contain the same lines as another file, ignoring line order.

    In each set of duplicates the first file by name is the `original`, and the rest are returned.
    Files are fingerprinted by their line count and two sums of line hashes. These support partial
    aggregation, so no file has to be collected or sorted.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "line").cast("decimal(28,0)")) for seed in range(2)
    ]
    fingerprints = lines.groupBy("file_name").agg(
        count("*").alias("lines"),
        concat_ws(":", count("*"), *hash_sums).alias("content"),
    )
    originals = (
        fingerprints.groupBy("content")
        .agg(F.min("file_name").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        LookupTable(originals, "content")
        .attach_to(fingerprints, spread_by=["file_name"])
        .filter(col("file_name") != col("original"))
        .select("file_name", "original", "lines")
    )


def repeated_pickups(trips: DataFrame) -> DataFrame:
    """Find duplicate pickups with the same timestamp, coordinates and base.

    Trips with a missing timestamp or coordinate are excluded, as they could be distinct pickups.
    """
    return (
        filter_valid_features(trips.filter(col("dt").isNotNull()))
        .groupBy(*PICKUP_COLUMNS)
        .agg(F.min("trip_id").alias("first_trip_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def compute_daily_volume(pickups: DataFrame, date: Column) -> DataFrame:
    """Count loaded pickups and their source files per date, for load reconciliation."""
    return pickups.groupBy(date.alias("pickup_date")).agg(
        count("*").alias("pickups"),
        count_if(col("base").isNull()).alias("without_base"),
        count_distinct("file_name").alias("files"),
    )
