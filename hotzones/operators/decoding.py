"""Decode raw records into typed readings and report on records that cannot be decoded."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from hotzones.functions.payload import (
    payload_error_reason,
    parse_payload_fields,
    parse_valid_temperature,
)
from hotzones.operators.lookup import LookupTable
from hotzones.schemas import READING_COLUMNS


def is_invalid() -> Column:
    """Return a predicate that is true when a record's payload cannot be decoded."""
    return parse_valid_temperature().isNull()


def is_hot_or_invalid(threshold: int) -> Column:
    """Flag invalid records and temperatures above `threshold` without fully decoding the rest."""
    return coalesce(parse_valid_temperature() > threshold, lit(True))


def decode_records(
    records: DataFrame, on_error: Literal["fail", "drop", "keep"] = "fail"
) -> DataFrame:
    """Decode batch or streaming records into readings.

    Args:
        on_error: How to handle an invalid payload. `fail` aborts the job with an error identifying
            the record. `drop` filters it out. `keep` returns every record with all its columns and
            a `reason`: valid rows have the decoded fields and invalid rows retain their `data`.
    """
    error_reason = payload_error_reason()
    if on_error == "keep":
        return records.withColumn("reason", error_reason).withColumns(
            {
                **parse_payload_fields("reason IS NULL"),
                "data": expr("IF(reason IS NULL, NULL, data)"),
            }
        )
    if on_error == "drop":
        valid_records = records.filter(~is_invalid())
    elif on_error == "fail":
        message = format_string(
            "invalid payload (%s) in %s at seq %s", error_reason, "shard_id", "seq"
        )
        # A nondeterministic filter blocks Catalyst's predicate pushdown. This keeps the check from
        # seeing rows that an earlier join drops, and from missing rows that a later filter drops.
        nondeterministic_true = spark_partition_id() >= 0
        valid_records = records.filter(
            when(error_reason.isNull(), nondeterministic_true).otherwise(
                raise_error(message)
            )
        )
    else:
        raise ValueError(f"on_error must be 'fail', 'drop' or 'keep', not {on_error!r}")
    return valid_records.withColumns(parse_payload_fields()).select(*READING_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Keep the records with an invalid payload, untouched, and add the `reason`."""
    return records.filter(is_invalid()).withColumn("reason", payload_error_reason())


def strict_stops(records: DataFrame) -> DataFrame:
    """Find where a consumer that fails on invalid payloads would stop in each shard.

    `passed` counts the rows before `failed_seq` by really decoding them strictly; `blocked` are
    the rest, and `invalid` all that could not be decoded.
    """
    shard_stats = (
        records.select("shard_id", when(is_invalid(), col("seq")).alias("invalid_seq"))
        .groupBy("shard_id")
        .agg(
            F.min("invalid_seq").alias("failed_seq"),
            count("invalid_seq").alias("invalid"),
            count("*").alias("deliveries"),
        )
    )
    shard_lookup = LookupTable(shard_stats, "shard_id")
    before_failure = shard_lookup.attach_to(records, spread_by=["seq"]).filter(
        col("failed_seq").isNull() | (col("seq") < col("failed_seq"))
    )
    decoded_counts = decode_records(before_failure, "fail").groupBy("shard_id").count()
    passed_count = coalesce("count", lit(0))
    return shard_lookup.table.join(decoded_counts, "shard_id", "left").select(
        "shard_id",
        "failed_seq",
        passed_count.alias("passed"),
        (col("deliveries") - passed_count).alias("blocked"),
        "invalid",
    )


def producer_errors(records: DataFrame) -> DataFrame:
    """Tell how often and when each `partition_key` with any invalid payload sent one."""
    invalid_ts = when(is_invalid(), col("arrival_ts"))
    return (
        records.select("partition_key", invalid_ts.alias("invalid_ts"))
        .groupBy("partition_key")
        .agg(
            count("*").alias("records"),
            count("invalid_ts").alias("invalid"),
            (count("invalid_ts") / count("*")).alias("invalid_share"),
            F.min("invalid_ts").alias("first_invalid_ts"),
            F.max("invalid_ts").alias("last_invalid_ts"),
        )
        .filter(col("invalid") > 0)
    )
