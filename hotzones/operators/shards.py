"""Shard-level stream operators: throughput, duplicate deliveries and consumer lag."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    min_by,
    percentile_approx,
    shiftright,
    struct,
    unix_micros,
    when,
)

from hotzones.defaults import BATCH_INTERVAL
from hotzones.functions.clock import interval_end
from hotzones.operators.lookup import LookupTable
from hotzones.operators.ranking import top_n_per_group
from hotzones.runtime import get_parallelism

_SEQ_RANGES_PER_CORE = 4
_SEQ_CELL_BITS = 13


def payload_bytes() -> Column:
    """Return a record's payload size in bytes, or null if it has no payload."""
    return length("data").alias("payload_bytes")


def _total_payload_bytes() -> Column:
    return coalesce(F.sum(length("data")), lit(0)).alias("payload_bytes")


def filter_unread_records(
    records: DataFrame, checkpoints: DataFrame, start_ts: Column
) -> DataFrame:
    """Return the batch or streaming records a consumer reads on startup, adding `started_from`.

    Shards with an entry in `checkpoints` (`shard_id`, `seq`) resume after that sequence number.
    Other shards skip the backlog and read the records that arrive at or after `start_ts`.
    """
    has_checkpoint = col("saved_seq").isNotNull()
    should_read = when(has_checkpoint, col("seq") > col("saved_seq")).otherwise(
        col("arrival_ts") >= start_ts
    )
    started_from = when(has_checkpoint, "saved").otherwise("latest")
    return (
        LookupTable(
            checkpoints.select("shard_id", col("seq").alias("saved_seq")), "shard_id"
        )
        .attach_to(records, spread_by=["seq"], how="left")
        .filter(should_read)
        .select(*records.columns, started_from.alias("started_from"))
    )


def compute_shard_bounds(records: DataFrame) -> DataFrame:
    """Return each shard's maximum `seq` and its first and last arrival timestamps."""
    return records.groupBy("shard_id").agg(
        F.max("seq").alias("seq"),
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records by `shard_id` and `seq`, keeping the earliest delivery."""
    return top_n_per_group(records, ["seq", "shard_id"], ["arrival_ts"], places=1).drop(
        "rank"
    )


def build_seq_range_filter(records: DataFrame, most: int = 64) -> Column:
    """Build a predicate of up to `most` ranges of `seq` that together cover all the records.

    The ranges exclude the widest gaps, so one old record does not pull in every later `seq`.
    """
    seq = col("seq")
    low, high = records.agg(F.min(seq), F.max(seq)).first()
    if low is None:
        return lit(False)
    bucket = shiftright(seq, max((high - low).bit_length() - _SEQ_CELL_BITS, 0)).alias(
        "cell"
    )
    bounds = sorted(
        records.groupBy(bucket).agg(F.min(seq), F.max(seq)).drop("cell").collect()
    )
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(gap_indices[: most - 1]), len(bounds)]
    ranges = [
        f"seq BETWEEN {bounds[a][0]}L AND {bounds[b - 1][1]}L"
        for a, b in pairwise(splits)
    ]
    return expr(" OR ".join(ranges))


def compute_hourly_volume(landing_df: DataFrame) -> DataFrame:
    """Count records per shard and `arrival_hour`, to reconcile a landing table with its source."""
    return landing_df.groupBy("shard_id", "arrival_hour").agg(
        count("*").alias("records"),
        count_if(col("data").isNull()).alias("null_payloads"),
        _total_payload_bytes(),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )


def load_profile(records: DataFrame, batch: timedelta = BATCH_INTERVAL) -> DataFrame:
    """Return the throughput and busiest shard per batch interval, breaking ties by lowest id."""
    return (
        records.groupBy(
            interval_end("arrival_ts", batch).alias("batch_end"), "shard_id"
        )
        .agg(count("*").alias("records"), _total_payload_bytes())
        .groupBy("batch_end")
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            count("*").alias("shards"),
            min_by("shard_id", struct(-col("records"), "shard_id")).alias(
                "busiest_shard"
            ),
            F.max("records").alias("busiest_records"),
        )
    )


def compute_consumer_lag(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Count the distinct unread records per application and shard.

    Checkpoints divide each shard into segments. Records are counted once per segment, and only
    those few aggregates are replicated for each application.
    """
    boundaries = checkpoints.groupBy("shard_id").agg(collect_set("seq").alias("cuts"))
    segment_index = array_size(F.filter("cuts", lambda boundary: boundary < col("seq")))
    deduplicated = records.groupBy("shard_id", "seq").agg(
        F.min("arrival_ts").alias("first_ts")
    )
    segments = (
        LookupTable(boundaries, "shard_id")
        .attach_to(deduplicated, spread_by=["seq"], how="left")
        .groupBy("shard_id", segment_index.alias("stretch"))
        .agg(
            count("*").alias("records"),
            F.min("first_ts").alias("first_ts"),
            F.max("seq").alias("last_seq"),
        )
    )
    app_names = checkpoints.agg(collect_set("app_name")).scalar()
    is_pending = col("saved_seq").isNull() | (col("last_seq") > col("saved_seq"))
    return (
        segments.withColumn("applications", app_names)
        .withColumn("app_name", explode("applications"))
        .join(
            checkpoints.withColumnRenamed("seq", "saved_seq"),
            ["app_name", "shard_id"],
            "left",
        )
        .groupBy("app_name", "shard_id", "saved_seq")
        .agg(
            F.max("last_seq").alias("latest_seq"),
            F.sum(when(is_pending, col("records")).otherwise(0)).alias(
                "pending_records"
            ),
            F.min(when(is_pending, col("first_ts"))).alias("oldest_pending_ts"),
        )
    )


def delivery_audit(records: DataFrame) -> DataFrame:
    """Count redelivered and out-of-order records per shard.

    A record's delay is measured against the earliest arrival of any higher `seq` in its shard.
    That running minimum is computed within ranges of `seq` and then across the ranges, so a large
    shard is never sorted in a single task.
    """
    deliveries = _with_seq_range(
        records.select("shard_id", "seq", unix_micros("arrival_ts").alias("at"))
    )

    def min_arrival_above(partition_cols: list[str], order_col: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
        return F.min("at").over(desc_window.rowsBetween(Window.unboundedPreceding, -1))

    range_keys = ["seq_range", "shard_id"]
    higher_range_arrivals = (
        deliveries.groupBy(*range_keys)
        .agg(F.min("at").alias("at"))
        .select(
            *range_keys,
            min_arrival_above(["shard_id"], "seq_range").alias("beyond_range"),
        )
    )
    delay = greatest(col("at") - least("within_range", "beyond_range"), lit(0))
    return (
        deliveries.groupBy(*range_keys, "seq")
        .agg(F.min("at").alias("at"), count("*").alias("deliveries"))
        .withColumn("within_range", min_arrival_above(range_keys, "seq"))
        .join(higher_range_arrivals, range_keys, "left")
        .groupBy("shard_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("records"),
            count_if(col("deliveries") > 1).alias("redelivered"),
            count_if(delay > 0).alias("overtaken"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def _with_seq_range(df: DataFrame) -> DataFrame:
    """Add `seq_range`, the ascending index of each row's approximate quantile bucket of `seq`."""
    num_buckets = _SEQ_RANGES_PER_CORE * get_parallelism(df.sparkSession)
    probabilities = [i / num_buckets for i in range(num_buckets)]
    quantiles = df.agg(
        percentile_approx("seq", probabilities, 10 * num_buckets)
    ).first()[0] or [0]
    splits = [
        float("-inf"),
        *sorted({float(quantile) for quantile in quantiles}),
        float("inf"),
    ]
    bucketed = Bucketizer(
        splits=splits, inputCol="seq", outputCol="seq_range"
    ).transform(df)
    return bucketed.withColumn("seq_range", col("seq_range").cast("int"))
