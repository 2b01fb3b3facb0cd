"""Heavy-hitter detection for partition keys, using a fixed-size Misra-Gries summary.

A summary with m counters underestimates a count by at most 1 / (m + 1) of all rows, and merging
summaries preserves that bound (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping_id, lit, nth_value, when

# One row per counter, plus one `is_total` row that holds the exact record count.
KEY_COUNTS_SCHEMA = "partition_key string, is_total boolean, records bigint"


def count_keys(records: DataFrame) -> DataFrame:
    """Return exact per-key and total record counts in `KEY_COUNTS_SCHEMA`."""
    return (
        records.groupBy("partition_key")
        .count()
        .rollup("partition_key")
        .agg((grouping_id() == 1).alias("is_total"), F.sum("count").alias("records"))
    )


def merge_key_counts(counts: DataFrame, num_counters: int) -> DataFrame:
    """Merge `KEY_COUNTS_SCHEMA` rows into a summary with at most `num_counters` keys."""
    order = [desc("is_total"), desc("records")]
    top_counts = (
        counts.groupBy("partition_key", "is_total")
        .agg(F.sum("records").alias("records"))
        .orderBy(*order)
        .limit(num_counters + 2)
    )
    window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_evicted_count = coalesce(
        nth_value("records", num_counters + 2).over(window), lit(0)
    )
    decrement = when(col("is_total"), 0).otherwise(max_evicted_count)
    return top_counts.withColumn("records", col("records") - decrement).filter(
        col("records") > 0
    )


def find_heavy_hitters(
    summary: DataFrame, min_share: float, num_counters: int
) -> DataFrame:
    """Return the keys that may reach `min_share` of all records, given the summary's error."""
    total = summary.filter("is_total").agg(F.sum("records")).scalar()
    return (
        summary.filter(~col("is_total"))
        .select("partition_key", "records", total.alias("total_records"))
        .filter(col("records") >= (min_share - 1 / num_counters) * col("total_records"))
    )
