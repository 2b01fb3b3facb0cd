"""Ingestion, decoding and auditing of the raw `sensor_records` stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotzones.operators import decoding, shards
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import (
    new_output_folder,
    replay,
    replay_parts,
    materialize_table,
)
from hotzones.schemas import RECORDS_SCHEMA
from hotzones.sources.records import union_streams, split_stream_by_shard
from hotzones.sources.replay import split_by_time, stream_table
from hotzones.sources.tables import read_table
from hotzones.streaming.archive import ArchiveJob, LandingJob
from hotzones.streaming.deliveries import DeliveryLandingJob
from hotzones.streaming.records import HeavyHittersJob, DeduplicationJob

_TABLE = "sensor_records"
_ENVELOPE = ("seq", "shard_id", "arrival_ts", "partition_key")
_MEASURED_RECORDS = RECORDS_SCHEMA.replace("data binary", "payload_bytes int")
_PAYLOAD_BYTES = "octet_length(data)::INTEGER AS payload_bytes"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw stream into a table partitioned by arrival hour and report hourly volume."""
    job = LandingJob(spark, new_output_folder(spark), "landing")
    replay(job, data_dir, _TABLE)
    return shards.compute_hourly_volume(job.read())


STREAM_INGEST_SQL = f"""
SELECT shard_id, {sql.floor_time("arrival_ts", 3600)} AS arrival_hour, count(*) AS records,
       count(*) - count(data) AS null_payloads,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS payload_bytes,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM sensor_records GROUP BY ALL"""


def shard_union(spark: SparkSession, data_dir: str, streams: int = 2) -> DataFrame:
    """Union the streams of any number of shards without deduplicating.

    Shards are distributed across a fixed number of `streams`, so the query plan does not grow
    with the shard count.
    """
    job = ArchiveJob(spark, new_output_folder(spark), "merged", _MEASURED_RECORDS)
    merged_df = union_streams(
        *split_stream_by_shard(stream_table(spark, data_dir, _TABLE), streams)
    )
    job.catch_up(merged_df.select(*_ENVELOPE, shards.payload_bytes()))
    return job.read()


SHARD_UNION_SQL = f"SELECT * EXCLUDE (data), {_PAYLOAD_BYTES} FROM sensor_records"


def stream_long_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries with sequence numbers over 64 bits and return shard positions per batch."""
    job = DeliveryLandingJob(spark, new_output_folder(spark), "delivery-landing")
    deliveries_df = read_table(spark, data_dir, "sensor_deliveries")
    replay_parts(job, split_by_time(deliveries_df, "batch_ts", 2))
    return job.read()


STREAM_LONG_POSITIONS_SQL = """
WITH batches AS (
    SELECT shard_id, batch_ts, max(number) AS highest, count(number) AS landed,
           count(*) - count(number) AS rejected
    FROM (
        SELECT *, if(regexp_full_match(source_seq, '[0-9]+'), source_seq, NULL)::BIGNUM AS number
        FROM sensor_deliveries)
    GROUP BY ALL
)
SELECT shard_id, batch_ts,
       (max(highest) OVER (PARTITION BY shard_id ORDER BY batch_ts))::VARCHAR AS position,
       landed, rejected
FROM batches"""


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the earliest delivery of each record."""
    job = DeduplicationJob(spark, new_output_folder(spark), "unique")
    replay(job, data_dir, _TABLE)
    return job.read().select(
        "shard_id", "seq", "arrival_ts", "partition_key", shards.payload_bytes()
    )


STREAM_DEDUP_RECORDS_SQL = f"""
SELECT shard_id, seq, arrival_ts, partition_key, {_PAYLOAD_BYTES}
FROM sensor_records
QUALIFY row_number() OVER (PARTITION BY shard_id, seq ORDER BY arrival_ts) = 1"""


def heavy_partition_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producers that send at least 1% of the stream, using a fixed-size sketch."""
    job = HeavyHittersJob(spark, new_output_folder(spark), "heavy-keys")
    replay(job, data_dir, _TABLE)
    return job.read()


def sensor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payloads into typed readings, dropping the invalid ones."""
    return decoding.decode_records(read_table(spark, data_dir, _TABLE), on_error="drop")


SENSOR_DECODE_SQL = f"WITH {sql.DECODED_CTE} SELECT * FROM decoded"


def sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable records with their raw payload and rejection reason, and list them."""
    rejected_df = decoding.rejected_records(read_table(spark, data_dir, _TABLE))
    return materialize_table(rejected_df, "quarantine").select(
        *_ENVELOPE, shards.payload_bytes(), "reason"
    )


SENSOR_REJECTS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT seq, shard_id, arrival_ts, partition_key, {_PAYLOAD_BYTES}, reason
FROM checked WHERE reason IS NOT NULL"""


def sensor_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each shard would stop if an invalid payload failed the job, and what waits."""
    return decoding.strict_stops(read_table(spark, data_dir, _TABLE))


SENSOR_DECODE_STRICT_SQL = f"""
WITH {sql.DECODED_CTE}, stops AS (
    SELECT *, min(seq) FILTER (reason IS NOT NULL) OVER (PARTITION BY shard_id) AS failed_seq
    FROM checked
)
SELECT shard_id, failed_seq, count(*) FILTER (failed_seq IS NULL OR seq < failed_seq) AS passed,
       count(*) FILTER (seq >= failed_seq) AS blocked, count(reason) AS invalid
FROM stops GROUP BY ALL"""


def producer_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate of each producer that sends undecodable payloads."""
    return decoding.producer_errors(read_table(spark, data_dir, _TABLE))


PRODUCER_ERROR_RATES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT partition_key, count(*) AS records, count(reason) AS invalid,
       count(reason) / count(*) AS invalid_share,
       min(arrival_ts) FILTER (reason IS NOT NULL) AS first_invalid_ts,
       max(arrival_ts) FILTER (reason IS NOT NULL) AS last_invalid_ts
FROM checked GROUP BY ALL HAVING count(reason) > 0"""


def batch_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and busiest shard of each 2-second batch for capacity planning."""
    return shards.load_profile(read_table(spark, data_dir, _TABLE))


BATCH_LOAD_PROFILE_SQL = f"""
WITH loads AS (
    SELECT {sql.floor_time("arrival_ts", 2)} + INTERVAL 2 SECOND AS batch_end, shard_id,
           count(*) AS n, coalesce(sum(octet_length(data)), 0) AS bytes
    FROM sensor_records GROUP BY ALL
)
SELECT batch_end, sum(n)::BIGINT AS records, sum(bytes)::BIGINT AS payload_bytes,
       count(*) AS shards, first(shard_id ORDER BY n DESC, shard_id) AS busiest_shard,
       max(n) AS busiest_records
FROM loads GROUP BY ALL"""


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per shard for each stopped application."""
    positions_df = read_table(spark, data_dir, "read_positions")
    return shards.compute_consumer_lag(
        read_table(spark, data_dir, _TABLE), positions_df
    )


CONSUMER_BACKLOG_SQL = """
WITH for_each_application AS (
    SELECT unnest((SELECT list(DISTINCT app_name) FROM read_positions)) AS app_name, *
    FROM sensor_records
)
SELECT app_name, shard_id, p.seq AS saved_seq, max(r.seq) AS latest_seq,
       count(DISTINCT r.seq) FILTER (p.seq IS NULL OR r.seq > p.seq) AS pending_records,
       min(arrival_ts) FILTER (p.seq IS NULL OR r.seq > p.seq) AS oldest_pending_ts
FROM for_each_application r LEFT JOIN read_positions p USING (app_name, shard_id)
GROUP BY ALL"""


def shard_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and out-of-order records to assess the reliability of arrival times."""
    return shards.delivery_audit(read_table(spark, data_dir, _TABLE))


SHARD_DELIVERY_AUDIT_SQL = """
WITH records AS (
    SELECT shard_id, seq, epoch_us(min(arrival_ts)) AS us, count(*) AS n
    FROM sensor_records GROUP BY ALL
), delays AS (
    SELECT *, us - min(us) OVER (PARTITION BY shard_id ORDER BY seq DESC) AS delay FROM records
)
SELECT shard_id, sum(n)::BIGINT AS deliveries, count(*) AS records,
       count(*) FILTER (n > 1) AS redelivered, count(*) FILTER (delay > 0) AS overtaken,
       max(delay) AS max_delay_us
FROM delays GROUP BY ALL"""
