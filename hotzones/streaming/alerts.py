"""Alert jobs for hot readings: one alert per reading, or throttled per sensor."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    least,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hotzones.defaults import THRESHOLD
from hotzones.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    add_duration,
    time_bucket_sql,
)
from hotzones.operators.decoding import decode_records, is_hot_or_invalid
from hotzones.operators.lookup import LookupTable
from hotzones.operators.readings import (
    format_alert_message,
    filter_hot_readings,
    drop_null_sensor_ids,
)
from hotzones.operators.throttle import (
    INSTANTS_SCHEMA,
    THROTTLED_ALERTS_SCHEMA,
    deduplicate_instants,
    sessionize_periods,
    throttle_instants,
)
from hotzones.schemas import READINGS_SCHEMA, RECORD_COLUMNS
from hotzones.sinks.batch_log import BatchLog
from hotzones.sinks.keyed_table import KeyedTable
from hotzones.sinks.quarantine import TableWithQuarantine
from hotzones.streaming.job import MicroBatchJob, StreamJob


@dataclass
class AlertJob(StreamJob):
    """Decodes raw records, emits one alert per hot reading and quarantines invalid records."""

    threshold: int = THRESHOLD

    def __post_init__(self):
        schema = f"{READINGS_SCHEMA}, message string, partition_key string, data binary, reason string"
        self._table = TableWithQuarantine(self.spark, f"{self.folder}/alerts", schema)

    def read(self) -> DataFrame:
        """Read the alerts."""
        return self._table.accepted().select(
            "seq", "shard_id", "arrival_ts", "sensor_id", "temperature", "message"
        )

    def quarantine(self) -> DataFrame:
        """Read the invalid records, each with its `reason`."""
        return self._table.quarantined().select(*RECORD_COLUMNS, "reason")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        decoded_df = decode_records(
            stream.filter(is_hot_or_invalid(self.threshold)), "keep"
        )
        message = when(col("reason").isNull(), format_alert_message())
        return self._table.appender(decoded_df.withColumn("message", message))


@dataclass
class ThrottledAlertJob(MicroBatchJob):
    """Emits at most one alert per sensor per `wait` interval, and counts suppressed readings.

    A late reading can shift its sensor's later alerts until the session ends, at the next gap of
    at least `wait`. The timestamps of hot readings are therefore stored, and an affected session is
    recomputed from the alert that was active at its earliest new reading. Only the time buckets
    covering these intervals are read back.
    """

    threshold: int = THRESHOLD
    wait: timedelta = MINUTE

    def __post_init__(self):
        spark = self.spark
        folder = self.folder
        key = ["sensor_id", "alert_ts"]
        self._instants = BatchLog(
            spark, f"{folder}/instants", INSTANTS_SCHEMA, self._bucket("arrival_ts")
        )
        self._alerts = KeyedTable(
            spark,
            f"{folder}/alerts",
            THROTTLED_ALERTS_SCHEMA,
            key,
            bucket=self._bucket("alert_ts"),
        )

    def read(self) -> DataFrame:
        """Read the current alerts."""
        return self._alerts.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_sensor_ids(filter_hot_readings(stream, self.threshold)).drop(
            "status"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        self._instants.write(deduplicate_instants(batch), batch_id)
        if self._alerts.is_new(batch_id):
            self._alerts.upsert(
                throttle_instants(self._instants.read(), self.wait), batch_id
            )
            return
        buckets = self._buckets_to_redo(batch_id)
        existing_alerts = self._alerts.read(batch_id, buckets)
        with LookupTable(
            self._stretches(batch_id, buckets, existing_alerts), "sensor_id"
        ) as intervals:

            def filter_to_intervals(df: DataFrame, ts_col: str) -> DataFrame:
                in_interval = exists(
                    "stretches", lambda x: col(ts_col).between(x.since, x.until)
                )
                return (
                    intervals.attach_to(df, spread_by=[ts_col])
                    .filter(in_interval)
                    .drop("stretches")
                )

            affected_instants = filter_to_intervals(
                self._instants.read(buckets=buckets), "arrival_ts"
            )
            stale_alerts = filter_to_intervals(existing_alerts, "alert_ts")
            self._alerts.upsert(
                throttle_instants(affected_instants, self.wait), batch_id, stale_alerts
            )

    def _bucket(self, ts_col: str) -> str:
        return time_bucket_sql(ts_col, max(HOUR, self.wait))

    def _disturbed_runs(self, batch_id: int, buckets: set[int]) -> DataFrame:
        """Return affected sessions, from the first new reading (`since`) to the end (`until`)."""
        first_new_ts = F.min(
            when(col("batch_id") == batch_id, col("arrival_ts"))
        ).alias("since")
        return (
            sessionize_periods(
                self._instants.read(buckets=buckets), self.wait, first_new_ts
            )
            .groupBy("sensor_id", "run")
            .agg(F.min("since").alias("since"), F.max("last_ts").alias("until"))
            .dropna()
        )

    def _buckets_to_redo(self, batch_id: int) -> set[int]:
        """Select buckets around new readings, expanding while an affected session may continue."""
        stored_buckets, buckets = self._instants.buckets(), self._instants.touched(
            batch_id, margin=1
        )
        lookahead = 1
        while frontier := {bucket + 1 for bucket in buckets} & stored_buckets - buckets:
            sessions = self._disturbed_runs(batch_id, buckets)
            expiry_df = sessions.select(add_duration("until", self.wait).alias("reach"))
            expiry_buckets = (
                expiry_df.selectExpr(self._bucket("reach")).distinct().collect()
            )
            if not (
                next_buckets := frontier.intersection(
                    bucket for (bucket,) in expiry_buckets
                )
            ):
                break
            buckets |= {
                bucket + offset
                for bucket in next_buckets
                for offset in range(lookahead)
            }
            lookahead *= 2
        return buckets

    def _stretches(
        self, batch_id: int, buckets: set[int], alerts: DataFrame
    ) -> DataFrame:
        """Collect each sensor's intervals to recompute, starting at the alert active at `since`."""
        sessions = self._disturbed_runs(batch_id, buckets)
        sessions = sessions.withColumn("period", floor_time("since", self.wait))
        # An alert's suppression window overlaps both its own period and the next.
        period = floor_time("alert_ts", self.wait)
        alerts = alerts.withColumn(
            "period", explode(array(period, add_duration(period, self.wait)))
        )
        active_alert_ts = when(
            add_duration("alert_ts", self.wait) > col("since"), col("alert_ts")
        )
        return (
            sessions.join(alerts, ["sensor_id", "period"], "left")
            .withColumn("since", least("since", active_alert_ts))
            .groupBy("sensor_id")
            .agg(collect_set(struct("since", "until")).alias("stretches"))
        )
