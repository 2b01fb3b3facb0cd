"""Track an application's per-shard read positions in a table that outlives its checkpoint."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from hotzones import files
from hotzones.operators.shards import filter_unread_records
from hotzones.schemas import POSITIONS_SCHEMA, with_seq_type
from hotzones.sinks.keyed_table import KeyedTable


@dataclass(frozen=True)
class StartPoint:
    """The starting position for an application without a checkpoint.

    Attributes:
        positions: Saved positions matching `schemas.POSITIONS_SCHEMA`. Each shard resumes after
            the position saved for this application.
        time: For shards without a saved position, records that arrived before this are skipped.
            Defaults to the time of the first start, i.e. the tip of the stream.
    """

    positions: DataFrame | None = None
    time: datetime | None = None


class ReadPositions:
    """An application's working copy of the saved positions."""

    def __init__(
        self, spark: SparkSession, folder: str, app_name: str, long_seq: bool = False
    ):
        self._spark = spark
        self._app_name = app_name
        self._start_file = f"{folder}/start_time.txt"
        schema = with_seq_type(POSITIONS_SCHEMA, long_seq)
        key_columns = ["app_name", "shard_id"]
        self._table = KeyedTable(
            spark, f"{folder}/positions", schema, key_columns, [desc("seq")]
        )

    def begin(self, start_point: StartPoint) -> None:
        """Persist the start point unless one exists, so that restarts reuse the original."""
        if files.is_file(self._spark, self._start_file):
            return
        if start_point.positions is not None:
            self._table.upsert(start_point.positions, batch_id=-1)
        start_time = (start_point.time or datetime.now(timezone.utc)).astimezone(
            timezone.utc
        )
        files.write_text(self._spark, self._start_file, start_time.isoformat())

    def unread(self, records: DataFrame) -> DataFrame:
        """Apply `shards.filter_unread_records` using the stored start point, if there is one."""
        if not files.is_file(self._spark, self._start_file):
            return records
        start_time = datetime.fromisoformat(
            files.read_text(self._spark, self._start_file)
        )
        saved_positions = self._table.read(before=0).filter(
            col("app_name") == self._app_name
        )
        return filter_unread_records(records, saved_positions, lit(start_time))

    def advance(self, shard_positions: DataFrame, batch_id: int) -> None:
        """Upsert the highest processed `seq`, given one row per shard. Positions never decrease."""
        self._table.upsert(
            shard_positions.withColumn("app_name", lit(self._app_name)), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current positions. Those of other applications keep their initial values."""
        return self._table.read()
