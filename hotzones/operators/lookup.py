"""Lookup joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from hotzones.files import new_scratch_folder
from hotzones.runtime import cached, job_settings, get_parallelism

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


class LookupTable:
    """A table with one row per key, materialized once and measured to choose a join strategy.

    Spark cannot predict that an aggregate is small, and would shuffle the large side by the key.
    A table within the size limits is broadcast instead. A larger one is written to shared storage
    and uses a salted join; use a `with` block to delete that copy afterwards.
    """

    def __init__(self, table: DataFrame, key: str):
        spark = table.sparkSession
        self.key = key
        # JSON length is a conservative estimate of row size that works for any column type.
        row_bytes = octet_length(to_json(struct("*")))
        with job_settings(spark), cached(table):
            num_rows, num_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
            self.is_small = (
                num_rows <= MAX_BROADCAST_ROWS
                and (num_bytes or 0) <= MAX_BROADCAST_BYTES
            )
            if self.is_small:
                self.table = spark.createDataFrame(table.toArrow(), table.schema)
            else:
                self._folder = new_scratch_folder(spark, "lookup")
                table.write.parquet(self._folder.path)
                self.table = spark.read.schema(table.schema).parquet(self._folder.path)

    def attach_to(
        self,
        rows: DataFrame,
        spread_by: Sequence[str],
        how: Literal["inner", "left"] = "inner",
    ) -> DataFrame:
        """Join a batch or streaming DataFrame with the lookup table on its key.

        `spread_by` names columns that vary within a key. Hashing them gives a deterministic salt,
        so a retried task sends every row to the same partition.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), self.key, how)
        num_salts = get_parallelism(rows.sparkSession)
        salted_rows = rows.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts))
        if rows.isStreaming:
            # A stream's salts are not known in advance, so replicate each row for every salt.
            salted_lookup = self.table.selectExpr(
                "*", f"explode(sequence(0L, {num_salts - 1}L)) AS _salt"
            )
        else:
            salted_lookup = (
                salted_rows.select(self.key, "_salt")
                .distinct()
                .join(self.table, self.key)
            )
        return salted_rows.join(salted_lookup, [self.key, "_salt"], how).drop("_salt")

    def __enter__(self) -> LookupTable:
        return self

    def __exit__(self, *exc_info) -> None:
        if not self.is_small:
            self._folder.remove()
