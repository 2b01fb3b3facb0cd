"""JSON Lines export of scored pickups, for systems that do not read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_SCHEMA = "dt timestamp, base string, prediction int"

# Spark's default timestamp format would drop the microseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_json(scored: DataFrame, folder: str) -> None:
    """Write `dt`, `base` and `prediction` to a new directory, one JSON object per line."""
    writer = scored.select("dt", "base", "prediction").write.options(**_JSON_OPTIONS)
    writer.json(folder, ignoreNullFields=False)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported pickups, failing on any malformed line."""
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("timeZone", "UTC")
        .json(folder, mode="FAILFAST")
    )
