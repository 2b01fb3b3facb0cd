"""Input loading, stream replay and output path helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hotzones import files
from hotzones.operators.centers import Centers, load_model
from hotzones.runtime import job_settings
from hotzones.sources.replay import (
    ReplayStream,
    TableSplits,
    split_by_stored_order,
    stream_table,
)
from hotzones.sources.tables import read_table
from hotzones.sources.trip_files import restore_trip_files
from hotzones.streaming.job import StreamJob

CURRENT_MODEL = "current"
PREVIOUS_MODEL = "previous"


def new_output_folder(spark: SparkSession) -> str:
    """Return a new shared output path, which is not cleaned up because results are read lazily."""
    return files.new_scratch_folder(spark, "query").path


def materialize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Write `df` as Parquet under a new output directory and read it back."""
    spark = df.sparkSession
    path = f"{new_output_folder(spark)}/{table_name}"
    with job_settings(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replay(job: StreamJob, data_dir: str, table_name: str) -> None:
    """Replay an entire table through a streaming job that does not depend on row order."""
    job.catch_up(stream_table(job.spark, data_dir, table_name))


def replay_in_order(job: StreamJob, data_dir: str, table_name: str, runs: int) -> None:
    """Replay a table in storage order as `runs` equal splits, stopping the job after each."""
    replay_parts(
        job, split_by_stored_order(read_table(job.spark, data_dir, table_name), runs)
    )


def replay_parts(job: StreamJob, parts: TableSplits) -> None:
    """Run the job once per split, processing each split as a single micro-batch."""
    with installments(parts) as replay_stream:
        for split_index in replay_stream.deliver():
            job.catch_up(replay_stream.stream_of(split_index))


@contextmanager
def installments(parts: TableSplits) -> Iterator[ReplayStream]:
    """Yield a `ReplayStream` over the table splits, backed by a temporary directory."""
    with files.new_scratch_folder(parts.table.sparkSession, "installments") as temp_dir:
        yield ReplayStream(parts, temp_dir)


@contextmanager
def trip_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived pickup files to a temporary directory and yield its path."""
    with files.new_scratch_folder(spark, "uploads") as temp_dir:
        restore_trip_files(read_table(spark, data_dir, "trip_lines"), temp_dir)
        yield temp_dir


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str = CURRENT_MODEL
) -> Centers:
    """Load a zone model by name from the `saved_centers` table."""
    return load_model(read_table(spark, data_dir, "saved_centers"), model_name)


def scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips with valid coordinates and score them with the current zone model."""
    return load_saved_model(spark, data_dir).assign(
        read_table(spark, data_dir, "trips")
    )
