"""Loading, validation and clustering of the pickup files archived in `trip_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from hotzones.functions.clock import utc_date
from hotzones.jobs.trip_clustering import (
    ClusteringRun,
    ClusteringSettings,
    cluster_trip_files,
)
from hotzones.operators.demand import with_calendar_parts
from hotzones.operators.features import TRAIN
from hotzones.operators.pickups import (
    compute_daily_volume,
    find_invalid_lines,
    parse_pickups,
    repeated_pickups,
    find_duplicate_files,
)
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import (
    new_output_folder,
    load_saved_model,
    materialize_table,
    trip_folder,
)
from hotzones.runtime import BALANCED_SCAN_CONF, job_settings
from hotzones.schemas import PICKUP_COLUMNS
from hotzones.sources.replay import files_per_batch, stream_table
from hotzones.sources.tables import read_table
from hotzones.sources.trip_files import (
    parse_archived_lines,
    count_uploads,
    filter_completed_upload_lines,
    read_trip_files,
    stream_trip_files,
)
from hotzones.streaming.trips import TripLoadJob, TripScoringJob

_TABLE = "trip_lines"
_CENTER = ("prediction", "center_lat", "center_lon")


def _run_clustering(
    spark: SparkSession, data_dir: str, settings: ClusteringSettings
) -> ClusteringRun:
    with trip_folder(spark, data_dir) as input_dir:
        return cluster_trip_files(spark, input_dir, new_output_folder(spark), settings)


def trips_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pickup files into a typed table; unparseable values become null."""
    with trip_folder(spark, data_dir) as input_dir, job_settings(
        spark, BALANCED_SCAN_CONF
    ):
        return materialize_table(
            parse_pickups(read_trip_files(spark, input_dir)), "pickups"
        )


TRIPS_CSV_LOAD_SQL = (
    f"WITH {sql.PARSED_LINES_CTE} SELECT dt, lat, lon, base FROM parsed"
)


def trips_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pickups with whole-degree coordinates and times truncated to dates, so `hour` is 0."""
    pickups_df = parse_pickups(
        parse_archived_lines(read_table(spark, data_dir, _TABLE)), truncate=True
    )
    return with_calendar_parts(pickups_df).select("dt", "hour", "lat", "lon", "base")


TRIPS_TRUNCATED_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, dated AS (
    SELECT *, try_cast(
        regexp_extract(fields[1], '^([0-9]{{4}}-[0-9][0-9]-[0-9][0-9])([ T]|$)', 1) AS DATE) AS day
    FROM numbers
)
SELECT day AS dt, if(day IS NULL, NULL, 0) AS hour, try_cast(numbers[2] AS DECIMAL(10, 0)) AS lat,
       try_cast(numbers[3] AS DECIMAL(10, 0)) AS lon, fields[4] AS base
FROM dated"""


def trip_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid lines with their file, line number and rejection reason."""
    invalid_df = find_invalid_lines(
        filter_completed_upload_lines(read_table(spark, data_dir, _TABLE))
    )
    return materialize_table(invalid_df, "quarantine")


TRIP_REJECTS_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT file_name, line_no, line, CASE
    WHEN len(fields) <> 4 THEN 'field_count'
    WHEN coalesce(dt, month_first_dt) IS NULL THEN 'bad_time'
    WHEN lat IS NULL THEN 'bad_lat'
    WHEN lon IS NULL THEN 'bad_lon' END AS reason
FROM parsed WHERE reason IS NOT NULL"""


def trip_files_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under a different name, which would be loaded twice."""
    return find_duplicate_files(
        filter_completed_upload_lines(read_table(spark, data_dir, _TABLE))
    )


TRIP_FILES_RESENT_SQL = f"""
WITH {sql.CSV_LINES_CTE}
SELECT file_name, min(file_name) OVER (PARTITION BY list(line ORDER BY line)) AS original,
       count(*) AS lines
FROM csv_lines GROUP BY file_name QUALIFY file_name <> original"""


def trips_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pickups already loaded under different IDs, which inflate every report."""
    return repeated_pickups(read_table(spark, data_dir, "trips"))


TRIPS_LOADED_TWICE_SQL = f"""
WITH {sql.LOCATED_CTE}
SELECT dt, lat, lon, base, min(trip_id) AS first_trip_id, count(*) AS copies
FROM located WHERE dt IS NOT NULL GROUP BY ALL HAVING copies > 1"""


def trips_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the files into a table partitioned by month and report daily volume."""
    job = TripLoadJob(spark, new_output_folder(spark), "trip-loader")
    with trip_folder(spark, data_dir) as input_dir:
        max_files_per_trigger = files_per_batch(
            spark, count_uploads(spark, input_dir), min_batches=2
        )
        job.catch_up(stream_trip_files(spark, input_dir, max_files_per_trigger))
    return compute_daily_volume(job.read(), utc_date("dt"))


TRIPS_INCREMENTAL_LOAD_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT coalesce(dt, month_first_dt)::DATE AS pickup_date, count(*) AS pickups,
       count(*) - count(base) AS without_base, count(DISTINCT file_name) AS files
FROM parsed WHERE pickup_date IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""


def stream_cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pickups with the current zone model as their files arrive."""
    job = TripScoringJob(
        spark,
        new_output_folder(spark),
        "trip-scorer",
        load_saved_model(spark, data_dir),
    )
    job.catch_up(parse_archived_lines(stream_table(spark, data_dir, _TABLE)))
    return job.read()


STREAM_CLUSTER_ASSIGN_SQL = f"""
WITH {sql.PARSED_LINES_CTE}, located AS (
    SELECT dt, lat, lon, base FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT dt, lat, lon, base, prediction FROM {sql.nearest("located", sql.saved_centers_sql("current"))}"""


def trip_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clustering job and return each pickup with its data split, zone and center."""
    run = _run_clustering(spark, data_dir, ClusteringSettings())
    return run.centers.locate(run.scored).select(*PICKUP_COLUMNS, "split", *_CENTER)


def trip_clustering_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster whole-degree coordinates and return each point with its pickup counts and zone."""
    run = _run_clustering(spark, data_dir, ClusteringSettings(truncate=True))
    points_df = run.scored.groupBy("lat", "lon", "prediction").agg(
        count("*").alias("pickups"),
        count_if(col("split") == TRAIN).alias("train_pickups"),
    )
    return run.centers.locate(points_df).select(
        "lat", "lon", "pickups", "train_pickups", *_CENTER
    )
