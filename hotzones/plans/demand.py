"""Demand queries by zone and time, over `trips` scored with the saved `current` model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sqrt

from hotzones.operators import demand
from hotzones.operators.forecast import forecast_demand
from hotzones.plans import sql_parts as sql
from hotzones.plans.inputs import (
    new_output_folder,
    replay,
    replay_in_order,
    load_saved_model,
    scored_trips,
)
from hotzones.sinks.json_export import export_json, read_json_export
from hotzones.sources.tables import read_table
from hotzones.streaming.trips import BusiestZonesJob, HourlyDemandJob


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip with valid coordinates to a zone and compute its distance to the center."""
    return (
        scored_trips(spark, data_dir).withColumn("distance", sqrt("cost")).drop("cost")
    )


CLUSTER_ASSIGN_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT trip_id, dt, lat, lon, base, prediction, sqrt(cost) AS distance FROM scored"""


def scored_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each scored trip's timestamp, base and zone as JSON files, and read them back."""
    export_dir = f"{new_output_folder(spark)}/export"
    export_json(scored_trips(spark, data_dir), export_dir)
    return read_json_export(spark, export_dir)


SCORED_JSON_EXPORT_SQL = (
    f"WITH {sql.SCORED_CTE} SELECT dt, base, prediction FROM scored"
)


def trip_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's month, day, hour and zone."""
    trips = demand.with_calendar_parts(scored_trips(spark, data_dir))
    return trips.select("trip_id", *demand.SLOT_COLUMNS, "prediction")


TRIP_CALENDAR_PARTS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT trip_id, month(dt)::INTEGER AS month, day(dt)::INTEGER AS day, hour(dt)::INTEGER AS hour,
       prediction
FROM scored"""


def pickups_by_calendar_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by month, day, hour and zone, with row numbers in report order."""
    return demand.count_by_slot_and_zone(scored_trips(spark, data_dir))


PICKUPS_BY_CALENDAR_CLUSTER_SQL = f"""
SELECT month, day, hour, prediction, count(*) AS count,
       row_number() OVER (ORDER BY day NULLS FIRST, hour, prediction, month)::INTEGER AS row_no
FROM ({TRIP_CALENDAR_PARTS_SQL}) GROUP BY month, day, hour, prediction"""


def pickups_by_hour_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and hour of day, ranked by descending count."""
    return demand.count_by_hour_and_zone(scored_trips(spark, data_dir))


PICKUPS_BY_HOUR_CLUSTER_SQL = f"""
SELECT hour, prediction, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, hour NULLS FIRST, prediction)::INTEGER AS row_no
FROM ({TRIP_CALENDAR_PARTS_SQL}) GROUP BY hour, prediction"""


def pickups_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone."""
    return demand.count_by_zone(scored_trips(spark, data_dir))


PICKUPS_PER_CLUSTER_SQL = f"WITH {sql.SCORED_CTE} SELECT prediction, count(*) AS count FROM scored GROUP BY ALL"


def _query_all_trips(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement on a view of all trips; those without coordinates have a null zone."""
    prediction = load_saved_model(spark, data_dir).predict()
    demand.register_scored_view(
        read_table(spark, data_dir, "trips").withColumn("prediction", prediction)
    )
    return demand.query_view(spark, statement)


def pickups_per_cluster_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone using SQL; unassigned trips form a null group with a count of 0."""
    return _query_all_trips(spark, data_dir, demand.COUNT_BY_ZONE_SQL)


PICKUPS_PER_CLUSTER_SQL_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT prediction, count(prediction) AS count
FROM trips LEFT JOIN scored USING (trip_id) GROUP BY ALL"""


def pickups_per_hour_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups with a non-null zone per hour of day using SQL."""
    return _query_all_trips(spark, data_dir, demand.COUNT_BY_HOUR_SQL)


PICKUPS_PER_HOUR_SQL_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT hour(make_timestamp(epoch_us(trips.dt)))::INTEGER AS hr, count(prediction) AS ct
FROM trips LEFT JOIN scored USING (trip_id) GROUP BY ALL"""


def busiest_cluster_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone with the most pickups for each month, day and hour."""
    return demand.busiest_zone_by_slot(scored_trips(spark, data_dir))


BUSIEST_CLUSTER_BY_SLOT_SQL = f"""
SELECT month, day, hour, prediction, count AS pickups,
       (sum(count) OVER slot)::BIGINT AS slot_pickups,
       (count(*) OVER (PARTITION BY month, day, hour, count))::INTEGER AS leaders
FROM ({PICKUPS_BY_CALENDAR_CLUSTER_SQL}) WHERE hour IS NOT NULL
WINDOW slot AS (PARTITION BY month, day, hour)
QUALIFY row_number() OVER (slot ORDER BY count DESC, prediction) = 1"""


def busiest_cluster_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two zones by pickups for each hour of day, to guide vehicle dispatch."""
    return demand.busiest_zone_by_hour(scored_trips(spark, data_dir))


BUSIEST_CLUSTER_BY_HOUR_SQL = f"""
SELECT hour, zones[1] AS prediction, counts[1] AS pickups, counts[1] / list_sum(counts) AS share,
       zones[2] AS runner_up, counts[2] AS runner_up_pickups
FROM (
    SELECT hour, list(prediction ORDER BY row_no) AS zones, list(count ORDER BY row_no) AS counts
    FROM ({PICKUPS_BY_HOUR_CLUSTER_SQL}) WHERE hour IS NOT NULL GROUP BY hour)"""


def cluster_base_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and dispatch base, with their shares of the zone and base totals."""
    return demand.base_shares(scored_trips(spark, data_dir))


CLUSTER_BASE_SHARE_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT prediction, base, count(*) AS pickups,
       count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS share_of_cluster,
       count(*) / sum(count(*)) OVER (PARTITION BY base) AS share_of_base
FROM scored GROUP BY prediction, base"""


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of pickup counts by zone, weekday and hour for dashboards."""
    return demand.cube_by_zone_and_time(scored_trips(spark, data_dir))


DEMAND_CUBE_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT prediction, isodow(dt)::INTEGER AS weekday, hour(dt)::INTEGER AS hour, count(*) AS pickups,
       count(DISTINCT dt::DATE) AS active_days
FROM scored WHERE dt IS NOT NULL GROUP BY CUBE (prediction, weekday, hour) HAVING count(*) > 0"""


def cluster_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest grid cells in each zone as candidate vehicle staging locations."""
    return demand.busiest_cells(scored_trips(spark, data_dir))


CLUSTER_HOTSPOT_CELLS_SQL = f"""
WITH {sql.SCORED_CTE}, cells AS (
    SELECT prediction, floor(lat * 256)::INTEGER AS cell_y, floor(lon * 256)::INTEGER AS cell_x,
           count(*) AS pickups
    FROM scored WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
)
SELECT prediction, row_number() OVER (
           PARTITION BY prediction ORDER BY pickups DESC, cell_y, cell_x
       )::INTEGER AS rank, cell_y, cell_x, pickups
FROM cells QUALIFY rank <= 5"""


def holdout_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total demand by hour and zone from a 30% random sample of trips."""
    return demand.estimate_by_hour_and_zone(scored_trips(spark, data_dir), fraction=0.3)


def cluster_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone from the previous four weeks, alongside actual counts."""
    return forecast_demand(scored_trips(spark, data_dir))


CLUSTER_DEMAND_FORECAST_SQL = f"""
WITH {sql.SCORED_CTE}, evidence AS (
    SELECT prediction, weeks_back, date_trunc('hour', dt) + to_weeks(weeks_back) AS hour_start
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS weeks_back FROM scored WHERE dt IS NOT NULL)
), hours AS (
    SELECT hour_start, min(weeks_back) = 0 AS is_seen,
           count(DISTINCT nullif(weeks_back, 0)) AS past_weeks
    FROM evidence GROUP BY ALL
)
SELECT hour_start, prediction, if(is_seen, count(*) FILTER (weeks_back = 0), NULL) AS pickups,
       count(*) FILTER (weeks_back > 0) / nullif(past_weeks, 0) AS expected
FROM evidence JOIN hours USING (hour_start) GROUP BY hour_start, prediction, is_seen, past_weeks"""


def stream_cluster_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly pickup counts per zone from a stream, updating past hours for late data."""
    job = HourlyDemandJob(
        spark,
        new_output_folder(spark),
        "hourly-demand",
        load_saved_model(spark, data_dir),
    )
    replay_in_order(job, data_dir, "trips", runs=2)
    return job.read()


STREAM_CLUSTER_DEMAND_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT date_trunc('hour', dt) AS hour_start, prediction, count(*) AS pickups,
       max(dt) AS last_pickup
FROM scored WHERE dt IS NOT NULL GROUP BY ALL"""


def stream_top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the top five zones by pickups over a one-hour window sliding every ten minutes."""
    job = BusiestZonesJob(
        spark,
        new_output_folder(spark),
        "busiest-zones",
        load_saved_model(spark, data_dir),
    )
    replay(job, data_dir, "trips")
    return job.read()


STREAM_TOP_CLUSTERS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT window_start, window_end, row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, prediction
       )::INTEGER AS rank, prediction, count(*) AS pickups
FROM {sql.explode_windows_sql("scored", "dt", length=3600, slide=600)} WHERE dt IS NOT NULL
GROUP BY window_start, window_end, prediction QUALIFY rank <= 5"""
