"""Demand reports over scored pickups: rows with a timestamp `dt` and a zone in `prediction`.

Every report starts with a count that is partially aggregated map-side. Subsequent window functions
see at most one row per zone and calendar slot, regardless of the number of pickups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    floor,
    grouping,
    lead,
    lit,
    month,
    row_number,
    weekday,
    when,
)
from pyspark.sql.types import DateType

from hotzones.defaults import TOP_N, SEED
from hotzones.functions.clock import utc_date, utc_hour
from hotzones.operators.ranking import top_n_per_group
from hotzones.operators.windows import WINDOW_COLUMNS, SlidingWindows

SLOT_COLUMNS = ("month", "day", "hour")

SCORED_VIEW = "scored_trips"
COUNT_BY_ZONE_SQL = "SELECT prediction, count(prediction) AS count FROM IDENTIFIER(:view) GROUP BY prediction"
COUNT_BY_HOUR_SQL = (
    "SELECT hour AS hr, count(prediction) AS ct FROM IDENTIFIER(:view) GROUP BY hour"
)

_REPORTS = {
    "calendar": (*SLOT_COLUMNS, "prediction"),
    "hour_cluster": ("hour", "prediction"),
    "cluster": ("prediction",),
    "hour": ("hour",),
}


def drop_null_timestamps(pickups: DataFrame) -> DataFrame:
    """Drop pickups with a null `dt`."""
    return pickups.filter(col("dt").isNotNull())


def with_calendar_parts(pickups: DataFrame) -> DataFrame:
    """Add the UTC `month`, `day` of the month and `hour` of `dt`. A `DateType` value has hour 0."""
    if isinstance(pickups.schema["dt"].dataType, DateType):
        date = col("dt")
        hour = when(col("dt").isNotNull(), 0)
    else:
        date, hour = utc_date("dt"), utc_hour("dt")
    return pickups.withColumns(
        {"month": month(date), "day": dayofmonth(date), "hour": hour}
    )


def register_scored_view(scored: DataFrame, view: str = SCORED_VIEW) -> None:
    """Register scored pickups and their calendar parts as a temporary view."""
    with_calendar_parts(scored).createOrReplaceTempView(view)


def query_view(
    spark: SparkSession, statement: str, view: str = SCORED_VIEW
) -> DataFrame:
    """Run a SQL statement that reads from `IDENTIFIER(:view)`, such as `COUNT_BY_ZONE_SQL`."""
    return spark.sql(statement, args={"view": view})


def count_by_zone(scored: DataFrame) -> DataFrame:
    """Count pickups per zone."""
    return scored.groupBy("prediction").count()


def _count_by(scored: DataFrame, *calendar_cols: str) -> DataFrame:
    return with_calendar_parts(scored).groupBy(*calendar_cols, "prediction").count()


def count_by_slot_and_zone(scored: DataFrame) -> DataFrame:
    """Count pickups per month, day, hour and zone; `row_no` orders by day, hour, zone, month."""
    row_no = row_number().over(Window.orderBy("day", "hour", "prediction", "month"))
    return _count_by(scored, *SLOT_COLUMNS).withColumn("row_no", row_no)


def count_by_hour_and_zone(scored: DataFrame) -> DataFrame:
    """Count pickups per hour of day and zone; `row_no` orders by descending count."""
    return _rank_by_count(_count_by(scored, "hour"))


def roll_up(slot_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derive `count_by_hour_and_zone` and `count_by_zone` from `count_by_slot_and_zone`."""
    total = F.sum("count").alias("count")
    hourly_counts = slot_counts.groupBy("hour", "prediction").agg(total)
    return _rank_by_count(hourly_counts), slot_counts.groupBy("prediction").agg(total)


def _rank_by_count(hourly_counts: DataFrame) -> DataFrame:
    row_no = row_number().over(Window.orderBy(desc("count"), "hour", "prediction"))
    return hourly_counts.withColumn("row_no", row_no)


def all_reports(scored: DataFrame) -> DataFrame:
    """Compute the `calendar`, `hour_cluster`, `cluster` and `hour` counts in a single pass."""
    keys = _REPORTS["calendar"]
    grouping_mask = array(*[grouping(key) == 0 for key in keys])
    report_names = [
        when(grouping_mask == lit([key in report_keys for key in keys]), name)
        for name, report_keys in _REPORTS.items()
    ]
    return (
        _count_by(scored, *SLOT_COLUMNS)
        .groupingSets(list(_REPORTS.values()), *keys)
        .agg(coalesce(*report_names).alias("report"), F.sum("count").alias("count"))
        .select("report", *keys, "count")
    )


def busiest_zone_by_slot(scored: DataFrame) -> DataFrame:
    """Return each slot's busiest zone, breaking ties by lowest ID; `leaders` counts tied zones."""
    max_count = F.max("count").over(Window.partitionBy(*SLOT_COLUMNS))
    return (
        _count_by(drop_null_timestamps(scored), *SLOT_COLUMNS)
        .withColumn("leader", when(col("count") == max_count, col("prediction")))
        .groupBy(*SLOT_COLUMNS)
        .agg(
            F.min("leader").alias("prediction"),
            F.max("count").alias("pickups"),
            F.sum("count").alias("slot_pickups"),
            count("leader").cast("int").alias("leaders"),
        )
    )


def busiest_zone_by_hour(scored: DataFrame) -> DataFrame:
    """Return the busiest zone per hour of day, its share of pickups, and the runner-up if any."""
    hour_window = Window.partitionBy("hour")
    rank_window = hour_window.orderBy(desc("count"), "prediction")
    return (
        _count_by(drop_null_timestamps(scored), "hour")
        .select(
            "hour",
            "prediction",
            col("count").alias("pickups"),
            (col("count") / F.sum("count").over(hour_window)).alias("share"),
            lead("prediction").over(rank_window).alias("runner_up"),
            lead("count").over(rank_window).alias("runner_up_pickups"),
            row_number().over(rank_window).alias("rank"),
        )
        .filter(col("rank") == 1)
        .drop("rank")
    )


def base_shares(scored: DataFrame) -> DataFrame:
    """Count pickups per zone and base, with each count's share of the zone and base totals."""
    pickups = col("pickups")
    zone_base_counts = scored.groupBy("prediction", "base").agg(
        count("*").alias("pickups")
    )
    # A base has few zones, but a zone may have too many bases for a window, so join zone totals.
    zone_totals = zone_base_counts.groupBy("prediction").agg(
        F.sum(pickups).alias("zone_pickups")
    )
    return zone_base_counts.join(zone_totals, "prediction", "left").select(
        *zone_base_counts.columns,
        (pickups / col("zone_pickups")).alias("share_of_cluster"),
        (pickups / F.sum(pickups).over(Window.partitionBy("base"))).alias(
            "share_of_base"
        ),
    )


def cube_by_zone_and_time(scored: DataFrame) -> DataFrame:
    """Count pickups and active days by zone, weekday (Monday is 1) and hour, with all subtotals."""
    return (
        drop_null_timestamps(scored)
        .groupBy(
            "prediction", utc_date("dt").alias("date"), utc_hour("dt").alias("hour")
        )
        .count()
        .withColumn("weekday", weekday("date") + 1)
        .cube("prediction", "weekday", "hour")
        .agg(
            F.sum("count").alias("pickups"), count_distinct("date").alias("active_days")
        )
    )


def busiest_cells(
    scored: DataFrame, cells_per_degree: int = 256, places: int = TOP_N
) -> DataFrame:
    """Rank the busiest grid cells in each zone, excluding out-of-range coordinates."""
    cell_counts = (
        scored.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
        .groupBy(
            "prediction",
            floor(col("lat") * cells_per_degree).cast("int").alias("cell_y"),
            floor(col("lon") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(count("*").alias("pickups"))
    )
    ranked = top_n_per_group(
        cell_counts, ["prediction"], [desc("pickups"), "cell_y", "cell_x"], places
    )
    return ranked.select("prediction", "rank", "cell_y", "cell_x", "pickups")


def estimate_by_hour_and_zone(
    scored: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Estimate pickups per hour of day and zone by randomly sampling a `fraction` of the rows."""
    sample_count = col("count")
    return _count_by(
        drop_null_timestamps(scored).sample(fraction, seed), "hour"
    ).select(
        "hour",
        "prediction",
        sample_count.alias("sampled"),
        (sample_count / fraction).alias("estimate"),
    )


def count_by_window_and_zone(scored: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Count `pickups` per sliding window and zone."""
    pane_counts = (
        drop_null_timestamps(scored)
        .groupBy(windows.pane("dt").alias("pane"), "prediction")
        .count()
    )
    return (
        windows.spread(pane_counts, "pane")
        .groupBy(*WINDOW_COLUMNS, "prediction")
        .agg(F.sum("count").alias("pickups"))
    )


def rank_zones(counts: DataFrame) -> DataFrame:
    """Sum the results of `count_by_window_and_zone` and rank all zones within each window."""
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("pickups"), "prediction"
    )
    return (
        counts.repartition("window_start")
        .groupBy(*WINDOW_COLUMNS, "prediction")
        .agg(F.sum("pickups").alias("pickups"))
        .withColumn("rank", row_number().over(rank_window))
    )
