"""Tests for the demand forecast against hand-computed values and holdout data."""

from datetime import timedelta

import numpy as np
from pyspark.sql.functions import col

from hotzones.operators.forecast import forecast_demand
from hotzones.sources.tables import create_local_df
from tests.support import assert_same_rows, at, collect_rows

SCORED_SCHEMA = "dt timestamp, prediction int"
WEEK_SECONDS = timedelta(weeks=1).total_seconds()


def test_empty_zone_counts_as_zero_and_empty_hour_as_missing(spark):
    pickups = (
        [(at(0), 0)] * 4
        + [(at(WEEK_SECONDS + 3599), 1)] * 2
        + [(at(3 * WEEK_SECONDS), 1), (None, 0)]
    )
    forecast_df = forecast_demand(
        create_local_df(spark, pickups, SCORED_SCHEMA), weeks=2
    )
    assert_same_rows(
        forecast_df,
        [
            (at(0), 0, 4, None),
            (at(WEEK_SECONDS), 0, 0, 4.0),
            (at(WEEK_SECONDS), 1, 2, 0.0),
            (at(2 * WEEK_SECONDS), 0, None, 2.0),
            (at(2 * WEEK_SECONDS), 1, None, 1.0),
            (at(3 * WEEK_SECONDS), 1, 1, 2.0),
            (at(4 * WEEK_SECONDS), 1, None, 1.0),
            (at(5 * WEEK_SECONDS), 1, None, 1.0),
        ],
    )


def test_forecast_captures_seasonality_in_holdout_week(spark):
    rng = np.random.default_rng(0)
    rates = 20 + 15 * np.sin(np.arange(168) * 2 * np.pi / 24)
    *history, holdout = rng.poisson(rates, (5, 168))
    hours = np.repeat(np.arange(4 * 168), np.concatenate(history))
    pickups_df = create_local_df(
        spark, [(at(3600 * int(hour)), 0) for hour in hours], SCORED_SCHEMA
    )
    future_df = (
        forecast_demand(pickups_df)
        .filter(col("pickups").isNull())
        .orderBy("hour_start")
    )
    predicted = np.array([row[-1] for row in collect_rows(future_df)][:168])
    assert (
        np.abs(predicted - holdout).mean()
        < 0.5 * np.abs(np.mean(history) - holdout).mean()
    )
