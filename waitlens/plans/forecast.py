"""Seasonal forecast of standby waits, scored on held-out days.

Queue waits repeat weekly and daily, so the model is a seasonal profile learnt
from history: for each ride, the mean reading per (ISO weekday, local hour),
falling back to the ride's mean per local hour and then to its overall mean
where the finer cell has too few readings.  Learning is three partial
aggregations; forecasting is a join of small keyed tables, so it scales with
the log like any report.

The last ``holdout_days`` local days of the log, but no more than half of its
days, are held out: the model learns
from the days before them, forecasts every (ride, day, hour) of the held-out
days, and is scored against the mean reading actually observed in that hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions import time as tf
from waitlens.operators.enrich import readings_only, with_local_time

#: Fewest readings a profile cell needs to be used instead of its fallback.
MIN_CELL_READINGS = 3

DEFAULT_HOLDOUT_DAYS = 14


def first_held_out_day(first_day: dt.date, last_day: dt.date, holdout_days: int = DEFAULT_HOLDOUT_DAYS) -> dt.date:
    """Start of the held-out days of a log; a log of a single day is all held out."""
    logged = (last_day - first_day).days + 1
    return last_day - dt.timedelta(days=max(1, min(holdout_days, logged // 2)) - 1)


def learn_profiles(train: DataFrame) -> dict[str, DataFrame]:
    """The three profile levels learnt from training readings (with local time)."""
    wd = tf.iso_weekday("local_date").cast("int").alias("weekday")
    return {
        "weekday_hour": train.groupBy("entity_id", wd, "hour").agg(
            F.avg("wait_minutes").alias("m_wh"), F.count(F.lit(1)).alias("n_wh")),
        "hour": train.groupBy("entity_id", "hour").agg(
            F.avg("wait_minutes").alias("m_h"), F.count(F.lit(1)).alias("n_h")),
        "overall": train.groupBy("entity_id").agg(F.avg("wait_minutes").alias("m_all")),
    }


def forecast(profiles: dict[str, DataFrame], targets: DataFrame, min_readings: int = MIN_CELL_READINGS) -> DataFrame:
    """Forecast for ``targets`` rows of (entity_id, local_date, hour)."""
    t = targets.withColumn("weekday", tf.iso_weekday("local_date").cast("int"))
    joined = (t.join(profiles["weekday_hour"], ["entity_id", "weekday", "hour"], "left")
              .join(profiles["hour"], ["entity_id", "hour"], "left")
              .join(profiles["overall"], ["entity_id"], "left"))
    use_wh = F.col("n_wh") >= min_readings
    use_h = F.col("n_h") >= min_readings
    value = F.when(use_wh, F.col("m_wh")).when(use_h, F.col("m_h")).otherwise(F.col("m_all"))
    level = (F.when(use_wh, F.lit("weekday_hour")).when(use_h, F.lit("hour"))
             .when(F.col("m_all").isNotNull(), F.lit("overall")))
    return joined.withColumn("forecast", bands.round_half_even(value, 1)).withColumn("model", level) \
        .drop("weekday", "m_wh", "n_wh", "m_h", "n_h", "m_all")


def wait_forecast(log: DataFrame, cutoff_day: dt.date, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Learn from local days before ``cutoff_day``; forecast and score every hour from it on.

    One row per (entity_id, local_date, hour) of the held-out days that has
    readings: the forecast, the observed hourly mean, the reading count, the
    absolute error and the profile level used.
    """
    rows = with_local_time(readings_only(log), offset_hours).select(
        "entity_id", "local_date", F.col("hour").cast("int").alias("hour"), "wait_minutes")
    cutoff = F.lit(cutoff_day).cast("date")
    train = rows.where(F.col("local_date") < cutoff)
    held = (rows.where(F.col("local_date") >= cutoff)
            .groupBy("entity_id", "local_date", "hour")
            .agg(bands.round_half_even(F.avg("wait_minutes"), 1).alias("actual"),
                 F.count(F.lit(1)).alias("readings")))
    scored = forecast(learn_profiles(train), held)
    return scored.withColumn("abs_error", bands.round_half_even(F.abs(F.col("forecast") - F.col("actual")), 1)) \
        .select("entity_id", "local_date", "hour", "forecast", "actual", "readings", "abs_error", "model")


def forecast_scores(scored: DataFrame) -> DataFrame:
    """Mean absolute and root-mean-square error per ride, weighting hours equally."""
    err = F.col("forecast") - F.col("actual")
    return scored.where(F.col("forecast").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("hours"),
        bands.round_half_even(F.avg(F.abs(err)), 2).alias("mae"),
        bands.round_half_even(F.sqrt(F.avg(err * err)), 2).alias("rmse"))
