"""Scalar expressions: granularity, bands, levels, rounding, slots and day bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions import time as tf


@pytest.mark.parametrize("days, caption", [(1, "raw"), (2, "30 min"), (3, "30 min"), (4, "1 h"), (7, "1 h"),
                                           (8, "3 h"), (30, "3 h"), (31, "1 day")])
def test_granularity(days, caption):
    assert tf.choose_granularity(days)[1] == caption


def _one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("wait, band", [(0, "low"), (19, "low"), (20, "medium"), (44, "medium"), (45, "high"),
                                        (None, None)])
def test_wait_band(spark, wait, band):
    assert _one(spark, bands.wait_band, wait, "int") == band


@pytest.mark.parametrize("value, level", [(None, None), (54.0, 1), (55.0, 2), (99.0, 2), (100.0, 3), (149.0, 3),
                                          (150.0, 4), (199.0, 4), (200.0, 5)])
def test_congestion_level(spark, value, level):
    assert _one(spark, bands.congestion_level, value, "double") == level


@pytest.mark.parametrize("value, digits, expected", [(12.5, 0, 12.0), (13.5, 0, 14.0), (84.5, 0, 84.0),
                                                     (12.25, 1, 12.2), (81.6666, 1, 81.7)])
def test_round_half_even(spark, value, digits, expected):
    assert _one(spark, lambda c: bands.round_half_even(c, digits), value, "double") == expected


def test_cell_text(spark):
    assert _one(spark, bands.cell_text, None, "double") == "−"
    assert _one(spark, bands.cell_text, 48.0, "double") == "48"


@pytest.mark.parametrize("minutes, expected", [(5, "2024-01-15 09:05:00"), (10, "2024-01-15 09:00:00"),
                                               (15, "2024-01-15 09:00:00"), (60, "2024-01-15 09:00:00")])
def test_floor_to_minutes(spark, minutes, expected):
    df = spark.sql("SELECT timestamp_ntz'2024-01-15 09:07:59.5' AS t")
    got = df.select(tf.floor_to_minutes("t", minutes).alias("s")).first().s
    assert got == dt.datetime.fromisoformat(expected)


def test_truncate_and_caption(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-01-15 09:07:59.9' AS t")
    r = df.select(tf.truncate_to_second("t").alias("a"), tf.slot_caption("t").alias("c")).first()
    assert r.a == dt.datetime(2024, 1, 15, 9, 7, 59) and r.c == "09:07"


def test_time_zone_does_not_change_results(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = df.select(tf.floor_to_minutes("t", 10).alias("s"), tf.local_date("t").alias("d"),
                      tf.slot_caption("t").alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.s, r.d, r.c) == (dt.datetime(2024, 3, 10, 2, 30), dt.date(2024, 3, 10), "02:30")


def test_local_day_bounds():
    start, end = tf.local_day_bounds_utc(dt.date(2024, 1, 15), dt.date(2024, 1, 15))
    assert start == dt.datetime(2024, 1, 14, 15) and end == dt.datetime(2024, 1, 15, 15)


def test_relative_day():
    now = dt.datetime(2024, 1, 15, 16, 0)
    assert [tf.relative_local_day(now, n) for n in (0, 1, 2)] == [dt.date(2024, 1, 16), dt.date(2024, 1, 15),
                                                                    dt.date(2024, 1, 14)]
    with pytest.raises(ValueError):
        tf.relative_local_day(now, 3)
