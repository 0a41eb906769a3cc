"""Sketches stay within their bounds; the forecast and clustering behave on made-up data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from oracle import tables_dir
from waitlens import jobs
from waitlens.operators.enrich import labelled_readings
from waitlens.plans import clusters, forecast
from waitlens.sources.dims import LABELS_SCHEMA
from waitlens.sources.log import STORED_LOG_SCHEMA, typed_log


def test_percentiles_within_rank_tolerance(spark):
    folder = tables_dir("sf0.001")
    approx = {(r.label, r.hour): r for r in jobs.approx_wait_percentiles(spark, folder).collect()}
    readings = labelled_readings(jobs._log(spark, folder), jobs._labels(spark, folder))
    groups = readings.groupBy("label", "hour").agg(F.sort_array(F.collect_list("wait_minutes")).alias("w")).collect()
    assert len(groups) == len(approx)
    for g in groups:
        w, n = g.w, len(g.w)
        r = approx[(g.label, g.hour)]
        assert r.readings == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target, slack = math.ceil(p * n), 0.01 * n
            ranks = [i + 1 for i, v in enumerate(w) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(slack, 1), (g.label, g.hour, p)


def test_distinct_counts_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    approx = {r.local_date: r for r in jobs.approx_distinct_daily(spark, folder).collect()}
    log = jobs._log(spark, folder).withColumn("d", F.to_date(F.col("observed_at") + F.expr("INTERVAL 9 HOURS")))
    exact = log.groupBy("d").agg(F.countDistinct("entity_id").alias("i"), F.countDistinct("entity_name").alias("n"))
    for r in exact.collect():
        a = approx[r.d]
        assert abs(a.ids - r.i) <= 0.05 * r.i and abs(a.names - r.n) <= 0.05 * r.n


def _made_up_pattern_log(spark, days=42):
    """Two made-up rides: one busy at 10:00 local, the other at 18:00, every day."""
    rows, k = [], 0
    start = dt.datetime(2024, 3, 1, 0, 0)
    for d in range(days):
        for h in range(24):
            for ride, peak in (("m", 10), ("e", 18)):
                k += 1
                wait = 60 if h == peak else 10
                t = start + dt.timedelta(days=d, hours=h) - dt.timedelta(hours=9)
                rows.append((k, ride, f"Ride {ride}", wait, "OPERATING", t.strftime("%Y-%m-%d %H:%M:%S")))
    return typed_log(spark.createDataFrame(rows, STORED_LOG_SCHEMA))


def test_forecast_learns_daily_pattern(spark):
    log = _made_up_pattern_log(spark)
    scored = forecast.wait_forecast(log, dt.date(2024, 4, 1))
    assert scored.count() > 0
    assert scored.agg(F.max("abs_error")).first()[0] == 0.0
    assert {r.model for r in scored.select("model").distinct().collect()} == {"weekday_hour"}
    scores = forecast.forecast_scores(scored).collect()
    assert all(s.mae == 0.0 for s in scores)


def test_clusters_separate_profiles(spark):
    log = _made_up_pattern_log(spark, days=3)
    readings = labelled_readings(log, spark.createDataFrame([], LABELS_SCHEMA))
    out = {r.label: r for r in clusters.profile_clusters(readings, k=2).collect()}
    assert out["Ride m"].cluster != out["Ride e"].cluster
    assert (out["Ride m"].peak_hour, out["Ride e"].peak_hour) == (10, 18)
