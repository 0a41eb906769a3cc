"""Properties over made-up logs: order and partitioning do not matter, gaps hold only NULLs,
local days partition the log, and stored tables are pruned by date."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import normalise
from waitlens.functions import time as tf
from waitlens.operators import aggregates as agg
from waitlens.operators.enrich import labelled_readings
from waitlens.plans import store, timetable
from waitlens.sources.dims import LABELS_SCHEMA
from waitlens.sources.log import STORED_LOG_SCHEMA, typed_log

START = dt.datetime(2024, 5, 1, 10, 0, 0)

# made-up readings: (ride, minutes after START, wait or None, status)
reading = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3 * 24 * 60),
                    st.one_of(st.none(), st.integers(0, 240)),
                    st.sampled_from(["OPERATING", "DOWN", "CLOSED"]))

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _log(spark, rows, parts=None):
    data = [(i + 1, r, f"Ride {r}", w, s, (START + dt.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S"))
            for i, (r, m, w, s) in enumerate(rows)]
    df = spark.createDataFrame(data, STORED_LOG_SCHEMA)
    if parts:
        df = df.repartition(parts)
    return typed_log(df)


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60), st.integers(1, 7))
def test_reports_ignore_order_and_partitioning(spark, rows, parts):
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    one = labelled_readings(_log(spark, rows), labels)
    many = labelled_readings(_log(spark, list(reversed(rows)), parts), labels)
    # obs_id follows the list order, so compare reports that do not expose it
    for report in (agg.daily_summary, agg.hourly_profile, lambda r: timetable.timetable_report(r, 10)):
        assert normalise(report(one).collect()) == normalise(report(many).collect())


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60))
def test_gap_filling_adds_only_nulls(spark, rows):
    readings = labelled_readings(_log(spark, rows), spark.createDataFrame([], LABELS_SCHEMA))
    means = agg.slot_means(readings, 10).select("local_date", "slot", "label", "mean_wait")
    cells = timetable.timetable_report(readings, 10).where(~F.col("is_footer"))
    filled = cells.where(F.col("mean_wait").isNotNull()).select("local_date", "slot", "label", "mean_wait")
    assert normalise(filled.collect()) == normalise(means.collect())
    assert cells.groupBy("local_date", "slot", "label").count().where("count > 1").count() == 0


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=60))
def test_local_days_partition_the_log(spark, rows):
    log = _log(spark, rows).withColumn("d", tf.local_date("observed_at"))
    days = [r.d for r in log.select("d").distinct().collect()]
    total = 0
    for day in days:
        start, end = tf.local_day_bounds_utc(day, day)
        total += log.where((F.col("observed_at") >= F.lit(start)) & (F.col("observed_at") < F.lit(end))).count()
    assert total == len(rows)


def test_stored_table_reads_only_needed_dates(spark, tmp_path):
    rows = [("a", m, 10, "OPERATING") for m in range(0, 5 * 24 * 60, 97)]
    path = str(tmp_path / "table")
    store.write_partitioned(_log(spark, rows), path, "obs_date")
    day = dt.date(2024, 5, 2)
    got = store.scan_table_local_days(spark, path, day, day)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_date" in plan and "obs_date" in plan.split("PartitionFilters:")[1][:200]
    want = [r for r in _log(spark, rows).collect() if (r.observed_at + dt.timedelta(hours=9)).date() == day]
    assert sorted(r.obs_id for r in got.collect()) == sorted(r.obs_id for r in want)
