"""Alerts and reports that follow landed polls, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from oracle import normalise
from waitlens.functions import time as tf
from waitlens.operators import aggregates as agg
from waitlens.operators.enrich import labelled_readings
from waitlens.plans import board, heatmap, store, timetable
from waitlens.session import prepare
from waitlens.sources.log import OBSERVATION_COLUMNS
from waitlens.sources.polls import ENVELOPE_SCHEMA
from waitlens.streaming import live

START = dt.datetime(2024, 1, 15, 14, 50)


def poll(number, after, **waits):
    """A response made up for the test; ``after`` is in minutes, and None stands for a closed ride."""
    items = [{"id": ride, "name": f"Ride {ride}", "entityType": "ATTRACTION", "status": "CLOSED" if wait is None else "OPERATING",
              "queue": {"STANDBY": {"waitTime": wait}}} for ride, wait in waits.items()]
    at = START + dt.timedelta(minutes=after)
    return number, "f", at, at, 200, json.dumps({"liveData": items})


DAY = 24 * 60
POLLS = [poll(1, 0, a=30, b=5), poll(2, 5, a=10, b=5), poll(3, 2 * DAY, a=15), poll(4, 2 * DAY + 5, a=None, b=10), poll(5, 2 * DAY + 10, a=12, b=30)]
#: Between polls 2 and 3 with a long queue: ride a's alert of poll 3 appears only once it has landed.
LATE = poll(6, DAY, a=60)
#: Just before poll 2 with a short queue: poll 2's alert goes.
EARLY = poll(7, 3, a=10)


def run(spark, start, folder, batches, *inputs):
    """Land each batch as a file and run the job to the end after each, so that it restarts every time."""
    for batch in batches:
        spark.createDataFrame(batch, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        start(spark, f"{folder}/landing", f"{folder}/tables", f"{folder}/checkpoints", *inputs, available_now=True).awaitTermination()
    return f"{folder}/tables"


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_alerts_do_not_depend_on_landing_order(spark, tmp_path, order):
    prepare(spark)
    lists = spark.createDataFrame([(1, "Ride a", 1), (1, "Ride a", 2), (2, "Ride b", 1), (2, "Ride a", 2), (3, "ride a", 1)],
                                  "list_id long, entity_name string, position int")
    batches = [POLLS[:3] + [LATE], [*POLLS[3:], POLLS[0]], [EARLY]]
    tables = run(spark, live.start_alerts, str(tmp_path), [batches[i] for i in order], lists)
    found = sorted((r.list_id, r.poll_id, r.entity_id, r.wait_minutes) for r in live.read_alerts(spark, tables).collect())
    ride_a = [(3, "a", 15), (5, "a", 12), (7, "a", 10)]
    assert found == sorted([(n, *alert) for n, alert in itertools.product((1, 2), ride_a)] + [(2, 1, "b", 5)])


def test_alert_is_withdrawn_with_its_whole_date(spark, tmp_path):
    prepare(spark)
    lists = spark.createDataFrame([(1, "Ride a", 1)], "list_id long, entity_name string, position int")
    tables = run(spark, live.start_alerts, str(tmp_path), [[poll(1, 2 * DAY, a=5)]], lists)
    assert [r.poll_id for r in live.read_alerts(spark, tables).collect()] == [1]
    run(spark, live.start_alerts, str(tmp_path), [[poll(2, 0, a=5)]], lists)
    assert [r.poll_id for r in live.read_alerts(spark, tables).collect()] == [2]


def test_reports_of_touched_days_equal_a_full_recomputation(spark, tmp_path):
    prepare(spark)
    older, labels = fx.log(spark), fx.labels(spark)
    tables = run(spark, live.start_live_reports, str(tmp_path), [POLLS[2:], [*POLLS[:3], LATE]], older, labels)
    added = store.read_ingested(spark, tables).select(*OBSERVATION_COLUMNS)
    whole = older.select(*OBSERVATION_COLUMNS).union(added)
    days = added.select(tf.local_date("observed_at").alias("local_date")).distinct()
    readings = labelled_readings(whole, labels)
    wanted = {"timetable": timetable.timetable_report(readings), "heatmap": heatmap.heatmap_report(readings), "summary": agg.daily_summary(readings)}
    for name, report in wanted.items():
        stored = spark.read.parquet(f"{tables}/reports/{name}").select(*report.columns)
        assert normalise(stored.collect()) == normalise(report.join(F.broadcast(days), "local_date", "left_semi").collect())
    open_now = board.current_board(whole, labels)
    assert normalise(spark.read.parquet(f"{tables}/reports/board").select(*open_now.columns).collect()) == normalise(open_now.collect())
