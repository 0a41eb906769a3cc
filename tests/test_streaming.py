"""Streams equal batch after several micro-batches and a restart; replays are not counted twice."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

from pyspark.sql import functions as F

import fixtures as fx
from oracle import normalise
from waitlens.operators import aggregates as agg
from waitlens.operators import ingest
from waitlens.plans import store
from waitlens.sources.polls import ENVELOPE_SCHEMA
from waitlens.streaming import ingest as sing
from waitlens.streaming.kept import start_keeping


def _land(df, folder, parts):
    for part in parts:
        df.where(part).coalesce(1).write.mode("append").parquet(folder)


def _drain(queries):
    for q in queries:
        q.awaitTermination()


def test_stream_ingest_equals_batch_with_late_and_repeated_polls(spark, scratch):
    # made-up responses; poll 2 lands twice, poll 4 lands hours late, poll 3 is undecodable
    t0 = dt.datetime(2024, 1, 15, 0, 0, 0)

    def b(*waits):
        return json.dumps({"liveData": [
            {"id": f"r{i}", "name": f"Ride {i}", "entityType": "ATTRACTION", "status": "OPERATING",
             "queue": {"STANDBY": {"waitTime": w}}} for i, w in enumerate(waits)]})

    rows = [
        (1, "f", t0, t0 + dt.timedelta(seconds=5), 200, b(5, 10)),
        (2, "f", t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=5, seconds=3), 200, b(15)),
        (2, "f", t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=50), 200, b(15)),
        (3, "f", t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=10, seconds=2), 502, "<html>bad</html>"),
        (4, "f", t0 + dt.timedelta(minutes=15), t0 + dt.timedelta(hours=5), 200, b(20, 25, 30)),
        (5, "f", t0 + dt.timedelta(minutes=20), t0 + dt.timedelta(minutes=20, seconds=1), None, None),
    ]
    polls = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    cut = [t0 + dt.timedelta(minutes=6), t0 + dt.timedelta(minutes=30)]
    rounds = [[F.col("landed_at") <= F.lit(cut[0])],
              [(F.col("landed_at") > F.lit(cut[0])) & (F.col("landed_at") <= F.lit(cut[1])),
               F.col("landed_at") > F.lit(cut[1])]]
    for parts in rounds:
        _land(polls, landing, parts)
        _drain([sing.start_ingest(spark, landing, f"{work}/polls", f"{work}/ck", available_now=True, max_files_per_trigger=1)])
    got = store.read_ingested(spark, f"{work}/polls").drop("obs_date")
    assert normalise(got.collect()) == normalise(ingest.ingest_payloads(polls).collect())
    rej = store.read_rejected(spark, f"{work}/polls")
    want_rej = ingest.rejected_polls(polls).where(F.col("rejected")).drop("rejected")
    assert normalise(rej.collect()) == normalise(want_rej.collect())
    counts = store.read_counts(spark, f"{work}/polls")
    assert normalise(counts.collect()) == normalise(ingest.poll_counts(polls).collect())
