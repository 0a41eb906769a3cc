"""Bodies count only as one whole JSON document; ingestion appends and can be repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waitlens.functions import payload
from waitlens.operators import ingest
from waitlens.plans import store
from waitlens.session import prepare
from waitlens.sources.polls import ENVELOPE_SCHEMA

# Bodies made up for the test, and whether each is one JSON document.
BODIES = [
    ('{"a": 1}', True), ('{"a": 1}' + " " * 200, True), ('\n\t {"a": [1, 2]} \n', True), ("[]", True), ("12", True), ("true", True),
    ('{"a": 1, "a": 2}', True), ('{"a": 1} {"a": 2}', False), ('{"a": 1} x}', False), ('{"a": 1}] x', False), ("12 abc", False),
    ("true story", False), ('{"a": 1', False), ("", False), ("1, 2", False), ("<html></html>", False), (None, False)]


def test_body_is_one_whole_document(spark):
    prepare(spark)
    rows = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "id int, body string")
    got = {r.id: r.ok for r in rows.select("id", payload.parse_body("body").isNotNull().alias("ok")).collect()}
    assert [got[i] for i in range(len(BODIES))] == [ok for _, ok in BODIES]


def poll(poll_id: int, minute: int, wait: int) -> tuple:
    at = dt.datetime(2024, 1, 15, 0, minute)
    item = '{"id": "r", "name": "Ride", "entityType": "SHOW", "status": "OPERATING", "queue": {"STANDBY": {"waitTime": %d}}}' % wait
    return poll_id, "f", at, at, 200, '{"liveData": [%s]}' % item


def test_second_run_appends_and_repeated_run_adds_nothing(spark, tmp_path):
    prepare(spark)
    for rows, waits in (([poll(1, 0, 5)], [5]), ([poll(2, 5, 10)], [5, 10]), ([poll(2, 5, 99), poll(1, 0, 5)], [5, 10])):
        store.ingest_polls(spark, spark.createDataFrame(rows, ENVELOPE_SCHEMA), str(tmp_path / "polls"))
        assert sorted(r.wait_minutes for r in store.read_ingested(spark, str(tmp_path / "polls")).collect()) == waits
    assert store.read_counts(spark, str(tmp_path / "polls")).count() == 2


def test_nothing_is_stored_before_the_first_poll(spark, tmp_path):
    for read in (store.read_ingested, store.read_rejected, store.read_counts):
        assert read(spark, str(tmp_path / "none")).collect() == []


def test_run_that_stopped_after_the_log_is_completed(spark, tmp_path, monkeypatch):
    prepare(spark)
    out, polls = str(tmp_path / "polls"), spark.createDataFrame([poll(1, 0, 5), poll(2, 5, 10)], ENVELOPE_SCHEMA)
    publish = store.publish_in_parts

    def stop_after_log(rows, table_dir, *rest):
        if not table_dir.endswith("/log"):
            raise RuntimeError("stopped for the test")
        publish(rows, table_dir, *rest)

    monkeypatch.setattr(store, "publish_in_parts", stop_after_log)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        store.ingest_polls(spark, polls, out)
    monkeypatch.undo()
    assert store.read_counts(spark, out).count() == 0
    for _ in range(2):
        store.ingest_polls(spark, polls, out)
        assert (store.read_ingested(spark, out).count(), store.read_counts(spark, out).count()) == (2, 2)


def test_repeated_poll_is_found_whatever_its_time(spark, tmp_path):
    prepare(spark)
    out, moved = str(tmp_path / "polls"), poll(1, 0, 99)
    store.ingest_polls(spark, spark.createDataFrame([poll(1, 0, 5)], ENVELOPE_SCHEMA), out)
    moved = (moved[0], moved[1], moved[2] + dt.timedelta(days=40), *moved[3:])
    store.ingest_polls(spark, spark.createDataFrame([moved], ENVELOPE_SCHEMA), out)
    assert [r.wait_minutes for r in store.read_ingested(spark, out).collect()] == [5]


def test_duplicates_are_looked_up_in_own_parts_only(spark, tmp_path):
    prepare(spark)
    out = str(tmp_path / "polls")
    for number in (1, 20_001, 40_001):
        store.ingest_polls(spark, spark.createDataFrame([poll(number, 0, 5)], ENVELOPE_SCHEMA), out)
    key = spark.createDataFrame([(20_001, "x"), (20_002, "y")], "poll_id long, name string")
    checked = store.without_held(key, f"{out}/poll_counts", "new", store.POLL_PART, [2])
    assert [r.poll_id for r in checked.collect()] == [20_002]
    read = [f for f in checked.inputFiles() if "poll_counts" in f]
    assert read and all(f"{store.POLL_PART}=2/" in f for f in read)


def test_poll_number_without_row_key_is_an_error(spark):
    prepare(spark)
    outcomes = ingest.poll_outcomes(spark.createDataFrame([poll(1 << 43, 0, 5)], ENVELOPE_SCHEMA))
    with pytest.raises(Exception, match="no row key"):
        ingest.observations_from(outcomes).select(F.max("obs_id")).collect()


def test_small_batch_takes_few_tasks_whatever_the_shuffle_partitions(spark, tmp_path):
    prepare(spark)
    before, tracker = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.sparkContext.setJobGroup("small batch", "small batch")
    try:
        dates = store.ingest_polls(spark, spark.createDataFrame([poll(1, 0, 5)], ENVELOPE_SCHEMA), str(tmp_path / "polls"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("small batch") for stage in tracker.getJobInfo(job).stageIds]
    # Stages whose output was there already are listed without having run.
    assert max(stage.numCompletedTasks for stage in stages if stage) < 64
    assert dates == [dt.date(2024, 1, 15)]
    assert sorted(f.name for f in (tmp_path / "polls").iterdir()) == ["log", "poll_counts", "rejected"]
