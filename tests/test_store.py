"""Stored tables: creation keeps rows, appends do not deduplicate, reruns replace only their days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import fixtures as fx
from oracle import normalise
from waitlens import jobs
from waitlens.operators import aggregates as agg
from waitlens.operators.enrich import labelled_readings
from waitlens.operators.ingest import poll_outcomes
from waitlens.plans import store
from waitlens.sources.loads import publish_in_parts
from waitlens.sources.log import OBSERVATION_SCHEMA, no_rows
from waitlens.sources.polls import ENVELOPE_SCHEMA


def test_create_twice_keeps_rows_and_append_keeps_repeats(spark, tmp_path):
    table = "obs_log_test_keep"
    location = str(tmp_path / "log")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    out = store.load_log(spark, fx.log(spark), table, location)
    assert out.count() == 12
    store.create_log_table(spark, table, location)
    store.append_to_log(spark, fx.log(spark).where(F.col("obs_id") <= 2), table, "log")
    assert spark.table(table).count() == 14
    assert spark.table(table).where(F.col("obs_date") == "2024-01-14").count() == 5
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def appended_keys(spark, table, location, typed):
    """Keys of the rows of one made-up poll, appended after ``typed``."""
    body = '{"liveData": [{"id": "a", "name": "A", "entityType": "ATTRACTION", "status": "DOWN"}]}'
    polls = spark.createDataFrame([(0, "f", dt.datetime(2024, 1, 20), dt.datetime(2024, 1, 20), 200, body)], ENVELOPE_SCHEMA)
    combined = store.append_polls_to_log(spark, typed, poll_outcomes(polls), table, location)
    return sorted(r.obs_id for r in combined.where("source = 'poll'").collect())


def test_poll_rows_get_keys_above_all_stored_ones(spark, tmp_path):
    table, location, log = "obs_log_test_keys", str(tmp_path / "log"), fx.log(spark)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    top = log.agg(F.max("obs_id")).first()[0]
    assert appended_keys(spark, table, location, log.limit(0)) == [0]
    assert appended_keys(spark, table, location, log) == [0, top + 1]
    assert appended_keys(spark, table, location, log.where("obs_id = 1")) == [0, top + 1, top + 2]
    assert appended_keys(spark, table, location, no_rows(spark, OBSERVATION_SCHEMA)) == [0, top + 1, top + 2, top + 3]
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_loaded_rows_are_not_read_again_for_their_largest_key(spark, tmp_path, monkeypatch):
    table, held = "obs_log_test_read", []
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    aggregate = type(fx.log(spark)).agg
    monkeypatch.setattr(type(fx.log(spark)), "agg", lambda rows, *of: held.append(rows.count()) or aggregate(rows, *of))
    assert appended_keys(spark, table, str(tmp_path / "log"), fx.log(spark))
    assert sum(held) == 0
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_rerun_replaces_only_covered_days(spark, tmp_path):
    out_dir = str(tmp_path / "reports")
    readings = labelled_readings(fx.log(spark), fx.no_labels(spark))
    first = store.daily_reports(spark, readings, out_dir).collect()
    again = store.daily_reports(spark, readings, out_dir).collect()
    assert normalise(first) == normalise(again)
    one_day = readings.where(F.col("local_date") == fx.DAY).where(F.col("entity_id") == "a")
    after = store.daily_reports(spark, one_day, out_dir)
    days = {r.local_date: r for r in after.collect() if r.local_date != fx.DAY}
    assert days and all(d != fx.DAY for d in days)
    assert after.where(F.col("local_date") == fx.DAY).count() == 1
    full = agg.daily_summary(readings).where(F.col("local_date") != fx.DAY)
    assert normalise(after.where(F.col("local_date") != fx.DAY).collect()) == normalise(full.collect())


def test_repeated_refresh_adds_nothing(spark, data_root, tmp_path):
    out_dir = str(tmp_path / "refresh")
    first = normalise(jobs.nightly_refresh(spark, f"{data_root}/odd", out_dir).collect())
    held = spark.read.parquet(f"{out_dir}/log").count()
    assert normalise(jobs.nightly_refresh(spark, f"{data_root}/odd", out_dir).collect()) == first
    assert first and spark.read.parquet(f"{out_dir}/log").count() == held


def test_outliers_and_clean_log_hold_every_row_once(spark, data_root, tmp_path):
    out_dir = str(tmp_path / "split")
    outliers = jobs.wait_outliers(spark, f"{data_root}/sf0.01", out_dir)
    kept = spark.read.parquet(f"{out_dir}/log").select("obs_id")
    assert outliers.count() > 0
    every = jobs.typed_scan(spark, f"{data_root}/sf0.01").select("obs_id")
    together = kept.union(outliers.select("obs_id"))
    assert together.count() == every.count() and together.exceptAll(every).isEmpty()


def test_known_polls_are_looked_up_in_few_tasks(spark, tmp_path):
    counts = spark.range(60).select(F.col("id").alias("poll_id"), (F.col("id") % 30).alias(store.POLL_PART))
    polls, path = spark.range(50, 70).withColumnRenamed("id", "poll_id"), str(tmp_path / "counts")

    def fresh():
        return store.without_held(polls, path, "now", store.POLL_PART, range(30))

    assert "Join" not in fresh()._jdf.queryExecution().optimizedPlan().toString() and fresh().count() == 20
    for load in ("a", "b"):
        publish_in_parts(counts, path, load, store.POLL_PART)
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in fresh()._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.poll_id for r in fresh().collect()) == [*range(60, 70)]
