"""Loads appear whole, once, and leave nothing behind when they fail."""

from __future__ import annotations

import os
import threading

import pytest
from pyspark.sql import functions as F

import fixtures as fx
from waitlens.plans import store
from waitlens.sources import loads
from waitlens.sources.log import OBSERVATION_SCHEMA


def test_reader_sees_all_rows_of_a_load_or_none(spark, tmp_path):
    table, location = "obs_log_test_whole", str(tmp_path / "log")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    store.create_log_table(spark, table, location)
    rows = spark.range(60_000).select(
        F.col("id").alias("obs_id"), F.lit("a").alias("entity_id"), F.lit("A").alias("entity_name"), F.lit(5).alias("wait_minutes"),
        F.lit("OPERATING").alias("status"), F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(cast(id % 40 as int))").alias("observed_at"))
    seen, done = set(), threading.Event()

    def look():
        while not done.is_set():
            seen.add(loads.read_loads(spark, location, OBSERVATION_SCHEMA).count())

    reader = threading.Thread(target=look)
    reader.start()
    try:
        for _ in range(3):
            store.append_to_log(spark, rows.repartition(6), table, "log")
    finally:
        done.set()
        reader.join()
    assert seen <= {0, 60_000, 120_000, 180_000} and spark.table(table).count() == 180_000
    assert spark.table(table).where("obs_date = date'2024-01-03'").count() == 4_500
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_load_that_stops_halfway_leaves_nothing(spark, tmp_path):
    table = str(tmp_path / "log")
    log = fx.log(spark)
    assert loads.publish(log, table, "first", "obs_date")
    broken = log.withColumn("wait_minutes", F.when(F.col("obs_id") < 12, 1).otherwise(F.raise_error(F.lit("made to fail")).cast("int")))
    with pytest.raises(Exception, match="made to fail"):
        loads.publish(broken.repartition(4, "obs_id"), table, "second", "obs_date")
    with pytest.raises(Exception, match="made to fail"):
        loads.publish_in_parts(broken.repartition(4, "obs_id"), str(tmp_path / "dates"), "second", "obs_date")
    assert os.listdir(table) == ["load=first"] and not list(tmp_path.glob("dates/*"))
    assert not loads.publish(log, table, "first", "obs_date")
    assert loads.read_loads(spark, table, OBSERVATION_SCHEMA).count() == 12


def test_only_wanted_dates_are_read(spark, tmp_path):
    table, log = str(tmp_path / "log"), fx.log(spark)
    days = sorted({r.obs_date for r in log.collect()})
    assert loads.read_in_parts(spark, table, OBSERVATION_SCHEMA, "obs_date", days).count() == 0
    loads.publish_in_parts(log, table, "a", "obs_date")
    loads.publish_in_parts(log, table, "b", "obs_date")
    loads.publish_in_parts(log, table, "a", "obs_date")
    first = loads.read_in_parts(spark, table, OBSERVATION_SCHEMA, "obs_date", days[:1])
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in first.inputFiles()} == {f"obs_date={days[0]}"}
    assert first.count() == 2 * log.where(F.col("obs_date") == days[0]).count()
    assert loads.read_loads(spark, table, OBSERVATION_SCHEMA).count() == 24
