"""Session settings: scan tasks fit in memory, and a size that the caller has chosen stays."""

from __future__ import annotations

from waitlens import session as ws

SCAN_SIZE = "spark.sql.files.maxPartitionBytes"


def test_scan_tasks_are_small_unless_chosen(spark):
    before = spark.conf.get(SCAN_SIZE)
    try:
        spark.conf.unset(SCAN_SIZE)
        assert ws.prepare(spark).conf.get(SCAN_SIZE) == "4m"
        spark.conf.set(SCAN_SIZE, "32m")
        assert ws.prepare(spark).conf.get(SCAN_SIZE) == "32m"
    finally:
        spark.conf.set(SCAN_SIZE, before)


def test_small_files_share_scan_tasks_unless_chosen(spark):
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.unset(key)
        assert ws.prepare(spark).conf.get(key) == "1m"
        spark.conf.set(key, "2m")
        assert ws.prepare(spark).conf.get(key) == "2m"
    finally:
        spark.conf.set(key, before)
