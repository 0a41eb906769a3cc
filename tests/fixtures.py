"""Small hand-built inputs with answers worked out by hand.

All rows, names, ids and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from waitlens.sources.dims import LABELS_SCHEMA, TIERS_SCHEMA, WATCH_LISTS_SCHEMA
from waitlens.sources.log import STORED_LOG_SCHEMA, typed_log

# obs_id, attraction_id, attraction_name, wait_minutes, status, fetched_at (UTC)
OBSERVATIONS = [
    (1, "a", "Alpha", 99, "OPERATING", "2024-01-14 14:59:59"),
    (2, "a", "Alpha", None, "CLOSED", "2024-01-14 15:00:00"),
    (3, "a", "Alpha", 5, "OPERATING", "2024-01-14 23:55:00"),
    (4, "a", "Alpha", 10, "OPERATING", "2024-01-15 00:00:00"),
    (5, "b", "Beta", 45, "OPERATING", "2024-01-15 00:00:00"),
    (6, "c", "Gamma", None, "OPERATING", "2024-01-15 00:00:00"),
    (7, "a", "Alpha", 15, "OPERATING", "2024-01-15 00:05:00"),
    (8, "b", "Beta", 50, "DOWN", "2024-01-15 00:05:00"),
    (9, "a", "Alpha", 19, "OPERATING", "2024-01-15 00:30:00"),
    (10, "b", "Beta", 150, "OPERATING", "2024-01-15 00:30:00"),
    (11, "d", "Delta", None, "CLOSED", "2024-01-15 14:59:59"),
    (12, "d", "Delta", 30, "DOWN", "2024-01-15 15:00:00"),
]

TIERS = [("Beta", "ep", 1), ("Gamma", "planned", 2), ("Omega", "runner_up", 3)]
LABELS = [("Beta", "ベータ™"), ("Delta", "Dr. Delta’s Ride")]

DAY = dt.date(2024, 1, 15)


def stored(spark: SparkSession, extra=()) -> DataFrame:
    return spark.createDataFrame(list(OBSERVATIONS) + list(extra), STORED_LOG_SCHEMA)


def log(spark: SparkSession, extra=()) -> DataFrame:
    return typed_log(stored(spark, extra))


def no_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LABELS_SCHEMA)


def labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LABELS, LABELS_SCHEMA)


def tiers(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TIERS, TIERS_SCHEMA)


def watch_list(spark: SparkSession, names, list_id: int = 1) -> DataFrame:
    return spark.createDataFrame([(list_id, n, i + 1) for i, n in enumerate(names)], WATCH_LISTS_SCHEMA)
