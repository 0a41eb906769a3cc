"""Caller-supplied dimension tables and a size-checked broadcast.

* labels      ``entity_name, label``             display text per feed name
* tiers       ``entity_name, tier, tier_rank``   priority groups (ep 1, planned 2, runner_up 3)
* watch lists ``list_id, entity_name, position`` saved, ordered selections

Names are matched exactly: no case, white-space, apostrophe or width folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELS_SCHEMA = T.StructType([
    T.StructField("entity_name", T.StringType()),
    T.StructField("label", T.StringType()),
])

TIERS_SCHEMA = T.StructType([
    T.StructField("entity_name", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("tier_rank", T.IntegerType()),
])

WATCH_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

#: Largest dimension (in rows) that waitlens broadcasts to every task.
BROADCAST_ROW_LIMIT = 200_000


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(path)


def read_tiers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TIERS_SCHEMA).parquet(path)


def read_watch_lists(spark: SparkSession, path: str) -> DataFrame:
    """Saved selections; copies of a (list_id, position) row are dropped."""
    return spark.read.schema(WATCH_LISTS_SCHEMA).parquet(path).dropDuplicates()


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is left to the
    planner, which shuffles it (and AQE can still broadcast or split skew at run
    time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
