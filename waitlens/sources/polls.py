"""Landed feed responses.

Every poll lands as one envelope row::

    poll_id BIGINT, feed_id STRING, received_at TIMESTAMP_NTZ,
    landed_at TIMESTAMP_NTZ, http_status INT, body STRING

``body`` is the raw response text and is NULL when the fetch failed.  A poll may
land more than once (same poll_id and body, later landed_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file counts as landed however old it is beside newer ones; by default, streams pass over those more than a week older.
ANY_AGE = {"maxFileAge": "36500d"}

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("feed_id", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses (Parquet) with the fixed envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_polls_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses stored as JSON lines, one envelope per line."""
    return spark.read.schema(ENVELOPE_SCHEMA).json(path)


def stream_polls(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses read as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def spread(polls: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread landed rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    Decoding a response is CPU-heavy while its row is small on disk, so a few
    large row groups would leave most cores idle.  Inputs that already have
    enough partitions (many landed files) are returned unchanged.
    """
    wanted = min_partitions or polls.sparkSession.sparkContext.defaultParallelism
    if polls.rdd.getNumPartitions() >= wanted:
        return polls
    return polls.repartition(wanted)
