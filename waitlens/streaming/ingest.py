"""Continuous ingestion of landed polls into the observation log.

Landed responses are read as a file stream.  Each micro-batch is judged like a
batch of polls (the earliest-landed copy of each poll counts) and appended as one load to
three tables: observation rows by date, polls without rows, and per-poll counts.
A poll is done once its count is written, so a copy that lands later adds
nothing, however late, and a batch replayed after a crash adds what was missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitlens.plans.store import INGESTED_SCHEMA, ingest_polls
from waitlens.sources.loads import LOAD, read_in_parts
from waitlens.sources.polls import stream_polls

#: The collector's poll interval, used as the default trigger.
POLL_INTERVAL = "300 seconds"


def load_name(batch: DataFrame, batch_id: int) -> str:
    """The load that a micro-batch makes: the same again if the batch is replayed, also after a restart."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId') or 'batch'}-{batch_id:09d}"


def start_batches(rows: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False,
                  trigger: str = POLL_INTERVAL) -> StreamingQuery:
    """Give every micro-batch to ``take``, every ``trigger`` or until the input is exhausted."""
    writer = rows.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def take_in(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Ingest a micro-batch of landed polls; returns the observations that it added to ``out_dir/log``."""
    spark, load = batch.sparkSession, load_name(batch, batch_id)
    dates = ingest_polls(spark, batch, out_dir, load)
    return read_in_parts(spark, f"{out_dir}/log", INGESTED_SCHEMA, "obs_date", dates).where(F.col(LOAD) == load).drop(LOAD)


def start_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = False, trigger: str = POLL_INTERVAL,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ingestion into ``out_dir/log``, ``out_dir/rejected`` and ``out_dir/poll_counts``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_polls(batch.sparkSession, batch, out_dir, load_name(batch, batch_id))

    return start_batches(stream_polls(spark, landing_dir, max_files_per_trigger), ingest, f"{checkpoint_dir}/ingest", available_now, trigger)
