"""Kept tables (see :mod:`waitlens.plans.kept`) brought up to date by a stream of log rows.

Every micro-batch adds its own part to each table and changes nothing that is stored.  A part is named after its query and batch, so a batch
that is replayed after a stop adds nothing twice, and no watermark drops late rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waitlens.plans.kept import Kept, keep
from waitlens.sources.log import STORED_LOG_SCHEMA, typed_log
from waitlens.sources.polls import ANY_AGE
from waitlens.streaming.ingest import POLL_INTERVAL, load_name, start_batches


def start_keeping(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, tables: Sequence[Kept], available_now: bool = False,
                  trigger: str = POLL_INTERVAL, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``tables`` below ``root`` current from stored-log files landing in ``source_dir``."""
    reader = spark.readStream.schema(STORED_LOG_SCHEMA).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        keep(batch, root, load_name(batch, batch_id), tables)

    names = "-".join(table.name for table in tables)
    return start_batches(typed_log(reader.parquet(source_dir)), add, f"{checkpoint_dir}/{names}", available_now, trigger)
