"""Session settings and the shared working folder.

All time arithmetic in waitlens works on TIMESTAMP_NTZ values and does not depend
on the session time zone; the session is still pinned to UTC so that anything a
user adds on top behaves the same on every cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

#: Settings waitlens expects; AQE coalesces small shuffles and splits skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.files.openCostInBytes": "1m",
}

#: Spark's own sizes of scan tasks: the most bytes of one, and what each further file counts beside its bytes.
#: A logged row takes 3 bytes in a file but about 200 in memory, so a task of that size would sort and group on disk.
DEFAULT_SCAN_SIZES = {"spark.sql.files.maxPartitionBytes": 128 << 20, "spark.sql.files.openCostInBytes": 4 << 20}


def build_session(master: str | None = None, app_name: str = "waitlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, let feed responses repeat a key, and keep scan tasks small enough for memory.

    waitlens' own expressions do not depend on it; the pin keeps anything a
    caller adds on top consistent.  Partition overwrites are requested per write,
    so the session's overwrite mode is left alone, and so are sizes of scan tasks that the caller has chosen.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for key, size in DEFAULT_SCAN_SIZES.items():
        if spark.conf.get(key) == f"{size}b":
            spark.conf.set(key, RECOMMENDED_CONF[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and materialised tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private folder of its own (as in tests); on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running waitlens jobs")
    folder = tempfile.mkdtemp(prefix="waitlens-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def run_together(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps, such as small writes, at the same time, so that no core waits for the last task of each.

    Every step ends before this returns; then the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
