"""Parquet tables that grow by whole loads.

A load is written to a hidden folder inside the table and then renamed into place, so a
reader sees all of its rows or none, and a load that stopped halfway leaves nothing that
is ever read.  A load has a name: adding it again changes nothing, so a job or
micro-batch that is repeated after a crash cannot count its rows twice.

Two layouts exist.  :func:`publish` puts a whole load in one folder, ``load=<name>``.
:func:`publish_in_parts` puts the rows of each value of a column, such as a date, in
``<column>=<value>/load=<name>``; the rows of a value appear at once, and later jobs list only the values that they need.

The rename is atomic where the file system makes it so, as local disks and HDFS do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from waitlens.sources.log import no_rows, read_or_empty

LOAD = "load"


class Folder:
    """A folder in any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._files = self._new_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(f"{self.path}/{name}"))

    def names(self, name: str) -> list[str]:
        """What lies in a folder inside this one."""
        return [found.getPath().getName() for found in self._files.listStatus(self._new_path(f"{self.path}/{name}"))]

    def make(self, name: str) -> None:
        self._files.mkdirs(self._new_path(f"{self.path}/{name}"))

    def move(self, name: str, to: str) -> None:
        if not self._files.rename(self._new_path(f"{self.path}/{name}"), self._new_path(f"{self.path}/{to}")):
            raise OSError(f"could not move {self.path}/{name} to {to}")

    def remove(self, name: str) -> None:
        self._files.delete(self._new_path(f"{self.path}/{name}"), True)


def new_load_name() -> str:
    return uuid.uuid4().hex


def publish(rows: DataFrame, table_dir: str, load: str, partition_by: str | None = None) -> bool:
    """Add ``rows`` to the table as load ``load``, all at once; False if the table holds that load already."""
    folder, staged = Folder(rows.sparkSession, table_dir), f"_staged-{new_load_name()}"
    if folder.has(f"{LOAD}={load}"):
        return False
    writer = rows.write if partition_by is None else rows.write.partitionBy(partition_by)
    try:
        writer.parquet(f"{folder.path}/{staged}")
        folder.move(staged, f"{LOAD}={load}")
    except BaseException:
        folder.remove(staged)
        raise
    return True


def publish_in_parts(rows: DataFrame, table_dir: str, load: str, column: str) -> None:
    """Add ``rows`` to the table value by value of ``column``; a value that holds load ``load`` already stays as it is."""
    folder, staged = Folder(rows.sparkSession, table_dir), f"_staged-{new_load_name()}"
    try:
        rows.write.partitionBy(column).parquet(f"{folder.path}/{staged}")
        for part in folder.names(staged):
            if part.startswith(f"{column}=") and not folder.has(f"{part}/{LOAD}={load}"):
                folder.make(part)
                folder.move(f"{staged}/{part}", f"{part}/{LOAD}={load}")
    finally:
        folder.remove(staged)


def with_load(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())])


def read_loads(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of the table with the name of their load; none if there is no table yet."""
    return read_or_empty(spark, table_dir, with_load(schema))


def read_in_parts(spark: SparkSession, table_dir: str, schema: T.StructType, column: str, values: Iterable) -> DataFrame:
    """Rows of some values of ``column`` in a table written by :func:`publish_in_parts`; no other part is listed or read."""
    folder, wanted = Folder(spark, table_dir), with_load(schema)
    held = [f"{folder.path}/{part}" for part in (f"{column}={value}" for value in sorted(set(values))) if folder.has(part)]
    if not held:
        return no_rows(spark, wanted)
    return spark.read.schema(wanted).option("basePath", folder.path).parquet(*held).select(*wanted.fieldNames())
