"""Columns most reports share: local time, display label and the readings filter.

Reports group by *label*, not by ride id: a label is the display text of the
feed name (or the name itself), so a renamed ride splits into two series and two
ids sharing a label merge into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import time as tf
from waitlens.sources.dims import bounded_broadcast

#: DuckDB statement of the typed log and the labelled readings, shared by the
#: DuckDB statements that state what each report returns.
TYPED_LOG_CTE = """
WITH log AS (
  SELECT obs_id, attraction_id AS entity_id, attraction_name AS entity_name, wait_minutes, status,
         CAST(fetched_at AS TIMESTAMP) AS observed_at,
         CAST(CAST(fetched_at AS TIMESTAMP) AS DATE) AS obs_date
  FROM wait_log
), labelled AS (
  SELECT log.*, COALESCE(nl.label, log.entity_name) AS label,
         log.observed_at + INTERVAL 9 HOUR AS local_ts,
         CAST(log.observed_at + INTERVAL 9 HOUR AS DATE) AS local_date,
         CAST(hour(log.observed_at + INTERVAL 9 HOUR) AS INTEGER) AS hour
  FROM log LEFT JOIN name_labels nl ON nl.entity_name = log.entity_name
), readings AS (
  SELECT * FROM labelled WHERE wait_minutes IS NOT NULL
)
"""


def with_local_time(log: DataFrame, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add ``local_ts``, ``local_date`` and ``hour`` (local hour of day)."""
    local_ts = tf.to_local("observed_at", offset_hours)
    return (log.withColumn("local_ts", local_ts)
               .withColumn("local_date", tf.date_of("local_ts"))
               .withColumn("hour", tf.local_hour("local_ts")))


def label_table(labels: DataFrame) -> DataFrame:
    """One label per feed name (the smallest if a name were listed twice)."""
    return labels.groupBy("entity_name").agg(F.min("label").alias("label"))


def with_labels(df: DataFrame, labels: DataFrame, name_col: str = "entity_name",
                out_col: str = "label") -> DataFrame:
    """Add the display label of ``name_col``: the label for an exact name match, else the name."""
    lab = bounded_broadcast(label_table(labels).select(
        F.col("entity_name").alias("_label_name"), F.col("label").alias("_label")))
    joined = df.join(lab, df[name_col] == lab["_label_name"], "left")
    return (joined.withColumn(out_col, F.coalesce(F.col("_label"), F.col(name_col)))
                  .drop("_label_name", "_label"))


def readings_only(df: DataFrame) -> DataFrame:
    """Rows that report a wait (NULL is "not reported"; 0 is a real reading)."""
    return df.where(F.col("wait_minutes").isNotNull())


def labelled_readings(log: DataFrame, labels: DataFrame,
                      offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Readings with local time and label: the common input of the reports.

    The readings filter runs before the label join, so it reaches the scan.
    """
    return with_labels(with_local_time(readings_only(log), offset_hours), labels)


def ranked(df: DataFrame, order_cols: list, name: str = "position", partition_cols: list | None = None,
           dtype: str = "int") -> DataFrame:
    """1-based ``row_number`` by ``order_cols`` within ``partition_cols``.

    Without partition columns this moves the rows into one task, so it is only
    used on results bounded by the catalog (one row per ride or label).
    """
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols) if partition_cols else Window.orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast(dtype))
