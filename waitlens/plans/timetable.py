"""The timetable: a gap-free slot-by-ride table of mean waits with a footer row.

Long form is the primary output: one row per (day, slot, label) cell plus one
footer row per (day, label).  The slot axis of a day runs every M minutes from
its first to its last populated slot over all labels.  It is produced in one
pass over the slot means: each populated cell emits itself and the empty slots
up to its label's next populated cell, so no join multiplies slots by labels
and the means are computed once.  :func:`slot_pivot` turns one day into the
wide matrix for display; only its column list (the labels of one selection) is
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.functions import time as tf
from waitlens.operators.aggregates import DEFAULT_SLOT_MINUTES, SLOTTED_READINGS_CTE, slot_means
from waitlens.operators.catalog import watched_names
from waitlens.operators.enrich import TYPED_LOG_CTE, label_table, with_labels, with_local_time
from waitlens.sources.dims import bounded_broadcast

FOOTER_CAPTION = "footer"

CELL_TYPE = "array<struct<slot:timestamp_ntz,is_footer:boolean,mean_wait:double>>"


def _step(minutes: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def gap_filled_cells(means: DataFrame, keys: list, minutes: int) -> DataFrame:
    """Dense cells and one footer per (keys, label) from slot means, in one pass.

    ``means`` has ``keys`` + ``slot, label, mean_wait``.  Each populated cell
    emits itself and the empty slots up to the label's next populated cell; the
    label's first cell also emits those back to the group's first slot, its
    last cell those up to the group's last slot and the label's footer (the
    rounded mean of its cells).  Window partitions are one group (a day) or one
    (day, label) series, bounded by the slots of a day.
    """
    group = Window.partitionBy(*keys)
    series = Window.partitionBy(*keys, "label")
    ordered = series.orderBy("slot")
    step = _step(minutes)
    w = (means.withColumn("_lo", F.min("slot").over(group))
              .withColumn("_hi", F.max("slot").over(group))
              .withColumn("_next", F.lead("slot").over(ordered))
              .withColumn("_first", F.row_number().over(ordered) == 1)
              .withColumn("_foot", bands.round_half_even(F.avg("mean_wait").over(series), 0)))
    start = F.when(F.col("_first"), F.col("_lo")).otherwise(F.col("slot"))
    stop = F.when(F.col("_next").isNull(), F.col("_hi")).otherwise(F.col("_next") - step)
    cells = F.transform(F.sequence(start, stop, step), lambda t: F.struct(
        t.alias("slot"), F.lit(False).alias("is_footer"),
        F.when(t == F.col("slot"), F.col("mean_wait")).alias("mean_wait")))
    footer = F.when(F.col("_next").isNull(), F.array(F.struct(
        F.lit(None).cast("timestamp_ntz").alias("slot"), F.lit(True).alias("is_footer"),
        F.col("_foot").alias("mean_wait")))).otherwise(F.array().cast(CELL_TYPE))
    return w.select(*keys, "label", F.explode(F.concat(cells, footer)).alias("c")).select(*keys, "label", "c.*")


def timetable_report(readings: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Every local day's timetable in long form, with levels, captions and cell text."""
    return timetable_of(slot_means(readings, minutes), minutes)


def timetable_of(means: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """The timetable of slot means that are known already."""
    table = gap_filled_cells(means, ["local_date"], minutes)
    caption = F.when(F.col("is_footer"), F.lit(FOOTER_CAPTION)).otherwise(tf.slot_caption("slot"))
    return table.select("local_date", "slot", "label", "is_footer", "mean_wait",
                        bands.congestion_level("mean_wait").alias("level"), caption.alias("caption"),
                        bands.cell_text("mean_wait").alias("cell_text"))


def slot_footer(readings: DataFrame, minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Per local day and label, the footer figure and its congestion level."""
    foot = slot_means(readings, minutes).groupBy("local_date", "label").agg(
        bands.round_half_even(F.avg("mean_wait"), 0).alias("footer"))
    return foot.withColumn("level", bands.congestion_level("footer"))


def list_readings(log: DataFrame, watch_lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Readings whose feed name is on a saved selection, tagged with list_id, label and local time.

    A name listed twice keeps one copy of each reading per list.
    """
    names = bounded_broadcast(watched_names(watch_lists))
    kept = log.where(F.col("wait_minutes").isNotNull()).join(names, "entity_name", "inner")
    return with_labels(with_local_time(kept), labels)


def list_labels(watch_lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Per list, the distinct labels of its names and the smallest list position of each."""
    lab = bounded_broadcast(label_table(labels))
    named = watch_lists.join(lab, "entity_name", "left").withColumn(
        "label", F.coalesce("label", "entity_name"))
    return named.groupBy("list_id", "label").agg(F.min("position").alias("first_position"))


def watch_list_timetable(log: DataFrame, watch_lists: DataFrame, labels: DataFrame,
                         minutes: int = DEFAULT_SLOT_MINUTES) -> DataFrame:
    """Per saved selection and local day: the timetable of its rides, columns in selection order.

    ``column_pos`` numbers the day's labels by the smallest list position among
    each label's names; the order table is one row per (list, label), so it is
    broadcast when small.
    """
    keys = ["list_id", "local_date"]
    slotted = list_readings(log, watch_lists, labels).withColumn(
        "slot", tf.floor_to_minutes("local_ts", minutes))
    means = slotted.groupBy(*keys, "slot", "label").agg(
        bands.round_half_even(F.avg("wait_minutes"), 0).alias("mean_wait"))
    order = bounded_broadcast(list_labels(watch_lists, labels))
    table = gap_filled_cells(means, keys, minutes).join(order, ["list_id", "label"], "left")
    by_order = Window.partitionBy(*keys).orderBy("first_position", "label")
    heads = (table.where(F.col("is_footer")).select(*keys, "label", "first_position")
             .withColumn("column_pos", F.row_number().over(by_order).cast("int")).drop("first_position"))
    return table.join(heads, [*keys, "label"], "inner").select(
        "list_id", "local_date", "slot", "label", "column_pos", "is_footer", "mean_wait")


def column_names(labels: list[str], taken: tuple[str, ...]) -> list[str]:
    """The labels, with a number added where a name is taken already in any case."""
    used, names = {name.lower() for name in taken}, []
    for label in labels:
        name, n = label, 1
        while name.lower() in used:
            n += 1
            name = f"{label} ({n})"
        used.add(name.lower())
        names.append(name)
    return names


def slot_pivot(list_timetable: DataFrame) -> DataFrame:
    """One list's day of :func:`watch_list_timetable` as a wide table.

    ``list_timetable`` must hold a single (list_id, local_date).  Columns are
    ``slot``, ``caption`` and one column per label in selection order; labels
    without readings that day are absent; the footer is the last row (slot NULL).
    Labels that differ only in case get a number, as column names ignore case.
    """
    columns = list_timetable.select("column_pos", "label").distinct().orderBy("column_pos").collect()
    places = [r["column_pos"] for r in columns]
    wide = list_timetable.groupBy("slot", "is_footer").pivot("column_pos", places).agg(F.first("mean_wait"))
    wide = wide.withColumn("caption", F.when(F.col("is_footer"), F.lit(FOOTER_CAPTION))
                           .otherwise(tf.slot_caption("slot")))
    names = column_names([r["label"] for r in columns], ("slot", "caption"))
    return wide.select("slot", "caption", *[F.col(f"`{p}`") for p in places]).toDF("slot", "caption", *names).orderBy(
        F.col("slot").asc_nulls_last())


#: DuckDB statement of every day's slot means (10 minutes), bounds and grid.
TIMETABLE_CELLS_CTE = SLOTTED_READINGS_CTE + """
, means AS (SELECT local_date, slot, label, round_even(avg(wait_minutes), 0) AS mean_wait FROM slotted GROUP BY ALL)
, bounds AS (SELECT local_date, min(slot) AS lo, max(slot) AS hi FROM means GROUP BY local_date)
, grid AS (
  SELECT c.local_date, c.label, unnest(generate_series(b.lo, b.hi, INTERVAL 10 MINUTE)) AS slot
  FROM (SELECT DISTINCT local_date, label FROM means) c JOIN bounds b ON b.local_date = c.local_date)
, cells AS (
  SELECT g.local_date, g.slot, g.label, false AS is_footer, m.mean_wait
  FROM grid g LEFT JOIN means m ON m.local_date = g.local_date AND m.label = g.label AND m.slot = g.slot)
, foot AS (
  SELECT local_date, CAST(NULL AS TIMESTAMP) AS slot, label, true AS is_footer,
         round_even(avg(mean_wait), 0) AS mean_wait
  FROM means GROUP BY local_date, label)
"""

TIMETABLE_REPORT_SQL = TYPED_LOG_CTE + TIMETABLE_CELLS_CTE + """
SELECT local_date, slot, label, is_footer, mean_wait,
       CASE WHEN mean_wait IS NULL THEN NULL WHEN mean_wait < 55 THEN 1 WHEN mean_wait < 100 THEN 2
            WHEN mean_wait < 150 THEN 3 WHEN mean_wait < 200 THEN 4 ELSE 5 END AS level,
       CASE WHEN is_footer THEN 'footer' ELSE strftime(slot, '%H:%M') END AS caption,
       COALESCE(CAST(CAST(mean_wait AS BIGINT) AS VARCHAR), '−') AS cell_text
FROM (SELECT * FROM cells UNION ALL SELECT * FROM foot) t
"""

SLOT_FOOTER_SQL = TYPED_LOG_CTE + TIMETABLE_CELLS_CTE + """
SELECT local_date, label, mean_wait AS footer,
       CASE WHEN mean_wait IS NULL THEN NULL WHEN mean_wait < 55 THEN 1 WHEN mean_wait < 100 THEN 2
            WHEN mean_wait < 150 THEN 3 WHEN mean_wait < 200 THEN 4 ELSE 5 END AS level
FROM foot
"""

WATCH_LIST_TIMETABLE_SQL = TYPED_LOG_CTE + """
, lists AS (SELECT DISTINCT list_id, entity_name FROM watch_lists)
, kept AS (
  SELECT w.list_id, r.local_date, r.label,
         CAST(r.local_date AS TIMESTAMP)
           + to_minutes(CAST(floor((hour(r.local_ts) * 60 + minute(r.local_ts)) / 10) * 10 AS BIGINT)) AS slot,
         r.wait_minutes
  FROM readings r JOIN lists w ON w.entity_name = r.entity_name)
, means AS (SELECT list_id, local_date, slot, label, round_even(avg(wait_minutes), 0) AS mean_wait FROM kept GROUP BY ALL)
, bounds AS (SELECT list_id, local_date, min(slot) AS lo, max(slot) AS hi FROM means GROUP BY ALL)
, grid AS (
  SELECT c.list_id, c.local_date, c.label, unnest(generate_series(b.lo, b.hi, INTERVAL 10 MINUTE)) AS slot
  FROM (SELECT DISTINCT list_id, local_date, label FROM means) c
  JOIN bounds b ON b.list_id = c.list_id AND b.local_date = c.local_date)
, order_of AS (
  SELECT w.list_id, COALESCE(nl.label, w.entity_name) AS label, min(w.position) AS first_position
  FROM watch_lists w LEFT JOIN name_labels nl ON nl.entity_name = w.entity_name GROUP BY ALL)
, cols AS (
  SELECT c.list_id, c.local_date, c.label,
         CAST(row_number() OVER (PARTITION BY c.list_id, c.local_date ORDER BY o.first_position, c.label) AS INTEGER)
           AS column_pos
  FROM (SELECT DISTINCT list_id, local_date, label FROM means) c
  LEFT JOIN order_of o ON o.list_id = c.list_id AND o.label = c.label)
, cells AS (
  SELECT g.list_id, g.local_date, g.slot, g.label, false AS is_footer, m.mean_wait
  FROM grid g LEFT JOIN means m
    ON m.list_id = g.list_id AND m.local_date = g.local_date AND m.label = g.label AND m.slot = g.slot
  UNION ALL
  SELECT list_id, local_date, CAST(NULL AS TIMESTAMP), label, true, round_even(avg(mean_wait), 0)
  FROM means GROUP BY list_id, local_date, label)
SELECT c.list_id, c.local_date, c.slot, c.label, k.column_pos, c.is_footer, c.mean_wait
FROM cells c JOIN cols k ON k.list_id = c.list_id AND k.local_date = c.local_date AND k.label = c.label
"""
