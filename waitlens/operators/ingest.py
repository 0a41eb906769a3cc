"""From landed feed responses to observation rows.

Each landed row is decoded once into a compact per-poll record: the poll's
outcome (accepted, or the reason it yields nothing) and its items reduced to
the fields the log keeps.  Redeliveries of a poll (same poll_id and body) are
collapsed on those compact records, keeping the first landed copy, so the
shuffle carries a few hundred bytes per item instead of raw response bodies.

Poll rules:

* kept items are liveData elements whose entityType is exactly ATTRACTION or
  SHOW; other items are ignored even without an id;
* a poll is rejected whole when its body is NULL ('fetch_failed') or not one
  JSON document ('not_json'), liveData is JSON null or not an array
  ('live_data_null'), a kept item lacks id or name or has either null
  ('missing_field'), or a kept item's status is JSON null ('status_null');
* a missing or empty liveData, or one without kept items, is 'empty': reported
  but not rejected;
* a missing status becomes UNKNOWN; the wait is queue.STANDBY.waitTime as an
  integer (see :func:`waitlens.functions.payload.standby_wait`);
* every row of a poll shares its time: received_at truncated to the second.

Row keys (obs_id) are ``poll_id << 20 | item_pos``: unique, increasing with
poll_id and item position, and identical when a poll is replayed.  They need a
unique increasing poll_id below 2**43 and fewer than 2**20 items per poll.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.functions import payload as pf
from waitlens.functions import time as tf

#: Bits of obs_id reserved for the item position within a poll.
ITEM_POS_BITS = 20

#: Reasons a poll yields no observations, in the order they are tested.
REJECT_REASONS = ("fetch_failed", "not_json", "live_data_null", "missing_field", "status_null")
EMPTY_REASON = "empty"


def _size(arr):
    """Array length, NULL for a NULL array whatever the legacy size setting."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.when(arr.isNotNull(), F.size(arr))


def decode(polls: DataFrame, more: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Per landed row: parse flags, item count, outcome reason and compact kept items, with ``more`` fields by name.

    Each step is its own projection, so the body is parsed once and the kept
    items are filtered once however many checks read them.
    """
    listed = pf.with_live_data(polls, "poll_id", "feed_id", "received_at", "landed_at", "http_status",
                               F.col("body").isNotNull().alias("has_body")).withColumnRenamed("_is_json", "is_json")
    # Each item is read once, into a struct; the item itself goes along only for further fields.
    found = F.transform("_items", lambda x, i: F.struct(i.alias("pos"), pf.item_fields(x).alias("has"), *([x.alias("item")] if more else [])))
    kept = listed.select("*", F.filter(found, lambda s: pf.is_observed_type(s["has"])).alias("_kept"))
    checked = kept.select(
        "poll_id", "feed_id", "received_at", "landed_at", "http_status", "has_body", "is_json", "_bad_live",
        _size("_items").alias("_n_items"),
        F.coalesce(_size("_kept"), F.lit(0)).alias("_n_kept"),
        F.coalesce(F.exists("_kept", lambda s: s["has"]["id"].isNull() | s["has"]["name"].isNull()), F.lit(False)).alias("_broken"),
        F.coalesce(F.exists("_kept", lambda s: F.is_variant_null(s["has"]["status"])), F.lit(False)).alias("_null_status"),
        F.transform("_kept", lambda s: F.struct(
            s["pos"].alias("item_pos"),
            s["has"]["id"].alias("entity_id"),
            s["has"]["name"].alias("entity_name"),
            pf.whole_minutes(pf.text(s["has"]["queue"], "STANDBY.waitTime")).alias("wait_minutes"),
            pf.status_text(s["has"]["status"]).alias("status"),
            *[read(s["item"]).alias(name) for name, read in (more or {}).items()])).alias("_compact"))
    reason = (F.when(~F.col("has_body"), F.lit("fetch_failed"))
              .when(~F.col("is_json"), F.lit("not_json"))
              .when(F.col("_bad_live"), F.lit("live_data_null"))
              .when(F.col("_broken"), F.lit("missing_field"))
              .when(F.col("_null_status"), F.lit("status_null"))
              .when(F.col("_n_kept") == 0, F.lit(EMPTY_REASON)))
    return checked.select(
        "poll_id", "feed_id", "received_at", "landed_at", "http_status", "has_body", "is_json", "_n_items",
        reason.alias("reason"), "_compact").select(
        "*", F.when(F.col("reason").isNull(), F.col("_compact")).alias("items")).drop("_compact")


def poll_outcomes(polls: DataFrame, more: Mapping[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per distinct poll_id, from its first landed copy, plus delivery facts.

    ``more`` names further fields of the kept items and how to read each from an item.
    """
    d = decode(polls, more)
    first = F.struct("feed_id", "received_at", "http_status", "has_body", "is_json", "_n_items", "reason", "items")
    per_poll = d.groupBy("poll_id").agg(
        F.min_by(first, F.col("landed_at")).alias("p"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"))
    return per_poll.select(
        "poll_id", "p.feed_id", "p.received_at", "p.http_status", "deliveries", "first_landed_at",
        "p.has_body", "p.is_json",
        F.when(F.col("p.is_json"), F.col("p._n_items")).cast("int").alias("item_count"),
        "p.reason",
        F.coalesce(F.col("p.reason").isin(*REJECT_REASONS), F.lit(False)).alias("rejected"),
        "p.items")


def payload_source(polls: DataFrame) -> DataFrame:
    """One row per poll: its first landing, delivery count and whether the body decodes."""
    return poll_outcomes(polls).select("poll_id", "feed_id", "received_at", "deliveries", "first_landed_at",
                                       "has_body", "is_json", "item_count")


def payload_items(polls: DataFrame) -> DataFrame:
    """Every item of every decodable poll (any entityType), with the fields the collector reads."""
    d = pf.with_live_data(polls, "poll_id", "landed_at").select("poll_id", "landed_at", "_items")
    audit = F.transform("_items", lambda x, i: F.struct(
        i.alias("item_pos"),
        pf.text(x, "id").alias("entity_id"),
        pf.text(x, "name").alias("entity_name"),
        pf.text(x, "entityType").alias("entity_type"),
        pf.text(x, "status").alias("status"),
        pf.field(x, "status").isNull().alias("status_missing"),
        pf.standby_wait(x).alias("standby_wait")))
    # The first landed copy counts even if it cannot be decoded; it then has no items.
    first = d.select("poll_id", "landed_at", F.struct(audit.alias("items")).alias("copy")) \
        .groupBy("poll_id").agg(F.min_by("copy", F.col("landed_at")).alias("copy")).select("poll_id", "copy.items")
    return first.select("poll_id", F.explode("items").alias("it")).select("poll_id", "it.*")


def row_key(poll_id, item_pos):
    """obs_id of an item; an error for polls or items beyond the numbers that fit."""
    fits = poll_id.between(0, (1 << (63 - ITEM_POS_BITS)) - 1) & (item_pos < (1 << ITEM_POS_BITS))
    key = (F.shiftleft(poll_id, ITEM_POS_BITS) + item_pos).cast("bigint")
    return F.when(fits, key).otherwise(F.raise_error(F.concat(F.lit("no row key for item "), item_pos, F.lit(" of poll "), poll_id)))


def observations_from(outcomes: DataFrame) -> DataFrame:
    """Observation rows of accepted polls (``outcomes`` as from :func:`poll_outcomes`)."""
    rows = outcomes.where(F.col("reason").isNull()).select(
        "poll_id", "received_at", F.explode("items").alias("it"))
    return rows.select(
        "poll_id",
        F.col("it.item_pos").cast("int").alias("item_pos"),
        row_key(F.col("poll_id"), F.col("it.item_pos")).alias("obs_id"),
        F.col("it.entity_id").alias("entity_id"),
        F.col("it.entity_name").alias("entity_name"),
        F.col("it.wait_minutes").alias("wait_minutes"),
        F.col("it.status").alias("status"),
        tf.truncate_to_second("received_at").alias("observed_at"))


def ingest_payloads(polls: DataFrame) -> DataFrame:
    """Observation rows from every landed poll; bad polls are dropped whole."""
    return observations_from(poll_outcomes(polls))


def rejected_from(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNotNull()).select(
        "poll_id", "feed_id", "received_at", "http_status", "reason", "rejected")


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Polls that yield no rows, with the first reason that applies; 'empty' is not a rejection."""
    return rejected_from(poll_outcomes(polls))


def counts_from(outcomes: DataFrame) -> DataFrame:
    accepted = ~F.col("rejected")
    saved = F.when(accepted, F.coalesce(_size("items"), F.lit(0))).otherwise(F.lit(0))
    operating = F.when(accepted, F.coalesce(
        _size(F.filter("items", lambda it: it["status"] == pf.OPERATING)), F.lit(0))).otherwise(F.lit(0))
    return outcomes.select(
        "poll_id", "feed_id", tf.truncate_to_second("received_at").alias("observed_at"),
        accepted.alias("accepted"), saved.cast("bigint").alias("saved"), operating.cast("bigint").alias("operating"))


def poll_counts(polls: DataFrame) -> DataFrame:
    """Rows saved and rows operating for every poll, as the collector reports after each poll."""
    return counts_from(poll_outcomes(polls))


def feed_health_daily(polls: DataFrame, offset_hours: int = tf.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Daily polling health per feed: counts over distinct polls, landing delay and longest gap.

    Counts use each poll once (its first landed copy); the landing delay and
    the gaps between polls use every landed row, read without its body.
    """
    out = poll_outcomes(polls).withColumn("local_date", tf.local_date("received_at", offset_hours))
    counts = out.groupBy("feed_id", "local_date").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("has_body")).alias("failed"),
        F.count_if(F.col("has_body") & ~F.col("is_json")).alias("not_json"),
        F.count_if(F.col("rejected")).alias("rejected"),
        F.count_if(F.col("reason") == EMPTY_REASON).alias("empty"),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"))
    landed = polls.select("feed_id", "received_at", "landed_at",
                          tf.local_date("received_at", offset_hours).alias("local_date"))
    delays = landed.groupBy("feed_id", "local_date").agg(
        F.max(tf.seconds_between("landed_at", "received_at")).alias("max_landing_delay_s"))
    times = landed.select("feed_id", "local_date", "received_at").distinct()
    w = Window.partitionBy("feed_id", "local_date").orderBy("received_at")
    gaps = (times.withColumn("_gap", tf.seconds_between("received_at", F.lag("received_at").over(w)))
            .groupBy("feed_id", "local_date").agg(F.max("_gap").alias("max_gap_s")))
    return (counts.join(delays, ["feed_id", "local_date"], "left").join(gaps, ["feed_id", "local_date"], "left")
            .select("feed_id", "local_date", "polls", "failed", "not_json", "rejected", "empty", "redelivered",
                    F.col("max_landing_delay_s").cast("bigint").alias("max_landing_delay_s"),
                    F.col("max_gap_s").cast("bigint").alias("max_gap_s")))


#: DuckDB statement of the first landed copy of each poll, its decoded items and its outcome.
POLL_OUTCOMES_CTE = """
WITH landed AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at) AS copy_no,
         count(*) OVER (PARTITION BY poll_id) AS deliveries,
         min(landed_at) OVER (PARTITION BY poll_id) AS first_landed_at
  FROM feed_polls)
, polls AS (
  SELECT poll_id, feed_id, received_at, http_status, deliveries, first_landed_at, body,
         body IS NOT NULL AS has_body,
         COALESCE(json_valid(body), false) AS is_json
  FROM landed WHERE copy_no = 1)
, decoded AS (
  SELECT *, CASE WHEN is_json THEN json_type(body, '$.liveData') END AS live_type FROM polls)
, items AS (
  SELECT d.poll_id, u.i - 1 AS item_pos, json_extract(d.body, '$.liveData')->(u.i - 1) AS item
  FROM decoded d, LATERAL (SELECT unnest(range(1, CAST(json_array_length(d.body, '$.liveData') AS BIGINT) + 1)) AS i) u
  WHERE d.live_type = 'ARRAY')
, fields AS (
  SELECT poll_id, item_pos,
         json_extract_string(item, '$.entityType') IN ('ATTRACTION', 'SHOW') AS kept,
         json_type(item, '$.id') AS id_type, json_type(item, '$.name') AS name_type,
         json_type(item, '$.status') AS status_type,
         json_extract_string(item, '$.id') AS entity_id,
         json_extract_string(item, '$.name') AS entity_name,
         CASE WHEN json_type(item, '$.status') IS NULL THEN 'UNKNOWN'
              ELSE json_extract_string(item, '$.status') END AS status,
         CASE json_type(item, '$.queue.STANDBY.waitTime')
              WHEN 'VARCHAR' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(item, '$.queue.STANDBY.waitTime') AS DECIMAL(38,6))) AS INTEGER)
              WHEN 'BIGINT' THEN TRY_CAST(json_extract(item, '$.queue.STANDBY.waitTime') AS INTEGER)
              WHEN 'UBIGINT' THEN TRY_CAST(json_extract(item, '$.queue.STANDBY.waitTime') AS INTEGER)
              WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(item, '$.queue.STANDBY.waitTime') AS DOUBLE)) AS INTEGER)
         END AS wait_minutes
  FROM items)
, flags AS (
  SELECT poll_id,
         bool_or(kept AND (id_type IS NULL OR id_type = 'NULL' OR name_type IS NULL OR name_type = 'NULL'))
           AS broken_field,
         bool_or(kept AND status_type = 'NULL') AS null_status,
         count(*) FILTER (WHERE kept) AS kept_items,
         count(*) FILTER (WHERE kept AND status = 'OPERATING') AS operating_items
  FROM fields GROUP BY poll_id)
, outcomes AS (
  SELECT d.*, CASE WHEN d.live_type = 'ARRAY' THEN CAST(json_array_length(d.body, '$.liveData') AS INTEGER) END
           AS item_count,
         CASE WHEN NOT d.has_body THEN 'fetch_failed'
              WHEN NOT d.is_json THEN 'not_json'
              WHEN d.live_type IS NOT NULL AND d.live_type <> 'ARRAY' THEN 'live_data_null'
              WHEN COALESCE(f.broken_field, false) THEN 'missing_field'
              WHEN COALESCE(f.null_status, false) THEN 'status_null'
              WHEN COALESCE(f.kept_items, 0) = 0 THEN 'empty' END AS reason,
         COALESCE(f.kept_items, 0) AS kept_items, COALESCE(f.operating_items, 0) AS operating_items
  FROM decoded d LEFT JOIN flags f ON f.poll_id = d.poll_id)
"""

PAYLOAD_SOURCE_SQL = POLL_OUTCOMES_CTE + """
SELECT poll_id, feed_id, received_at, deliveries, first_landed_at, has_body, is_json, item_count FROM outcomes
"""

PAYLOAD_ITEMS_SQL = POLL_OUTCOMES_CTE + """
SELECT i.poll_id, CAST(i.item_pos AS INTEGER) AS item_pos,
       CASE WHEN json_type(item, '$.id') = 'NULL' THEN NULL ELSE json_extract_string(item, '$.id') END AS entity_id,
       CASE WHEN json_type(item, '$.name') = 'NULL' THEN NULL ELSE json_extract_string(item, '$.name') END AS entity_name,
       CASE WHEN json_type(item, '$.entityType') = 'NULL' THEN NULL ELSE json_extract_string(item, '$.entityType') END
         AS entity_type,
       CASE WHEN json_type(item, '$.status') = 'NULL' THEN NULL ELSE json_extract_string(item, '$.status') END AS status,
       json_type(item, '$.status') IS NULL AS status_missing,
       f.wait_minutes AS standby_wait
FROM items i JOIN fields f ON f.poll_id = i.poll_id AND f.item_pos = i.item_pos
"""

INGEST_PAYLOADS_SQL = POLL_OUTCOMES_CTE + """
SELECT f.poll_id, CAST(f.item_pos AS INTEGER) AS item_pos, (o.poll_id << 20) + f.item_pos AS obs_id,
       f.entity_id, f.entity_name, f.wait_minutes, f.status, date_trunc('second', o.received_at) AS observed_at
FROM fields f JOIN outcomes o ON o.poll_id = f.poll_id
WHERE o.reason IS NULL AND f.kept
"""

REJECTED_POLLS_SQL = POLL_OUTCOMES_CTE + """
SELECT poll_id, feed_id, received_at, http_status, reason, reason <> 'empty' AS rejected
FROM outcomes WHERE reason IS NOT NULL
"""

POLL_COUNTS_SQL = POLL_OUTCOMES_CTE + """
SELECT poll_id, feed_id, date_trunc('second', received_at) AS observed_at,
       COALESCE(reason, '') NOT IN ('fetch_failed', 'not_json', 'live_data_null', 'missing_field', 'status_null')
         AS accepted,
       CASE WHEN reason IS NULL THEN kept_items ELSE 0 END AS saved,
       CASE WHEN reason IS NULL THEN operating_items ELSE 0 END AS operating
FROM outcomes
"""

FEED_HEALTH_DAILY_SQL = POLL_OUTCOMES_CTE + """
, days AS (SELECT *, CAST(received_at + INTERVAL 9 HOUR AS DATE) AS local_date FROM outcomes)
, delays AS (
  SELECT feed_id, CAST(received_at + INTERVAL 9 HOUR AS DATE) AS local_date,
         max(date_diff('second', received_at, landed_at)) AS max_landing_delay_s
  FROM feed_polls GROUP BY ALL)
, gaps AS (
  SELECT feed_id, local_date, max(date_diff('second', prev_at, received_at)) AS max_gap_s
  FROM (SELECT feed_id, local_date, received_at,
               lag(received_at) OVER (PARTITION BY feed_id, local_date ORDER BY received_at) AS prev_at
        FROM (SELECT DISTINCT feed_id, CAST(received_at + INTERVAL 9 HOUR AS DATE) AS local_date, received_at
              FROM feed_polls))
  GROUP BY ALL)
SELECT d.feed_id, d.local_date, count(*) AS polls,
       count(*) FILTER (WHERE NOT has_body) AS failed,
       count(*) FILTER (WHERE has_body AND NOT is_json) AS not_json,
       count(*) FILTER (WHERE reason IN ('fetch_failed', 'not_json', 'live_data_null', 'missing_field', 'status_null'))
         AS rejected,
       count(*) FILTER (WHERE reason = 'empty') AS empty,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       CAST(any_value(l.max_landing_delay_s) AS BIGINT) AS max_landing_delay_s,
       CAST(any_value(g.max_gap_s) AS BIGINT) AS max_gap_s
FROM days d
LEFT JOIN delays l ON l.feed_id = d.feed_id AND l.local_date = d.local_date
LEFT JOIN gaps g ON g.feed_id = d.feed_id AND g.local_date = d.local_date
GROUP BY d.feed_id, d.local_date
"""
