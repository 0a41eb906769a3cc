"""Expressions over one landed feed response.

A response body is parsed once into a VARIANT.  Unlike ``from_json`` a variant
keeps "key missing" (SQL NULL from ``variant_get``) apart from "key is JSON null"
(``is_variant_null``), which the ingestion rules need: a missing ``status`` means
UNKNOWN while an explicit null rejects the poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Item types that become observations (matched exactly, case-sensitive).
OBSERVED_ENTITY_TYPES = ("ATTRACTION", "SHOW")

#: Status stored when an item carries no status key.
MISSING_STATUS = "UNKNOWN"

#: Status that counts as open.
OPERATING = "OPERATING"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_marked(body) -> Column:
    """The body and its own hash, parsed as two elements of one array; see :func:`is_whole`."""
    return F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(","), F.xxhash64(_col(body)), F.lit("]")))


def is_whole(marked, body) -> Column:
    """Whether the body is one valid JSON document, judged by what :func:`parse_marked` made of it.

    ``try_parse_json`` stops after the first complete value.  So the body is parsed
    as the first of two array elements, the other being its own hash: whatever
    trails the document, or closes it early, keeps the hash from being the second.
    Of a repeated key the last value counts (``spark.sql.variant.allowDuplicateKeys``).
    """
    hashed = F.try_variant_get(_col(marked), "$[1]", "bigint") == F.xxhash64(_col(body))
    return F.coalesce(hashed & F.variant_get(_col(marked), "$[2]", "variant").isNull(), F.lit(False))


def parse_body(body) -> Column:
    """The body as a VARIANT when it is one valid JSON document, else NULL.

    This copies the document.  To read only its items, use :func:`with_live_data`.
    """
    marked = parse_marked(body)
    return F.when(is_whole(marked, body), F.variant_get(marked, "$[0]", "variant"))


def with_live_data(polls: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of landed responses, and of each body ``_is_json``, its ``_items`` and ``_bad_live``.

    ``_items`` is the liveData array, NULL when that is missing or no array; in the latter case ``_bad_live`` is true.
    Each body is parsed once, in a projection of its own, and the parsed document is never copied as a whole.
    """
    marked = polls.select("*", parse_marked("body").alias("_marked"))
    judged = marked.select(*columns, "_marked", is_whole("_marked", "body").alias("_is_json"))
    listed = judged.select("*", F.when(F.col("_is_json"), F.try_variant_get("_marked", "$[0].liveData", "array<variant>")).alias("_items"))
    odd = F.col("_is_json") & F.col("_items").isNull()
    return listed.withColumn("_bad_live", F.when(odd, field("_marked", "[0].liveData").isNotNull()).otherwise(False)).drop("_marked")


def field(v, path: str) -> Column:
    """The raw variant at ``path``: SQL NULL when the key is missing."""
    return F.variant_get(_col(v), f"${path if path.startswith('[') else '.' + path}", "variant")


def text(v, path: str) -> Column:
    """A field as text; NULL when missing, null or not convertible."""
    return F.try_variant_get(_col(v), f"$.{path}", "string")


#: What the log keeps of an item.  A status or queue stays a VARIANT, which tells JSON null from a missing key.
ITEM_FIELDS = "struct<id: string, name: string, entityType: string, status: variant, queue: variant>"


def item_fields(item) -> Column:
    """ITEM_FIELDS of a liveData element in one pass over it; NULL if it is no object."""
    return F.try_variant_get(_col(item), "$", ITEM_FIELDS)


def is_observed_type(fields) -> Column:
    """Whether an item's entityType is exactly one of the observed types."""
    return F.coalesce(fields["entityType"].isin(*OBSERVED_ENTITY_TYPES), F.lit(False))


def whole_minutes(wait: Column) -> Column:
    """A wait's text as an integer.

    Numbers truncate toward zero (12.5 -> 12), and so does numeric text ("15" -> 15, "12.5" -> 12);
    other text, true, false, null, and a missing, null or empty level give NULL.
    """
    return wait.try_cast("decimal(38,6)").try_cast("int")


def standby_wait(item) -> Column:
    """queue.STANDBY.waitTime as :func:`whole_minutes`."""
    return whole_minutes(text(item, "queue.STANDBY.waitTime"))


def status_text(status) -> Column:
    """Text of an item's status; UNKNOWN when the key is missing, NULL when it is JSON null."""
    return F.when(status.isNull(), F.lit(MISSING_STATUS)).otherwise(F.try_variant_get(status, "$", "string"))
