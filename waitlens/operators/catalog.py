"""The ride catalog: ids, names, renames, labels, tiers and selections.

The catalog is derived from the log on every read: the distinct (id, name)
pairs ever observed.  Names are compared exactly; a renamed ride appears once
per name and several rides may share one name.  Everything here first reduces
the log to distinct pairs with partial aggregation, so the later joins and
windows work on a table the size of the catalog, not of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.operators.enrich import TYPED_LOG_CTE, label_table, ranked
from waitlens.operators.snapshot import latest_rows
from waitlens.sources.dims import bounded_broadcast

#: Group rank of names in no tier: labelled names first, then the rest.
LABELLED_GROUP_RANK = 4
UNLABELLED_GROUP_RANK = 5


def catalog_pairs(log: DataFrame) -> DataFrame:
    """Distinct (entity_id, entity_name) pairs."""
    return log.select("entity_id", "entity_name").distinct()


def catalog_names(log: DataFrame) -> DataFrame:
    """Distinct feed names."""
    return log.select("entity_name").distinct()


def entity_catalog(log: DataFrame) -> DataFrame:
    """Every (id, name) pair, positioned by name (binary order) then id."""
    return ranked(catalog_pairs(log), ["entity_name", "entity_id"]).select("position", "entity_id", "entity_name")


def canonical_names(log: DataFrame) -> DataFrame:
    """Per id, the smallest of its names (code-point order), which names its whole series."""
    return catalog_pairs(log).groupBy("entity_id").agg(
        F.min("entity_name").alias("canonical_name"),
        F.count(F.lit(1)).alias("name_count"),
    )


def entity_renames(log: DataFrame) -> DataFrame:
    """Naming history: each (id, name) with first and last sighting, rows and order of appearance."""
    spans = log.groupBy("entity_id", "entity_name").agg(
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
        F.count(F.lit(1)).alias("rows"),
    )
    w = Window.partitionBy("entity_id").orderBy("first_observed", "entity_name")
    return spans.withColumn("name_rank", F.row_number().over(w).cast("int"))


def name_collisions(log: DataFrame) -> DataFrame:
    """Names carried by two or more ids, with those ids in ascending order."""
    return (catalog_pairs(log).groupBy("entity_name")
            .agg(F.count(F.lit(1)).alias("id_count"),
                 F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
            .where(F.col("id_count") >= 2))


def display_labels(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Every observed name with its display label (or itself) and whether a label exists."""
    lab = bounded_broadcast(label_table(labels))
    return (catalog_names(log).join(lab, "entity_name", "left")
            .select("entity_name",
                    F.coalesce("label", "entity_name").alias("label"),
                    F.col("label").isNotNull().alias("labelled")))


def classify_tiers(log: DataFrame, tiers: DataFrame) -> DataFrame:
    """Observed names that appear in the tier table, with their tier."""
    return catalog_names(log).join(bounded_broadcast(tiers), "entity_name", "inner") \
        .select("entity_name", "tier", F.col("tier_rank").cast("int").alias("tier_rank"))


def untiered_entities(log: DataFrame, tiers: DataFrame, labels: DataFrame) -> DataFrame:
    """Observed names in no tier, flagged by whether they have a display label."""
    names = catalog_names(log).join(bounded_broadcast(tiers.select("entity_name")), "entity_name", "left_anti")
    lab = bounded_broadcast(label_table(labels).select("entity_name", F.lit(True).alias("_has_label")))
    return names.join(lab, "entity_name", "left").select(
        "entity_name", F.coalesce("_has_label", F.lit(False)).alias("labelled"))


def selection_order(log: DataFrame, tiers: DataFrame, labels: DataFrame) -> DataFrame:
    """Priority group, default selection and display order of every catalog name.

    Groups: tier rank 1-3 for tiered names, 4 for other labelled names, 5 for
    the rest.  Tiered names are selected by default.
    """
    names = catalog_names(log)
    tiered = names.join(bounded_broadcast(tiers), "entity_name", "left")
    lab = bounded_broadcast(label_table(labels).select("entity_name", F.lit(True).alias("_has_label")))
    grouped = tiered.join(lab, "entity_name", "left").withColumn(
        "group_rank",
        F.coalesce(F.col("tier_rank").cast("int"),
                   F.when(F.col("_has_label"), F.lit(LABELLED_GROUP_RANK)).otherwise(F.lit(UNLABELLED_GROUP_RANK))))
    out = ranked(grouped, ["group_rank", "entity_name"])
    return out.select("position", "entity_name", "group_rank", "tier",
                      (F.col("group_rank") <= 3).alias("default_selected"))


def watched_ids(log: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Distinct (list_id, entity_id): ids seen at least once under a name of the list."""
    names = watch_lists.select("list_id", "entity_name").distinct()
    return (catalog_pairs(log).join(bounded_broadcast(names), "entity_name", "inner")
            .select("list_id", "entity_id").distinct())


def watched_names(watch_lists: DataFrame) -> DataFrame:
    """Distinct (list_id, entity_name) of the saved selections."""
    return watch_lists.select("list_id", "entity_name").distinct()


ENTITY_CATALOG_SQL = TYPED_LOG_CTE + """
, pairs AS (SELECT DISTINCT entity_id, entity_name FROM log)
SELECT CAST(row_number() OVER (ORDER BY entity_name, entity_id) AS INTEGER) AS position, entity_id, entity_name
FROM pairs
"""

CANONICAL_NAME_SQL = TYPED_LOG_CTE + """
, pairs AS (SELECT DISTINCT entity_id, entity_name FROM log)
SELECT entity_id, min(entity_name) AS canonical_name, count(*) AS name_count FROM pairs GROUP BY entity_id
"""

ENTITY_RENAMES_SQL = TYPED_LOG_CTE + """
, spans AS (
  SELECT entity_id, entity_name, min(observed_at) AS first_observed, max(observed_at) AS last_observed,
         count(*) AS rows
  FROM log GROUP BY entity_id, entity_name)
SELECT *, CAST(row_number() OVER (PARTITION BY entity_id ORDER BY first_observed, entity_name) AS INTEGER) AS name_rank
FROM spans
"""

NAME_COLLISIONS_SQL = TYPED_LOG_CTE + """
, pairs AS (SELECT DISTINCT entity_id, entity_name FROM log)
SELECT entity_name, count(*) AS id_count, list_sort(list(entity_id)) AS entity_ids
FROM pairs GROUP BY entity_name HAVING count(*) >= 2
"""

DISPLAY_LABELS_SQL = TYPED_LOG_CTE + """
, names AS (SELECT DISTINCT entity_name FROM log)
SELECT n.entity_name, COALESCE(l.label, n.entity_name) AS label, l.label IS NOT NULL AS labelled
FROM names n LEFT JOIN name_labels l ON l.entity_name = n.entity_name
"""

CLASSIFY_TIERS_SQL = TYPED_LOG_CTE + """
, names AS (SELECT DISTINCT entity_name FROM log)
SELECT n.entity_name, t.tier, CAST(t.tier_rank AS INTEGER) AS tier_rank
FROM names n JOIN tier_lists t ON t.entity_name = n.entity_name
"""

UNTIERED_ENTITIES_SQL = TYPED_LOG_CTE + """
, names AS (SELECT DISTINCT entity_name FROM log)
SELECT n.entity_name, EXISTS (SELECT 1 FROM name_labels l WHERE l.entity_name = n.entity_name) AS labelled
FROM names n
WHERE NOT EXISTS (SELECT 1 FROM tier_lists t WHERE t.entity_name = n.entity_name)
"""

SELECTION_ORDER_SQL = TYPED_LOG_CTE + """
, names AS (SELECT DISTINCT entity_name FROM log)
, grouped AS (
  SELECT n.entity_name, t.tier,
         COALESCE(CAST(t.tier_rank AS INTEGER),
                  CASE WHEN EXISTS (SELECT 1 FROM name_labels l WHERE l.entity_name = n.entity_name) THEN 4 ELSE 5 END)
           AS group_rank
  FROM names n LEFT JOIN tier_lists t ON t.entity_name = n.entity_name)
SELECT CAST(row_number() OVER (ORDER BY group_rank, entity_name) AS INTEGER) AS position,
       entity_name, group_rank, tier, group_rank <= 3 AS default_selected
FROM grouped
"""


def priority_names(tiers: DataFrame) -> DataFrame:
    """Distinct names of all priority tiers."""
    return tiers.select("entity_name").distinct()


def resolve_selection(order: DataFrame, select_all: bool | None = None, tiers_on: dict | None = None,
                      names_on: dict | None = None) -> DataFrame:
    """The selected names, in display order, from the defaults and the user's switches.

    ``order`` is :func:`selection_order`.  A name is selected by its own switch
    in ``names_on`` if given, else by its tier's switch in ``tiers_on`` (keyed
    by tier text), else by ``select_all``, else by its default (tiered names).
    Returns ``entity_name, position`` renumbered 1.. over the selected names.
    """
    def switch_map(values: dict | None, key: str):
        if not values:
            return F.lit(None).cast("boolean")
        pairs = [x for k, v in values.items() for x in (F.lit(k), F.lit(bool(v)))]
        return F.element_at(F.create_map(*pairs), F.col(key))

    decided = F.coalesce(switch_map(names_on, "entity_name"),
                         F.when(F.col("tier").isNotNull(), switch_map(tiers_on, "tier")),
                         F.lit(select_all).cast("boolean"),
                         F.col("default_selected"))
    chosen = order.where(decided)
    return ranked(chosen, ["position"]).select("entity_name", "position")


def selection_filter(rows: DataFrame, selection: DataFrame | None, name_col: str = "entity_name") -> DataFrame:
    """Rows whose feed name is selected; an empty or missing selection keeps every row.

    The emptiness test reads at most one row of the selection.
    """
    if selection is None or selection.isEmpty():
        return rows
    names = bounded_broadcast(selection.select(F.col("entity_name").alias("_selected")).distinct())
    return rows.join(names, rows[name_col] == names["_selected"], "left_semi")


#: Full-width signs and the curly apostrophe, and the plain signs that they read like.
WIDE_SIGNS = "".join(map(chr, range(0xFF01, 0xFF5F))) + "’"
PLAIN_SIGNS = "".join(map(chr, range(0x21, 0x7F))) + "'"


def reading_form(name: str) -> Column:
    """A name without trademark signs, white space, case, and differences of width or apostrophe."""
    return F.lower(F.regexp_replace(F.translate(name, WIDE_SIGNS, PLAIN_SIGNS), "(?U)[\\s™]", ""))


def stale_settings_names(log: DataFrame, tiers: DataFrame, labels: DataFrame, watch_lists: DataFrame) -> DataFrame:
    """Names in the settings that no ride's newest rows carry, with the current names to use instead.

    A ride that once had the name suggests its current names ('rename'); failing that,
    current names that read alike do ('spelling').  A name without a suggestion has one row.
    """
    no_list, yes, no = F.lit(None).cast("bigint").alias("list_id"), F.lit(True), F.lit(False)
    settings = tiers.select("entity_name", yes.alias("t"), no.alias("l"), no_list).union(
        labels.select("entity_name", no, yes, no_list)).union(watch_lists.select("entity_name", no, no, "list_id"))
    settings = settings.groupBy("entity_name").agg(
        F.max("t").alias("in_tiers"), F.max("l").alias("in_labels"), F.countDistinct("list_id").alias("lists"))
    current = latest_rows(log.select("entity_id", "entity_name", "observed_at")).select(
        "entity_id", F.col("entity_name").alias("suggested_name")).distinct()
    names = current.select("suggested_name").distinct()
    stale = settings.join(names, F.col("entity_name") == F.col("suggested_name"), "left_anti")
    renamed = stale.select("entity_name").join(catalog_pairs(log), "entity_name").join(current, "entity_id").select(
        "entity_name", "suggested_name", F.lit("rename").alias("reason")).distinct()
    alike = stale.join(renamed, "entity_name", "left_anti").select("entity_name", reading_form("entity_name").alias("form")).join(
        names.withColumn("form", reading_form("suggested_name")), "form").select(
        "entity_name", "suggested_name", F.lit("spelling").alias("reason"))
    return stale.join(renamed.union(alike), "entity_name", "left").select(
        "entity_name", "suggested_name", "reason", "in_tiers", "in_labels", "lists")


STALE_SETTINGS_NAMES_SQL = TYPED_LOG_CTE + f"""
, current AS (
  SELECT DISTINCT entity_id, entity_name AS name FROM (
    SELECT *, rank() OVER (PARTITION BY entity_id ORDER BY observed_at DESC) AS age FROM log) WHERE age = 1)
, forms AS (
  SELECT name, lower(regexp_replace(translate(name, '{WIDE_SIGNS}', '{PLAIN_SIGNS.replace("'", "''")}'),
                                    '[\\s\\pZ™]', '', 'g')) AS form
  FROM (SELECT name FROM current UNION SELECT entity_name FROM tier_lists UNION SELECT entity_name FROM name_labels
        UNION SELECT entity_name FROM watch_lists))
, stale AS (
  SELECT name AS entity_name FROM (SELECT entity_name AS name FROM tier_lists UNION SELECT entity_name FROM name_labels
                                   UNION SELECT entity_name FROM watch_lists)
  WHERE name NOT IN (SELECT name FROM current))
, renamed AS (
  SELECT DISTINCT s.entity_name, c.name AS suggested_name, 'rename' AS reason
  FROM stale s JOIN log l ON l.entity_name = s.entity_name JOIN current c ON c.entity_id = l.entity_id)
, alike AS (
  SELECT DISTINCT s.entity_name, c.name, 'spelling'
  FROM stale s JOIN forms f ON f.name = s.entity_name JOIN forms g ON g.form = f.form JOIN current c ON c.name = g.name
  WHERE s.entity_name NOT IN (SELECT entity_name FROM renamed))
SELECT s.entity_name, g.suggested_name, g.reason,
       s.entity_name IN (SELECT entity_name FROM tier_lists) AS in_tiers,
       s.entity_name IN (SELECT entity_name FROM name_labels) AS in_labels,
       (SELECT count(DISTINCT w.list_id) FROM watch_lists w WHERE w.entity_name = s.entity_name) AS lists
FROM stale s LEFT JOIN (SELECT * FROM renamed UNION ALL SELECT * FROM alike) g ON g.entity_name = s.entity_name
"""
