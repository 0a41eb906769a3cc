"""Near-duplicate documents by order MinHash and banded alignment.

A document's shingles are its runs of five words, each labelled with how often it
has come before.  Every hash table picks the four shingles with the smallest hash
and keys the document by them in text order, so documents meet if they share much
text in the same order.  In each bucket all members are first compared with a few
hubs; the hubs of a second pass are the documents that the first pass linked most,
which finds the original among many edited copies.

The hubs join most of a bucket cheaply, but not texts that share a template and are
alike only in pairs.  Members of buckets that still hold several classes meet again by
their rarest shingles: similar texts always have one of these in common.  There each first
tries one other holder of every such shingle, which joins most; only texts that are still apart meet all others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import map_batches, stored, sums_between, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Hash tables and shingles per key: a pair at the threshold misses every table once in ten million times.
TABLES, PICKED = 32, 4
#: Shingles that a table looks at per document before it picks the smallest; fewer than PICKED of them are rarer than 1e-9.
EXPECTED = 28
MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(29))


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles in text order, the number of each text's shingles, and which come for the first time.

    Words end at ASCII white space.  A text of one to four words is one shingle; a text without words has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    hashes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = np.append(hashes, 0)[words.indices.to_numpy(zero_copy_only=False)]
    offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    sizes = np.diff(offsets)
    sizes[pc.equal(pc.binary_length(pc.ascii_trim_whitespace(pc.fill_null(texts, ""))), 0).to_numpy(zero_copy_only=False)] = 0
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[:-1][doc]
    ends = offsets[1:][doc]
    shingles = np.zeros(len(doc), np.uint64)
    for k in range(SHINGLE_WORDS):
        word = np.where(first + k < ends, hashes[np.minimum(first + k, len(hashes) - 1)], 0) if len(doc) else shingles
        shingles = shingles * MULTIPLIERS[-1] + word.astype(np.uint64)
    shingles = mixed(shingles)
    own = shingles ^ mixed(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    starts = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1])) if len(doc) else np.empty(0, np.int64)
    label = np.empty(len(doc), np.uint64)
    label[order] = np.arange(len(doc)) - np.repeat(starts, np.diff(starts, append=len(doc)))
    return mixed(shingles + label * MULTIPLIERS[-2]), counts, label == 0


def order_keys(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One key per text and table: the picked shingles in text order."""
    doc = np.repeat(np.arange(len(counts)), counts)
    with np.errstate(divide="ignore"):
        share = np.minimum(EXPECTED / np.maximum(counts, 1), 1.0)
    limit = np.where(share < 1, share * 2.0**64, 2.0**64 - 2048).astype(np.uint64)[doc]
    keys = np.zeros((len(counts), TABLES), np.uint64)
    for table in range(TABLES):
        values = shingles * MULTIPLIERS[table]
        near = np.flatnonzero(values <= limit)
        near = near[np.lexsort((values[near], doc[near]))]
        found = np.bincount(doc[near], minlength=len(counts))
        starts = np.cumsum(found) - found
        picked = np.full((len(counts), PICKED), len(shingles))
        for k in range(PICKED):
            has = found > k
            picked[has, k] = near[starts[has] + k]
        picked.sort(axis=1)
        padded = np.append(shingles, np.uint64(0))
        key = np.full(len(counts), table + 1, np.uint64)
        for k in range(PICKED):
            key = mixed(key * MULTIPLIERS[-3] + padded[picked[:, k]])
        keys[:, table] = key
    return keys


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two texts share in the same order, as part of all their shingles; 0 if below ``least``.

    Matches lie in a band around the diagonal: one that is further off would need more
    unmatched shingles than ``least`` allows.
    """
    band = int((1 - least) * (len(a) + len(b))) + 1
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at_a - at_b) <= band
    common = int(inside.sum())
    if common < least * (len(a) + len(b) - common):
        return 0.0
    follows = at_b[inside][np.argsort(at_a[inside])]
    if (np.diff(follows) < 0).any():  # the longest rising run of positions is the best alignment
        tails: list[int] = []
        for place in follows.tolist():
            at = bisect_left(tails, place)
            tails[at:at + 1] = [place]
        common = len(tails)
    share = common / (len(a) + len(b) - common)
    return share if share >= least else 0.0


def distinct_share(a: np.ndarray, b: np.ndarray) -> float:
    """Common part of two sets of shingles, for texts that repeat or rearrange the same passages."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, number of distinct shingles, keys) of each non-null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=4 << 20):
            shingles, counts, new = labelled_shingles(batch.column("text"))
            distinct = sums_between(new, np.concatenate(([0], np.cumsum(counts))))
            keys = order_keys(shingles, counts).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(distinct), lists],
                                             names=["doc_id", "text_key", "n_shingles", "keys"])

    keyed = docs.where(F.col("text").isNotNull()).select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), "text")
    return map_batches(keyed, run, "doc_id long, text_key string, n_shingles long, keys array<long>")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices([whole], "text_b", most=4 << 20):
                sides = []
                for name in ("text_a", "text_b"):
                    column = batch.column(name).dictionary_encode()
                    shingles, counts, new = labelled_shingles(column.dictionary)
                    ends = np.cumsum(counts)[:-1]
                    own = list(zip(np.split(shingles, ends), np.split(new, ends), strict=True))
                    sides.append([own[i] for i in column.indices.to_pylist()])
                alike = [aligned_share(a, b) > 0 or distinct_share(a[new_a], b[new_b]) >= SIMILARITY
                         for (a, new_a), (b, new_b) in zip(*sides, strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b")
    return map_batches(both, run, "a long, b long")


def rare_groups(texts: DataFrame) -> DataFrame:
    """(group_a, group_b, node, class, size, left): the rarest shingles of each of ``texts`` (node, class, text).

    A similar text shares at least SIMILARITY of a text's set.  So if all sets are in one order, here by number of
    holders, the first shared shingle of a similar pair has as many shingles at or after it in both sets; ``left`` is that number.
    Shingles that exactly the same texts hold, as those of one passage, form one group, so that a pair meets once for them all.
    Texts that repeat shingles also take part with their distinct ones.
    """

    def occur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=4 << 20):
            shingles, counts, new = labelled_shingles(batch.column("text"))
            doc = np.repeat(np.arange(len(counts)), counts)
            repeats = np.bincount(doc[~new], minlength=len(counts)) > 0
            for distinct, rows in ((False, np.arange(len(doc))), (True, np.flatnonzero(new & repeats[doc]))):
                own = doc[rows]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).take(pa.array(own)) for name in ("node", "class")), pa.array(np.full(len(own), distinct)),
                     pa.array(shingles[rows].view(np.int64)), pa.array(np.bincount(own, minlength=len(counts))[own])],
                    names=["node", "class", "distinct", "shingle", "size"])

    found = stored(map_batches(texts.select("node", "class", "text"), occur,
                               "node long, class long, distinct boolean, shingle long, size long"), "shingles")
    holders = found.groupBy("shingle").agg(
        F.count("*").alias("holders"), (F.min("class") != F.max("class")).alias("between_classes"),
        *[F.bit_xor(F.xxhash64(F.lit(seed), "node", "distinct")).alias(name) for seed, name in ((1, "group_a"), (2, "group_b"))])
    order = Window.partitionBy("node", "distinct").orderBy("holders", "shingle")
    placed = found.join(holders, "shingle").withColumn("left", F.col("size") - F.row_number().over(order) + 1)
    early = placed.where((F.col("left") >= SIMILARITY * F.col("size") - 1e-6) & F.col("between_classes"))
    return early.groupBy("group_a", "group_b", "node", "class", "distinct", "size").agg(F.max("left").alias("left"))


def can_be_similar(one: str, other: str) -> Column:
    """Whether two sets that first meet here, the first no larger than the second, have enough shingles left."""
    left, size, larger = F.col(f"{one}.left"), F.col(f"{one}.size"), F.col(f"{other}.size")
    return (size <= larger) & ((1 + SIMILARITY) * F.least(left, f"{other}.left") >= SIMILARITY * (size + larger) - 1e-6)


def pairs_with_one_holder(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of every text with one other holder of each of its groups."""
    member = F.struct(F.xxhash64("node", "group_a").alias("chance"), "node", "class", "size", "left")
    chosen = groups.groupBy("group_a", "group_b").agg(F.min(member).alias("m")).select("group_a", "group_b", "m.*")
    both = groups.alias("s").join(chosen.alias("l"), ["group_a", "group_b"])
    return distinct_pairs(both.where((F.col("s.class") != F.col("l.class")) & (can_be_similar("s", "l") | can_be_similar("l", "s"))))


def pairs_between_classes(groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts from different classes that can be similar, and all that are."""
    small, large = groups.alias("s"), groups.alias("l")
    same = [F.col(f"s.{name}") == F.col(f"l.{name}") for name in ("group_a", "group_b")]
    once = F.struct("s.size", "s.node") < F.struct("l.size", "l.node")
    return distinct_pairs(small.join(large, same[0] & same[1] & (F.col("s.class") != F.col("l.class")) & once & can_be_similar("s", "l")))


def distinct_pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Each round every node takes the name of a node at most two links away, that with the smallest hash, and links within
    one name are dropped.  So a star is done in one round, and what is left of a chain shrinks by a constant share.
    """
    edges = stored(links.toDF("node", "next").union(links.select("b", "a")).distinct(), "edges")
    found, seed = edges.select("node", F.col("node").alias("component")).distinct(), 0
    while not edges.isEmpty():
        seed += 1
        chance = [F.struct(F.xxhash64(F.lit(seed), name).alias("chance"), F.col(name).alias("name")) for name in ("node", "next")]
        near = edges.groupBy("node").agg(F.least(F.min(chance[1]), F.min(chance[0])).alias("near"))
        named = stored(edges.join(near.withColumnRenamed("node", "next"), "next").groupBy("node").agg(F.min("near")["name"].alias("name")), "names")
        found = stored(renamed(found, "component", named), "components")
        edges = stored(renamed(renamed(edges, "node", named), "next", named).where("node <> next").distinct(), "edges")
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return stored(found.join(least, "component").select("node", F.col("least").alias("component")), "components")


def renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``rows`` with the values of ``column`` replaced by the new names that ``names`` (old, new) has for them."""
    new = names.toDF(column, "new_name")
    return rows.join(new, column, "left").withColumn(column, F.coalesce("new_name", column)).select(*rows.columns)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id): documents are in one class if a chain of similar texts links them.

    ``class_id`` is the smallest id in the class.  Equal texts always share a class; a null
    text is in a class of its own.  Rows that share an id are judged each by its text, and classes apart may then have one ``class_id``.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    sketched = stored(sketches(rows), "sketches")
    # Ids may repeat, so texts have numbers of their own.
    distinct = stored(sketched.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys")).withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    slots = distinct.where("n_shingles > 0").select("node", "copies", "n_shingles", F.explode("keys").alias("key"))
    shared = slots.groupBy("key").agg(F.count("*").alias("members"), F.max(F.struct("copies", "node", "n_shingles")).alias("most_copied"),
                                      F.max(F.struct(F.xxhash64("node", "key"), "node", "n_shingles")).alias("any"))
    crowded = stored(slots.join(shared.where("members > 1"), "key"), "buckets")
    members = distinct.join(crowded.select("node").distinct(), "node", "left_semi").select("node", "text_key", F.col("first_id").alias("id"))
    own_text = rows["doc_id"].eqNullSafe(members["id"]) & (F.md5(rows["text"].cast("binary")) == members["text_key"])
    texts = stored(rows.join(members, own_text).select("node", "text").dropDuplicates(["node"]), "bucket-texts")

    def with_hub(buckets: DataFrame, *hubs: str) -> DataFrame:
        """Distinct pairs of a bucket's member with each of its hubs, if their lengths allow enough similarity."""
        pairs = buckets.select("node", "n_shingles", F.explode(F.array(*[F.struct(f"{h}.node", f"{h}.n_shingles") for h in hubs])).alias("hub"))
        near = F.least("n_shingles", "hub.n_shingles") >= SIMILARITY * F.greatest("n_shingles", "hub.n_shingles")
        return pairs.where(near & (F.col("node") != F.col("hub.node"))).select(
            F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()

    tried = stored(with_hub(crowded, "most_copied", "any"), "pairs")
    links = stored(verified(tried, texts), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    ranked = crowded.join(ends, "node").select("node", "n_shingles", "key", "degree")
    central = ranked.groupBy("key").agg(F.max(F.struct("degree", "node", "n_shingles")).alias("central"))
    again = with_hub(crowded.join(central, "key"), "central").join(tried, ["a", "b"], "left_anti")
    again = stored(again, "pairs")
    links = links.union(stored(verified(again, texts), "links"))
    joined = components(links)
    placed = stored(distinct.join(joined, "node", "left").select(
        "node", "text_key", "first_id", F.coalesce("component", "node").alias("class")), "classes")

    # Buckets of two are settled; larger ones may hold similar texts that no hub resembles.
    classed = crowded.where("members > 2").select("key", "node").join(placed.select("node", "class"), "node")
    mixed_keys = classed.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first <> last").select("key")
    unsettled = stored(classed.join(mixed_keys, "key", "left_semi").select("node", "class").distinct(), "unsettled")
    if not unsettled.isEmpty():
        groups, tried = stored(rare_groups(unsettled.join(texts, "node")), "rare-shingles"), tried.union(again)
        for pairs in (pairs_with_one_holder, pairs_between_classes):
            met = stored(pairs(groups).join(tried, ["a", "b"], "left_anti"), "pairs")
            similar = stored(verified(met, texts), "links")
            between = renamed(renamed(similar, "a", unsettled), "b", unsettled).distinct()
            merged = components(between)
            unsettled, groups, placed = (renamed(rows, "class", merged) for rows in (unsettled, groups, placed))
            tried = tried.union(met)
    first_ids = placed.groupBy("class").agg(F.min("first_id").alias("class_id"))
    classes = placed.join(first_ids, "class").select("text_key", "class_id")
    own = rows.where("text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return sketched.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id").union(own)
