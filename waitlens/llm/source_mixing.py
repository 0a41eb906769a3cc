"""Mix sources of documents to target weights, evenly from the first word to the last.

Words are dealt in blocks of equal length.  All blocks of all sources lie one after the
other on a line, each source holding a stretch as long as its target, and a van der Corput
sequence visits the line: the place of block v in the order is v with its binary digits
reversed.  So every part of the mix, however short, holds the sources close to their shares.  The
slots that a source gets are numbered in the order of the mix, and slot n takes words n * block
onward of the source's shuffled documents, read again from the start when they run out.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import stored
from waitlens.sources.dims import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.
BLOCK_WORDS = 256
#: Rows of one source that a task puts in order at once.
SEGMENT_ROWS = 1 << 13
#: A source's words appear at most so many times.
MOST_PASSES = 3


def sum_before(rows: DataFrame, group: str, segment: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same group.

    Segments are consecutive stretches of a group's order; each is summed up apart, so no task needs a
    whole group.
    """
    totals = rows.groupBy(group, segment).agg(F.sum(value).alias("segment_sum"))
    before = F.sum("segment_sum").over(Window.partitionBy(group).orderBy(segment)) - F.col("segment_sum")
    inside = F.sum(value).over(Window.partitionBy(group, segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col(value)
    return (rows.withColumn("inside", inside).join(totals.select(group, segment, before.alias("before")), [group, segment])
            .withColumn(name, F.col("before") + F.col("inside")).drop("before", "inside"))


def source_targets(sized: DataFrame, weights: Sequence[int], most_passes: int = MOST_PASSES) -> DataFrame:
    """(source_number, source, source_size, target) of every source.

    Sources in binary order, null last, have ``weights`` in turn and share the size of all documents.  No target is
    above ``most_passes`` times its source's size; what that cuts off goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), "source")  # one row per source
    number = (F.row_number().over(ordered) - 1).alias("source_number")
    weight = F.get(F.array(*map(F.lit, weights)), F.col("source_number") % len(weights)).cast("double")
    most = F.col("source_size") * float(most_passes)
    sources = sources.select(number, "source", "source_size").withColumn("weight", weight).withColumn("most", most)
    # Sources fill up in the order of most / weight; ``level`` is what a unit of weight gets once all before are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_number")
    earlier = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - earlier) / left)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_number", "level"))
    level = F.min(open_level).over(Window.partitionBy())["level"]
    return sources.select("source_number", "source", "source_size",
                          F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def slots_in_order(targets: DataFrame, block_words: int) -> DataFrame:
    """(slot, source_number, block): which block of which source comes when; slots are ordered but not consecutive."""
    blocks = F.ceil(F.round("target") / block_words)
    line = targets.select("source_number", blocks.alias("blocks")).withColumn(
        "first", F.sum("blocks").over(Window.orderBy("source_number")) - F.col("blocks"))  # one row per source
    n_blocks = line.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, (n_blocks - 1).bit_length())
    pages = line.where("blocks > 0").withColumn("page", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(SEGMENT_ROWS))))
    parts = max(1, n_blocks // SEGMENT_ROWS)
    inside = F.sequence(F.col("first") + F.col("page"), F.col("first") + F.least(F.col("page") + SEGMENT_ROWS, "blocks") - 1)
    places = pages.repartition(parts).select("source_number", F.explode(inside).alias("place"))
    slot = F.conv(F.reverse(F.lpad(F.bin("place"), digits, "0")), 2, 10).cast("long")
    segment = F.expr(f"slot div {SEGMENT_ROWS}")
    slots = places.select("source_number", slot.alias("slot"), F.lit(1).alias("one")).withColumn("segment", segment)
    return sum_before(slots, "source_number", "segment", ["slot"], "one", "block").select("slot", "source_number", "block")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), doc_id: str = "doc_id", text: str = "text", source: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the schedule of the mix.

    The first table has (row, doc_id, size, source_size, target), one row per document, sizes in words.  The second has
    (slot, row, pass, first_word, n_words): in the order of ``slot``, the words to take from each document.
    A null text has no words and a null source is a source.  Rows that share an id each count.
    Equal input gives an equal mix, whatever its partitions; rows equal in id, source and size may swap places.
    """
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"), docs[source].alias("source"),
                               F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sized-documents")
    targets = stored(source_targets(sized, weights), "source-targets")
    small = bounded_broadcast(targets.withColumnRenamed("source", "named"))
    sized = sized.join(small, F.col("source").eqNullSafe(F.col("named"))).drop("named", "source")
    segments = max(1, sized.count() // SEGMENT_ROWS)
    chance = F.xxhash64(F.lit(seed), "doc_id")
    shuffled = (sized.where("size > 0").withColumn("chance", chance)
                .withColumn("segment", F.floor((F.col("chance") / 2.0 ** 64 + 0.5) * segments)))
    shuffled = sum_before(shuffled, "source_number", "segment", ["chance", "doc_id", "size", "row"], "size", "start")
    wanted = F.round("target").cast("long")
    first = F.col("pass") * F.col("source_size") + F.col("start")
    passes = (shuffled.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1))))
              .withColumn("first", first).withColumn("end", F.least(first + F.col("size"), wanted)).where("first < end"))
    blocks = F.sequence(F.expr(f"first div {block_words}"), F.expr(f"(end - 1) div {block_words}"))
    pieces = (passes.withColumn("block", F.explode(blocks))
              .withColumn("from", F.greatest("first", F.col("block") * block_words))
              .withColumn("to", F.least("end", (F.col("block") + 1) * block_words)))
    # Slots come from a table of one row per source, which tempts the planner to broadcast them; they grow with the corpus.
    schedule = pieces.join(slots_in_order(targets, block_words).hint("merge"), ["source_number", "block"]).select(
        "slot", "row", "pass", (F.col("from") - F.col("first")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    return sized.select("row", "doc_id", "size", "source_size", "target"), schedule
