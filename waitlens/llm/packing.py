"""Packing token sequences of a fixed size so that as few as possible are needed.

The plan is made from the number of pieces of each length alone, so it is the same
small piece of work for any number of documents.  Long pieces first look for one,
two or three lengths that fill their gap exactly and take as many such
combinations as the counts allow; what is left goes to the fullest sequence with
room.  Every piece then finds its place from its rank among pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import map_batches, text_slices
from waitlens.llm.token_files import encoder

#: Pieces that share a length are numbered in groups of about this many.
RANK_GROUP = 100_000


def token_pieces(docs: DataFrame, doc_id: Column, text: Column, tokenizer: str, end_id: int,
                 size: int) -> DataFrame:
    """Each document's ids with ``end_id``, cut into pieces of at most ``size`` ids.

    ``tokens`` holds unsigned 32-bit little-endian ids, ``start`` the document's ids
    before the piece.  A null text counts as empty and has only the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, sizes = encoder(tokenizer, True).encode(batch.column("text"))
            ends = np.cumsum(sizes + 1)
            closed = np.full(int(ends[-1]), end_id, np.uint32)
            closed[np.delete(np.arange(len(closed)), ends - 1)] = ids
            pieces = -(-(sizes + 1) // size)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(size, (sizes + 1)[row] - piece * size)
            bounds = np.concatenate(([0], np.cumsum(length))).astype(np.int64)
            tokens = pa.Array.from_buffers(pa.large_binary(), len(row), [
                None, pa.py_buffer(bounds * 4), pa.py_buffer(closed.astype("<u4"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * size), pa.array(length), tokens],
                names=["doc_id", "piece", "start", "length", "tokens"])

    return map_batches(
        docs.select(doc_id.cast("long").alias("doc_id"), text.alias("text")), cut, "doc_id long, piece int, start long, length long, tokens binary")


def exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``, the largest first."""
    if counts[gap]:
        return [gap]
    there = counts > 0

    def pair(total: int, most: int) -> list[int] | None:
        """Two lengths of at most ``most`` that add up to ``total``."""
        larger = np.arange(min(most, total - 1), (total + 1) // 2 - 1, -1)
        fits = there[larger] & there[total - larger] & ((2 * larger != total) | (counts[larger] > 1))
        return [int(larger[fits.argmax()]), int(total - larger[fits.argmax()])] if fits.any() else None

    if found := pair(gap, gap - 1):
        return found
    for first in np.flatnonzero(there[:gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        counts[first] -= 1
        there[first] = counts[first] > 0
        rest = pair(gap - first, first)
        counts[first] += 1
        there[first] = True
        if rest:
            return [first, *rest]
    return None


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences are filled with each.

    ``counts[n]`` is the number of pieces of length n, for n up to ``size``.
    """
    counts, plan, left = counts.copy(), [], []
    for length in range(size, 0, -1):
        while counts[length]:
            counts[length] -= 1  # one stands for all while its complement is looked up
            fill = exact_fill(counts, size - length) if length < size else []
            counts[length] += 1
            if fill is None:
                left.append((length, int(counts[length])))
                counts[length] = 0
                break
            lengths, used = np.unique([length, *fill], return_counts=True)
            copies = int((counts[lengths] // used).min())
            counts[lengths] -= used * copies
            plan.append(([length, *fill], copies))
    by_room: dict[int, list[tuple[list[int], int]]] = {}
    for length, count in left:
        while count:
            room = min((r for r in by_room if r >= length), default=size)
            lengths, copies = by_room[room].pop() if by_room.get(room) else ([], count)
            opened = not lengths
            if not by_room.get(room):
                by_room.pop(room, None)
            # Equal pieces go on filling the same sequence, so fill as many alike as there are pieces for.
            each = min(room // length, count)
            filled = min(copies, count // each)
            if copies > filled and not opened:
                by_room.setdefault(room, []).append((lengths, copies - filled))
            by_room.setdefault(room - each * length, []).append(([*lengths, *[length] * each], filled))
            count -= each * filled
    return plan + [group for groups in by_room.values() for group in groups]


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the sequence_id and offset that the plan gives each of them.

    Needs columns doc_id, piece and length; other columns are kept.  Equal rows are
    separate pieces.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    groups = 1 + pieces.count() // RANK_GROUP
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    totals = grouped.groupBy("length", "rank_group").count()
    # At most one row per length.
    counts = np.zeros(size + 1, np.int64)
    for length, n in totals.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    slots, first_sequence, used = [], 0, np.zeros(size + 1, np.int64)
    for lengths, copies in plan_sequences(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, int(used[length]), int(used[length]) + copies, first_sequence, offset))
            used[length] += copies
            offset += length
        first_sequence += copies
    # A row for each length in each combination; their number depends on ``size``, not on the input.
    plan = spark.createDataFrame(slots, "length long, first_rank long, end_rank long, first_sequence long, offset long")
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["length", "rank_group"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).alias("r")
    plan = F.broadcast(plan).alias("p")
    place = ((F.col("r.length") == F.col("p.length")) & (F.col("rank") >= F.col("first_rank"))
             & (F.col("rank") < F.col("end_rank")))
    return ranked.join(plan, place).select(
        *[F.col(f"r.`{c}`") for c in pieces.columns],
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
