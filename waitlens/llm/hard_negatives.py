"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

Anchors that point the same way form a cluster.  A candidate's inner product with any member is at
most its length times the cosine of the angle by which it lies outside the cluster's cone, times the
member's length.  For each cluster a block of candidates is sorted once by that bound, and all members walk
the one list together; a member stops as soon as the bound proves that nothing further on can
enter its result.  Scores are exact whole numbers.

Two walks are made over the same stored blocks: one for the positives, one for the negatives that
the positives' scores allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import map_batches, stored
from waitlens.llm.whole_vectors import BLOCK, in_blocks, lengths, matrix_of, products, whole_vector

#: Anchors in a block, members of a cluster on average, and candidates that a walk looks at in one step.
ANCHORS, MEMBERS, STEP = 2_048, 64, 1_024
#: Angle added to each bound against rounding, in radians.
SLACK = 1e-6
#: No score: scores stay above half of its size below zero.
NONE = -(2 ** 62)


def directions(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors; zero vectors stay zero."""
    return vectors / np.maximum(lengths(vectors), 1)[:, None]


def clusters(units: np.ndarray, count: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each unit vector by nearest axis, and the axes."""
    axes = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        own = (units @ axes.T).argmax(axis=1)
        sums = np.zeros_like(axes)
        np.add.at(sums, own, units)
        norms = np.sqrt(np.square(sums).sum(axis=1, keepdims=True))
        axes = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), axes)
    return (units @ axes.T).argmax(axis=1), axes


def first_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of every group, ties to smaller ids, groups in order."""
    order = np.lexsort((ids, -scores, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def walk(members: dict[str, np.ndarray], filed: dict[str, np.ndarray], bounds: np.ndarray, same_label: bool,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Each member's k best candidates for each of its score windows.

    ``members`` and ``filed`` hold id, label and vector; members also ``least`` and ``most``, the
    bounds of their windows, of which ``least`` may rise on the way.  Returns window numbers
    (member * windows + window), scores, places in ``filed``, and how many scores were worked out.
    """
    least, most = members["least"].copy(), members["most"]
    least[least > most] = -NONE
    windows, reach = least.shape[1], lengths(members["vector"])
    order = np.lexsort((filed["id"], -bounds))
    group, scores, places, scored = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for first in range(0, len(order), STEP):
        # One unit more than the bound, as scores are whole numbers and bounds are not.
        walking = np.flatnonzero(reach * bounds[order[first]] + 1 >= least.min(axis=1))
        if not len(walking):
            break
        rows = order[first:first + STEP]
        found = products(members["vector"][walking], filed["vector"][rows])
        scored += found.size
        fits = (members["label"][walking, None] == filed["label"][rows]) == same_label
        fits &= (members["id"][walking, None] != filed["id"][rows]) & (found >= least[walking].min(axis=1)[:, None])
        who, which = np.nonzero(fits)
        new, who = found[who, which], walking[who]
        hit, window = np.nonzero((new[:, None] >= least[who]) & (new[:, None] <= most[who]))
        group = np.concatenate((group, who[hit] * windows + window))
        scores, places = np.concatenate((scores, new[hit])), np.concatenate((places, rows[which[hit]]))
        best = first_of_each(group, scores, filed["id"][places], k)
        group, scores, places = group[best], scores[best], places[best]
        full = np.flatnonzero(np.bincount(group, minlength=least.size) == k)
        last = np.searchsorted(group, full, side="right") - 1
        least.flat[full] = np.maximum(least.flat[full], scores[last])
    return group, scores, places, scored


def search(asked: dict[str, np.ndarray], filed: dict[str, np.ndarray], same_label: bool,
           k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Walk every cluster of a block of anchors through a block of candidates: anchor, window, score and candidate."""
    units, far = directions(asked["vector"]), lengths(filed["vector"])
    cluster, axes = clusters(units, -(-len(units) // MEMBERS))
    outside = np.arccos(np.clip(directions(filed["vector"]) @ axes.T, -1, 1))
    for number in np.unique(cluster):
        own = np.flatnonzero(cluster == number)
        cone = np.where(np.any(units[own] != 0, axis=1), np.arccos(np.clip(units[own] @ axes[number], -1, 1)), 0).max()
        bounds = far * np.cos(np.maximum(outside[:, number] - cone - SLACK, 0))
        group, scores, places, _ = walk({name: values[own] for name, values in asked.items()}, filed, bounds, same_label, k)
        windows = asked["least"].shape[1]
        yield own[group // windows], group % windows, scores, places


def visit(filed: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, id, score): each anchor's k best for each window, of every block of candidates."""

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row] for name in batch.schema.names}
                sides = []
                for side in ("asked", "filed"):
                    block = {name: values[f"{side}_{name}"].values.to_numpy(zero_copy_only=False) for name in ("id", "label")}
                    sides.append(block | {"vector": matrix_of(values, f"{side}_vector", len(block["id"]))})
                anchors, candidates = sides
                if anchors["vector"].shape[1] != candidates["vector"].shape[1]:
                    continue
                anchors |= {name: matrix_of(values, f"asked_{name}", len(anchors["id"])) for name in ("least", "most")}
                for anchor, window, scores, places in search(anchors, candidates, same_label, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors["id"][anchor]), pa.array(window, pa.int32()), pa.array(candidates["id"][places]), pa.array(scores)],
                        names=["anchor_id", "window", "id", "score"])

    asked = stored(in_blocks(asked, size=ANCHORS), "anchor-blocks")
    # One row per block: a set of anchors visits all vectors, block by block.
    pairs = filed.select(*[F.col(c).alias(f"filed_{c}") for c in filed.columns]).crossJoin(
        asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns]))
    found = map_batches(pairs, visits, "anchor_id long, window int, id long, score long")
    return found.groupBy("anchor_id", "window", "id").agg(F.max("score").alias("score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column, vector_id: str = "vec_id", vector: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    Components are scaled and rounded down; the score is the inner product.  An anchor's positives are its
    highest-scoring other rows of the same label, ties to smaller ids.  Each positive gets the highest-scoring rows of other labels
    whose score is ``least_percent`` to ``most_percent`` of its own; there are none if its score is below zero.
    Rows without id, label or sound vector take no part (see :func:`whole_vectors.whole_vector`).  Vectors of different width
    never meet.  Rows that share an id are never each other's partners and count as one partner with its best score.
    """
    rows = vectors.select(vectors[vector_id].cast("long").alias("id"), label.cast("long").alias("label"),
                          whole_vector(vectors[vector], scale).alias("vector"), is_anchor.alias("asks"))
    rows = stored(rows.dropna(subset=["id", "label", "vector"]), "labelled-vectors")
    blocks = max(1, -(-rows.count() // BLOCK))
    filed = rows.drop("asks").coalesce(max(blocks, rows.sparkSession.sparkContext.defaultParallelism))
    filed = stored(in_blocks(filed).repartition(blocks), "candidate-blocks")
    anchors = rows.where("asks").drop("asks")

    def windows(*scores: Column) -> Column:
        return F.array(*[s.cast("long") for s in scores])

    any_score = anchors.withColumn("least", windows(F.lit(NONE))).withColumn("most", windows(F.lit(-NONE - 1)))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = visit(filed, any_score, True, positives).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = stored(near.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # At most ``positives`` rows per anchor.
    scores = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores"))

    def share(place: int, percent: int) -> Column:
        return F.try_element_at("scores", F.lit(place)).cast("decimal(20,0)") * percent / 100

    places = range(1, positives + 1)
    bounded = (anchors.join(scores, anchors["id"] == scores["anchor_id"])
               .withColumn("least", windows(*[F.coalesce(F.ceil(share(place, least_percent)), F.lit(-NONE)) for place in places]))
               .withColumn("most", windows(*[F.coalesce(F.floor(share(place, most_percent)), F.lit(NONE)) for place in places])))
    far = visit(filed, bounded.select("id", "label", "vector", "least", "most"), False, negatives)
    ranked = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    far = far.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return far.join(near.withColumn("window", F.col("place") - 1), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
