"""Clusters of vectors around centroids, in exact whole numbers.

Each vector's inner products with all centroids stay beside it.  When centroids
move, only the components that changed are multiplied again, and the nearest
centroid follows from the updated products.  Blocks of vectors add up their
members, so that a round sends one small total per centroid to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.common import map_batches, stored
from waitlens.llm.whole_vectors import in_blocks, matrix_of, whole_vector

STATE = "id array<long>, vector array<int>, dots array<long>, totals array<long>"


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, vectors and inner products of every block."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch.column(name)[row] for name in ("id", "vector", "dots")}
            count = len(block["id"].values)
            yield block["id"].values, matrix_of(block, "vector", count), matrix_of(block, "dots", count)


def nearest(dots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each row's nearest centroid, the smaller one of equally near."""
    return (np.square(centroids).sum(axis=1) - 2 * dots).argmin(axis=1)


def after_move(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """The blocks with inner products for the moved centroids, and size and sum of every cluster's members."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, dots in blocks_of(batches):
            for number, moves in enumerate(centroids - before):
                changed = np.flatnonzero(moves)
                if len(changed):
                    dots[:, number] += vectors[:, changed] @ moves[changed]
            cluster = nearest(dots, centroids)
            totals = [np.append(vectors[own].sum(axis=0), own.sum()) for own in (cluster == c for c in range(len(centroids)))]
            values = (ids, pa.array(vectors.ravel(), pa.int32()), pa.array(dots.ravel()), pa.array(np.concatenate(totals)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values],
                                             names=["id", "vector", "dots", "totals"])

    return map_batches(state, update, STATE)


def mean_vectors(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a centroid without members stays."""
    sums = state.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    totals = np.zeros(len(sums), np.int64)
    totals[[r["pos"] for r in sums]] = [r["total"] for r in sums]
    totals = totals.reshape(len(centroids), -1)
    return np.where(totals[:, -1:] > 0, totals[:, :-1] // np.maximum(totals[:, -1:], 1), centroids)


def centroid_clusters(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", width: int = 64,
                      clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector with ``width`` components.

    Components are scaled and rounded down first; distances are squared.  The first centroids are
    the vectors whose ``<seed>:<id>`` has the smallest SHA-256.  Vectors take no part if they are null, have another width,
    hold null or non-finite components, or are too long for 64-bit squares.  Rows that share an id each
    count.  An empty table gives no rows.  A sum of distances beyond 64 bits is null.
    """
    rows = (vectors.select(vectors[vector_id].alias("id"), whole_vector(vectors[vector], scale).alias("vector"))
            .where(F.size("vector") == width))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    starts = rows.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).collect()
    if not starts:
        kind = vectors.schema[vector_id].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"{vector_id} {kind}, cluster int, distance long, cluster_inertia long, "
                                                        "inertia long, centroid_sha256 string")
    centroids = np.array([r["vector"] for r in starts], np.int64)
    nothing = F.array_repeat(F.lit(0).cast("long"), len(starts)).alias("dots")
    # Blocks are cached, not written: each round derives from the stored table by short steps, which a lost executor repeats.
    state, before = stored(in_blocks(rows.select("id", "vector", nothing)), "vector-blocks"), np.zeros_like(centroids)
    for round_number in range(rounds + 1):
        moved = after_move(state, before, centroids).persist(StorageLevel.MEMORY_AND_DISK)
        means = mean_vectors(moved, centroids)
        if round_number:
            state.unpersist()
        state, before = moved, centroids
        if round_number < rounds:
            centroids = means

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values, dots in blocks_of(batches):
            cluster = nearest(dots, centroids)
            distance = np.square(values).sum(axis=1) - 2 * dots[np.arange(len(dots)), cluster] + np.square(centroids).sum(axis=1)[cluster]
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=[vector_id, "cluster", "distance"])

    placed = stored(map_batches(state, members, f"{vector_id} long, cluster int, distance long"), "cluster-members")
    state.unpersist()
    digests = [(number, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for number, c in enumerate(centroids.tolist())]
    per_cluster = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = placed.agg(F.try_sum("distance").alias("inertia"))
    # One row per centroid.
    details = (per_cluster.join(vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
               .withColumn("inertia", F.lit(whole.first()["inertia"]).cast("long")))
    return placed.join(F.broadcast(details), "cluster").select(vector_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
