"""Nearest vectors by largest inner product, with multiprobe cross-polytope hashing.

Every vector gets one more component that makes all lengths in its band of similar
lengths equal, so there the largest inner product is the smallest angle.  Each table turns the vectors with fast
Hadamard transforms and random signs, and files a vector under the signed axis it
lies closest to.  In each table and band a query visits the axes it leans to most, until they hold
enough vectors; whatever it finds there is ranked by the exact inner product.

Vectors are filed in blocks, each an index of its own that is stored with its tables, and blocks of queries visit
every block, so no task holds more than one block of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitlens.llm.common import stored

TABLES = 16
#: In each table a query visits axes until they hold this share of a band's vectors, and as many more as it asks for.
#: Measured recall on unrelated directions, the hardest case, is above 0.95 for 500 to 16,384 vectors.
VISITED = 0.04
BLOCK, QUERY_BLOCK = 16_384, 1_024
#: A band's longest vector is at most so many times as long as its shortest.
BAND = 1.25


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation: three rounds of random signs and a Walsh-Hadamard transform."""
    size = vectors.shape[1]
    signs = np.random.default_rng([7, table, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(-1, size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def length_bands(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the number of its band, counted from 0, and the greatest length there."""
    peak = np.abs(vectors).max(axis=1)
    logs = np.log(peak) + np.log(np.square(vectors / peak[:, None]).sum(axis=1)) / 2
    # The small shift keeps rounding from parting vectors of equal length.
    numbers, band = np.unique(np.floor((logs.max() - logs) / np.log(BAND) + 1e-6), return_inverse=True)
    longest = np.full(len(numbers), -np.inf)
    np.maximum.at(longest, band, logs)
    return band, np.exp(longest)[band]


def lengthened(vectors: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Unit vectors whose extra component makes up for the missing length, padded to a power of two."""
    width = 1 << int(vectors.shape[1]).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors / longest[:, None]
    out[:, vectors.shape[1]] = np.sqrt(np.maximum(0.0, 1.0 - (out ** 2).sum(axis=1)))
    return out


def tables_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's band, and for every table the signed axis that it is filed under."""
    band, longest = length_bands(vectors)
    even, axes = lengthened(vectors, longest), np.empty((TABLES, len(vectors)), np.int32)
    for table in range(TABLES):
        leaning = turned(even, table)
        axis = np.abs(leaning).argmax(axis=1)
        axes[table] = 2 * axis + (leaning[np.arange(len(axis)), axis] < 0)
    return band.astype(np.int32), axes


def found_in_tables(queries: np.ndarray, band: np.ndarray, axes: np.ndarray, k: int) -> np.ndarray:
    """Which of a block's vectors each query finds on the axes that it visits."""
    asked = np.zeros((len(queries), 1 << int(queries.shape[1]).bit_length()))
    asked[:, :queries.shape[1]] = queries
    found = np.zeros((len(queries), len(band)), bool)
    members = np.split(np.argsort(band, kind="stable"), np.cumsum(np.bincount(band))[:-1])
    for table, axis in enumerate(axes):
        pull = turned(asked, table)
        pull = np.stack((pull, -pull), axis=2).reshape(len(queries), -1)
        order = np.argsort(-pull, axis=1)
        for rows in members:
            sizes = np.bincount(axis[rows], minlength=pull.shape[1])[order]
            visits = np.empty(pull.shape, bool)
            np.put_along_axis(visits, order, sizes.cumsum(axis=1) - sizes < k + VISITED * len(rows), axis=1)
            found[:, rows] |= visits[:, axis[rows]]
    return found


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, found: np.ndarray,
                     k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's k best of the vectors that it found in a block: its id, their ids and inner products."""
    for query, query_id, row in zip(queries, query_ids.tolist(), found, strict=True):
        rows = np.flatnonzero(row & (ids != query_id))
        scores = np.einsum("ij,j->i", vectors[rows], query)
        if len(rows) > k:
            least = np.partition(scores, len(rows) - k)[len(rows) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
        best = np.lexsort((ids[rows], -scores))[:k]
        yield query_id, ids[rows[best]], scores[best]


def in_blocks(rows: DataFrame, size: int, prefix: str, filed: bool = False) -> DataFrame:
    """Rows (id, vector) packed into blocks: their ids, their vectors as bytes of 64-bit floats and, if ``filed``, their tables."""
    schema = {f"{prefix}_ids": pa.list_(pa.int64()), f"{prefix}_values": pa.binary()}
    if filed:
        schema |= {"bands": pa.binary(), "axes": pa.binary()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype("<f8")
                block = [part.column("id").to_pylist(), values.tobytes()]
                if filed:
                    block += [numbers.tobytes() for numbers in tables_of(values.reshape(part.num_rows, -1))]
                yield pa.RecordBatch.from_pylist([dict(zip(schema, block, strict=True))], schema=pa.schema(schema))

    columns = f"{prefix}_ids array<long>, {prefix}_values binary" + ", bands binary, axes binary" * filed
    return rows.select("id", "vector").mapInArrow(pack, columns)


def nearest_vectors(vectors: DataFrame, is_query: Column, vector_id: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of every row for which ``is_query`` holds.

    Ties go to the smaller id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id.  Vectors of different length
    are searched apart.  Rows that share an id are never each other's neighbours.
    """
    values = F.transform(vectors[vector], lambda x: x.cast("double"))
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = vectors.select(vectors[vector_id].cast("long").alias("id"), values.alias("vector"), is_query.alias("asks"),
                          F.size(values).alias("width")).where(vectors[vector_id].isNotNull() & vectors[vector].isNotNull() & sound)
    rows = stored(rows, "vectors")
    widths = rows.groupBy("width").agg(F.count("*").alias("n")).collect()
    found = None
    for width, n in widths:
        own = rows.where(F.col("width") == width)
        filed = in_blocks(own.repartition(max(1, -(-n // BLOCK))), BLOCK, "filed", filed=True)
        asked = in_blocks(own.where("asks"), QUERY_BLOCK, "asked")

        def search(batches: Iterator[pa.RecordBatch], width: int = width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    one = {name: batch.column(name)[row] for name in batch.schema.names}
                    ids, asking = (one[name].values.to_numpy() for name in ("filed_ids", "asked_ids"))
                    there, queries = (np.frombuffer(one[name].as_py(), "<f8").reshape(-1, width) for name in ("filed_values", "asked_values"))
                    band, axes = (np.frombuffer(one[name].as_py(), np.int32) for name in ("bands", "axes"))
                    found = found_in_tables(queries, band, axes.reshape(TABLES, -1), k)
                    for query, near, scores in nearest_in_block(queries, asking, there, ids, found, k):
                        yield pa.RecordBatch.from_arrays([pa.repeat(query, len(near)), pa.array(near), pa.array(scores)],
                                                         names=["query_id", "vec_id", "score"])

        # One row per block: a set of queries visits all vectors, block by block.
        pairs = stored(filed, "filed-blocks").crossJoin(stored(asked, "query-blocks"))
        near = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
        found = near if found is None else found.union(near)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
