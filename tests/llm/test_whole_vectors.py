"""Centroid clusters and hard negatives against brute force in plain whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import centroid_clusters, hard_negatives, queries

NAN = float("nan")


def whole(vector, scale):
    return [math.floor(scale * x) for x in vector]


def table_of(spark, rows):
    return spark.createDataFrame(rows, "embedding array<float>, vec_id long, label int, cluster int")


@pytest.fixture(scope="module")
def rows():
    """Vectors around a few directions, many equal ones, and rows that take no part; all made up for the test."""
    source = np.random.default_rng(5)
    centres = source.normal(size=(6, 64))
    values = np.float32(centres[source.integers(0, 6, 900)] + source.normal(size=(900, 64)) * 0.7) / np.float32(12)
    values[200:420] = values[200]
    values[500] = 0
    rows = [(v.tolist(), i, int(label), 1) for i, (v, label) in enumerate(zip(values, source.integers(0, 10, 900)))]
    return rows + [(None, 2000, 1, 1), ([NAN] * 64, 2100, 1, 1), ([None] + [1.0] * 63, 2200, 1, 1), ([3e38] * 64, 2300, 1, 1), ([], 2400, 1, 1),
                   ([float("inf")] * 64, 2450, 1, 1)]


def clustered(vectors, rounds=10):
    """The clusters by their definition, one vector after the other."""
    starts = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = [vectors[i] for i in starts]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for i, v in vectors.items():
            own.setdefault(place(v)[1], []).append(v)
        centroids = [[sum(parts) // len(own[c]) for parts in zip(*own[c])] if c in own else old for c, old in enumerate(centroids)]
    return {i: place(v) for i, v in vectors.items()}, centroids


def test_clusters_match_their_definition(spark, rows, scratch):
    table_of(spark, rows).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    expected, centroids = clustered({r[1]: whole(r[0], 1024) for r in rows[:900]}, 10)
    found = queries.clustered_embeddings(spark, scratch)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    inertia: dict[int, int] = {}
    for distance, cluster in expected.values():
        inertia[cluster] = inertia.get(cluster, 0) + distance
    assert {tuple(r) for r in found.collect()} == {
        (i, cluster, distance, inertia[cluster], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for i, (distance, cluster) in expected.items()}


def test_few_or_no_vectors_to_cluster(spark, rows):
    few = table_of(spark, rows[:3] + rows[:1] + rows[900:])
    assert [(r.vec_id, r.distance) for r in centroid_clusters.centroid_clusters(few).collect() if r.distance] == []
    assert centroid_clusters.centroid_clusters(few).count() == 4
    assert centroid_clusters.centroid_clusters(few.limit(0)).collect() == []


def mined(vectors, labels, anchors):
    """(anchor, positive, rank, negative, both scores) by looking at all pairs."""
    out = set()
    for anchor in anchors:
        scored = sorted((-sum(a * b for a, b in zip(vectors[anchor], v)), i) for i, v in vectors.items() if i != anchor)
        for p, positive in [s for s in scored if labels[s[1]] == labels[anchor]][:5]:
            fits = [(n, i) for n, i in scored if labels[i] != labels[anchor] and -80 * p <= -100 * n <= -100 * p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def test_hard_negatives_match_all_pairs(spark, rows, scratch):
    odd = [(rows[3][0], 3000, None, 1)]
    table_of(spark, rows + odd).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    vectors = {r[1]: whole(r[0], 256) for r in rows[:900]}
    labels = {r[1]: (r[2] + 1) % 10 if r[1] % 7 == 0 else r[2] for r in rows[:900]}
    found = queries.mined_negatives(spark, scratch)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(set(result)) and set(result) == mined(vectors, labels, range(0, 900, 100))


def test_hard_negatives_of_repeated_rows_and_few_rows(spark, rows):
    few = rows[:4] + rows[:2]
    found = hard_negatives.hard_negatives(table_of(spark, few), F.lit(True), F.lit(1)).collect()
    assert found == []
    by_id = hard_negatives.hard_negatives(table_of(spark, rows[:80] + rows[:80]), F.lit(True), F.col("vec_id") % 2)
    vectors = {r[1]: whole(r[0], 256) for r in rows[:80]}
    assert {tuple(r) for r in by_id.collect()} == mined(vectors, {i: i % 2 for i in vectors}, vectors)
    assert hard_negatives.hard_negatives(table_of(spark, few).limit(0), F.lit(True), F.lit(1)).collect() == []


def test_members_stop_early_when_bounds_allow():
    source = np.random.default_rng(2)
    centres = source.normal(size=(40, 32))
    vectors = np.int64(1000 * (centres[source.integers(0, 40, 8000)] + source.normal(size=(8000, 32)) * 0.05))
    members = {"id": np.arange(50), "label": np.zeros(50, int), "vector": np.int64(1000 * (centres[3] + source.normal(size=(50, 32)) * 0.05)),
               "least": np.full((50, 1), hard_negatives.NONE), "most": np.full((50, 1), -hard_negatives.NONE - 1)}
    filed = {"id": np.arange(100, 8100), "label": np.zeros(8000, int), "vector": vectors}
    axis = hard_negatives.directions(members["vector"]).mean(axis=0)
    axis /= np.linalg.norm(axis)
    cone = np.arccos(hard_negatives.directions(members["vector"]) @ axis).max()
    outside = np.arccos(hard_negatives.directions(vectors) @ axis)
    bounds = np.linalg.norm(vectors, axis=1) * np.cos(np.maximum(outside - cone - 1e-6, 0))
    group, scores, places, scored = hard_negatives.walk(members, filed, bounds, True, 5)
    assert scored <= 50 * 8000 / 4
    exact = members["vector"] @ vectors.T
    for member in range(50):
        best = np.lexsort((filed["id"], -exact[member]))[:5]
        assert sorted(places[group == member]) == sorted(best)
