"""Web archives and vector search against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm import nearest_vectors, queries, web_archive


def test_loser_tree_merges_sorted_runs():
    source = random.Random(4)
    for count in range(8):
        runs = [sorted(({"url_key": str(source.randint(0, 9)), "captured_at": source.randint(0, 3), "archive": str(run), "position": i}
                        for i in range(source.randint(0, 20))), key=web_archive.sort_key) for run in range(count)]
        merged = list(web_archive.merge_runs(runs))
        assert merged == sorted((row for run in runs for row in run), key=web_archive.sort_key)


def test_archives_round_trip_with_revisits(spark):
    # Pages made up for the test; one payload looks like the end of a record.
    long, tricky = "<p>é</p>" * 20, "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    pages = [(1, "http://b.example/x y", long), (2, "https://www.a.example/", long), (3, None, "short"), (4, "http://a.example/1", "short"),
             (5, "http://a.example/1", None), (6, "bad\r\nurl", tricky), (7, "http://b.example/", tricky), (8, "http://b.example/", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = web_archive.write_archives(table, table["page_id"], table["url"], table["html"], F.timestamp_seconds("page_id"))
    history = web_archive.capture_history(web_archive.resolved(web_archive.read_runs(spark, path))).collect()
    assert [web_archive.sort_key(r.asDict()) for r in history] == sorted(web_archive.sort_key(r.asDict()) for r in history)
    originals = {2: 1, 8: 1, 7: 6}
    for row in history:
        payload = (dict((p[0], p[2]) for p in pages)[row.page_id] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", originals[row.page_id]) if row.page_id in originals else ("response", None))
    assert len(history) == len(pages)


def test_any_page_id_is_archived(spark, scratch):
    # Pages made up for the test; the second half repeats the first one's payloads.
    ids = [0, -1, 2**62, 10**12, -(2**62), 7]
    pages = [(i, f"http://site{n % 2}.example/{n}", f"<p>page {n % 3}</p>" * 20) for n, i in enumerate(ids)] + [(None, None, None), (8, "x", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    found = queries.archived_pages(spark, scratch)
    assert found.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    rows = [tuple(r)[:5] for r in found.collect()]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = min(i for i, _, other in pages if other == html and i is not None) if html else None
        kind = ("revisit", first) if html and first != page_id else ("response", None)
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *kind))
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    values = np.random.default_rng(3).normal(size=(600, 24)) * np.linspace(0.5, 2, 600)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] + [1.0] * 23), (1060, [None] + [1.0] * 23), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in sorted(nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for query, near in found.items():
        scores = values @ values[query]
        scores[query] = -np.inf
        hits += len({i for i, _ in near} & set(np.argsort(-scores)[:10].tolist()))
        assert all(abs(scores[i] - score) < 1e-9 for i, score in near) and len(near) == 10
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_vectors.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_long_vectors_do_not_hide_others_and_few_are_all_found(spark):
    values = np.random.default_rng(8).normal(size=(4000, 64))
    values[7] *= 100
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(10_000 + i, v[:5].tolist()) for i, v in enumerate(values[:15])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, set] = {}
    for row in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0, k=20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert found.pop(10_000) == set(range(10_001, 10_015))
    shares = []
    for query, near in found.items():
        scores = values @ values[query]
        scores[query] = -np.inf
        shares.append(len(near & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert len(shares) == 40 and min(shares) >= 0.7 and np.mean(shares) >= 0.95


@pytest.mark.parametrize("count", [15, 500, 2_000, 16_384])
def test_tables_find_the_nearest_at_every_size_without_ranking_all(count):
    values = np.random.default_rng(count).normal(size=(count, 64))
    values /= np.sqrt(np.square(values).sum(axis=1))[:, None]
    queries = values[:200]
    found = nearest_vectors.found_in_tables(queries, *nearest_vectors.tables_of(values), k=20)
    best = np.argsort(-(queries @ values.T), axis=1)[:, :21]
    assert np.take_along_axis(found, best, axis=1).mean() >= 0.95
    assert found.all() if count < 20 else found.mean() < 0.7


def test_few_long_vectors_are_found_from_wide_angles():
    values = np.random.default_rng(5).normal(size=(3_000, 64))
    values[:60] *= 30
    queries = values[1_000:1_200]
    found = nearest_vectors.found_in_tables(queries, *nearest_vectors.tables_of(values), k=20)
    best = np.argsort(-(queries @ values.T), axis=1)[:, :20]
    assert np.take_along_axis(found, best, axis=1).mean() >= 0.95
