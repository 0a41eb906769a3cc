"""The mix of sources: targets, even spread, whole documents, and reruns."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from waitlens.llm import queries, source_mixing


def texts(spark, sizes, copies=1):
    """Documents made up for the test: (source, number of words, number of documents)."""
    rows, number = [], 0
    for source, size, count in sizes:
        for _ in range(count):
            rows.append((number, "w \t" * size if size is not None else None, source))
            number += 1
    return spark.createDataFrame(rows * copies, "doc_id long, text string, source string")


def expected_targets(sizes, weights=(5, 2, 1)):
    """Share out all words; cut what is above three times a source's size and share it out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, still = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-6 and still:
        share = left / sum(weight[s] for s in still)
        left = 0.0
        for s in list(still):
            target[s] += share * weight[s]
            if target[s] > 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                still.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    [("a", 300, 40), ("b", 50, 900), (None, 7, 300), ("c", 20_000, 3), ("B", 1, 5), ("empty", 0, 4), ("null", None, 3)],
    [("a", 5, 1)], [("a", 10, 30), ("b", 4000, 30)], [("a", 0, 3)]])
def test_targets_and_words_taken(spark, scratch, sizes):
    texts(spark, sizes).repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = queries.mixed_sources(spark, scratch)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    rows = sorted(tuple(r) for r in found.collect())
    assert len(rows) == sum(count for _, _, count in sizes)
    totals = {source: (size or 0) * count for source, size, count in sizes}
    targets, number, taken = expected_targets(totals), 0, defaultdict(int)
    for source, size, count in sizes:
        for doc_id, own, source_size, target, words in rows[number:number + count]:
            assert (own, source_size) == (size or 0, totals[source]) and 0 <= words <= 3 * own
            assert target == pytest.approx(targets[source], abs=1e-6)
            taken[source] += words
        number += count
    assert all(abs(taken[s] - targets[s]) <= 1 for s in totals)
    assert sorted(map(tuple, queries.mixed_sources(spark, scratch).collect())) == rows


def test_schedule_is_even_and_reads_documents_in_whole(spark):
    docs = texts(spark, [("a", 300, 40), ("b", 50, 900), ("c", 2000, 9)])
    sized, schedule = source_mixing.mix_sources(docs, block_words=64)
    slots = (schedule.join(sized.select("row", "doc_id", "target", "size"), "row").orderBy("slot", "pass", "first_word").collect())
    words, at = defaultdict(int), defaultdict(int)
    total = sum({r.target for r in slots})
    for done, row in enumerate(slots, 1):
        words[row.target] += row.n_words
        at[row.slot] += row.n_words
        if done % 500 == 0:
            mixed = sum(words.values())
            assert all(abs(words[t] - t / total * mixed) < 0.03 * total for t in words)
    assert max(at.values()) == 64 and sorted(at.values())[3] == 64
    covered = defaultdict(list)
    for row in slots:
        covered[row.doc_id, row["pass"], row.size].append((row.first_word, row.n_words))
    partial = 0
    for (_, _, size), pieces in covered.items():
        ends = [0]
        for first, count in sorted(pieces):
            assert first == ends[-1]
            ends.append(first + count)
        partial += ends[-1] < size
    assert partial <= 3


def test_repeated_ids_clashing_columns_and_no_rows(spark):
    docs = texts(spark, [("a", 30, 4), ("b", 5, 10)], copies=2).withColumn("slot", F.lit(1)).withColumn("row", F.lit("x")).withColumn("target", F.lit(0))
    sized, schedule = source_mixing.mix_sources(docs)
    assert sized.count() == 28 and schedule.agg(F.sum("n_words")).first()[0] == 340
    sized, schedule = source_mixing.mix_sources(docs.limit(0))
    assert (sized.count(), schedule.count()) == (0, 0)
