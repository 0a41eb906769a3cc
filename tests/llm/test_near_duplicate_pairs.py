"""Near-duplicate classes against all pairs of small made-up texts."""

from __future__ import annotations

import numpy as np

from waitlens.llm import near_duplicates


def shingles(text):
    words, seen, out = text.split(), {}, set()
    for i in range(max(1, len(words) - 4)):
        run = tuple(words[i:i + 5])
        seen[run] = seen.get(run, 0) + 1
        out.add((run, seen[run]))
    return out


def edited(source, words, times):
    words = list(words)
    for at in source.integers(0, len(words), times):
        words[at] = f"new{source.integers(1e9)}"
    return words


def test_every_similar_pair_is_in_one_class(spark):
    source, texts = np.random.default_rng(12), []
    for family in range(30):
        words = [f"f{family}w{i}" for i in range(int(source.integers(60, 200)))]
        for _ in range(12):  # each text is an edit of an earlier one, so that families are chains
            texts.append(" ".join(words))
            words = edited(source, words, int(source.integers(1, 5)))
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {i: root(i) for i in range(len(texts))}


def test_texts_that_share_an_id_stay_apart(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(80)) for name in ("a", "b"))
    rows = [(1, first), (1, second), (2, first + " end"), (3, second + " end"), (1, first), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = near_duplicates.near_duplicate_classes(docs)
    assert sorted(map(tuple, links.where("doc_id is not null").collect())) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]
