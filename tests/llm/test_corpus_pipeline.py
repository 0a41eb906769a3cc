"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_language_stage_drops_unknown_languages_only(spark):
    # Sentences made up for the test.
    words = {"en": "the and with there house", "de": "der und mit dort haus", "es": "el y con allí casa"}
    rows = [(i * 3 + k, " ".join(np.random.default_rng(i).choice(w.split(), 30)), lang)
            for i in range(60) for k, (lang, w) in enumerate(words.items())]
    rows += [(1000, "το σπίτι και η θάλασσα " * 6, None), (1001, "12 !?", None), (1002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_language(spark, docs, "").collect()} == set(range(180))
    unlabelled = docs.where("lang is null")
    assert [r.doc_id for r in corpus_pipeline.keep_known_language(spark, unlabelled, "").collect()] == [1000]


def test_one_row_of_each_class_stays(spark):
    # Texts made up for the test; ids 1 and 3 repeat, once with the same text and once with another.
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    rows = [(1, first), (1, first), (3, first + " end"), (3, second), (4, third), (2, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, first), (2, third), (3, second)]


def test_columns_that_stages_use_themselves_stay(spark):
    # Texts made up for the test; every stage but the last is to return the table's own columns and values.
    vocabulary = [f"{a}{b}" for a in ("the", "and", "with", "house") for b in ("", "s", "ed", "ing", "er")]
    rows = [(i, " ".join(np.random.default_rng(i).choice(vocabulary, 80)), "en", "s", 7, "a", "b", "c", i) for i in range(30)]
    docs = spark.createDataFrame(rows, ("doc_id long, text string, lang string, source string, n_chars long, quality string, "
                                        "language string, secret_spans string, row_number long"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert len(found) == 30
        assert all((r.quality, r.language, r.secret_spans, r.row_number) == ("a", "b", "c", r.doc_id) for r in found)
