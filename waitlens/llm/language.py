"""Language identification by sparse logistic regression on character n-grams.

Texts are vectors of TF-IDF weights of the n-grams of one to four characters in
their words.  The model is trained with follow-the-regularised-leader under an
elastic-net penalty, which keeps most weights at zero, and its scores are
calibrated with a temperature on rows that it did not learn from.  As the scores
are sums over words, a batch scores each distinct word once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waitlens.llm.common import map_batches, text_slices

#: Answer for texts that are null or have no letter.
UNDETERMINED = "und"
#: Hash buckets of n-grams.
FEATURES = 1 << 18
LONGEST = 4
#: About so many labelled rows of each language are drawn for training.
TRAINING_ROWS = 600
#: Characters that a text gives to training; of a longer one, a stretch from a chance place is learned.
TRAINING_CHARACTERS = 20_000
#: Weight of a text's n-grams together, before IDF.
TEXT_WEIGHT = 20.0
RATE, SMOOTHING, L1, L2, PASSES = 0.5, 1.0, 0.02, 0.001, 2


class Model(NamedTuple):
    """Learned languages; IDF times weight for every n-gram and language; intercepts; temperature."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


def word_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, buckets of the words' n-grams and the word that each belongs to; spaces bound a word."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    sizes = pc.utf8_length(padded).to_numpy(zero_copy_only=False).astype(np.int32)
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    left = np.repeat(np.cumsum(sizes, dtype=np.int32), sizes) - np.arange(len(points), dtype=np.int32)
    value = np.zeros(len(points), np.uint64)
    for n in range(1, LONGEST + 1):
        value *= np.uint64(0x9E3779B97F4A7C15)
        value[:max(len(points) - n + 1, 0)] += points[n - 1:]
        value += np.uint64(n)
        fits = left >= n
        yield (value[fits] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int32), word[fits]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, which of them stand in the texts, and the text of each."""
    lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    words = lists.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy(zero_copy_only=False), lists.value_parent_indices().to_numpy()


def train(texts: list[str], labels: list[str]) -> Model:
    """Fit on labelled texts; every fifth calibrates the temperature."""
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    words, codes, owner = split_words(pa.array(texts, pa.string()))
    buckets, word = map(np.concatenate, zip(*word_ngrams(words), strict=True))
    order = np.argsort(word, kind="stable")
    buckets, bounds = buckets[order], np.searchsorted(word[order], np.arange(len(words) + 1))
    rows = []
    for codes_of_text in np.split(codes, np.searchsorted(owner, np.arange(1, len(texts)))):
        own, times = np.unique(codes_of_text, return_counts=True)
        sizes = bounds[own + 1] - bounds[own]
        grams = np.concatenate([buckets[bounds[w]:bounds[w + 1]] for w in own]) if len(own) else np.empty(0, np.int64)
        found, which = np.unique(grams, return_inverse=True)
        counts = np.bincount(which, weights=np.repeat(times, sizes), minlength=len(found))
        rows.append((found, TEXT_WEIGHT * counts / max(counts.sum(), 1)))
    holders = np.bincount(np.concatenate([found for found, _ in rows]), minlength=FEATURES)
    idf = np.log((1 + len(texts)) / (1 + holders)) + 1
    gradients = np.zeros((FEATURES + 1, len(languages)))  # the last row is the intercept
    squares = np.zeros_like(gradients)

    def weights(at: np.ndarray) -> np.ndarray:
        z = gradients[at]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2), 0.0)

    learned = [i for i in range(len(texts)) if i % 5 or len(texts) < 10]
    shuffle = np.random.default_rng(1)
    for _ in range(PASSES):
        for i in shuffle.permutation(learned).tolist():
            at = np.append(rows[i][0], FEATURES)
            x = np.append(rows[i][1] * idf[rows[i][0]], 1.0)
            w = weights(at)
            scores = np.exp((score := x @ w) - score.max())
            error = scores / scores.sum()
            error[truth[i]] -= 1
            g = x[:, None] * error
            gradients[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / RATE * w
            squares[at] += g * g
    w = weights(np.arange(FEATURES + 1))
    held = [i for i in range(len(texts)) if i % 5 == 0]
    scores = np.array([(rows[i][1] * idf[rows[i][0]]) @ w[rows[i][0]] + w[-1] for i in held])

    def loss(temperature: float) -> float:
        scaled = scores / temperature
        top = scaled.max(axis=1)
        # A small doubt about the labels keeps a model without errors on these rows from being sure of everything.
        doubt = 1 / (len(held) + 2)
        expected = (1 - doubt) * scaled[np.arange(len(held)), truth[held]] + doubt * scaled.mean(axis=1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top - expected).mean())

    temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)
    return Model(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], temperature)


def predict(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and calibrated probability of each text."""
    words, codes, owner = split_words(texts)
    sizes, own = np.zeros(len(words)), np.zeros((len(model.languages), len(words)))
    for buckets, word in word_ngrams(words):
        sizes += np.bincount(word, minlength=len(words))
        for k in range(len(own)):
            own[k] += np.bincount(word, weights=model.weights[buckets, k], minlength=len(words))
    scores = np.zeros((len(texts), len(model.languages)))
    total = np.maximum(np.bincount(owner, weights=sizes[codes], minlength=len(texts)), 1)
    for k in range(len(model.languages)):
        scores[:, k] = TEXT_WEIGHT * np.bincount(owner, weights=own[k][codes], minlength=len(texts)) / total + model.intercepts[k]
    scores = np.exp((scores - scores.max(axis=1, keepdims=True)) / model.temperature)
    scores /= scores.sum(axis=1, keepdims=True)
    lettered = pc.match_substring_regex(pc.fill_null(texts, ""), r"\p{L}").to_numpy(zero_copy_only=False)
    best = scores.argmax(axis=1)
    return ([model.languages[b] if ok else UNDETERMINED for b, ok in zip(best.tolist(), lettered.tolist(), strict=True)],
            np.where(lettered, scores.max(axis=1), 0.0))


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """Train on a sample of the labelled rows: about TRAINING_ROWS of each language, or all if there are fewer.

    One task learns from the sample, whose size TRAINING_CHARACTERS bounds, and returns the model.
    None if no row has both a text and a language.
    """
    labelled = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"), docs[lang].alias("lang")).where(
        "text is not null and lang is not null")
    counts = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for item in counts.items() for x in (item[0], min(1.0, TRAINING_ROWS / item[1]))])
    drawn = F.pmod(F.xxhash64(F.lit("train"), "doc_id", "text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    start = F.pmod(F.xxhash64(F.lit("start"), "text"), F.greatest(F.length("text") - TRAINING_CHARACTERS, F.lit(0)) + 1) + 1
    sample = labelled.where(drawn).select(F.substr("text", start.cast("int"), F.lit(TRAINING_CHARACTERS)).alias("text"), "lang")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row["text"], row["lang"]) for batch in batches for row in batch.to_pylist())
        if rows:
            texts, languages = zip(*(rows[i] for i in np.random.default_rng(2).permutation(len(rows))), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(list(texts), list(languages)))])], names=["model"])

    learned = map_batches(sample.repartition(1), learn, "model binary").collect()
    return pickle.loads(learned[0]["model"]) if learned else None


def identified(docs: DataFrame, text: Column, model: Model | None) -> DataFrame:
    """``docs`` with ``language``, a struct of the predicted language and its score.

    Null texts and texts without a letter are ``und`` with score 0, as is everything if
    there is no model.  All other columns are kept; an older ``language`` is replaced.
    """
    docs = docs.withColumn("language", text).select(*[c for c in docs.columns if c != "language"], "language")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "language", most=3 << 20):
            texts = batch.column("language")
            languages, scores = predict(model, texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
            answer = pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], names=["lang", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], answer], names=batch.schema.names)

    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("language", T.StructType([
        T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))])
    return map_batches(docs, run, schema)
