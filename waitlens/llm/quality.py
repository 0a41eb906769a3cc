"""Document quality: fixed rules on counts, then outliers by robust Mahalanobis distance.

Counts of each document become a vector of transformed statistics.  For every
language and source, the minimum covariance determinant method finds the mean and
covariance of the most concentrated three quarters of the vectors; documents far
from it are rejected.  The fewer documents a group has, the more its estimate leans
on that of its language, and this in turn on that of all documents.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.llm.common import stored
from waitlens.sources.dims import bounded_broadcast

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as a repetition when found again.
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside word windows that the text holds twice or more, first occurrences included."""
    last = F.size(words) - WINDOW

    def covered(windows: Column) -> Column:
        """Sort windows with their places; equal neighbours are repetitions; add up the stretches they cover."""
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at"))))

        def places(row: Column) -> Column:
            def repeats(window: Column, i: Column) -> Column:
                before = (i > 0) & (F.get(row, i - 1)["window"] == window["window"])
                return F.coalesce(before, F.lit(False)) | F.coalesce(F.get(row, i + 1)["window"] == window["window"], F.lit(False))

            return F.sort_array(F.transform(F.filter(row, repeats), lambda w: w["at"]))

        def step(done: Column, at: Column) -> Column:
            end = at + WINDOW
            return F.struct(end.alias("end"), (done["words"] + end - F.greatest(at, done["end"])).alias("words"))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(let(placed, places), start, step, lambda done: done["words"])

    windows = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(last > 0, counted).otherwise(0)


def text_counts(text: Column) -> Column:
    """The counts that the rules use, as one struct; a null text has no words."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    symbols = sum((F.octet_length(body) - F.octet_length(F.replace(body, F.lit(s), F.lit("")))) for s in SYMBOLS)

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"),
            let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"))

    return let(F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), counts)


#: Pseudo-words that pull the statistics of short texts to the usual value, so that chance does not make outliers.
PRIOR_WORDS = 200
#: Smallest spread of each statistic; it keeps nearly constant ones from deciding alone.
LEAST_SPREAD = (0.02, 0.15, 0.25, 1.0)
#: Rounds of concentration; the subset hardly changes after the first few.
ROUNDS = 3
#: Share of a group's documents on which its estimate rests.
CORE_SHARE = 0.75
#: Documents with which an estimate weighs as much as the wider one that it leans on.
HALF_WEIGHT = 40
#: Spread of each statistic in texts at large, on which the estimate over all documents leans.
USUAL_SPREAD = (0.1, 0.5, 0.3, 1.5)
#: Squared distance beyond which a document is rejected; normal vectors pass it about once in 10**11.
CUTOFF = 56.0
#: Median of the squared distance of normal vectors with four components.
USUAL_MEDIAN = 3.357


def statistics(counts: str) -> list[Column]:
    """The transformed vector: word length, share of symbols, variety of words, and length of the text."""
    c = F.col(counts)
    return [
        F.log((c["word_chars"] + 5.0 * PRIOR_WORDS) / (c["n_words"] + PRIOR_WORDS)),
        F.log(0.01 + c["n_symbols"] / (c["word_chars"] + 5.0 * PRIOR_WORDS)),
        F.log((c["n_distinct_words"] + PRIOR_WORDS) / (c["n_words"] + PRIOR_WORDS)),
        F.log1p(c["n_words"])]


def factored(moments: DataFrame) -> DataFrame:
    """Split each group's covariance c_i_j into unit lower-triangular l_i_j and diagonal d_i."""
    size = len(LEAST_SPREAD)
    for j in range(size):
        known = sum((F.col(f"l_{j}_{k}") ** 2 * F.col(f"d_{k}") for k in range(j)), F.lit(0.0))
        moments = moments.withColumn(f"d_{j}", F.greatest(F.col(f"c_{j}_{j}") - known, F.lit(LEAST_SPREAD[j] ** 2)))
        for i in range(j + 1, size):
            known = sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") * F.col(f"d_{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"l_{i}_{j}", (F.col(f"c_{i}_{j}") - known) / F.col(f"d_{j}"))
    return moments.drop(*[f"c_{i}_{j}" for i in range(size) for j in range(i + 1)])


def squared_distance() -> Column:
    """Mahalanobis distance of x_i from m_i, from the factored covariance."""
    rest: list[Column] = []
    for i in range(len(LEAST_SPREAD)):
        known = sum((F.col(f"l_{i}_{k}") * rest[k] for k in range(i)), F.lit(0.0))
        rest.append(F.col(f"x_{i}") - F.col(f"m_{i}") - known)
    return sum((r ** 2 / F.col(f"d_{i}") for i, r in enumerate(rest)), F.lit(0.0))


def concentrated_estimates(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Number of rows n, mean m_i, covariance c_i_j and scale of every group.

    It starts from medians and quartiles, then repeats: take the core share nearest
    to the estimate, and estimate anew from it.  Each round's estimates are a
    written table with a row per group, broadcast if its number of rows allows.
    """
    size = range(len(LEAST_SPREAD))
    quartiles = [F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in size]
    start = vectors.groupBy(*keys).agg(*quartiles)
    spread = [F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i])) for i in size]
    estimate = start.select(*keys, *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in size],
                            *[(spread[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)])
    for _ in range(ROUNDS):
        estimate = stored(factored(estimate), "estimates")
        measured = vectors.join(bounded_broadcast(estimate), keys).withColumn("distance", squared_distance())
        core = stored(measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit")), "core-limits")
        inner = measured.join(bounded_broadcast(core), keys).where("distance <= limit")
        means = [F.avg(f"x_{i}").alias(f"m_{i}") for i in size]
        products = [F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i in size for j in range(i + 1)]
        estimate = inner.groupBy(*keys).agg(*means, *products)
    estimate = stored(estimate, "estimates")
    measured = vectors.join(bounded_broadcast(factored(estimate)), keys).withColumn("distance", squared_distance())
    # The core is tighter than its group: scale by the median that normal vectors would have.
    scale = measured.groupBy(*keys).agg(
        F.count("*").alias("n"), F.greatest(F.percentile_approx("distance", 0.5) / USUAL_MEDIAN, F.lit(1.0)).alias("scale"))
    return stored(estimate.join(scale, keys), "estimates")


def leaning(narrow: DataFrame, wide: DataFrame, keys: list[str]) -> DataFrame:
    """The estimates of ``narrow``, each moved towards that of ``wide`` with the same keys, the more the fewer rows it rests on."""
    values = [c for c in wide.columns if c not in (*keys, "n")]
    weight = F.col("n") / (F.col("n") + HALF_WEIGHT)
    joined = narrow.join(bounded_broadcast(wide.select(*keys, *[F.col(c).alias(f"wide_{c}") for c in values])), keys)
    return joined.select(*[c for c in narrow.columns if c not in values],
                         *[(weight * F.col(c) + (1 - weight) * F.col(f"wide_{c}")).alias(c) for c in values])


def group_estimates(vectors: DataFrame) -> DataFrame:
    """The factored estimate that judges each group (lang_key, source_key)."""
    # Every vector counts in its group, its language and the whole, where the keys that do not matter are empty.
    levels = vectors.withColumn("level", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    levels = levels.withColumns({"lang_key": F.when(F.col("level") > 0, F.col("lang_key")).otherwise(""),
                                 "source_key": F.when(F.col("level") > 1, F.col("source_key")).otherwise(""), "whole": F.lit(0)})
    estimates = concentrated_estimates(levels, ["level", "whole", "lang_key", "source_key"])
    whole, languages, groups = (estimates.where(F.col("level") == level).drop("level") for level in range(3))
    size = range(len(USUAL_SPREAD))
    usual = whole.select("whole", *[F.col(f"m_{i}") for i in size], F.lit(1.0).alias("scale"),
                         *[F.lit(USUAL_SPREAD[i] ** 2 if i == j else 0.0).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)])
    whole = leaning(whole.drop("lang_key", "source_key"), usual, ["whole"])
    languages = leaning(languages.drop("source_key"), whole, ["whole"])
    return stored(factored(leaning(groups, languages.drop("whole"), ["lang_key"])), "estimates")


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
           keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` (all of them by default) and ``quality``, a struct with the verdict.

    ``quality`` holds the counts, ``base_failed`` (too few words, or too many of them
    repeated), ``distance`` and ``kept``.  Null languages or sources form groups of
    their own, as does the empty string with them.  An empty table gives an empty result.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "quality"]
    body = docs.select(*[docs[c] for c in keep], F.struct(
        text_counts(docs[text]).alias("counts"), F.coalesce(docs[lang], F.lit("")).alias("lang_key"),
        F.coalesce(docs[source], F.lit("")).alias("source_key")).alias("quality"))
    body = stored(body, "quality-counts")
    n_words, repeated = F.col("quality.counts.n_words"), F.col("quality.counts.n_repeat_words")
    failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    keys = [F.col("quality.lang_key").alias("lang_key"), F.col("quality.source_key").alias("source_key")]
    vector = [x.alias(f"x_{i}") for i, x in enumerate(statistics("quality.counts"))]
    estimates = group_estimates(body.where(~failed).select(*keys, *vector))
    rows = body.select(F.struct(*keep).alias("row") if keep else F.struct(F.lit(1)).alias("row"), "quality", failed.alias("failed"), *keys, *vector)
    rows = rows.join(bounded_broadcast(estimates), ["lang_key", "source_key"], "left")
    distance = squared_distance() / F.col("scale")
    verdict = F.struct("quality.counts.*", F.col("failed").alias("base_failed"), distance.alias("distance"),
                       (~F.col("failed") & (F.coalesce(distance, F.lit(0.0)) <= CUTOFF)).alias("kept"))
    return rows.select("row.*", verdict.alias("quality"))
