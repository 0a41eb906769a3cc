"""From raw documents to packed training sequences.

Every stage takes the session, the documents that its predecessor kept, and the
folder of tables; it returns documents with the same columns, but for the last,
which returns packed pieces.  ``run`` writes each stage's result to the shared
folder and reads it again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import language, near_duplicates, quality, queries, secrets
from waitlens.llm.common import read_table, stored


#: Calibrated score below which a text counts as in no known language.  Of 8,192 documents held out from training,
#: 9 score less, 6 of them predicted rightly; of 300 French ones, 282 do if the model never saw French.
LEAST_SCORE = 0.5


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns of these names, which a stage needs itself, under longer ones; and how to rename them back."""
    free = "_" * max(map(len, docs.columns))
    own = {c: free + c for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(own), {new: old for old, new in own.items()}


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or lie far from their language and source."""
    docs, names = set_aside(docs, "quality")
    return quality.judged(docs).where("quality.kept").select(*docs.columns).withColumnsRenamed(names)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language the model scores below LEAST_SCORE.

    Without a labelled row there is no model, and every document with a letter stays.
    """
    model = language.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, names = set_aside(docs, "language")
    known = (F.col("language.lang") != language.UNDETERMINED) & (F.col("language.score") >= LEAST_SCORE)
    return language.identified(docs, docs["text"], model).where(known).select(*docs.columns).withColumnsRenamed(names)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: that with the smallest id, or any if there are several.

    Rows are numbered first, as ids may repeat or lack.
    """
    docs, names = set_aside(docs, "row_number")
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-rows")
    classes = near_duplicates.near_duplicate_classes(rows, "row_number").toDF("row_number", "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))["row_number"].alias("row_number")
    kept = classes.join(rows.select("row_number", "doc_id"), "row_number").groupBy("class_id").agg(first)
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns).withColumnsRenamed(names)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; no document goes."""
    docs, names = set_aside(docs, "secret_spans")
    found = secrets.find_secrets(docs).withColumn("text", secrets.redact(F.col("text"), F.col("secret_spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).withColumnsRenamed(names)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return queries.packed_sequences(spark, sf_dir, docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
