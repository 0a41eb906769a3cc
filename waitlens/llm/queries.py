"""The operators applied to whole tables, with compact digests of their results.

Each function takes the session and the folder that holds the tables.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import (
    centroid_clusters, hard_negatives, language, near_duplicates, nearest_vectors, packing, personal_data, piece_codec, quality, secrets,
    source_mixing, token_files, web_archive)
from waitlens.llm.common import read_table, stored

#: Tokens in a packed training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digest(found: DataFrame, basic: Column, spans: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Number of basic spans of each kind, a digest of them all, and the list of all spans."""

    def count(kind: str) -> Column:
        return F.size(F.filter(basic, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(span_list(basic).cast("binary"), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the basic kinds, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kinds, spans = ("assign", "access", "hex"), F.col("secret_spans")
    return span_digest(secrets.find_secrets(docs), F.filter(spans, lambda s: s["kind"].isin(*kinds)), spans, kinds)


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to token files and check them as read back."""
    docs = read_table(spark, tables_dir, "documents")
    segments = token_files.write_token_files(docs, docs["doc_id"], docs["text"], tokenizer_file("byte_bpe_50k.json"), end_id=2)
    n_tokens = (F.octet_length("tokens") / 4).cast("long")
    return token_files.read_token_files(segments).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Place every document's tokens in training sequences, as few as possible."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    pieces = packing.token_pieces(docs, docs["doc_id"], docs["text"], tokenizer_file("word_bpe_49k.json"), 0, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack_pieces(stored(digests, "pieces"), SEQUENCE_TOKENS)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into word pieces and decode it again; digests of both."""
    docs = read_table(spark, tables_dir, "documents")
    coded = piece_codec.encode_pieces(docs, docs["doc_id"], docs["text"], tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list every capture in order of address and time.

    The table has no capture times, so pages count as captured in id order.
    """
    pages = read_table(spark, tables_dir, "pages")
    archives = web_archive.write_archives(pages, pages["page_id"], pages["url"], pages["html"],
                                          web_archive.times_by_id(pages, "page_id"))
    index = stored(web_archive.read_runs(spark, archives), "capture-runs")
    return web_archive.capture_history(stored(web_archive.resolved(index), "resolved-runs")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judged(read_table(spark, tables_dir, "documents"), keep=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return judged.select("doc_id", *[F.col("quality")[name].alias(name) for name in names])


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document is in."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never sees a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = language.fit(docs.where(~held_out))
    found = language.identified(docs.select("doc_id", held_out.alias("held_out"), "text"), F.col("text"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the basic spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = personal_data.fit(personal_data.labelled_table(spark))
    found = personal_data.find_personal_data(docs, model)
    return span_digest(found, F.col("basic_spans"), F.col("personal_spans"), personal_data.KINDS)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector carries the next label, as a known share of wrong labels."""
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, label)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector with 64 components, after ten rounds from eight centroids."""
    return centroid_clusters.centroid_clusters(read_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    sized, schedule = source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
