"""Corpus jobs over a folder of tables: each reads its whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (bpe, decontamination, html_text, language, line_dedup, lm_scoring, near_duplicates,
                           packing, quality, secrets, target_sampling, toxicity)
from quotelake.session import work_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def _remainder(divisor: int) -> Column:
    """A fixed split of the documents by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts, places and a digest of the places.

    Starts a ledger of its own; keep one path between runs to scan only what is new.
    """
    found = secrets.secret_findings(_table(spark, sf_dir, "documents"), work_path(spark, "secret-ledger"), ["doc_id"])
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("findings", lambda x: x.kind.isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row, or a whole short item, of a benchmark."""
    hits = decontamination.benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), ["doc_id"])
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                       (F.size("hit_spans") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, fixed rules and the learned verdict on the quality of every document."""
    docs = _table(spark, sf_dir, "documents")
    trees = quality.learn_quality(docs, _table(spark, sf_dir, "labels"))
    return quality.judge_quality(docs, trees, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    model = language.learn_languages(docs.where(_remainder(3) != 1))
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out")
    return language.identify_languages(docs, model, ["doc_id"]).select("doc_id", held_out, "lang_pred", "score", "lang_spans")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that each document is toxic; a fifth of them is held out from learning."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_remainder(5) != 0))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out")
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more each document reads like the documents labelled as good than like the corpus."""
    good = _table(spark, sf_dir, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(_table(spark, sf_dir, "documents"), good, bpe.read_tokenizer(), ["doc_id"])


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much every document is like the benchmark by its words, and the tenth of the documents drawn by that."""
    weighted = target_sampling.likeness(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), ["doc_id"], longest=1)
    return target_sampling.draw(weighted, per_cent=10, least_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text that they decode to."""
    return bpe.round_trip(_table(spark, sf_dir, "documents"), bpe.read_tokenizer(), ["doc_id"]).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"), bpe.read_tokenizer(), ["doc_id"], with_ids=False)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_text(_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), words=3, per_cent=85)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The lines of every document that repeat a line of the corpus, exactly or nearly."""
    return line_dedup.repeated_lines(_table(spark, sf_dir, "documents"))
