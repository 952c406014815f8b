"""Prepare a document corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the stage before it kept, as a table with
the columns of ``documents``, and returns those that it keeps. The last stage
returns the token ids of each document.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, decontamination, language, line_dedup, near_duplicates
from quotelake.llm.batches import stored


#: Columns of documents; a stage may have its own columns of any other name.
COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """``stage`` for documents with further columns, which it gets under names that no stage uses."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {name: f"further_column_{i}" for i, name in enumerate(docs.columns) if name.lower() not in COLUMNS}
        kept = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        return kept.withColumnsRenamed({new: name for name, new in aside.items()})

    return run_stage


@any_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without one clear language, and note the language of the others."""
    model = language.learn_languages(docs)
    named = language.identify_languages(docs, model, docs.columns)
    sure = named.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
    return sure.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@any_columns
def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has too, and documents that have no other lines."""
    return _measured(line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)))


@any_columns
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    # Ids may be missing or repeated, so each row gets a number, written so that it stays the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = groups.groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


@any_columns
def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    # Written in between, so that each task needs one Python worker at a time.
    hits = stored(decontamination.benchmark_hits(docs, benchmark, [*docs.columns]), "benchmark-hits")
    return _measured(decontamination.without_hits(hits, docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode_documents(docs, bpe.read_tokenizer(), ["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the column of text lengths up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("repeated lines", own_lines),
    ("near duplicates", one_of_each),
    ("benchmark passages", unseen_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
