"""Preparation of a document corpus for language-model training, stage by stage.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)``, and
its result is written before the next reads it. All but the last return
documents with the columns they came with.

The ids of documents to drop are written before the documents are read again, so
the planner knows how few they are and needn't shuffle the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import benchmarks, languages, near_duplicates, packing, secrets
from thermograph.llm.shared import small_batches, stored


def readable_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the evidence settles; unreadable ones go."""
    evidence = docs.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"),
        F.col("source").alias("host"),
    )
    found = languages.identify(evidence, languages.learn_models(docs))
    with small_batches(spark):
        rejected = stored(found.where("NOT accepted").select("id", "text_id").distinct(), "rejected")
    same = docs["doc_id"].eqNullSafe(rejected["id"]) & F.xxhash64(docs["text"]).eqNullSafe(rejected["text_id"])
    return docs.join(rejected, same, "left_anti")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    with small_batches(spark):
        groups = near_duplicates.near_duplicates(docs)
        dropped = stored(groups.where("NOT kept").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    with small_batches(spark):
        leaked = stored(benchmarks.find_items(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    with small_batches(spark):
        clean = stored(docs.withColumn("text", secrets.redacted(F.col("text"))), "masked")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    pieces = packing.cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    with small_batches(spark):
        return packing.pack(pieces)


STAGES = [
    ("language", readable_language),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
