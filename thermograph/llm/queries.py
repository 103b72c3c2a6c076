"""The operators applied to the tables of a data folder.

Every function takes ``(spark, data_folder)`` and returns a DataFrame. The
folder ``TOKENIZER_DIR`` names the tokenizer vocabularies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm import (
    benchmarks,
    languages,
    near_duplicates,
    neighbours,
    packing,
    pages,
    prefixes,
    repeated_lines,
    secrets,
    spellings,
    syncmers,
    token_files,
)
from thermograph.llm.shared import stored
from thermograph.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *packing.NUMBERS)
    return packing.pack(digests)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back, with a checksum of their ids."""
    path = work_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    found = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_global_start(stored(found, "token-digests"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document, counted by pattern."""
    spans = F.col("found")
    pattern = F.filter(spans, lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = _table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(count(kind) for kind in secrets.PATTERN_KINDS),
        F.sha2(secrets.joined_spans(pattern), 256).alias("base_sha256"),
        secrets.joined_spans(spans).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return syncmers.compare_neighbours(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    rows = _table(spark, folder, "pages")
    texts = pages.extract(rows, pages.learn_weights(rows))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of two words, and the one kept of each."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    rows = _table(spark, folder, "documents")
    evidence = rows.select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit("").alias("suffix"),
        F.col("source").alias("host"),
    )
    found = languages.identify(evidence, languages.learn_models(rows))
    return found.withColumnRenamed("id", "doc_id").drop("text_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its main text, its markup, its address suffix and its host."""
    rows = _table(spark, folder, "pages")
    models = languages.learn_models(_table(spark, folder, "documents"))
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    evidence = rows.select(
        F.col("page_id").alias("id"),
        pages.main_text(F.col("html"), pages.learn_weights(rows)).alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1).alias("declared"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        host.alias("host"),
    )
    return languages.identify(evidence, models).withColumnRenamed("id", "page_id").drop("text_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences and passages of 50 words that an earlier one has, and where they stood."""
    return repeated_lines.remove_repeated(_table(spark, folder, "documents"), unit="sentence", passage_words=50)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every place in a document that holds a benchmark item."""
    return benchmarks.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Trie of conversation beginnings, after giving conversations beginnings in common.

    Conversation c starts with the first h turns of conversation c - c % 5 and goes
    on with its own from there; h is a checksum of c, 0 to 8.
    """
    rows = _table(spark, folder, "conversations")
    turns = stored(prefixes.numbered_turns(rows), "numbered-turns")
    convs = turns.select("conv_id").distinct()
    borrowed = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    convs = stored(convs.select("conv_id", borrowed.alias("h"), (F.col("conv_id") - F.col("conv_id") % 5).alias("from")), "borrowed")
    own = turns.join(convs, "conv_id").where("place >= h")
    start = turns.where("place < 8").withColumnRenamed("conv_id", "from").join(convs, "from").where("place < h")
    columns = ["conv_id", "place", "id", "size"]
    return prefixes.prefix_tree(own.select(*columns).unionByName(start.select(*columns)), convs.select("conv_id"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    rows = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=20)


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants of all words of the documents, known typing errors among them."""
    words = spellings.count_words(_table(spark, folder, "documents"), least_letters=6, least_count=5, typo_every=199)
    return spellings.group_spellings(words, times=5)
