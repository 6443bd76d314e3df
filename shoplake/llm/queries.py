"""The text operators applied to whole tables of a folder.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
Vocabulary files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    bpe, clusters, codes, exact, licenses, mixing, near_duplicates, neighbours, passages,
    repeats, token_counts, toxicity)
from shoplake.llm.tables import read

# Texts of more tokens than this don't fit the shortest training context.
CONTEXT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    tokens = bpe.decode(bpe.encode(read(spark, root, "documents"), tokenizer), tokenizer)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.count_tokens(read(spark, root, "documents"),
                                       tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact.equal_texts(read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements found in every document."""
    return licenses.scan_licenses(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is used when small sources count for more, and where in the training order."""
    return mixing.mix(read(spark, root, "documents")).select(
        "doc_id", "source", F.octet_length(F.coalesce("text", F.lit(""))).alias("n_bytes"), "uses", "places")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from the fitting, for a fifth of all ids."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model learned from all labels that are not held out."""
    return toxicity.learn(docs, labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.add_toxicity(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding of 64 components, among 16 centroids."""
    return clusters.cluster(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding compressed to four bytes, and what that costs in precision."""
    return codes.compress(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it stays."""
    return near_duplicates.near_duplicates(read(spark, root, "documents")).withColumnRenamed(
        "id", "doc_id")


def documents_without_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return passages.remove_passages(read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", length.alias("n_removed"), "kept_sha256")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return repeats.remove_repeats(read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
