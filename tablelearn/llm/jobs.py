"""Jobs over the tables of a training-data pipeline: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import co_training, filter_audit, language_id, line_dedup, nn_descent, packing, personal_data, quality_rules, simhash, suffix_tree, token_digest


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digest.round_trip_digests(table(spark, folder, "documents"), ranks)


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts, compression ratio and verdict of every document."""
    return quality_rules.with_quality(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier place already has."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), size=1024)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model and word-frequency score of every document; about a tenth is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return suffix_tree.score_texts(table(spark, folder, "documents"), held_out)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language spans of every document; a third is kept out of training."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    counts = language_id.learn(docs.filter(~held_out))
    found = language_id.with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), counts)
    return found.drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by co-training; a toxic document is not a good one."""
    labels = table(spark, folder, "labels")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    return co_training.score_quality(table(spark, folder, "documents"), good, metadata=["source", "lang"])


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return nn_descent.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each of their orders."""
    return filter_audit.audit_text_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds emails, IP addresses, card and phone numbers."""
    return personal_data.personal_data(table(spark, folder, "documents"))
