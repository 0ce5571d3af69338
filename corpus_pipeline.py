"""From raw documents to packed training sequences, one written table after each stage.

Quality rules and language identification drop documents, line dedup cuts
repeated passages, near-duplicate groups keep one document each, and what is
left is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm import language_id, line_dedup, packing, quality_rules, simhash
from tablelearn.session import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or compress too well or too badly."""
    return quality_rules.with_quality(docs).filter("kept").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those where no language has half of the words."""
    found = language_id.with_language(docs, language_id.learn(docs))
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier place has; documents with nothing else go."""
    left = line_dedup.remove_repeated_lines(docs)
    left = left.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once."""
    return simhash.one_of_each_group(docs, shingle=3, max_bits=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, size=1024)


STAGES = [
    ("quality rules", good_quality),
    ("language id", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
