"""From raw documents to packed training sequences, one written stage after another.

Toxic documents go; of near-duplicates one stays; long passages that occur more than once are cut out;
documents with benchmark items go; what is left is packed into sequences. Each stage works on all that
the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openitems.llm import (benchmark_leaks, near_duplicates, packing, repeated_passages, tables,
                           toxicity)


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose score reaches the one calibrated on the labelled documents."""
    model = toxicity.train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model).filter("toxicity < 0.5").select(
        *docs.columns)


def one_of_each_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return near_duplicates.near_duplicate_classes(docs).filter("is_first").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 35 words or more that occur more than once; untouched texts stay as they are."""
    found = repeated_passages.without_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _with_text(found, text, docs).filter((F.col("n_removed") == 0) | (F.col("text") != "")).select(
        *docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_leaks.mark_benchmark_leaks(docs, benchmark).filter(F.size("leaked") == 0).select(
        *docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 4096 tokens."""
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_text(df: DataFrame, text, like: DataFrame) -> DataFrame:
    """Replace ``text``, and the count of its characters where the documents have one."""
    df = df.withColumn("text", text)
    return df.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in like.columns else df


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", one_of_each_near_duplicate),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_leaks", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir))
    return docs
