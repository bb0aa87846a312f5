"""Bounded samples of labelled documents to train classifiers on, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, chosen by id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents that are not held out.

    The rows are those with the smallest hashes of their id: a random sample that is the same in every
    run. Rows without id or label are left out; a document labelled twice counts twice.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~is_held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    # At most `most` pairs of numbers: small enough to broadcast at any scale.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
