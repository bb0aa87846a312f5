"""What each quality filter removes, in every order in which a set of filters can be applied.

Filters overlap, so how much one seems to remove depends on those before it. Documents are first counted
by the set of filters that they fail, a *cell*: 32 numbers for five filters, however large the corpus. A
recursive query then enumerates the orders: each level extends every prefix of filters by one not used
yet, meets all cells and emits what happens to them at that step. Only these fixed rows meet the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from openitems.llm import tables

#: Beyond this many filters the orders alone would be millions of rows.
MOST_FILTERS = 6

# A row for each cell and each prefix of filters: `bit` is the filter applied last, `earlier` are those
# before it. A prefix stops growing when no letter is left.
STEPS_SQL = """
WITH RECURSIVE steps(cell, prefix, bit, earlier) AS (
  SELECT CAST(id AS INT), '', 0, 0 FROM range(:cells)
  UNION ALL
  SELECT cell, concat(prefix, substr(:letters, added + 1, 1)), shiftleft(1, added), earlier | bit
  FROM (SELECT *, explode(filter(sequence(0, length(:letters) - 1),
                                 f -> (earlier | bit) & shiftleft(1, f) = 0)) AS added
        FROM steps))
SELECT cell, prefix, length(prefix) AS step, right(prefix, 1) AS letter,
       cell & bit != 0 AS fails, cell & earlier != 0 AS gone, cell = bit AS fails_only_this
FROM steps WHERE prefix != ''
"""

_SPACES = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def with_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``failed``: bits of the five filters that each text fails, in place of the text.

    Bit 0: fewer than 50 words. Bit 1: fewer than 65 % of the words are different. Bit 2: more than 5 %
    of the characters are capitals A-Z. Bit 3: it holds one of ``#$%&*|``. Bit 4: a document with a
    smaller id has the same text. Null texts count as empty; rows without an id are nobody's copy.
    """
    docs = tables.without(docs, "failed", "__words", "__key", "__first")
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \x09-\x0D]+"))
    capitals = F.length(body) - F.length(F.translate(body, _CAPITALS, ""))
    # The words are counted twice, so they are made in a step of their own.
    judged = docs.withColumn("__words", words).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != text],
        F.unhex(F.sha2(body, 256)).alias("__key"),
        _bits(F.size("__words") < 50,
              F.size(F.array_distinct("__words")) * F.lit(100) < F.size("__words") * F.lit(65),
              capitals * F.lit(100) > F.length(body) * F.lit(5),
              body.rlike(r"[#$%&*|]")).alias("failed"))
    judged = tables.stored(judged)
    first = judged.groupBy("__key").agg(F.min(doc_id).alias(doc_id)).withColumn("__first", F.lit(True))
    # Joined by text and id, so that the copies of a common text are dealt over all tasks.
    copy = F.col("__first").isNull() & F.col(doc_id).isNotNull()
    return judged.join(first, ["__key", doc_id], "left").withColumn(
        "failed", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0))).drop("__key", "__first")


def _bits(*failures) -> F.Column:
    total = F.lit(0)
    for i, failure in enumerate(failures):
        total = total + F.when(failure, 1 << i).otherwise(0)
    return total


def filter_interactions(documents: DataFrame, letters: str = "ABCDE", part: str = "part") -> DataFrame:
    """Follow each part of a corpus through its filters in every order.

    ``documents``: ``part``, ``failed`` (bit i is set if the i-th letter's filter rejects the document),
    and the flags ``good`` and ``toxic``. Returns a row for each part, ``filter_order`` and ``step`` with
    counts of documents: ``kept`` after the step, ``removed`` in it, ``redundant`` (rejected, but removed
    before), ``unique_fails`` (rejected by this filter alone), ``good_lost`` and ``toxic_lost`` (of those
    removed), and ``shapley``: what this filter removes, summed over all orders. A null part or flag
    counts as empty or false. No documents give no rows.
    """
    if not 1 <= len(set(letters)) == len(letters) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} different letters, one for each filter")
    flag = lambda name: F.sum(F.coalesce(F.col(name).cast("boolean"), F.lit(False)).cast("long"))
    cells = documents.groupBy(F.coalesce(F.col(part), F.lit("")).alias("part"), F.col("failed").alias("cell")).agg(
        F.count("*").alias("n"), flag("good").alias("good"), flag("toxic").alias("toxic"))
    # Fixed by the number of filters, not by the data: small enough to broadcast at any scale.
    steps = tables.stored(documents.sparkSession.sql(
        STEPS_SQL, args={"letters": letters, "cells": 1 << len(letters)}))
    removed = F.col("fails") & ~F.col("gone")
    count = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    at_step = cells.join(F.broadcast(steps), "cell").groupBy("part", "prefix", "step", "letter").agg(
        count(~F.col("fails") & ~F.col("gone")).alias("kept"), count(removed).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"),
        count(F.col("fails_only_this")).alias("unique_fails"),
        count(removed, "good").alias("good_lost"), count(removed, "toxic").alias("toxic_lost"))
    orders_from_here = F.factorial(F.lit(len(letters)) - F.col("step"))
    at_step = at_step.withColumn("shapley", F.sum(F.col("removed") * orders_from_here).over(
        Window.partitionBy("part", "letter")))
    orders = steps.filter((F.col("cell") == 0) & (F.col("step") == len(letters))).select(
        F.col("prefix").alias("filter_order"),
        F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).withColumn(
        "prefix", F.expr("substr(filter_order, 1, step)")).drop("step")
    return at_step.join(F.broadcast(orders), "prefix").select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", "shapley")


def filter_audit(spark: SparkSession, location: str) -> DataFrame:
    """How five document filters interact in each source of the corpus."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{location}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(with_failures(docs).join(labels, "doc_id", "left"), part="source")
