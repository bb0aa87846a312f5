"""Approximate nearest neighbours by collision-counting hashing.

Each hash function is one random projection. Instead of fixed buckets it keeps the projected values
sorted, and a query opens a window centred on its own value. Widening the windows of all functions
together plays the part of hashing anew with larger buckets (*virtual rehashing*): at any radius, a vector
no farther than that lies in a known share of the windows. Whatever lies in that many is a candidate and is
verified with its exact cosine. A query stops once its k-th best candidate lies within the radius searched,
since nothing nearer is then likely to be left.

Vectors are indexed in blocks of bounded size and queries meet them in blocks too, so any number of
either spreads over tasks of the same size. Only each block's best few go on to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from openitems.llm import tables

#: Vectors that share one index, and queries that search it in one task.
INDEX_ROWS, QUERY_ROWS = 16_384, 16_384
FUNCTIONS = 128
#: Distances between unit vectors up to which the search goes, step by step; the last takes in everything.
RADII = (0.2, 0.4, 0.6, 0.75, 0.85, 0.95, 1.0, 1.05, 1.1, 1.15, 1.2, 1.25, 1.3, 1.35, 1.4, np.inf)
#: Half a window's width for each unit of radius.
WINDOW = 1.2
_SEED = 7


def collisions_needed(functions: int) -> int:
    """Windows that hold a vector at the radius searched, but for one standard deviation."""
    share = erf(WINDOW / sqrt(2))
    return int(functions * share - sqrt(functions * share * (1 - share)))


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, unit: np.ndarray, functions: int = FUNCTIONS) -> None:
        self.directions = np.random.default_rng(_SEED).normal(size=(unit.shape[1], functions))
        projected = (unit @ self.directions).T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.order, axis=1)

    def widening(self, queries: np.ndarray) -> Iterator[Iterator[tuple[float, np.ndarray]]]:
        """For each query, the radii searched and the vectors that become candidates at each."""
        for start in range(0, len(queries), 256):
            centre = (queries[start:start + 256] @ self.directions).T
            # Ends of each query's window in each function.
            ends = np.stack([[[np.searchsorted(v, c - w), np.searchsorted(v, c + w, "right")]
                              for v, c in zip(self.values, centre)] for w in WINDOW * np.array(RADII)])
            for query in range(centre.shape[1]):
                yield self._widen(ends[..., query])

    def _widen(self, ends: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        functions, n = self.values.shape
        counts, known, need = np.zeros(n, np.int64), np.zeros(n, bool), collisions_needed(functions)
        low = high = ends[0, :, 0]
        for radius, (a, b) in zip(RADII, ends.transpose(0, 2, 1)):
            # Only what a wider window adds is counted.
            new = [o[i:j] for o, *cuts in zip(self.order, a, low, high, b)
                   for i, j in (cuts[:2], cuts[2:])]
            counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = a, b
            found = (counts >= need) & ~known
            known |= found
            yield radius, np.flatnonzero(found)


def _usable(column: str):
    """Whether a vector has a direction: no nulls, finite, and not all zero."""
    value = F.col(column)
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(value, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query, its own row left out.

    Both tables have an id and a vector. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the exact cosine in double precision; ties go to the smaller id. Rows without id, and
    vectors that are null, zero or hold a null or non-finite component, take no part, nor do pairs of
    different length. A query whose id repeats is searched once for each row and its rows rank together.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(vec_id).cast("long").alias("id"),
                         F.col(vector).cast("array<double>").alias("vector")).filter(
            F.col("id").isNotNull() & _usable("vector"))

    indexed, asked = tables.stored(usable(vectors)), tables.stored(usable(queries).distinct())
    index_blocks = max(1, -(-indexed.count() // INDEX_ROWS))
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))
    # Every block of vectors meets every block of queries; vectors of one length meet.
    spread = F.pmod(F.xxhash64("id", "vector"), F.lit(index_blocks)).cast("int")
    asked_in = F.pmod(F.xxhash64("id", "vector"), F.lit(query_blocks)).cast("int")
    across = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    left = indexed.select("id", "vector", length, spread.alias("i")).select(
        "*", across(query_blocks).alias("q"))
    right = asked.select("id", "vector", length, asked_in.alias("q")).select(
        "*", across(index_blocks).alias("i"))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(wanted):
            ids, x = _matrix(block)
            norms = np.linalg.norm(x, axis=1)
            index = CollisionIndex(x / norms[:, None])
            queries, asked_for = _matrix(wanted)
            lengths = np.linalg.norm(asked_for, axis=1)
            for query, q, norm, steps in zip(queries, asked_for, lengths,
                                             index.widening(asked_for / lengths[:, None])):
                best, score = np.zeros(0, np.int64), np.zeros(0)
                for radius, found in steps:
                    found = found[ids[found] != query]
                    best = np.append(best, found)
                    score = np.append(score, np.einsum("ij,j->i", x[found], q) / (norms[found] * norm))
                    order = np.lexsort((ids[best], -score))[:k]
                    best, score = best[order], score[order]
                    if len(best) == k and score[-1] >= 1 - radius ** 2 / 2:
                        break
                out += [(query, i, s) for i, s in zip(ids[best].tolist(), score.tolist())]
        query, other, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    found = left.groupBy("i", "q", "length").cogroup(right.groupBy("i", "q", "length")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector").combine_chunks()
    return table.column("id").to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
