"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Entries are turned into whole numbers first, so that counts and sums over any number of vectors are exact.
Spark sums them in one pass and the products of centred entries in another; the covariance matrix, whose
size depends on the vectors' length alone, is then taken apart by :mod:`~openitems.llm.spectrum`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import spectrum, tables

#: An entry c becomes the whole number floor(UNITS * c) + SHIFT.
UNITS, SHIFT = 1024, 100_000
#: Entries of this size or more do not count as finite: their whole numbers could not be summed.
TOO_LARGE = float(1 << 33)


@dataclass(frozen=True)
class Whitening:
    """What a list of vectors has in common; ``length`` 0 if there were none."""

    length: int
    n: int
    sums: list[int]
    components: np.ndarray   # length x number of components
    eigenvalues: np.ndarray  # variance along each component, falling
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.eigenvalues / self.trace

    @property
    def weights(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _whole(column: pa.Array, length: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    return np.floor(UNITS * values).astype(np.int64) + SHIFT


def _usable(vectors: DataFrame, vector: str) -> Column:
    value = F.col(vector)
    small = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    return F.coalesce(small & (F.size(value) > 0), F.lit(False))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> tuple[Whitening, float]:
    """Fit the strongest ``components`` to all vectors, and say how far from white they leave these.

    The second value is the largest absolute entry of the whitened vectors' covariance minus the identity.
    Null and empty vectors, and those with a null, non-finite or huge entry, take no part, nor do vectors
    whose length is not the commonest. A direction without variance is no component.
    """
    column = vectors.select(F.col(vector).cast("array<double>").alias("v")).filter(_usable(vectors, "v"))
    commonest = column.groupBy(F.size("v").alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    if commonest is None:
        return Whitening(0, 0, [], np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    length, n = commonest
    column = column.filter(F.size("v") == length)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"at": np.arange(length),
                                   "total": _whole(batch.column(0), length).sum(axis=0)})

    # At most 10,000 vectors make a batch, so its sums fit; sums of those are decimals.
    totals = column.mapInArrow(sums, "at long, total long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()
    totals = [int(r.total) for r in totals]
    mean = np.array([s / n for s in totals])
    upper = np.triu_indices(length)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _whole(batch.column(0), length) - mean
            yield pa.record_batch({"at": np.arange(len(upper[0])), "total": (centred.T @ centred)[upper]})

    found = column.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total")).toPandas()
    covariance = np.zeros((length, length))
    covariance[upper] = found.sort_values("at").iloc[:, 1].to_numpy() / n
    covariance += np.triu(covariance, 1).T
    values, directions = spectrum.largest_eigenpairs(covariance, components)
    some = values > length * np.finfo(float).eps * values.max(initial=0)
    fitted = Whitening(length, n, totals, directions[:, some], values[some], float(np.trace(covariance)))
    # Whitening is linear, so the covariance it leaves follows from the vectors' own.
    left = fitted.weights.T @ covariance @ fitted.weights - np.eye(int(some.sum()))
    return fitted, float(np.abs(left).max(initial=0))


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over dimensions of (n * x - sum)**2 for each row, null where it takes more than 64 bits."""
    largest = float(n) * (np.abs(x).max(initial=0) + max(map(abs, sums), default=0) / n)
    near = ((x - np.array([s / n for s in sums])) * float(n)) ** 2
    if largest < 2.0 ** 62 and near.sum(axis=1).max(initial=0) < 2.0 ** 62:
        return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1))
    rows = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([r if r < 1 << 63 else None for r in rows], pa.int64())


def with_whitened(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Replace each vector by ``whitened``, its value along each component, and add ``deviation``.

    ``deviation`` is the squared distance from the mean in whole numbers, times the squared number of
    fitted vectors; it is null where it takes more than 64 bits. Rows that could not have been fitted are
    left out. Columns of these names are replaced; repeated rows stay.
    """
    rows = tables.without(vectors, "whitened", "deviation")
    kept = [c for c in rows.columns if c != vector]
    rows = rows.select(*[F.col(f"`{c}`") for c in kept], F.col(vector).cast("array<double>").alias("__v"))
    rows = rows.filter(_usable(rows, "__v") & (F.size("__v") == fitted.length))
    weights, length, n, sums = fitted.weights, fitted.length, fitted.n, fitted.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / n for s in sums])
        for batch in batches:
            x = _whole(batch.column(len(kept)), length)
            white = (x - mean) @ weights
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                 exact_deviation(x, n, sums)], [*kept, "whitened", "deviation"])

    return rows.mapInArrow(project, T.StructType([
        *rows.schema.fields[:-1], T.StructField("whitened", T.ArrayType(T.DoubleType())),
        T.StructField("deviation", T.LongType())]))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding along the eight strongest components of them all."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", "embedding")
    fitted, error = fit_whitening(vectors)
    share = F.array(*[F.lit(float(e)) for e in fitted.explained]).cast("array<double>")
    return with_whitened(vectors, fitted).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(share, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
