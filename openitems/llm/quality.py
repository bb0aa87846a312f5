"""Quality classifier: histogram gradient-boosted trees over statistics of whole documents.

Statistics are computed for thousands of documents at once from their byte buffer. Trees of one fixed
depth are grown on a bounded sample with histograms of binned statistics and kept as flat arrays, so
scoring is a few array look-ups for each level of the trees, for all documents and trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import hashing, labelled, tables

_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_NOT_NEWLINE = np.array([b != 0x0A for b in range(256)])
_CLASSES = {
    "upper": np.array([0x41 <= b <= 0x5A for b in range(256)]),
    "digit": np.array([0x30 <= b <= 0x39 for b in range(256)]),
    "space": _SPACE,
    "stop": np.isin(np.arange(256), list(b".,;:?'\"-")),
    "symbol": np.array([0x21 <= b < 0x7F and not chr(b).isalnum() and chr(b) not in ".,;:?'\"-"
                        for b in range(256)]),
    "beyond_ascii": np.arange(256) >= 0x80,
}


def document_statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text; null and empty texts have zeros."""
    data, offsets = tables.text_buffer(column)
    n_bytes = np.diff(offsets)
    out = [np.log1p(n_bytes)]
    for members in _CLASSES.values():
        before = np.zeros(len(data) + 1, np.int64)
        np.cumsum(members[data], out=before[1:])
        out.append(np.diff(before[offsets]) / np.maximum(n_bytes, 1))
    for inside in (~_SPACE, _NOT_NEWLINE):
        starts, ends, firsts = hashing.words(data, offsets, inside)
        count = np.diff(firsts)
        hashes = hashing.word_hashes(data, starts, ends)
        text = np.repeat(np.arange(len(count)), count)
        order = np.lexsort((hashes, text))
        hashes, owner = hashes[order], text[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(owner)]
        distinct = np.bincount(owner[new], minlength=len(count))
        out += [np.log1p(count), distinct / np.maximum(count, 1),
                np.bincount(text, ends - starts, len(count)) / np.maximum(count, 1)]
    return np.column_stack(out)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth, each a full binary tree in an array: children of node i are 2i+1, 2i+2."""

    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; values above it go right
    value: np.ndarray      # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for tree in range(trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            total += self.value[tree, node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4,
                      bins: int = 64, rate: float = 0.15, smoothing: float = 5.0) -> BoostedTrees:
    """Grow trees on the logistic loss with histograms of binned features (second-order steps)."""
    inner = (1 << depth) - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return BoostedTrees(feature[:0], threshold[:0], value[:0], base)
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) for k in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, k], "left") for k, c in enumerate(cuts)])
    slot = binned + bins * np.arange(width)
    total = np.full(n, base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (bins * width) + slot).ravel()
            size = count * width * bins
            g = np.bincount(at, np.repeat(pull, width), size).reshape(count, width, bins).cumsum(2)
            h = np.bincount(at, np.repeat(weight, width), size).reshape(count, width, bins).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g ** 2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
                    - all_g ** 2 / (all_h + smoothing))
            for i in range(count):
                k, b = divmod(int(np.argmax(gain[i])), bins)
                if gain[i, k, b] > 1e-6 and b < len(cuts[k]):
                    feature[tree, first + i], threshold[tree, first + i] = k, cuts[k][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[tree, node]] > threshold[tree, node])
        leaf = node - inner
        value[tree] = rate * np.bincount(leaf, pull, inner + 1) / (
            np.bincount(leaf, weight, inner + 1) + smoothing)
        total += value[tree, leaf]
    return BoostedTrees(feature, threshold, value, base)


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        most: int = 20_000) -> BoostedTrees:
    """Fit on at most ``most`` labelled documents, of which only the statistics reach this process."""
    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tables.slices(batch):
                yield pa.record_batch({"x": pa.array(list(document_statistics(rows.column(0))),
                                                     pa.list_(pa.float64())),
                                       "label": rows.column(1)})

    rows = labelled.training_rows(docs, labels, label, most).mapInArrow(
        statistics, "x array<double>, label int").toArrow()
    y = rows.column("label").to_numpy().astype(float)
    x = np.array(rows.column("x").to_pylist()) if len(y) else np.zeros((0, 1))
    order = np.lexsort((*x.T, y))  # rows arrive in any order; sums must not depend on it
    return fit_boosted_trees(x[order], y[order])


def with_quality(docs: DataFrame, model: BoostedTrees, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is of good quality, replacing a column of that name.

    Null and empty texts are scored like any other, by their statistics, which are all zero.
    """
    docs = tables.without(docs, "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in tables.slices(batch, text):
                x = document_statistics(rows.column(rows.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(x))],
                                                 [*rows.schema.names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields,
                                                T.StructField("score", T.DoubleType())]))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Quality of every document, by a model trained on the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    model = train_quality_model(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return with_quality(docs, model).select(
        "doc_id", labelled.is_held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
