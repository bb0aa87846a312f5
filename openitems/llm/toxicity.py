"""Toxicity by compression distance.

Two Zstandard dictionaries are made from labelled text: one of stretches that toxic documents use far
more often than others, one of the most common ordinary words. A window of text that compresses better
with the toxic dictionary than with the ordinary one looks toxic. How many different windows, and by how
many bytes, make a document toxic is calibrated on the labelled documents.

A window is one word. Before it stands a short run-in that both dictionaries hold, so that every frame
is compressed and its length is exact to the byte, however short the word. After it stands a run-out,
since Zstandard looks for no match that starts in the last eight bytes of a frame.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from openitems.llm import labelled, tables
from openitems.llm.quality import BoostedTrees, fit_boosted_trees

#: Letters stay, lower-cased; everything else parts words.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
_RUN_IN, _RUN_OUT = bytes(range(1, 25)), bytes([*range(25, 32), 127])
#: Bytes of the stretches that are looked for, and how many of them the toxic dictionary holds.
_STRETCHES, _TOXIC_STRETCHES, _ORDINARY_WORDS = (5, 7, 9), 60, 3000
#: Bytes that a word saves with the toxic dictionary, from which it is counted.
_SAVINGS = (2, 3, 4, 5, 6, 8)
_REMEMBERED_WORDS = 500_000
#: Share of ordinary documents that may be taken for toxic so that more toxic ones are found.
_WRONGLY_FLAGGED = 0.01


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LETTERS).split()


def _stretches(words: set[bytes]) -> set[bytes]:
    return {w[i:i + n] for word in words for w in [b" " + word + b" "] for n in _STRETCHES
            for i in range(len(w) - n + 1)}


def train_dictionaries(texts: list[tuple[str | None, int]]) -> tuple[bytes, bytes]:
    """Dictionary contents, the most common last, where matches are cheapest: toxic and ordinary."""
    toxic = [_words(t) for t, label in texts if label]
    others = [_words(t) for t, label in texts if not label]
    counts: Counter = Counter()
    for words in toxic:
        counts.update(_stretches(set(words)))
    least = max(4, len(toxic) // 60)
    counts = Counter({s: n for s, n in counts.items() if n >= least})
    elsewhere: Counter = Counter()
    for words in others:
        elsewhere.update(_stretches(set(words)) & counts.keys())
    telling = {s for s, n in counts.items()
               if (n + 0.5) / (len(toxic) + 1) > 7 * (elsewhere[s] + 0.5) / (len(others) + 1)}
    found: Counter = Counter()
    for words in toxic:
        for word in words:
            w = b" " + word + b" "
            at = [(i, i + n) for n in _STRETCHES for i in range(len(w) - n + 1) if w[i:i + n] in telling]
            if at:
                found[w[min(a for a, _ in at):max(b for _, b in at)]] += 1
    best = sorted(found, key=lambda s: (-found[s], s))[:_TOXIC_STRETCHES]
    common = Counter(w for words in others for w in set(words))
    ordinary = [w for w in common if not any(s in b" " + w + b" " for s in best)]
    ordinary = sorted(ordinary, key=lambda w: (-common[w], w))[:_ORDINARY_WORDS]
    return b"".join(best[::-1]) + _RUN_IN, b" ".join(ordinary[::-1]) + _RUN_IN


class _Savings:
    """Bytes that words save with the toxic dictionary, each word compressed once while remembered."""

    def __init__(self, contents: tuple[bytes, bytes]) -> None:
        self.toxic, self.ordinary = (zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(c, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                3, source_size=64, dict_size=len(c), write_content_size=False, write_dict_id=False))
            for c in contents)
        self.known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        for word in {w for w in words if w not in known}:
            window = _RUN_IN + b" " + word + b" " + _RUN_OUT
            known[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def features(self, text: str | None) -> list[float]:
        """How many different words save how much, how much the best saves, and the number of words."""
        words = _words(text)
        saved = self(list(set(words)))
        return [*((saved >= s).sum() for s in _SAVINGS), saved.max(initial=0), np.log1p(len(words))]


@dataclass(frozen=True)
class ToxicityModel:
    contents: tuple[bytes, bytes]
    #: Gives a document's score; from 0.5 it is taken for toxic.
    thresholds: BoostedTrees


def _fitted(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    return fit_boosted_trees(x, y, trees=60, depth=3, rate=0.1)


def least_toxic_score(x: np.ndarray, y: np.ndarray, folds: int = 5) -> float:
    """The lowest score of a toxic document that at most ``_WRONGLY_FLAGGED`` of the others reach.

    Each document is scored by trees that were grown without it. The result is 0.5 at most: what is more
    likely toxic than not always counts as toxic.
    """
    score, fold = np.zeros(len(y)), np.arange(len(y)) % folds
    for k in range(folds):
        score[fold == k] = _fitted(x[fold != k], y[fold != k]).score(x[fold == k])
    others = np.sort(score[y == 0])[::-1]
    if not len(others):
        return 0.5
    return float(score[(y == 1) & (score > others[int(_WRONGLY_FLAGGED * len(others))])].min(initial=0.5))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                         most: int = 8_000) -> ToxicityModel:
    """Learn dictionaries and thresholds from at most ``most`` labelled documents, read whole.

    Half of them make the dictionaries and the other half the thresholds, since words that a dictionary
    was made from save more than they would in new text.
    """
    rows = labelled.training_rows(docs, labels, label, most).collect()
    texts = sorted((r.text or "", r.label) for r in rows)
    random.Random(0).shuffle(texts)
    half = len(texts) // 2
    contents = train_dictionaries(texts[:half])
    savings = _Savings(contents)
    x = np.array([savings.features(t) for t, _ in texts[half:]]) if texts else np.zeros((0, 1))
    y = np.array([toxic for _, toxic in texts[half:]], float)
    trees, least = _fitted(x, y), least_toxic_score(x, y)
    # Shifted on the scale of the trees, so that the calibrated score becomes 0.5 and their order stays.
    return ToxicityModel(contents, replace(trees, base=trees.base + math.log((1 - least) / least)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, replacing a column of that name; toxic texts have 0.5 or more.

    Null and empty texts have no words and are scored as such.
    """
    docs = tables.without(docs, "toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = _Savings(model.contents)
        for batch in batches:
            for rows in tables.slices(batch, text):
                x = np.array([savings.features(t.as_py())
                              for t in rows.column(rows.schema.get_field_index(text))])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.thresholds.score(x))],
                                                 [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields,
                                                T.StructField("toxicity", T.DoubleType())]))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    model = train_toxicity_model(docs, spark.read.parquet(f"{location}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id", labelled.is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
