"""A toxicity classifier: logistic regression over hashed word n-grams.

Features are the words of a text, neighbouring pairs and pairs one word apart,
hashed into a fixed number of coordinates.  Training is FTRL-proximal: each
coordinate has its own learning rate, and an L1 penalty keeps weights at zero
that the data don't call for, so the model stays small enough to send to every
task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwire.llm import token_ids
from tripwire.llm.storage import stored

DIMENSIONS = 1 << 20
#: Labelled documents that training looks at, about, however many there are.
TRAINING_DOCUMENTS = 20_000
#: Words whose hashes a worker keeps.
KEPT_WORDS = 500_000
_WORD = re.compile(r"[^\W\d_]+")


class Features:
    """The coordinates of a text, each once."""

    def __init__(self) -> None:
        token_ids.forget()  # what this worker still keeps of texts it encoded earlier
        self.hashes: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        try:
            h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        except KeyError:
            if len(self.hashes) > KEPT_WORDS:
                self.hashes.clear()
            self.hashes |= {w: zlib.crc32(w.encode()) for w in words}
            h = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        pairs = h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]
        skips = h[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        mixed = np.concatenate([h, pairs, skips]) * np.uint64(0xFF51AFD7ED558CCD)
        return np.unique((mixed >> np.uint64(44)).astype(np.int32))


class Ftrl:
    """FTRL-proximal for features that are there or not, with a bias that isn't penalised."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.01):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
        self.bias = self.bias_n = 0.0

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0,
                        (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = probability(w.sum() + self.bias) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g
        self.bias_n += g * g
        self.bias -= self.alpha / (self.beta + self.bias_n ** 0.5) * g


def probability(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rounds: int = 3,
          most: int = TRAINING_DOCUMENTS) -> dict:
    """Learn ``label`` (0 or 1) of ``labels`` from the texts of ``docs``, joined by ``doc_id``.

    About ``most`` labelled documents, picked by hash, are looked at; null labels
    don't count.  Returns the weights that aren't zero: ``at``, ``weights`` and
    ``bias``.  Without a labelled document every score will be 0.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    every = max(1.0, marked.count() / most)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 / every
    sample = docs.where(chosen).select("doc_id", "text").join(marked.where(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = Features()
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array([of(t) for t in b.column(1).to_pylist()],
                                                    pa.list_(pa.int32()))], ["doc_id", "label", "at"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            ends, flat = b.column(2).offsets.to_numpy(), b.column(2).values.to_numpy()
            rows += [(y, flat[i:j].copy()) for y, i, j in
                     zip(b.column(1).to_pylist(), ends[:-1], ends[1:], strict=True)]
        model = Ftrl()
        for _ in range(rounds):
            for y, at in rows:
                model.learn(at, y)
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pylist([{
            "at": kept.tolist(), "weights": weights[kept].tolist(),
            "bias": model.bias if rows else -35.0}])

    # One task learns, from a sample whose size is bounded; the features are made by many.
    ready = stored(sample.mapInArrow(features, "doc_id long, label int, at array<int>"), "features")
    model = (ready.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", "at")
             .mapInArrow(learn, "at array<long>, weights array<double>, bias double").collect())
    return model[0].asDict() if model else {"at": [], "weights": [], "bias": -35.0}


def score(model: dict, text: str = "text") -> Column:
    """The probability, by ``model``, that a text has the label; null and empty texts have one too."""
    at, weights = np.array(model["at"], dtype=np.int64), np.array(model["weights"], dtype=np.float64)
    bias = model["bias"]

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of, dense = Features(), np.zeros(DIMENSIONS)
        dense[at] = weights
        for texts in batches:
            yield pd.Series([float(probability(dense[of(t)].sum() + bias)) for t in texts],
                            dtype="float64")

    return scored(F.col(text))
