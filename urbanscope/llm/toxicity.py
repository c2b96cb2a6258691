"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has its own learning rate,
and the L1 term leaves most weights at exactly zero, so the fitted model is a
short list of (feature, weight) pairs that every task can hold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import map_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 20
# Upper bound on labelled rows used for fitting; scoring covers every row.
MAX_TRAINING_ROWS = 20_000
# ASCII punctuation separates words, so "word," and "word" are one feature.
_SEPARATORS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)
)
# Odd 64-bit multipliers, one per kind of feature: word, next word, skip of one.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@dataclass
class SparseWeights:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS)
        out[self.features] = self.weights
        return out


def hashed_grams(text: str | None) -> np.ndarray:
    """Feature numbers of all words, word pairs and pairs one word apart."""
    words = (text or "").lower().encode().translate(_SEPARATORS).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    shift = np.uint64(64 - BITS)
    grams = [h * _MIX[0]]
    for gap in (1, 2):
        grams.append((h[:-gap] * _MIX[0] + h[gap:]) * _MIX[gap])
    return (np.concatenate(grams) >> shift).astype(np.int64)


def fit_ftrl(rows: Iterable[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 5.0, l2: float = 1.0) -> SparseWeights:
    """Weights after ``epochs`` passes over (distinct feature numbers, 0 or 1)."""
    rows = list(rows)
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last place is the bias

    def weights(at, penalty):
        zi = z[at]
        return np.where(
            np.abs(zi) <= penalty, 0.0,
            (np.sign(zi) * penalty - zi) / ((beta + np.sqrt(n[at])) / alpha + l2),
        )

    for _ in range(epochs):
        for features, label in rows:
            at = np.append(features, size)
            penalty = np.full(len(at), l1)
            penalty[-1] = 0.0
            w = weights(at, penalty)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[at])
            n[at] += g * g
            z[at] += g - (np.sqrt(n[at]) - root) / alpha * w
    w = weights(np.arange(size + 1), np.append(np.full(size, l1), 0.0))
    kept = np.flatnonzero(w[:-1])
    return SparseWeights(kept, w[kept], float(w[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> SparseWeights:
    """Fit on the labelled rows of ``docs``, at most ``max_rows`` of them.

    Above the bound, the rows with the smallest id hashes are taken. Features
    are extracted where the texts lie; only feature numbers travel. Labels
    that are null or name no document are ignored; with no labelled row at all
    the model scores every text 0.5.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"),
                F.xxhash64(doc_id).alias("_order"))
        .orderBy("_order", "_label").limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id")  # bounded by max_rows

    def extract():
        return lambda batch: [
            [np.unique(hashed_grams(t)).astype(np.uint32).tobytes() for t in batch]
        ]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(f, np.uint32), y)
            for b in batches
            for f, y in zip(b.column("_grams").to_pylist(), b.column("_label").to_pylist())
        ]
        model = fit_ftrl(examples)
        yield pa.RecordBatch.from_pydict({
            "features": pa.array([model.features.tobytes()], pa.binary()),
            "weights": pa.array([model.weights.tobytes()], pa.binary()),
            "bias": [model.bias],
        })

    fitted = (
        map_text(rows, "_text", extract, [("_grams", "binary")])
        .repartition(1).sortWithinPartitions("_order", "_grams")
        .mapInArrow(train, "features binary, weights binary, bias double")
        .collect()
    )
    if not fitted:
        return SparseWeights(np.zeros(0, np.int64), np.zeros(0), 0.0)
    row = fitted[0]
    return SparseWeights(
        np.frombuffer(row["features"], np.int64), np.frombuffer(row["weights"]), row["bias"]
    )


def toxicity_scores(docs: DataFrame, model: SparseWeights, text: str = "text",
                    score: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, for ``text`` or beside it.

    Each distinct feature of a text counts once, so long texts and repeated
    words do not drown the rest. Null and empty texts get the score of the
    bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # plain data

    def compute():
        fitted = SparseWeights(**shared.value)
        dense, bias = fitted.dense(), fitted.bias

        def run(texts):
            sums = np.empty(len(texts))
            for i, t in enumerate(texts):
                grams = hashed_grams(t)
                weights = dense[grams]
                used = np.flatnonzero(weights)
                sums[i] = dense[np.unique(grams[used])].sum()
            return [1 / (1 + np.exp(-np.clip(sums + bias, -35, 35)))]

        return run

    return map_text(docs, text, compute, [(score, "double")], keep_text)
