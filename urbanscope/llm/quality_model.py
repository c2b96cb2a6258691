"""Quality scores: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn a Gaussian kernel over a few text statistics into
a linear model. Its normal equations are sums over rows, so every task adds up
its own rows and only fixed-size matrices are combined. An isotonic step fitted
on rows kept out of the regression turns its outputs into probabilities.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import map_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = 256
BANDWIDTH = 4.0  # of the Gaussian kernel, in standard deviations of a statistic
RIDGE = 1e-3  # per training row
SEED = 7
BINS = 512  # calibration bins per unit of the regression output

_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = bytes(range(0x30, 0x3A))
_SYMBOLS = b"#*$%&|<>_=~^{}[]\\/@+"
_STOPS = b".,;:!?\"'()-"
N_STATISTICS = 15


def statistics(text: str | None) -> list[float]:
    """Fifteen numbers that describe the shape of a text, not its topic."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * N_STATISTICS
    size, n = len(raw), len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [x for x in raw.split(b"\n") if x]

    def share(of: bytes) -> float:
        return (size - len(raw.translate(None, of))) / size

    return [
        math.log1p(n),
        float(lengths.mean()),
        float(lengths.std()),
        math.log1p(int(lengths.max())),
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        share(_UPPER),
        share(_DIGITS),
        share(_SYMBOLS),
        share(_STOPS),
        raw.count(b"!") / n,
        raw.count(b"|") / n,
        math.log1p(size / len(lines)),
        1 - len(set(lines)) / len(lines),
        1 - len(text) / size,
    ]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray  # regression outputs, ascending
    levels: np.ndarray  # their probabilities, not descending

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = fourier(x, self.mean, self.scale) @ self.weights
        return np.clip(np.interp(raw, self.knots, self.levels), 0.0, 1.0)


def fourier(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(SEED)
    frequency = rng.normal(0, 1 / BANDWIDTH, (len(mean), N_FEATURES))
    phase = rng.uniform(0, 2 * np.pi, N_FEATURES)
    z = np.clip((x - mean) / scale, -8, 8)
    waves = np.sqrt(2 / N_FEATURES) * np.cos(z @ frequency + phase)
    return np.hstack([waves, np.ones((len(x), 1))])


def isotonic(outputs: np.ndarray, hits: np.ndarray, rows: np.ndarray) -> tuple:
    """Pool adjacent violators: weighted means that never fall as outputs rise."""
    blocks: list[list[float]] = []  # output sum, hits, rows
    for x, h, n in zip(outputs, hits, rows):
        blocks.append([x * n, h, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    x, h, n = np.array(blocks).T
    return x / n, h / n


def text_statistics(docs: DataFrame, text: str = "text", out: str = "statistics") -> DataFrame:
    """``docs`` with ``text`` replaced by its statistics (null and empty: zeros)."""
    return map_text(docs, text, lambda: lambda texts: [[statistics(t) for t in texts]],
                    [(out, "array<double>")])


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("statistics").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def fit_quality(rows: DataFrame) -> QualityModel | None:
    """Fit on ``rows``: ``statistics``, a 0 or 1 ``label`` and ``fold`` (any integer).

    Every fifth fold value calibrates, the others fit the regression; too few
    rows to do both are used for both. Returns ``None`` without any row.
    """
    measures = [F.count("*").alias("n"), F.count_if(F.col("fold") % 5 == 0).alias("held")]
    for i in range(N_STATISTICS):
        at = F.get("statistics", F.lit(i))
        measures += [F.avg(at).alias(f"m{i}"), F.stddev_pop(at).alias(f"s{i}")]
    seen = rows.agg(*measures).first()
    if not seen["n"]:
        return None
    mean = np.array([seen[f"m{i}"] for i in range(N_STATISTICS)])
    scale = np.array([seen[f"s{i}"] for i in range(N_STATISTICS)])
    scale = np.where(scale > 1e-9, scale, 1.0)
    both = seen["held"] < 20 or seen["n"] - seen["held"] < 20
    fitting = rows if both else rows.where(F.col("fold") % 5 != 0)
    held = rows if both else rows.where(F.col("fold") % 5 == 0)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for b in batches:
            x = fourier(_rows(b), mean, scale)
            y = b.column("label").to_numpy(zero_copy_only=False).astype(float)
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_pydict({
            "line": pa.array(range(len(total)), pa.int32()),
            "sums": pa.array([r.tobytes() for r in total], pa.binary()),
        })

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s) for s in part["sums"])
        return pd.DataFrame({"line": part["line"].iloc[:1], "sums": [total.tobytes()]})

    schema = "line int, sums binary"
    summed = fitting.select("statistics", "label").mapInArrow(equations, schema)
    lines = summed.groupBy("line").applyInPandas(add, schema).collect()  # one fixed-size matrix
    system = np.array([np.frombuffer(r["sums"]) for r in sorted(lines, key=lambda r: r["line"])])
    penalty = np.full(N_FEATURES + 1, RIDGE * seen["n"])
    penalty[-1] = 1e-9
    weights = np.linalg.solve(system[:, :-1] + np.diag(penalty), system[:, -1])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = fourier(_rows(b), mean, scale) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(raw), b.column("label")], ["raw", "label"])

    bins = (
        held.select("statistics", "label").mapInArrow(outputs, "raw double, label int")
        .groupBy(F.floor(F.greatest(F.least(F.col("raw"), F.lit(2)), F.lit(-1)) * BINS).alias("bin"))
        .agg(F.avg("raw").alias("x"), F.sum("label").alias("hits"), F.count("*").alias("rows"))
        .orderBy("bin").toPandas()  # at most 3 * BINS + 1 rows
    )
    knots, levels = isotonic(*(bins[c].to_numpy(float) for c in ("x", "hits", "rows")))
    return QualityModel(mean, scale, weights, knots, levels)


def quality_scores(rows: DataFrame, model: QualityModel | None, score: str = "score") -> DataFrame:
    """``rows`` with ``statistics`` replaced by a quality ``score`` from 0 to 1.

    Without a model (no labelled row to learn from) every score is 0.5.
    """
    if model is None:
        return rows.drop("statistics").withColumn(score, F.lit(0.5))
    keep = [f for f in rows.schema.fields if f.name != "statistics"]
    schema = rows.drop("statistics").withColumn(score, F.lit(0.5)).schema
    shared = rows.sparkSession.sparkContext.broadcast(vars(model))  # plain data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = QualityModel(**shared.value)
        for b in batches:
            found = pa.array(fitted.score(_rows(b)))
            yield pa.RecordBatch.from_arrays(
                [b.column(f.name) for f in keep] + [found], names=[f.name for f in keep] + [score]
            )

    return rows.mapInArrow(run, schema)
