"""Naive Bayes models of the review count where every distinct count is a class.

Fitting is one aggregation per class over the training rows, run by Spark.
The fitted model holds one row per class (sorted by label) with its
per-feature parameters: its size is the number of classes times the number
of features. A model above the broadcast bound is split into class chunks
scored one at a time, with an exact per-row combination. Test rows are scored
in Arrow batches with NumPy (:mod:`urbanscope.models.scoring`), so scoring
stays on the executors and no row-by-class pair table is ever shuffled.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.models import scoring
from urbanscope.models.features import FEATURES, LABEL
from urbanscope.models.scoring import argmax_labels, predict_with_models
from urbanscope.operators.ordering import number_rows

# Variance smoothing: this fraction of the largest feature variance is added
# to every class variance.
VAR_SMOOTHING = 1e-9


def _extreme(fn, cols: list):
    """``greatest`` or ``least`` of the columns, also for a single column."""
    return cols[0] if len(cols) == 1 else fn(*cols)


def _class_chunks(per_class: DataFrame, label: str, n_params: int) -> list[list]:
    """The per-class rows on the driver, sorted by label, in chunks of at
    most the broadcast bound; a model within the bound is one chunk."""
    n_classes = per_class.count()
    per_chunk = max(1, scoring.MAX_MODEL_CELLS // n_params)
    if n_classes <= per_chunk:
        return [per_class.orderBy(label).collect()]
    ranked = number_rows(per_class, [label], out="_rank").checkpoint()
    return [
        ranked.filter((F.col("_rank") >= lo) & (F.col("_rank") < lo + per_chunk))
        .orderBy(label).collect()
        for lo in range(0, n_classes, per_chunk)
    ]


def fit_gaussian(train: DataFrame, features=FEATURES, label: str = LABEL) -> list[dict]:
    """Per class chunk: labels, log priors plus normalising constants, means
    and 1 / (2 var)."""
    train = train.filter(F.col(label).isNotNull())
    totals = train.agg(
        _extreme(F.greatest, [F.var_pop(c) for c in features]).alias("maxvar"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"),
        F.array(*[F.avg(c) for c in features]).alias("mu"),
        F.array(*[F.var_pop(c) for c in features]).alias("var"),
    )
    models = []
    for rows in _class_chunks(per_class, label, 2 * len(features) + 2):
        labels = np.array([float(r[label]) for r in rows])
        mu = np.array([r["mu"] for r in rows], dtype=float).reshape(len(rows), len(features))
        var = np.array([r["var"] for r in rows], dtype=float).reshape(len(rows), len(features))
        var = var + VAR_SMOOTHING * (totals["maxvar"] or 0.0)
        n_c = np.array([r["n_c"] for r in rows], dtype=float)
        const = np.log(n_c / totals["n"]) - 0.5 * np.log(2 * math.pi * var).sum(axis=1)
        models.append({"labels": labels, "const": const, "mu": mu, "inv2var": 1 / (2 * var)})
    return models


def gaussian_nb(features: DataFrame, feature_cols=FEATURES, label: str = LABEL) -> DataFrame:
    """Gaussian naive Bayes fitted on train rows; predictions for test rows."""
    cols = list(feature_cols)
    models = fit_gaussian(features.filter(F.col("split") == "train"), cols, label)

    def predict_chunk(m, pdf):
        x = pdf[cols].to_numpy(dtype=float)
        # (x - mu)^2 multiplied out, so that matrix products score many classes at
        # once. Distances from a middle value keep the rounding error small.
        usable = np.isfinite(m["const"]) & np.isfinite(m["mu"]).all(axis=1) & np.isfinite(m["inv2var"]).all(axis=1)
        middle = np.median(m["mu"][usable], axis=0) if usable.any() else np.zeros(len(cols))
        z, mu = x - middle, np.where(usable[:, None], m["mu"] - middle, 0)
        scale = np.where(usable[:, None], m["inv2var"], 0)
        left = np.hstack([z * z, z])
        right = np.hstack([-scale, 2 * scale * mu]).T
        const = np.where(usable, m["const"] - (scale * mu * mu).sum(axis=1), -np.inf)
        largest = ((np.abs(z) + np.abs(mu).max(axis=0)) ** 2 * scale.max(axis=0)).sum(axis=1)
        slack = scoring.rounding_error(largest + np.abs(m["const"][usable]).max(initial=0), len(cols))

        def exact(rows, classes):
            s = m["const"][classes]
            for j in range(x.shape[1]):
                d = x[rows, j] - m["mu"][classes, j]
                s -= d * d * m["inv2var"][classes, j]
            return s

        return argmax_labels(lambda r, c: left[r] @ right[:, c] + const[c], slack, exact, m["labels"])

    return predict_with_models(features, label, cols, models, predict_chunk)


def fit_multinomial(train: DataFrame, features=FEATURES, label: str = LABEL) -> list[dict]:
    """Per class chunk: labels, ln(n_c / n) and ln((S_cj + 1) / (S_c + d))."""
    train = train.filter(F.col(label).isNotNull())
    if not train.filter(_extreme(F.least, [F.col(c) for c in features]) < 0).isEmpty():
        raise ValueError("multinomial naive Bayes needs non-negative features")
    n = train.count()
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"), F.array(*[F.sum(c) for c in features]).alias("s")
    )
    d = len(features)
    models = []
    for rows in _class_chunks(per_class, label, len(features) + 2):
        labels = np.array([float(r[label]) for r in rows])
        sums = np.array([r["s"] for r in rows], dtype=float).reshape(len(rows), d)
        prior = np.log(np.array([r["n_c"] for r in rows], dtype=float) / n)
        theta = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + d))
        models.append({"labels": labels, "prior": prior, "theta": theta})
    return models


def multinomial_nb(features: DataFrame, feature_cols=FEATURES, label: str = LABEL) -> DataFrame:
    """Multinomial naive Bayes fitted on train rows; predictions for test rows.

    A negative feature value in the test rows fails the scoring task.
    """
    cols = list(feature_cols)
    models = fit_multinomial(features.filter(F.col("split") == "train"), cols, label)

    def predict_chunk(m, pdf):
        x = pdf[cols].to_numpy(dtype=float)
        if (x < 0).any():
            raise ValueError("multinomial naive Bayes needs non-negative features")

        usable = np.isfinite(m["prior"]) & np.isfinite(m["theta"]).all(axis=1)
        theta = np.where(usable[:, None], m["theta"], 0)
        prior = np.where(usable, m["prior"], -np.inf)
        largest = x @ np.abs(theta).max(axis=0) + np.abs(m["prior"][usable]).max(initial=0)

        def exact(rows, classes):
            s = m["prior"][classes]
            for j in range(x.shape[1]):
                s += x[rows, j] * m["theta"][classes, j]
            return s

        return argmax_labels(lambda r, c: x[r] @ theta.T[:, c] + prior[c],
                             scoring.rounding_error(largest, len(cols)), exact, m["labels"])

    return predict_with_models(features, label, cols, models, predict_chunk)


def error_metrics(predictions: DataFrame, model: str) -> DataFrame:
    """MAE, MSE and MAPE of test predictions; MAPE leaves out rows with y = 0."""
    test = predictions.filter(F.col("split") == "test")
    e = F.col("y") - F.col("prediction")
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        (100 * F.avg(F.when(F.col("y") != 0, F.abs(e / F.col("y"))))).alias("mape"),
        F.count_if(F.col("y") == 0).alias("n_mape_excluded"),
    ).select(F.lit(model).alias("model"), "*")
