"""Standardised features and their two leading principal components.

Means and population deviations come from one aggregation over the training
rows; the 14 x 14 covariance of the standardised training features from a
second one (all pairwise sums at once). Only these model-sized summaries
reach the driver, where the small eigenproblem is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanscope.models.features import FEATURES, LABEL
from urbanscope.models.naive_bayes import error_metrics, gaussian_nb


def standardise(features: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """Wide z-scores with training means and population deviations; a
    feature with zero deviation is only centred."""
    train = features.filter(F.col("split") == "train")
    stats = train.agg(
        *[F.avg(c).alias(f"_m{j}") for j, c in enumerate(feature_cols)],
        *[F.stddev_pop(c).alias(f"_s{j}") for j, c in enumerate(feature_cols)],
    ).first()
    z = {}
    for j, c in enumerate(feature_cols):
        mean, sd = stats[f"_m{j}"], stats[f"_s{j}"]
        centred = F.col(c) - F.lit(mean).cast("double")
        z[c] = centred if not sd else centred / F.lit(sd)
    return features.withColumns(z)


def standardise_long(features: DataFrame, feature_cols=FEATURES) -> DataFrame:
    """One row per (row, feature): id, split, feature, z."""
    wide = standardise(features, feature_cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("z"))
                      for c in feature_cols])
    return wide.select("id", "split", F.explode(pairs).alias("p")).select(
        "id", "split", "p.feature", "p.z"
    )


def covariance(z: DataFrame, feature_cols=FEATURES) -> np.ndarray | None:
    """Population covariance matrix of the columns, from one aggregation;
    None when there are no rows."""
    k = len(feature_cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(c).alias(f"s{i}") for i, c in enumerate(feature_cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(feature_cols) for j, b in enumerate(feature_cols) if j >= i]
    row = z.agg(*aggs).first()
    n = row["n"]
    if not n:
        return None
    mean = np.array([row[f"s{i}"] / n for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    return cov


def principal_components(spark: SparkSession, features: DataFrame, k: int = 2,
                         feature_cols=FEATURES) -> tuple[DataFrame, np.ndarray]:
    """Loadings and explained variance ratios of the ``k`` leading components
    of the standardised training features, as a table and as a matrix."""
    z = standardise(features, feature_cols).filter(F.col("split") == "train")
    cov = covariance(z, feature_cols)
    schema = "component int, feature string, loading double, explained_variance_ratio double"
    if cov is None:
        return spark.createDataFrame([], schema), np.zeros((len(feature_cols), k))
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    total = values.sum()
    rows = []
    for comp, idx in enumerate(order, start=1):
        ratio = float(values[idx] / total) if total else None
        for j, c in enumerate(feature_cols):
            rows.append((comp, c, float(vectors[j, idx]), ratio))
    table = spark.createDataFrame(rows, schema)
    return table, vectors[:, order]


def pca_gaussian_nb(spark: SparkSession, features: DataFrame, k: int = 2,
                    feature_cols=FEATURES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Components table, Gaussian naive Bayes predictions on the component
    scores, and their error metrics."""
    table, loadings = principal_components(spark, features, k, feature_cols)
    z = standardise(features, feature_cols)
    scores = {}
    for comp in range(loadings.shape[1]):
        expr = F.lit(0.0)
        for j, c in enumerate(feature_cols):
            expr = expr + F.col(c) * float(loadings[j, comp])
        scores[f"pc{comp + 1}"] = expr
    projected = z.withColumns(scores).select("id", "split", LABEL, *scores.keys())
    predictions = gaussian_nb(projected, list(scores.keys()))
    return table, predictions, error_metrics(predictions, "pca_gaussian_nb")
