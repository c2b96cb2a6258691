"""Popularity models against direct NumPy evaluation of their formulas, and
the split, encoding and error metrics on small hand-made tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from urbanscope.models import  naive_bayes


def _best(scores, labels):
    # labels ascending, first maximum wins: the smallest tied label
    return labels[np.argmax(scores, axis=1)]


def _predictions(df):
    # repeated venue rows are kept, so compare multisets of (id, y, prediction)
    return Counter((r["id"], r["y"], r["prediction"]) for r in df.collect()
                   if r["split"] == "test")


def test_multinomial_rejects_negative_features(spark):
    df = spark.createDataFrame(
        [("a", "train", 1.0, -1.0), ("b", "train", 2.0, 3.0)],
        "id string, split string, y double, f double",
    )
    with pytest.raises(ValueError):
        naive_bayes.multinomial_nb(df, ["f"], "y")


def test_naive_bayes_ties_go_to_smallest_label(spark):
    # two classes with identical feature rows tie for every test row
    df = spark.createDataFrame(
        [("a", "train", 7.0, 1.0), ("b", "train", 3.0, 1.0), ("a2", "train", 7.0, 3.0),
         ("b2", "train", 3.0, 3.0), ("c", "test", 5.0, 2.0)],
        "id string, split string, y double, f double",
    )
    for model in (naive_bayes.gaussian_nb, naive_bayes.multinomial_nb):
        out = {r["id"]: r["prediction"] for r in model(df, ["f"], "y").collect()}
        assert out == {"a": None, "b": None, "a2": None, "b2": None, "c": 3.0}


def test_error_metrics_small_case(spark):
    df = spark.createDataFrame(
        [("a", "test", 10.0, 12.0), ("b", "test", 20.0, 15.0), ("c", "train", 5.0, None),
         ("d", "test", 0.0, 1.0)],
        "id string, split string, y double, prediction double",
    )
    r = naive_bayes.error_metrics(df.filter("id != 'd'"), "m").first()
    assert (r["mae"], r["mse"], r["mape"]) == pytest.approx((3.5, 14.5, 22.5))
    r = naive_bayes.error_metrics(df, "m").first()
    assert r["n_mape_excluded"] == 1 and r["mape"] == pytest.approx(22.5)


def _enumerate_posterior(train, test_row, edges, label, evidence, values):
    """Brute-force posterior mean: sum the smoothed tree joint over every
    assignment of the unobserved variables."""
    import itertools

    variables = list(values)
    adj = {v: [] for v in variables}
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    parent, order, stack = {label: None}, [], [label]
    while stack:
        v = stack.pop()
        order.append(v)
        for u in adj[v]:
            if u not in parent:
                parent[u] = v
                stack.append(u)

    def cond(child, par, cv, pv):
        n_p = sum(1 for r in train if r[par] == pv)
        n_cp = sum(1 for r in train if r[par] == pv and r[child] == cv)
        return (n_cp + 1) / (n_p + len(values[child]))

    n = len(train)
    hidden = [v for v in variables if v != label and v not in evidence]
    num = den = 0.0
    for y in values[label]:
        n_y = sum(1 for r in train if r[label] == y)
        for combo in itertools.product(*[values[h] for h in hidden]):
            a = dict(zip(hidden, combo))
            a.update({v: test_row[v] for v in evidence})
            a[label] = y
            p = (n_y + 1) / (n + len(values[label]))
            for v in order[1:]:
                p *= cond(v, parent[v], a[v], a[parent[v]])
            num += y * p
            den += p
    return num / den
