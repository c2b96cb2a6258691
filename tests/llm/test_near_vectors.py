"""Linked embeddings against comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from urbanscope.llm import near_vectors as module
from urbanscope.llm.near_vectors import near_vectors


def compared_one_by_one(rows: list[tuple], threshold: float) -> set[tuple]:
    def valid(v):
        return v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def linked(a, b):
        return valid(a) and valid(b) and len(a) == len(b) and (
            a == b or np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= threshold
        )

    links = [[j for j, (_, b, *_) in enumerate(rows) if j != i and linked(a, b)] for i, (_, a, *_) in enumerate(rows)]
    out = []
    for i, row in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in links[k] if j not in reached]
            reached.update(todo)
        lowest = min(rows[j][0] for j in reached)
        out.append((row[0], len(links[i]), lowest, row[0] == lowest))
    return sorted(out)


def invented_vectors(length: int) -> list[tuple]:
    """Random directions, near copies at graded distances, a chain and a crowd."""
    rng = np.random.default_rng(length)
    base = rng.standard_normal((40, length))
    rows = [*base, *(base[k % 5] + s * rng.standard_normal(length) for k, s in enumerate(np.linspace(0, 0.7, 60)))]
    rows += [base[7] + 0.05 * rng.standard_normal(length) for _ in range(50)] + [base[9]] * 20 + [3 * base[9]]
    return [(100 - i, [float(x) for x in row]) for i, row in enumerate(rows)]


@pytest.mark.parametrize("block", [module.BLOCK, 16])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rows = invented_vectors(24) + [
        (1000, None), (1001, []), (1002, [0.0] * 24), (1003, [float("nan")] + [1.0] * 23),
        (1004, [None] + [1.0] * 23), (1005, [float("inf")] + [1.0] * 23), (1006, [1.0, 2.0]),
        (1007, [1.1, 2.0]), (1008, [1e300] * 24), (1009, [1e-300] * 24), (1010, [5.0]), (1011, [7.0]),
    ]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, ref string")
    found = sorted(map(tuple, near_vectors(frame.repartition(5)).collect()))
    # squares of the two extreme vectors leave the range of numbers in a plain product
    plain = [(i, [1.0] * 24 if i in (1008, 1009) else v) for i, v in rows]
    assert found == compared_one_by_one(plain, 0.9)


def test_chance_to_miss_a_pair_at_the_threshold():
    table = module.Directions(64, 16, 0.9)
    rng = np.random.default_rng(1)
    one = module.unit(rng.standard_normal((3000, 64)))
    other = rng.standard_normal((3000, 64))
    other = module.unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    sides = [module.Directions.listed(table, v) for v in (one, 0.9 * one + math.sqrt(0.19) * other)]
    shared = set(zip(*map(np.ndarray.tolist, sides[0]))) & set(zip(*map(np.ndarray.tolist, sides[1])))
    assert len({row for row, _ in shared}) >= 2998


def test_empty_table_and_rows_that_share_an_id(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0
    found = near_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1])], schema))
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False)]
