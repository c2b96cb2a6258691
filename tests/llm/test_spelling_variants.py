"""Spelling variants against edit tests of all word pairs."""

from __future__ import annotations

import random

import pytest

from urbanscope.llm import spelling_variants as module
from urbanscope.llm.spelling_variants import spelling_variants, word_runs


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b))) if len(b) == len(a) + 1 else False


def compared_pair_by_pair(counts: dict[str, int]) -> list[tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= 5 * counts[w]:
            form[w] = best
    out = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(out)


@pytest.mark.parametrize("block", [module.BLOCK, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(6)
    stems = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(60)] + ["aaaaaa", "b" * 5000, "b" * 5001]
    words = {w: rng.choice([5, 6, 30, 200, 1100]) for w in stems}
    rare = {"aaaaab": 4, "short": 90}
    rows = [(w, "clash") for w, n in {**words, **rare}.items() for _ in range(n)] + [(None, "clash")] * 9
    frame = spark.createDataFrame(rows, "word string, n string").repartition(6)
    assert sorted(map(tuple, spelling_variants(frame).collect())) == compared_pair_by_pair(words)


def test_words_of_whole_texts(spark):
    texts = [(1, "Été à L'ÉTÉ, x2y\nZ×z"), (2, None), (3, ""), (None, "ok"), (5, "no " * 100_000)]
    found = word_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    got = sorted(((r["doc_id"] or 0, r["word"]) for r in found.where("doc_id is null or doc_id < 5").collect()))
    assert got == sorted([(0, "ok"), (1, "Été"), (1, "à"), (1, "l"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "z×z")])
    assert found.where("doc_id = 5").count() == 100_000


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
