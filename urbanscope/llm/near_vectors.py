"""Near-duplicate embeddings: spherical caps around structured random directions.

A vector is turned by several random rotations and, after each, filed under
every direction that it leans to strongly enough. The directions are a product
code: each joins one of a few codewords for the first half of the coordinates
with one for the second half, so the best are listed without trying all. Vectors
that share a direction are compared exactly.

A rotation turns any two vectors at the threshold into a random pair at the
threshold, whatever the data. So the lean asked for is found from random pairs,
and the chance that all rotations miss a pair is known.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import staged
from urbanscope.llm.similarity import connected, forest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.9
ROTATIONS = 24
MISSED = 1e-5  # chance that a pair at the threshold shares no direction
PAIRS = 4000  # random pairs that set the lean
BLOCK = 2048  # vectors of one direction compared at once
PLACE_VECTORS = 8192  # vectors per place of comparison, on average


def code_size(vectors: int) -> int:
    """Codewords per half, so that directions grow in number with the vectors."""
    return 1 << min(8, max(3, round(math.log2(max(vectors, 1)) / 2) - 3))


class Directions:
    """The rotated product codes for vectors of one length."""

    def __init__(self, length: int, size: int, threshold: float):
        rng = np.random.default_rng([length, size])
        self.size, self.half = size, (length + 1) // 2
        # The signs make every rotation equally likely.
        turns = [np.linalg.qr(rng.standard_normal((length, length))) for _ in range(ROTATIONS)]
        self.turns = [q * np.sign(np.diag(r)) for q, r in turns]
        self.codes = [g / np.linalg.norm(g, axis=1, keepdims=True) if g.shape[1] else g for g in
                      (rng.standard_normal((size, n)) for n in (self.half, length - self.half))]
        one = unit(rng.standard_normal((PAIRS, length)))
        other = rng.standard_normal((PAIRS, length))
        other = unit(other - (other * one).sum(axis=1, keepdims=True) * one) if length > 1 else one
        near = threshold * one + math.sqrt(1 - threshold**2) * other
        shared = np.concatenate([
            np.minimum(self.scores(a), self.scores(b)).reshape(len(a), -1).max(axis=1)
            for a, b in zip(np.array_split(one, 40), np.array_split(near, 40))
        ])
        self.lean = np.quantile(shared, MISSED ** (1 / ROTATIONS), method="lower")

    def scores(self, turned: np.ndarray) -> np.ndarray:
        """How much each vector leans to each direction, up to a constant factor."""
        first = turned[:, :self.half] @ self.codes[0].T
        second = turned[:, self.half:] @ self.codes[1].T
        return first[:, :, None] + second[:, None, :]

    def listed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, direction) for all directions within reach, in ascending order."""
        found = []
        for number, turn in enumerate(self.turns):
            turned = vectors @ turn
            first = turned[:, :self.half] @ self.codes[0].T
            second = turned[:, self.half:] @ self.codes[1].T
            # Only first codewords that the best second one can lift far enough.
            row, i = np.nonzero(first >= self.lean - second.max(axis=1, keepdims=True))
            at, j = np.nonzero(first[row, i][:, None] + second[row] >= self.lean)
            found.append((row[at], (number * self.size + i[at]) * self.size + j))
        row, direction = map(np.concatenate, zip(*found))
        order = np.lexsort((direction, row))
        return row[order], direction[order]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component first, so squares neither
    overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def filed(vectors: DataFrame, size: int, threshold: float) -> DataFrame:
    """``vectors`` (``ref``, ``copies``, ``vector``) with their ``directions``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {}  # by length
        for batch in batches:
            rows = batch.column(2).to_pylist()
            lists = [[]] * len(rows)
            for length in {len(r) for r in rows}:
                at = [i for i, r in enumerate(rows) if len(r) == length]
                table = tables.get(length) or Directions(length, size, threshold)
                tables[length] = table
                for k in range(0, len(at), 1024):
                    part = at[k:k + 1024]
                    row, direction = table.listed(unit(np.array([rows[i] for i in part], float)))
                    ends = np.searchsorted(row, np.arange(len(part) + 1))
                    for i, a, b in zip(part, ends, ends[1:]):
                        lists[i] = direction[a:b]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lists, pa.list_(pa.int32()))],
                names=["ref", "copies", "vector", "directions"],
            )

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("ref", "copies", "vector").mapInArrow(
        run, f"ref long, copies long, vector {kind}, directions array<int>"
    )


def met_before(lists: list[np.ndarray], direction: int) -> np.ndarray:
    """Which of some vectors that share ``direction`` share a lower one too."""
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    lower, place, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    useful = (lower < direction) & (counts > 1)
    number = np.cumsum(useful) - 1
    shared = np.zeros((len(lists), len(lists)), bool)
    for start in range(0, int(useful.sum()), 8192):
        held = useful[place] & (number[place] >= start) & (number[place] < start + 8192)
        table = np.zeros((len(lists), 8192), np.float32)
        table[owner[held], number[place[held]] - start] = 1
        shared |= table @ table.T > 0
    return shared


def cap_links(filed: DataFrame, threshold: float, places: int) -> DataFrame:
    """Exact links between vectors that share a direction, each counted once.

    Returns per ``ref`` its ``links`` (vectors, copies of other refs included)
    found in one place and ``root``, a ref that it is connected to. A pair
    counts at the lowest direction that both share. Vectors of a crowded
    direction are compared block by block, each pair of blocks in a place of
    its own.
    """
    # At most one row per direction, and their number is fixed.
    counts = filed.select(F.explode("directions").alias("d")).groupBy("d").count()
    crowded = {r["d"]: math.ceil(r["count"] / BLOCK) for r in counts.where(F.col("count") > BLOCK).collect()}
    blocks = filed.sparkSession.sparkContext.broadcast(crowded)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[] for _ in range(6)]
            columns = (batch.column(c).to_pylist() for c in ("ref", "copies", "vector", "directions"))
            for ref, copies, vector, listed in zip(*columns):
                cells = {}
                for d in listed:
                    n = blocks.value.get(d, 1)
                    own = ref % n
                    for other in range(n):
                        one, two = min(own, other), max(own, other)
                        place = (d * 7919 + one * 104729 + two * 1299709) % places
                        cells.setdefault(place, []).append((d, one, two, own))
                vector = np.array(vector, float if wide else np.float32).tobytes()
                listed = np.array(listed, np.int32).tobytes()
                for place, found in cells.items():
                    row = place, ref, copies, vector, listed, np.array(found, np.int32).tobytes()
                    for column, value in zip(out, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 3))],
                names=["place", "ref", "copies", "vector", "directions", "cells"],
            )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        refs, copies = part["ref"].to_numpy(np.int64), part["copies"].to_numpy(np.int64)
        vectors = [np.frombuffer(v, float if wide else np.float32) for v in part["vector"]]
        lists = [np.frombuffer(v, np.int32) for v in part["directions"]]
        cells = [np.frombuffer(c, np.int32).reshape(-1, 4) for c in part["cells"]]
        row, cells = np.repeat(np.arange(len(refs)), [len(c) for c in cells]), np.concatenate(cells)
        lengths = np.array([len(v) for v in vectors])
        keys = np.column_stack([cells[:, :3], lengths[row]])
        order = np.lexsort(keys.T)
        edges = np.flatnonzero((np.diff(keys[order], axis=0, prepend=-1) != 0).any(axis=1))
        links, left, right = np.zeros(len(refs), np.int64), [], []
        for unit_rows in np.split(order, edges[1:]):
            at, (direction, one, two, _) = row[unit_rows], cells[unit_rows[0]]
            own = cells[unit_rows, 3]
            table = unit(np.array([vectors[i] for i in at], float))
            close = np.triu(table @ table.T >= threshold, 1)
            if one != two:
                close &= own[:, None] != own
            used = np.flatnonzero(close.any(axis=0) | close.any(axis=1))
            if not len(used):
                continue
            close = close[np.ix_(used, used)] & ~met_before([lists[i] for i in at[used]], direction)
            a, b = (at[used[x]] for x in np.nonzero(close))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            # Each unit keeps as many links as connect what all of them connect.
            root = forest(len(used), *np.nonzero(close))
            left.append(at[used])
            right.append(at[used[root]])
        if left:
            root = forest(len(refs), np.concatenate(left), np.concatenate(right))
        else:
            root = np.arange(len(refs))
        found = (links > 0) | (root != np.arange(len(refs)))
        return pd.DataFrame({"ref": refs[found], "links": links[found], "root": refs[root[found]]})

    wide = "double" in filed.schema["vector"].dataType.simpleString()
    spread = filed.mapInArrow(
        scatter, "place int, ref long, copies long, vector binary, directions binary, cells binary"
    )
    return spread.groupBy("place").applyInPandas(compare, "ref long, links long, root long")


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                 threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: its links, its component and whether it stays.

    Two vectors are linked when their cosine, in double precision, is at least
    ``threshold`` (above 0). Returns ``vec_id``, ``n_links`` (other vectors
    linked to it), ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (``vec_id = component_id``).

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing; neither do vectors of different lengths.
    Rows with the same vector are copies and linked to each other, also where
    they share an id. A null id never names a component that has another.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector")).withColumn(
        "ref", F.when(usable(F.col("vector")), F.xxhash64("vector"))
    )
    known = rows.where(F.col("ref").isNotNull())
    counts = known.groupBy("ref").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    counts = staged(counts, "vector-copies")
    distinct = known.select("ref", "vector").dropDuplicates(["ref"]).join(counts, "ref")
    number = counts.count()
    lists = staged(filed(distinct, code_size(number), threshold), "directions")
    found = staged(cap_links(lists, threshold, max(8, math.ceil(number / PLACE_VECTORS))), "links")
    groups = connected(found.select(F.greatest("ref", "root").alias("hi"), F.least("ref", "root").alias("lo")))
    links = found.groupBy("ref").agg(F.sum("links").alias("links"))
    linked = counts.join(groups, "ref", "left").join(links, "ref", "left").select(
        "ref", "first", F.coalesce("group", "ref").alias("group"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    named = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.select("vec_id", "ref").join(linked.join(named, "group"), "ref", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
