"""Lines that repeat an earlier line, exactly or nearly: a set-similarity join.

A line is the set of its words, ordered from rare to common. Two lines with
Jaccard similarity at or above the threshold share a word among the first few
of each, and these postings are narrowed by line length, word position and a
sketch before whole lines are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from urbanscope.llm.common import arrow_type, bounded_slices, free_name, staged
from urbanscope.llm.similarity import (
    candidate_links, connected, exact_links, in_filter, key_filter,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.8
RARITY_BITS = 18
RARITY_ROWS = 64  # rows that carry the counts of a task
# Lines of fewer distinct words carry a parity bitmap, which rules out pairs
# for certain; in longer ones too many words may differ for 128 bits, so they
# carry 128 MinHash bytes, which miss a similar pair once in 10^7.
LONG = 160
LONG_WORD = 64  # bytes; longer words are hashed one by one
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_RNG = np.random.default_rng(5)
_FACTORS = _RNG.integers(1, 2**31, 128, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

SHORT_LAYOUT = np.dtype([("key", "<u4"), ("ref", "<i8"), ("size", "<u2"), ("at", "<u2"),
                         ("bits", "<u8", (2,))])
LONG_LAYOUT = np.dtype([("key", "<u4"), ("ref", "<i8"), ("size", "<u4"), ("at", "<u4"),
                        ("sketch", "u1", (128,))])


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _PRIME
    return values ^ (values >> np.uint64(29))


def word_hashes(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, eight bytes of all words at a time."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64) * _PRIME
    left = np.flatnonzero(sizes <= LONG_WORD)
    at = 0
    while len(left):
        rest = np.minimum(sizes[left] - at, 8).astype(np.uint64)
        block = eight[starts[left] + at] & (_ONES >> (np.uint64(64) - np.uint64(8) * rest))
        hashes[left] = mix(hashes[left] ^ block)
        at += 8
        left = left[sizes[left] > at]
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxh3_64_intdigest(data[starts[i]:starts[i] + sizes[i]])
    return hashes


class LineSets:
    """The lines with words of some texts, each as its distinct words' hashes.

    With a table of word ``rarity`` the words of a line go from rare to common.
    ``text`` and ``number`` say which text a line is from and its place there.
    """

    def __init__(self, texts: list, rarity: np.ndarray | None = None):
        raw = "\n".join([t or "" for t in texts]).lower().encode() + b"\n"
        data = np.frombuffer(raw, np.uint8)
        space = (data == 32) | (data - np.uint8(9) < 5)
        edges = np.flatnonzero(np.diff(space, prepend=True))  # word starts and ends in turn
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        words, codes = np.unique(word_hashes(raw, starts, sizes), return_inverse=True)

        line = np.searchsorted(np.flatnonzero(data == 10), starts)
        new = np.diff(line, prepend=-1) > 0
        used, line = line[new], np.cumsum(new) - 1
        first = np.cumsum([0] + [(t or "").count("\n") + 1 for t in texts])
        self.text = np.searchsorted(first, used, side="right") - 1
        self.number = used - first[self.text]

        order = np.arange(len(words)) if rarity is None else np.lexsort((words, rarity[slots(words)]))
        place = np.empty(len(words), np.uint64)
        place[order] = np.arange(len(words), dtype=np.uint64)
        both = np.sort(line.astype(np.uint64) << np.uint64(32) | place[codes])
        both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
        self.tokens = words[order][(both & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        self.line = (both >> np.uint64(32)).astype(np.int64)
        self.sizes = np.bincount(self.line, minlength=len(used)).astype(np.int64)
        self.starts = (np.cumsum(self.sizes) - self.sizes).astype(np.int64)
        # the sum of mixed words does not depend on their order
        self.refs = mix(np.add.reduceat(mix(self.tokens), self.starts)).view(np.int64) \
            if len(used) else np.zeros(0, np.int64)

    def items(self, i: int) -> np.ndarray:
        return self.tokens[self.starts[i]:self.starts[i] + self.sizes[i]]


def read_lines(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Every line with words (``doc_id``, ``ref``, ``number``), and word rarity.

    Rarity is how many lines hold each word, in a table of fixed size that
    words share by hash. Both come from one pass over the texts.
    """
    width = (1 << RARITY_BITS) // RARITY_ROWS
    id_type = arrow_type(docs.schema["doc_id"].dataType)
    names = ["doc_id", "refs", "numbers", "part", "counts"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for part in (part for batch in batches for part in bounded_slices(batch, "text")):
            lines = LineSets(part.column("text").to_pylist())
            total += np.bincount(slots(lines.tokens), minlength=len(total))
            ends = pa.array(np.searchsorted(lines.text, np.arange(len(part) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.ListArray.from_arrays(ends, pa.array(lines.refs, pa.int64())),
                pa.ListArray.from_arrays(ends, pa.array(lines.number, pa.int32())),
                pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.binary()),
            ], names=names)
        yield pa.RecordBatch.from_arrays([
            pa.nulls(RARITY_ROWS, id_type), pa.nulls(RARITY_ROWS, pa.list_(pa.int64())),
            pa.nulls(RARITY_ROWS, pa.list_(pa.int32())), pa.array(range(RARITY_ROWS), pa.int32()),
            pa.array([r.tobytes() for r in total.reshape(RARITY_ROWS, width)], pa.binary()),
        ], names=names)

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in part["counts"])
        return pd.DataFrame({"part": part["part"].iloc[:1], "counts": [total.tobytes()]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = staged(docs.mapInArrow(
        split, f"doc_id {kind}, refs array<bigint>, numbers array<int>, part int, counts binary"
    ), "lines")
    lines = rows.where("part is null").select(
        "doc_id", F.explode(F.arrays_zip("refs", "numbers")).alias("line")
    ).select("doc_id", F.col("line.refs").alias("ref"), F.col("line.numbers").alias("number"))
    counts = rows.where("part is not null").select("part", "counts")
    parts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in
             counts.groupBy("part").applyInPandas(add, "part int, counts binary").collect()}
    none = np.zeros(width, np.int64)
    return lines, np.concatenate([parts.get(i, none) for i in range(RARITY_ROWS)])


def slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64((1 << RARITY_BITS) - 1)).astype(np.int64)


def prefix_postings(lines: LineSets, threshold: float, long: bool) -> np.ndarray:
    """The rarest words of each line, as many as a similar line must share one of."""
    # A long line's partners may be a little shorter than LONG.
    chosen = lines.sizes >= int(threshold * LONG) if long else lines.sizes < LONG
    once = np.zeros(len(chosen), bool)  # copies of a line have the same postings
    once[np.unique(lines.refs, return_index=True)[1]] = True
    chosen &= once
    size = lines.sizes[lines.line]
    at = np.arange(len(lines.tokens)) - lines.starts[lines.line]
    first = np.flatnonzero(chosen[lines.line] & (at <= size - np.ceil(threshold * size - 1e-9)))
    line = lines.line[first]
    out = np.zeros(len(first), LONG_LAYOUT if long else SHORT_LAYOUT)
    out["key"] = lines.tokens[first] >> np.uint64(32)
    out["ref"], out["size"], out["at"] = lines.refs[line], size[first], at[first]
    if long:
        sketches = np.zeros((len(chosen), 128), np.uint8)
        for i in np.flatnonzero(chosen):
            high = (lines.items(i) >> np.uint64(32)).astype(np.uint32)
            lowest = np.min([(high[k:k + 1024, None] * _FACTORS).min(axis=0)
                             for k in range(0, len(high), 1024)], axis=0)
            sketches[i] = lowest >> np.uint32(24)
        out["sketch"] = sketches[line]
    elif len(first):
        # A bit flips for every word, so as many bits differ as words at most.
        bit = mix(lines.tokens) >> np.uint64(57)
        flip = np.uint64(1) << (bit & np.uint64(63))
        for half in (0, 1):
            part = np.where(bit >> np.uint64(6) == half, flip, np.uint64(0))
            out["bits"][:, half] = np.bitwise_xor.reduceat(part, lines.starts)[line]
    return out


def may_match(threshold: float):
    """The length, position and sketch filters for two postings of one word.

    Similar lines meet at every word that their first few share. The first of
    these decides: all that they share comes from there on in both lines.
    """

    def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        m, n = a["size"].astype(np.int64), b["size"].astype(np.int64)
        i, j = a["at"].astype(np.int64), b["at"].astype(np.int64)
        shared = np.ceil(threshold / (1 + threshold) * (m + n) - 1e-9)
        fits = np.minimum(m, n) >= threshold * np.maximum(m, n) - 1e-9
        fits = fits & (np.minimum(m - i, n - j) >= shared)
        if "bits" in a.dtype.names:
            differing = np.bitwise_count(a["bits"] ^ b["bits"]).sum(axis=1)
            return fits & (differing <= m + n - 2 * shared)
        return fits & ((a["sketch"] == b["sketch"]).mean(axis=1) >= 0.6)

    return close


def linked_lines(docs: DataFrame, text: str, groups: DataFrame) -> DataFrame:
    """``ref`` and ``items`` of the lines in ``groups``, and some others."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(groups, "ref"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded_slices(batch, text)):
            lines = LineSets(part.column(0).to_pylist())
            refs, at = np.unique(lines.refs, return_index=True)
            found = in_filter(wanted.value, refs)
            yield pa.RecordBatch.from_arrays([
                pa.array(refs[found], pa.int64()),
                pa.array([lines.items(i).tobytes() for i in at[found]], pa.binary()),
            ], names=["ref", "items"])

    return docs.select(text).mapInArrow(run, "ref long, items binary").dropDuplicates(["ref"])


def kept_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """Per document id: ``n_lines`` with words, and ``kept``, their numbers that stay.

    A line goes when a line before it, in an earlier place of the same document
    or in one with a smaller id, has a word-set similarity of at least
    ``threshold``. Lines are judged on the input, not on what is left of it.
    Lines are numbered from 0 and lines without words are not listed.

    Documents without such lines (null and empty texts too) give no row. A
    null id comes before all others. Rows that share an id count as one
    document, so repeated rows are treated alike.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    lines, rarity = read_lines(docs)
    first = staged(
        lines.groupBy("ref").agg(F.min(F.struct("doc_id", "number")).alias("place")), "first-lines"
    )
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def postings():
        def run(texts: list) -> list[np.ndarray]:
            sets = LineSets(texts, shared.value)
            return [prefix_postings(sets, threshold, long) for long in (False, True)]
        return run

    links = candidate_links(
        docs, "text", postings, may_match(threshold), [SHORT_LAYOUT, LONG_LAYOUT], 1 / threshold
    )
    groups = staged(connected(links), "groups")
    order = Window.partitionBy("group").orderBy("place", "ref")
    ranked = groups.join(first, "ref").select(
        "ref", "group", F.row_number().over(order).cast("long").alias("rank")
    )
    near = (
        exact_links(linked_lines(docs, "text", groups).join(ranked, "ref"), threshold)
        .groupBy("ref").agg(F.min("lowest").alias("lowest")).join(ranked, "ref")
        .where("lowest < rank").select("ref")
    )
    stay = first.join(near, "ref", "left_anti").groupBy("place.doc_id").agg(
        F.array_sort(F.collect_list("place.number")).alias("kept")
    )
    counts = lines.select("doc_id", "number").distinct().groupBy("doc_id").agg(
        F.count("*").alias("n_lines")
    )
    return counts.alias("c").join(stay.alias("s"), F.expr("c.doc_id <=> s.doc_id"), "left").select(
        "c.doc_id", "n_lines", F.coalesce("kept", F.array().cast("array<int>")).alias("kept")
    )


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with repeated lines cut out of each text; lines without words stay."""
    key, stay = free_name(docs, "_kept_id"), free_name(docs, "_kept")
    kept = kept_lines(docs, doc_id, text, threshold).select(
        F.col("doc_id").alias(key), F.col("kept").alias(stay)
    )
    columns = docs.columns
    joined = docs.join(kept, F.col(doc_id).eqNullSafe(F.col(key)), "left").drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in bounded_slices(whole, text)):
            clean = []
            for value, numbers in zip(batch.column(text).to_pylist(), batch.column(stay).to_pylist()):
                if value and numbers is not None:
                    numbers = set(numbers)
                    value = "\n".join(line for i, line in enumerate(value.split("\n"))
                                      if i in numbers or not line.encode().split())
                clean.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(clean, pa.string()) if c == text else batch.column(c) for c in columns],
                names=columns,
            )

    return joined.mapInArrow(run, docs.schema)
