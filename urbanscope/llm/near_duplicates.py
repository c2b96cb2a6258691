"""Documents whose five-word shingles overlap: a MinHash LSH forest join.

Every tree of the forest orders documents by a path of MinHash values of its
own, as a sorted prefix trie. Two documents are compared when they share a
prefix in any tree. The prefix starts at the full path and is shortened until
the expected recall at the threshold is reached; exact Jaccard similarities
decide.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from urbanscope.llm.common import bounded_slices, map_text, staged
from urbanscope.llm.similarity import (
    candidate_links, connected, exact_links, in_filter, key_filter,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 5  # words per shingle
THRESHOLD = 0.8
TREES = 24
DEPTH = 12  # MinHash values on a full path
RECALL = 0.9999
SKETCH = 32  # low bytes of MinHash values carried along
LOWEST_ESTIMATE = 0.5  # sketches that agree less are not compared

_RNG = np.random.default_rng(11)
# One hash function per level and tree: trees that shared some would miss the
# same pairs, and more trees would not make up for it.
_FACTORS = _RNG.integers(1, 2**31, DEPTH * TREES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, DEPTH * TREES, dtype=np.uint32)
_PRIME = np.uint64(0x9E3779B97F4A7C15)

LAYOUT = np.dtype([("key", "<u8"), ("ref", "<i8"), ("sketch", "u1", (SKETCH,))])


def prefix_depth(threshold: float, recall: float) -> int:
    """The longest shared prefix that still finds ``recall`` of the pairs at ``threshold``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def text_ref(text: str | None) -> int:
    """A signed 64-bit hash of the text; copies share it."""
    value = xxh3_64_intdigest((text or "").encode())
    return value - (1 << 64) if value >> 63 else value


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of five-word runs of the lower-cased text.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").lower().encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - WIDTH + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(min(WIDTH, len(words))):
        runs = runs * _PRIME + hashes[k:k + count]
    runs ^= runs >> np.uint64(29)
    return np.unique(runs * _PRIME)


def signature(items: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` MinHash values, level by level."""
    lowest = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    high = (items >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 1024):
        part = high[i:i + 1024, None] * _FACTORS[:count] + _SHIFTS[:count]
        lowest = np.minimum(lowest, part.min(axis=0))
    return lowest


def forest_postings(texts: list, depth: int) -> np.ndarray:
    """Per document and tree: the hashed prefix of its path, its ref and a sketch."""
    known = {text_ref(t): t for t in texts}
    refs, signatures = [], []
    for ref, text in known.items():
        items = shingles(text)
        if len(items):
            refs.append(ref)
            signatures.append(signature(items, max(depth * TREES, SKETCH)))
    out = np.zeros((len(refs), TREES), LAYOUT)
    if refs:
        values = np.array(signatures)
        keys = np.arange(1, TREES + 1, dtype=np.uint64) * np.ones((len(refs), 1), np.uint64)
        for level in range(depth):
            keys = (keys ^ values[:, level * TREES:(level + 1) * TREES]) * _PRIME
            keys ^= keys >> np.uint64(32)
        out["key"] = keys
        out["ref"] = np.array(refs)[:, None]
        out["sketch"] = (values[:, None, :SKETCH] >> np.uint32(24)).astype(np.uint8)
    return out.ravel()


def may_be_similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a["sketch"] == b["sketch"]).mean(axis=1) >= LOWEST_ESTIMATE


def linked_sets(docs: DataFrame, text: str, groups: DataFrame) -> DataFrame:
    """``ref`` and ``items`` of the texts in ``groups``, and some others."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(groups, "ref"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in bounded_slices(batch, text)):
            known = {text_ref(t): t for t in part.column(0).to_pylist()}
            refs = np.fromiter(known, np.int64, len(known))
            refs = refs[in_filter(wanted.value, refs)].tolist()
            yield pa.RecordBatch.from_arrays([
                pa.array(refs, pa.int64()),
                pa.array([shingles(known[r]).tobytes() for r in refs], pa.binary()),
            ], names=["ref", "items"])

    return docs.select(text).mapInArrow(run, "ref long, items binary").dropDuplicates(["ref"])


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its class, and how many texts it is linked to.

    Texts are linked when the Jaccard similarity of their shingles is at least
    ``threshold``. Returns ``doc_id``, ``class_id`` (smallest id among all
    documents connected by links or equal texts), ``n_links`` (other texts
    linked to this one) and ``n_copies`` (documents with exactly this text,
    itself included).

    Null texts count as empty ones; texts without words are linked to equal
    texts only. Null ids get null rows like any other, but a class is named by
    an id that is not null, if it has one. Repeated rows are copies.
    """
    depth = prefix_depth(threshold, RECALL)
    links = candidate_links(
        docs, text, lambda: lambda texts: [forest_postings(texts, depth)], may_be_similar, [LAYOUT]
    )
    groups = staged(connected(links), "groups")
    members = linked_sets(docs, text, groups).join(groups, "ref").withColumn("rank", F.lit(0).cast("long"))
    found = staged(exact_links(members, threshold), "links")
    counts = found.groupBy("ref").agg(F.sum("links").alias("n_links"))
    classes = connected(found.select(F.greatest("ref", "root").alias("hi"),
                                     F.least("ref", "root").alias("lo")))
    refs = staged(
        map_text(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("_text")), "_text",
                 lambda: lambda texts: [[text_ref(t) for t in texts]], [("ref", "long")]),
        "refs",
    )
    # One row per distinct text, so copies never meet in one task before this.
    texts = refs.groupBy("ref").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    texts = texts.join(classes, "ref", "left").join(counts, "ref", "left").select(
        "ref", "first", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group", "ref").alias("group"),
    )
    named = texts.groupBy("group").agg(F.min("first").alias("class_id"))
    return refs.join(texts.join(named, "group"), "ref").select(
        "doc_id", "class_id", "n_links", "n_copies"
    )
