"""Exact similarity links between sets, from candidate keys they share.

Used by the joins that differ in how they choose keys: documents by signature
prefixes, lines by rare words. A set is known by a 64-bit hash of what it came
from (its ``ref``), so copies are one set however often they occur.

1. Every task packs its postings (key, ref and a short sketch) into one binary
   row per bucket of keys; a bucket links refs that share a key and whose
   sketches may belong to similar sets. It returns at most one link per ref,
   enough to connect them, never all pairs.
2. Linked refs form groups, found by label propagation over the links.
3. Only members of groups send their whole sets, and every pair within a group
   is compared exactly where it lies, in blocks of bounded size.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import bounded_slices, shuffle_partitions, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALL = 1024  # groups up to this size compare all pairs at once
PENDING = 4_000_000  # links held before they are reduced to one per row
BLOCK = 2048  # members of one group compared together
FILTER_BITS = 22
PACKED = 1 << 14  # words of a bitmap that travel as one row


def link_groups(rows: np.ndarray, close: Callable, reach: float) -> tuple:
    """Links between rows of equal ``key`` that connect all ``close`` pairs.

    Rows with a ``size`` are only compared up to ``reach`` times their size.
    """
    # keys that occur once link nothing
    _, key, counts = np.unique(rows["key"], return_inverse=True, return_counts=True)
    rows = rows[counts[key] > 1]
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = rows["size"].astype(np.int64) if "size" in rows.dtype.names else np.ones(len(rows), np.int64)
    refs, node = np.unique(rows["ref"], return_inverse=True)
    keys, key = np.unique(rows["key"], return_inverse=True)
    # one row per key and ref, since copies of a text or line have the same
    _, new = np.unique(key * len(refs) + node, return_index=True)
    # nor do keys of one ref only
    new = new[np.bincount(key[new], minlength=len(keys))[key[new]] > 1]
    new = new[np.argsort(key[new] * (int(size.max()) + 1) + size[new].astype(np.int64), kind="stable")]
    if not len(new):
        return refs[:0], refs[:0]
    rows, size, node = rows[new], size[new], node[new]
    starts = np.flatnonzero(np.concatenate([[True], rows["key"][1:] != rows["key"][:-1]]))
    counts = np.diff(np.append(starts, len(rows)))
    left, right, pending = [], [], 0
    end = np.where(np.repeat(counts <= SMALL, counts), np.repeat(starts + counts, counts), 0)
    most = size * reach + 1e-9
    # a row that does not fit itself does not fit larger ones
    at = np.flatnonzero(close(rows, rows))
    for distance in range(1, SMALL):
        at = at[at + distance < end[at]]
        at = at[size[at + distance] <= most[at]]  # sizes ascend within a key
        if not len(at):
            break
        hit = at[close(rows[at], rows[at + distance])]
        left.append(node[hit])
        right.append(node[hit + distance])
        pending += len(hit)
        if pending > PENDING:
            root = forest(len(refs), np.concatenate(left), np.concatenate(right))
            left, right, pending = [np.arange(len(refs))], [root], 0
    for g in np.flatnonzero(counts > SMALL):
        part = slice(starts[g], starts[g] + counts[g])
        a, b = spanning_links(rows[part], size[part], close, reach)
        left.append(node[part][a])
        right.append(node[part][b])
    root = forest(len(refs), np.concatenate([node[:0], *left]), np.concatenate([node[:0], *right]))
    linked = np.flatnonzero(root != np.arange(len(refs)))
    return refs[linked], refs[root[linked]]


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node connected to each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, before[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            return root


def spanning_links(rows: np.ndarray, size: np.ndarray, close: Callable, reach: float) -> tuple:
    """Links that connect exactly what all close pairs of ``rows`` connect.

    Every row outside the largest class is compared with all rows of other
    classes, so a group of near copies needs few comparisons, not all pairs.
    """
    n = len(rows)
    label, done, largest = np.arange(n), np.zeros(n, bool), -1
    low = np.searchsorted(size, size / reach - 1e-9, side="left")
    high = np.searchsorted(size, size * reach + 1e-9, side="right")
    left, right = [], []
    while True:
        open_rows = np.flatnonzero(~done & (label != largest))
        if not len(open_rows):
            return left, right
        for i in open_rows.tolist():
            if label[i] == largest:
                continue
            done[i] = True
            others = np.arange(low[i], high[i])
            others = others[label[others] != label[i]]
            hits = others[close(rows[i:i + 1], rows[others])]
            if len(hits):
                joined, first = np.unique(label[hits], return_index=True)
                left += [i] * len(joined)
                right += hits[first].tolist()
                label[np.isin(label, joined)] = label[i]
                largest = np.bincount(label).argmax()


def candidate_links(docs: DataFrame, text: str, postings: Callable, close: Callable,
                    layouts: list[np.dtype], reach: float = 1.0) -> DataFrame:
    """Links ``hi``, ``lo`` between refs.

    ``postings()`` returns a function from texts to one array per layout, with
    the fields ``key``, ``ref`` and those that ``close`` reads. Only postings
    of the same layout are compared.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = postings()
        for part in (part for batch in batches for part in bounded_slices(batch, text)):
            for layout, rows in enumerate(function(part.column(0).to_pylist())):
                place = (rows["key"] % np.array(buckets, rows["key"].dtype)).astype(np.int64)
                rows = rows[np.argsort(place, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=buckets))])
                used = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()), pa.array([layout] * len(used), pa.int32()),
                    pa.array([rows[ends[b]:ends[b + 1]].tobytes() for b in used], pa.binary()),
                ], names=["bucket", "layout", "rows"])

    def link(part: pd.DataFrame) -> pd.DataFrame:
        rows = np.frombuffer(b"".join(part["rows"]), layouts[part["layout"].iloc[0]])
        a, b = link_groups(rows, close, reach)
        return pd.DataFrame({"hi": a, "lo": b})

    packed = docs.select(text).mapInArrow(scatter, "bucket int, layout int, rows binary")
    return packed.groupBy("bucket", "layout").applyInPandas(link, "hi long, lo long")


def connected(links: DataFrame) -> DataFrame:
    """``ref`` and ``group``, the smallest ref connected to it, for all linked refs.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each round
    is written out, so a lost executor never repeats earlier rounds.
    """
    links = staged(links.where("hi != lo").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("lo", "hi")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = both.where("other > node").join(low, "node").select(
            F.col("other").alias("hi"), F.col("low").alias("lo")
        ).distinct()
        low = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        smaller = larger.join(low, "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        links = staged(
            smaller.where("hi != lo").union(low.select("hi", "low")).distinct(), "links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("lo").alias("ref"), F.col("lo").alias("group")).distinct()
    return links.toDF("ref", "group").union(roots)


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of fixed size that holds at least the given 64-bit keys.

    It only saves work: a key it lets through by chance is dropped by a later
    join, and with many more keys than bits everything passes.
    """
    slot = F.pmod(F.col(column), F.lit(1 << bits))
    words = keys.groupBy(F.floor(slot / 64).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({column}, 64) as int))")).alias("mask")
    )

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        masks = np.zeros(PACKED, np.int64)
        masks[part["word"].to_numpy(np.int64) % PACKED] = part["mask"]
        return pd.DataFrame({"part": [part["word"].iloc[0] // PACKED], "masks": [masks.tobytes()]})

    # The whole bitmap comes as few rows, 2 ** bits / 8 bytes in all.
    packed = words.groupBy(F.floor(F.col("word") / PACKED)).applyInPandas(pack, "part long, masks binary")
    size = (1 << bits) // 64
    out = np.zeros(max(size, PACKED), np.int64)
    for row in packed.collect():
        out[row["part"] * PACKED:(row["part"] + 1) * PACKED] = np.frombuffer(row["masks"], np.int64)
    return out[:size].view(np.uint8)


def in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys.astype(np.int64) & (len(bitmap) * 8 - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _compare(refs: np.ndarray, ranks: np.ndarray, sets: list, first: np.ndarray,
             second: np.ndarray, threshold: float) -> tuple:
    """Links between the rows ``first`` and ``second``: per row their number, the
    lowest linked rank and the smallest ref connected to it here."""
    n = len(refs)
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(n), sizes)[order]
    links, lowest, label = np.zeros(n, np.int64), ranks.copy(), np.arange(n)
    for i in np.flatnonzero(first):
        start = np.searchsorted(values, sets[i], side="left")
        count = np.searchsorted(values, sets[i], side="right") - start
        at = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        shared = np.bincount(owner[at + np.arange(len(at))], minlength=n)
        # a tiny margin keeps pairs that reach the threshold exactly
        hit = second & (shared >= threshold * (sizes[i] + sizes - shared) - 1e-9)
        hit[i] = False
        hits = np.flatnonzero(hit)
        if len(hits):
            links[i] += len(hits)
            lowest[i] = min(lowest[i], ranks[hits].min())
            joined = np.unique(label[hits])
            if len(joined) > 1 or joined[0] != label[i]:
                label[np.isin(label, joined)] = label[i]
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, refs)
    return links, lowest, smallest[label]


def exact_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact Jaccard links within groups.

    ``members`` has ``ref``, ``group``, ``rank`` and ``items`` (the distinct
    64-bit items of the set, as bytes). Returns per ref its number of
    ``links``, the ``lowest`` rank among it and its links, and ``root``, a ref
    it is connected to. Groups above ``BLOCK`` members are compared block by
    block, each pair of blocks in a place of its own.
    """
    spark = members.sparkSession
    members = staged(members, "members")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("ref"), F.col("blocks")).cast("int")
    dealt = (
        members.join(sizes, "group").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
        .withColumn("place", F.pmod(F.xxhash64("group", "one", "two"),
                                    F.lit(4 * shuffle_partitions(spark))))
        .select("place", "group", "one", "two", "own", "ref", "rank", "items")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, one, two), unit in part.groupby(["group", "one", "two"], sort=False):
            refs, ranks = unit["ref"].to_numpy(np.int64), unit["rank"].to_numpy(np.int64)
            sets = [np.frombuffer(s, np.uint64) for s in unit["items"]]
            own = unit["own"].to_numpy()
            if one == two:
                found = _compare(refs, ranks, sets, own == one, own == one, threshold)
            else:
                a = _compare(refs, ranks, sets, own == one, own == two, threshold)
                b = _compare(refs, ranks, sets, own == two, own == one, threshold)
                found = a[0] + b[0], np.minimum(a[1], b[1]), np.minimum(a[2], b[2])
            out.append((refs, *found))
        return pd.DataFrame(dict(zip(("ref", "links", "lowest", "root"),
                                     map(np.concatenate, zip(*out)))))

    return dealt.groupBy("place").applyInPandas(
        compare, "ref long, links long, lowest long, root long"
    )
