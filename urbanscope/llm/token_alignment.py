"""Two tokenizers aligned over the same bytes of every document.

The token ends of both vocabularies are two sorted lists over one stretch of
bytes, and merging them lists all overlaps: between two neighbouring ends lies
exactly one token of either side. The merge path is cut by diagonals, found by
binary search, into pieces of equal work that do not depend on each other. All
pieces of a batch advance together, one end at a time, so a long document costs
no more than many short ones. Where a piece begins at an end that the one
before it has just passed on the other side, both belong to one boundary.
"""

from __future__ import annotations

import hashlib
import math
import os
import sys
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from urbanscope.llm.common import map_text, staged
from urbanscope.llm.vocabularies import byte_encoder, byte_vocabulary, piece_bytes, token_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORK = 256  # ends that a piece merges
BUCKETS = 32  # an id pair's statistics lie in one bucket, chosen by its first id
DOCUMENTS = 1 << 18  # documents that meet a copy of a bucket's statistics


def diagonal_splits(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of ``a`` and of ``b`` lie before every ``work``-th merged end.

    Of equal ends, that of ``a`` comes first. All diagonals are searched at once.
    """
    total = np.arange(0, len(a) + len(b) + work, work).clip(max=len(a) + len(b))
    low, high = np.maximum(total - len(b), 0), np.minimum(total, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        # the end of ``a`` at ``middle`` lies before this diagonal's last end of ``b``
        taken = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(total - middle - 1, 0, len(b) - 1)])
        low, high = np.where(taken, middle + 1, low), np.where(taken, high, np.minimum(high, middle))
    return low, total - low


def overlaps(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (token of ``a``, token of ``b``) that share a byte, in text order.

    ``a`` and ``b`` are the ascending ends of two tokenizations of the same
    bytes, so their last ends are equal.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, j = diagonal_splits(a, b, work)
    i, stop_i, j, stop_j = i[:-1], i[1:], j[:-1], j[1:]
    left = np.full((len(i), work), -1, np.int64)
    right = np.empty((len(i), work), np.int64)
    # One more end on either side, so that pointers may rest behind the last.
    a, b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)
    for step in range(work):
        running = (i < stop_i) | (j < stop_j)
        first = a[i] <= b[j]
        # An end of ``b`` that ``a`` has just passed closes no stretch of its own.
        passed = ~first & (i > 0) & (a[i - 1] == b[j])
        left[:, step] = np.where(running & ~passed, i, -1)
        right[:, step] = j
        i, j = i + (running & first), j + (running & ~first)
    used = left.ravel() >= 0
    return left.ravel()[used], right.ravel()[used]


def group_texts(a_ids, b_ids, a_group, b_group, spelled: list[bytes], n_a: int) -> list[bytes]:
    """The tokens of one document in group order, as pieces of ``a1,a2|b1;a3|b2,b3``."""
    last_a = np.append(a_group[1:] != a_group[:-1], True)
    last_b = np.append(b_group[1:] != b_group[:-1], True)
    codes = np.concatenate([2 * a_ids.astype(np.int64) + last_a,
                            2 * (b_ids.astype(np.int64) + n_a) + last_b])
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
    return [spelled[c] for c in codes[order].tolist()]


def align_texts(docs: DataFrame, text: str, bytes_vocabulary: str | None,
                piece_model: str | None) -> DataFrame:
    """``docs`` with ``text`` replaced by its alignment: counts, a digest of the
    groups, and its distinct linked id pairs (``pairs``) with how often each occurs
    (``times``), both as bytes."""
    path = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary(bytes_vocabulary), file.read()))

    def compute():
        vocabulary, model = shared.value
        encode, pieces = byte_encoder(vocabulary, markers=False), SentencePieceProcessor(model_proto=model)
        tokens = [token_bytes(vocabulary), piece_bytes(pieces)]
        sizes = [np.array([len(t) for t in side]) for side in tokens]
        n_a, n_b = map(len, tokens)
        spelled = [f"{i}{mark}".encode() for n, marks in ((n_a, ",|"), (n_b, ",;"))
                   for i in range(n) for mark in marks]

        def align(texts: list) -> list[tuple]:
            found, sides, lengths, at = [], ([], []), [], []
            for number, value in enumerate(texts):
                found.append((0, 0, 0, 0, "", b"", b""))
                if not value:
                    continue
                raw = (" " + value).encode()
                ids = encode(" " + value), np.array(pieces.encode(value, num_threads=1), np.uint32)
                if all(b"".join([known[i] for i in side.tolist()]) == raw
                       for known, side in zip(tokens, ids)):
                    at.append(number)
                    lengths.append(len(raw))
                    sides[0].append(ids[0])
                    sides[1].append(ids[1])
            if not at:
                return found
            # All texts form one stretch of bytes; none of them shares a token.
            a_ids, b_ids = map(np.concatenate, sides)
            a_end, b_end = np.cumsum(sizes[0][a_ids]), np.cumsum(sizes[1][b_ids])
            left, right = overlaps(a_end, b_end)
            closed = a_end[left] == b_end[right]  # both end here: a group is complete
            group = np.cumsum(closed) - closed
            a_group, b_group = np.empty(len(a_ids), np.int64), np.empty(len(b_ids), np.int64)
            a_group[left], b_group[right] = group, group
            codes = a_ids[left].astype(np.uint64) * np.uint64(n_b) + b_ids[right]
            a_at, b_at = (np.cumsum([0] + [len(x) for x in side]) for side in sides)
            link_at = np.searchsorted(left, a_at)
            for k, number in enumerate(at):
                a_part, b_part = slice(a_at[k], a_at[k + 1]), slice(b_at[k], b_at[k + 1])
                links = codes[link_at[k]:link_at[k + 1]]
                pairs, times = np.unique(links, return_counts=True)
                digest = hashlib.sha256(b"".join(group_texts(
                    a_ids[a_part], b_ids[b_part], a_group[a_part], b_group[b_part], spelled, n_a
                ))[:-1]).hexdigest()
                found[number] = (
                    len(sides[0][k]), len(sides[1][k]), int(group[link_at[k + 1] - 1] - group[link_at[k]]) + 1,
                    len(links), digest, pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes(),
                )
            return found

        return lambda texts: list(zip(*align(texts)))

    return map_text(docs, text, compute, [
        ("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("n_links", "bigint"),
        ("groups_sha256", "string"), ("pairs", "binary"), ("times", "binary"),
    ])


def bucketed(codes: np.ndarray, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``codes`` by bucket, and where each bucket begins and ends."""
    bucket = (codes // np.uint32(n_b) % np.uint32(BUCKETS)).astype(np.uint8)
    counts = np.bincount(bucket, minlength=BUCKETS)
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.cumsum(counts)])


def pair_statistics(aligned: DataFrame, n_b: int) -> DataFrame:
    """Per ``bucket``, its id pairs in order: ``codes``, in how many documents each
    is linked (``counts``), and whether that is the most for its first id (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            codes, counts = np.unique(codes, return_counts=True)
            order, ends = bucketed(codes, n_b)
            codes, counts = codes[order], counts[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(range(BUCKETS), pa.int32()),
                pa.array([codes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            ], names=["bucket", "codes", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        codes, place = np.unique(np.frombuffer(b"".join(part["codes"]), "<u4"), return_inverse=True)
        counts = np.zeros(len(codes), np.int64)
        np.add.at(counts, place, np.frombuffer(b"".join(part["counts"]), np.int64))
        _, first = np.unique(codes // np.uint32(n_b), return_inverse=True)
        highest = np.zeros(first.max(initial=0) + 1, np.int64)
        np.maximum.at(highest, first, counts)
        return pd.DataFrame({"bucket": part["bucket"].iloc[:1], "codes": [codes.tobytes()],
                             "counts": [counts.tobytes()], "best": [(counts == highest[first]).tobytes()]})

    partial = aligned.select("pairs").mapInArrow(count, "bucket int, codes binary, counts binary")
    return partial.groupBy("bucket").applyInPandas(
        add, "bucket int, codes binary, counts binary, best binary"
    )


def link_totals(aligned: DataFrame, statistics: DataFrame, row: str, n_b: int, copies: int) -> DataFrame:
    """Per ``row`` the links that are their first id's best, and the sum of all counts.

    Every bucket's statistics are there ``copies`` times, each for its share of
    the documents, so an id that all documents hold burdens no single task.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column(0).to_numpy()
            copy = crc32(rows[:1].tobytes()) % copies
            pairs, times = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            codes, times = (np.frombuffer(b"".join(x), "<u4") for x in (pairs, times))
            owner = np.repeat(rows, [len(p) // 4 for p in pairs])
            order, ends = bucketed(codes, n_b)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(BUCKETS), pa.int32()), pa.array([copy] * BUCKETS, pa.int32()),
                *(pa.array([x[order[a:b]].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
                  for x in (owner, codes, times)),
            ], names=["bucket", "copy", "owners", "codes", "times"])

    def look_up(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(docs) or not len(known):
            return pd.DataFrame({"row": [], "n_best": [], "count_sum": []}).astype("int64")
        all_codes = np.frombuffer(known["codes"].iloc[0], "<u4")
        counts = np.frombuffer(known["counts"].iloc[0], np.int64)
        best = np.frombuffer(known["best"].iloc[0], bool)
        out = []
        for owners, codes, times in zip(docs["owners"], docs["codes"], docs["times"]):
            at = np.searchsorted(all_codes, np.frombuffer(codes, "<u4"))
            times = np.frombuffer(times, "<u4").astype(np.int64)
            owners = np.frombuffer(owners, np.int64)
            if len(owners):
                start = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1))
                out.append((owners[start], np.add.reduceat(times * best[at], start),
                            np.add.reduceat(times * counts[at], start)))
        columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pd.DataFrame(dict(zip(("row", "n_best", "count_sum"), columns)))

    parts = aligned.select(row, "pairs", "times").mapInArrow(
        scatter, "bucket int, copy int, owners binary, codes binary, times binary"
    )
    tables = statistics.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return parts.groupBy("bucket", "copy").cogroup(tables.groupBy("bucket", "copy")).applyInPandas(
        look_up, "row long, n_best long, count_sum long"
    ).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def token_alignment(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    bytes_vocabulary: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of a byte-level (A) and a sentencepiece (B) vocabulary line up.

    Both encode a space and the text. Where a token of each ends at the same
    byte, a group ends; an A and a B token that share a byte are linked. Returns
    one row per document: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is linked in as many documents
    as any pair of its A id), ``count_sum`` (over links, the documents that hold
    the pair) and ``groups_sha256``, a digest of ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a vocabulary does not give back byte
    for byte, have no tokens: counts are 0 and the digest is ''. Rows that share
    an id, or have none, are documents of their own. The vocabularies are a
    rank file and a model file, by default those in ``TOKENIZER_DIR``.
    """
    path = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n_b = SentencePieceProcessor(model_file=path).get_piece_size()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    aligned = staged(align_texts(rows, "text", bytes_vocabulary, piece_model)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    copies = max(1, math.ceil(aligned.count() / DOCUMENTS))
    totals = link_totals(aligned, staged(pair_statistics(aligned, n_b), "pairs"), "row", n_b, copies)
    return aligned.drop("pairs", "times").join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
