"""Passages of 50 or more bytes that an earlier document already holds.

Every 50-byte window of a text is filed under the smallest hash of the 18-byte
strings inside it, so equal windows always meet. First only these anchors
travel, and those that a single text has are dropped; then the stretches of
text around the shared anchors do, and each bucket finds the windows that also
start in a document with a smaller id.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import portions, shuffle_partitions, staged
from urbanscope.llm.similarity import in_filter, key_filter

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 50
# Short anchors are shared by chance, long ones cut texts into more pieces; of
# widths from 14 to 28, this one sent the fewest bytes.
ANCHOR = 18
KEY_BYTES = 5  # of an anchor, where it only tells whether another text has it
MAX_FILTER_BITS = 30  # 128 MB
_BASE = 0x9E3779B97F4A7C15


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` bytes, by doubling."""
    block, size, out, done = data.astype(np.uint64) + np.uint64(1), 1, None, 0
    while size <= width:
        if width & size:
            if out is None:
                out = block
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + block[done:done + n]
            done += size
        n = len(block) - size
        block = block[:max(n, 0)] * np.uint64(pow(_BASE, size, 1 << 64)) + block[size:]
        size *= 2
    return out


def anchors(raw: bytes) -> np.ndarray:
    """The anchor of every window of a text of at least ``WINDOW`` bytes."""
    hashes = rolling(np.frombuffer(raw, np.uint8), ANCHOR)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_BASE)
    hashes ^= hashes >> np.uint64(32)
    width, have = WINDOW - ANCHOR + 1, 1
    while have * 2 <= width:
        hashes = np.minimum(hashes[:-have], hashes[have:])
        have *= 2
    rest = width - have
    return np.minimum(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def anchor_keys(values: np.ndarray) -> np.ndarray:
    return values >> np.uint64(64 - 8 * KEY_BYTES)


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as one plane per byte, whose high bytes hardly vary and compress well."""
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].T.tobytes()


def unpacked_keys(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(KEY_BYTES, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :KEY_BYTES] = planes.T
    return out.view(np.uint64).ravel()


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Keys of ``anchor`` values that at least two texts have."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column("text").to_pylist(), 16_000_000):
                raws = [(t or "").encode() for t in texts]
                found = [np.unique(anchor_keys(anchors(r))) for r in raws if len(r) >= WINDOW]
                values = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
                place = (values % np.uint64(buckets)).astype(np.int64)
                values = values[np.argsort(place, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=buckets))])
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(buckets), pa.int32()),
                    pa.array([packed_keys(values[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["bucket", "anchors"])

    def repeated(part: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate(list(map(unpacked_keys, part["anchors"]))),
                                   return_counts=True)
        return pd.DataFrame({"anchor": values[counts > 1].view(np.int64)})

    return docs.mapInArrow(scatter, "bucket int, anchors binary").groupBy("bucket").applyInPandas(
        repeated, "anchor long"
    )


def repeated_spans(docs: DataFrame, wanted, buckets: int) -> DataFrame:
    """``id`` and byte ranges ``start`` to ``stop`` of windows that a smaller id has too."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("id").to_pylist(), 0
            for texts in portions(batch.column("text").to_pylist()):
                places, owners, starts, pieces = [], [], [], []
                for i, text in enumerate(texts, at):
                    raw = (text or "").encode()
                    if len(raw) < WINDOW:
                        continue
                    values = anchors(raw)
                    edges = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
                    stops = np.append(edges[1:], len(values))
                    used = in_filter(wanted.value, anchor_keys(values[edges]))
                    places.append(values[edges[used]] % np.uint64(buckets))
                    starts.append(edges[used])
                    owners += [ids[i]] * int(used.sum())
                    pieces += [raw[a:b + WINDOW - 1]
                               for a, b in zip(edges[used].tolist(), stops[used].tolist())]
                at += len(texts)
                if not pieces:
                    continue
                place = np.concatenate(places).astype(np.int64)
                order = np.argsort(place, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=buckets))])
                rows = np.column_stack([np.array(owners, np.int64), np.concatenate(starts),
                                        [len(p) for p in pieces]])[order]
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(buckets), pa.int32()),
                    pa.array([rows[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array([b"".join(pieces[i] for i in order[a:b].tolist())
                              for a, b in zip(ends, ends[1:])], pa.binary()),
                ], names=["bucket", "rows", "pieces"])

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        owner, start, size = np.frombuffer(b"".join(part["rows"]), np.int64).reshape(-1, 3).T
        if not len(owner):
            return pd.DataFrame({"id": owner, "start": start, "stop": start})
        hashes = rolling(np.frombuffer(b"".join(part["pieces"]), np.uint8), WINDOW)
        count = size - WINDOW + 1
        piece = np.repeat(np.arange(len(owner)), count)
        inside = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        hashes = hashes[np.repeat(np.cumsum(size) - size, count) + inside]
        _, group = np.unique(hashes, return_inverse=True)
        lowest = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, group, owner[piece])
        found = np.flatnonzero(owner[piece] > lowest[group])
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) > 1) | (np.diff(piece[found]) > 0)
        first = found[new]
        last = found[np.append(np.flatnonzero(new)[1:], len(found)) - 1] if len(found) else found
        at = start[piece]
        return pd.DataFrame({"id": owner[piece[first]], "start": at[first] + inside[first],
                             "stop": at[last] + inside[last] + WINDOW})

    packed = docs.mapInArrow(scatter, "bucket int, rows binary, pieces binary")
    return packed.groupBy("bucket").applyInPandas(compare, "id long, start long, stop long")


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document what is left when passages of earlier documents are cut out.

    A byte goes when any 50-byte string that covers it also starts in a
    document with a smaller id; strings are judged on the input. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept_sha256``. Null texts are empty; a null id is smaller than all
    others; documents that share an id do not remove each other's passages,
    and what an earlier document removes from one of them by place is removed
    from all.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    docs = docs.select(F.col(doc_id).alias("doc_id"), key.alias("id"), F.col(text).alias("text"))
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    shared = staged(shared_anchors(docs, buckets), "shared-anchors")
    # About eight bits per anchor, so that few others pass.
    bits = min(MAX_FILTER_BITS, max(22, shared.count().bit_length() + 3))
    bitmap = key_filter(shared, "anchor", bits)
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap)
    spans = repeated_spans(docs.select("id", "text"), wanted, buckets).groupBy("id").agg(
        F.collect_list(F.col("start")).alias("starts"), F.collect_list(F.col("stop")).alias("stops")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, starts, stops in zip(*(batch.column(c).to_pylist() for c in
                                              ("text", "starts", "stops"))):
                raw = np.frombuffer((value or "").encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int64)
                if starts:
                    np.add.at(change, np.minimum(starts, len(raw)), 1)
                    np.add.at(change, np.minimum(stops, len(raw)), -1)
                gone = np.cumsum(change)[:-1] > 0
                runs = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1))
                out.append((len(raw), int(gone.sum()), runs, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 pa.array(columns[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "id", "left").select("doc_id", "text", "starts", "stops").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
