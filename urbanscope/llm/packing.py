"""Tokenised documents packed into full training sequences by minimum bin slack."""

from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import free_name, map_text, staged
from urbanscope.llm.vocabularies import byte_encoder, byte_vocabulary

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces packed together; more groups only cost a few part-filled sequences.
GROUP_ROWS = 16_384


def token_pieces(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document, with ``text`` replaced by its tokens.

    A document is its token ids and one end id; a null text is an empty one.
    Only documents above ``capacity`` are cut: all pieces but the first are
    full. Adds ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). ``vocabulary``
    names a rank file that the driver can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names. The
    tokenizers file beside it, of the same name with ``.json``, says which
    markers are one token each wherever a text contains them. The tasks get the
    content of both, so only the driver needs the files.
    """
    known = docs.sparkSession.sparkContext.broadcast(byte_vocabulary(vocabulary))

    def compute():
        encode = byte_encoder(known.value, markers=True)

        def cut(text: str | None) -> list[bytes]:
            ids = np.append(encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
            first = len(ids) % capacity or capacity
            return [ids[max(0, end - capacity):end].tobytes() if end > first
                    else ids[:end].tobytes() for end in range(first, len(ids) + 1, capacity)]

        return lambda texts: [[cut(t) for t in texts]]

    rows = map_text(docs.drop("piece", "start", "length", "ids"), text, compute,
                    [("_pieces", "array<binary>")])
    others = [c for c in rows.columns if c != "_pieces"]
    first = F.octet_length(F.get("_pieces", F.lit(0))) / 4
    return rows.select(
        *others, first.cast("long").alias("_first"), F.posexplode("_pieces").alias("piece", "ids")
    ).select(
        *others, "piece",
        F.when(F.col("piece") == 0, F.lit(0)).otherwise(
            F.col("_first") + (F.col("piece") - 1) * capacity
        ).cast("long").alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )


def fullest_bin(counts: np.ndarray, capacity: int) -> Counter:
    """The lengths that, with the longest one left, fill ``capacity`` best.

    ``counts[n]`` pieces have length ``n``. Bit ``s`` of an integer says that
    some of the lengths seen so far add up to ``s``; each length is added in
    doubling multiples, as often as it is there, until the room is filled.
    """
    lengths = np.flatnonzero(counts)
    longest = int(lengths[-1])
    room = capacity - longest
    chosen = Counter({longest: 1})
    sums, steps, full, mask = 1, [], 1 << room, (1 << (room + 1)) - 1
    for length in map(int, lengths[lengths <= room][::-1]):
        left = min(int(counts[length]) - (length == longest), room // length)
        times = 1
        while left > 0 and not sums & full:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= (sums << (length * times)) & mask
            left -= times
            times *= 2
        if sums & full:
            break
    total = sums.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= length * times
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin number and an offset for each length, bins filled one at a time.

    Equal lengths are interchangeable, so a combination is used again as often
    as the pieces left allow before the next one is searched.
    """
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    ends = np.cumsum(counts)  # pieces of one length are taken from the end
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made, left = 0, len(lengths)
    while left:
        chosen = fullest_bin(counts, capacity)
        times = min(int(counts[n]) // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            for _ in range(k):
                rows = order[ends[n] - times:ends[n]]
                ends[n] -= times
                bins[rows] = made + np.arange(times)
                offsets[rows] = offset
                offset += n
            counts[n] -= k * times
            left -= k * times
        made += times
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY,
                group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each one goes.

    ``length`` must be 1 to ``capacity``. Pieces are dealt evenly into groups
    of about ``group_rows``, whatever their documents or lengths, and every
    group fills its own sequences, so no task holds more at any input size.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = free_name(pieces, "_row")
    # Written with their numbers, so that a row has the same one whenever it is read.
    fixed = staged(pieces.withColumn(row, F.monotonically_increasing_id()), "pieces", "zstd")
    groups = max(1, math.ceil(fixed.count() / group_rows))
    dealt = fixed.select(F.col(row).alias("row"), "length", F.pmod(row, F.lit(groups)).alias("group"))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(part["length"].to_numpy(np.int64), capacity)
        return pd.DataFrame({
            row: part["row"], "sequence_id": (int(part["group"].iloc[0]) << 32) + bins, "offset": offsets,
        })

    # Only lengths travel to be packed; the tokens join their places afterwards.
    places = dealt.groupBy("group").applyInPandas(pack, f"{row} long, sequence_id long, offset long")
    return fixed.join(places, row).select(*pieces.columns, "sequence_id", "offset")
