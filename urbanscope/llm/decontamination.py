"""Benchmark passages inside training documents, found with an FM-index.

Every batch of documents is one shard with an index of its own: a suffix array
of its words, the Burrows-Wheeler transform behind a wavelet matrix, and
sampled suffix positions. The benchmark windows are searched backwards through
it, all at once, and their occurrences merged into spans to remove.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanscope.llm.common import arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
# Benchmark text searched in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 16_000_000
SAMPLE = 8  # every eighth position of a shard keeps its suffix position

# Words are runs of ASCII letters, digits and any other character above ASCII.
_WORDS = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20
    for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, as numbered words."""

    vocabulary: dict[bytes, int]
    windows: list[tuple]
    items: list[list]  # ids of the items that hold each window


def item_phrases(items: list[tuple], window: int = WINDOW) -> Phrases:
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple, set] = {}
    for item, text in items:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in split_words(text)]
        for i in range(max(1, len(words) - window + 1)):
            if words:
                found.setdefault(tuple(words[i:i + window]), set()).update(
                    () if item is None else (item,)
                )
    return Phrases(vocabulary, list(found), [sorted(x) for x in found.values()])


class WaveletMatrix:
    """Symbols stored bit by bit, highest first, with running counts of ones."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(symbols) - int(counts[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        start = np.zeros_like(end)
        for bit, counts, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + counts[start], start - counts[start])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - start

    def at(self, position: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(position)
        for bit, counts, zeros in self.levels:
            one = counts[position + 1] > counts[position]
            symbol |= one.astype(symbol.dtype) << bit
            position = np.where(one, zeros + counts[position], position - counts[position])
        return symbol


class FMIndex:
    """Backward search over a sequence of symbols; 0 separates and never matches."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        breaks = symbols == 0
        # Separators sort by position, so no comparison runs past one.
        rank = np.where(breaks, np.cumsum(breaks) - 1, int(breaks.sum()) + symbols)
        width = 1
        while True:
            following = np.concatenate([rank[width:] + 1, np.zeros(min(width, n), np.int64)])[:n]
            values, rank = np.unique(rank * (int(rank.max()) + n + 2) + following,
                                     return_inverse=True)
            if len(values) == n:
                break
            width *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        last = symbols[suffixes - 1]  # position -1 is the final separator
        largest = int(symbols.max())
        self.matrix = WaveletMatrix(last, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.largest = largest
        # A position after a separator is sampled too: steps back end there.
        self.sampled = (suffixes % SAMPLE == 0) | (last == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = suffixes[self.sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of suffixes that start with each pattern, as ranges."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.sampled))
        known = (patterns <= self.largest).all(axis=1)
        high[~known] = 0
        patterns = np.where(known[:, None], patterns, 0)
        for column in patterns.T[::-1]:
            low = self.first[column] + self.matrix.rank(column, low)
            high = self.first[column] + self.matrix.rank(column, high)
        return low, np.where(known, np.maximum(high, low), low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back to a sampled one, then add the steps."""
        found, steps = np.empty(len(rows), np.int64), 0
        open_rows = np.arange(len(rows))
        while len(open_rows):
            done = self.sampled[rows]
            found[open_rows[done]] = self.samples[self.sample_rank[rows[done]]] + steps
            rows, open_rows = rows[~done], open_rows[~done]
            symbol = self.matrix.at(rows)
            rows = self.first[symbol] + self.matrix.rank(symbol, rows)
            steps += 1
        return found


def find_phrases(texts: list, phrases: Phrases) -> list[tuple[int, list, list]]:
    """Per text: number of words, merged spans ``[from, to)`` of words, item ids."""
    get = phrases.vocabulary.get
    parts, sizes = [], []
    for text in texts:
        words = split_words(text)
        sizes.append(len(words))
        parts += [np.fromiter(map(get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
    out: list[tuple] = [(n, [], []) for n in sizes]
    if not texts or not phrases.windows:
        return out
    codes = np.concatenate(parts)
    # An occurrence has benchmark words only, so shorter runs of them cannot
    # hold one and stay out of the index.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], codes != 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long_enough = ends - starts >= min(map(len, phrases.windows))
    starts, ends = starts[long_enough], ends[long_enough]
    if not len(starts):
        return out
    # Each run is kept with the separator behind it.
    lengths = ends - starts + 1
    places = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    places += np.arange(len(places))
    index = FMIndex(codes[places])

    by_length: dict[int, list[int]] = {}
    for number, window in enumerate(phrases.windows):
        by_length.setdefault(len(window), []).append(number)
    firsts = np.concatenate([[0], np.cumsum(np.array(sizes) + 1)])
    spans: dict[int, list] = {}
    for length, numbers in by_length.items():
        low, high = index.search(np.array([phrases.windows[n] for n in numbers], np.int64))
        count = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        at = places[index.locate(rows + np.arange(len(rows)))]
        doc = np.searchsorted(firsts, at, side="right") - 1
        for d, a, n in zip(doc.tolist(), (at - firsts[doc]).tolist(),
                           np.repeat(numbers, count).tolist()):
            spans.setdefault(d, []).append((a, a + length, n))
    for d, found in spans.items():
        found.sort()
        merged: list[list[int]] = []
        for a, b, _ in found:
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        items = {i for *_, n in found for i in phrases.items[n]}
        out[d] = (sizes[d], merged, sorted(items))
    return out


def cut_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, last = [], 0
    for a, b in spans:
        kept.append(text[last:words[a][0]])
        last = words[b - 1][1]
    return "".join([*kept, text[last:]])


def merge_spans(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id",
                    item_text: str = "text", text: str = "text", keep_text: bool = False,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``spans`` (merged ``[from, to)`` word ranges covered by a
    ten-word window of any item, or by a whole shorter item) and ``item_ids``
    (distinct items found, ascending). ``text`` goes, unless ``keep_text``.

    The benchmark is searched in blocks of bounded size, each broadcast for one
    pass over the documents, which are never shuffled. Null texts have no
    words; null and empty items match nothing; items without an id are found
    as spans but not listed. Equal items are listed each.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "spans", "item_ids")
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    id_type = benchmark.schema[item_id].dataType
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("item_ids", T.ArrayType(id_type)),
    ]
    base = list(docs.schema.fields)
    found = docs
    for block in range(blocks):
        rows = benchmark.where(
            F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block
        ).select(item_id, item_text).collect()  # at most about block_bytes
        phrases = spark.sparkContext.broadcast(vars(item_phrases([tuple(r) for r in rows])))
        last = block == blocks - 1
        kept = [f for f in base if f.name != text or keep_text or not last]
        found = found.mapInArrow(
            _searcher(phrases, text, [f.name for f in kept], pa.list_(arrow_type(id_type)),
                      first=block == 0),
            T.StructType(kept + fields),
        )
    return found


def _searcher(phrases, text: str, kept: list[str], item_type: pa.DataType, first: bool):
    names = [*kept, "n_words", "spans", "item_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Phrases(**phrases.value)
        for batch in batches:
            rows = find_phrases(batch.column(text).to_pylist(), wanted)
            if not first:
                old = zip(batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist())
                rows = [(n, merge_spans(s + s0), sorted({*i, *i0}))
                        for (n, s, i), (s0, i0) in zip(rows, old)]
            n_words, spans, items = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept),
                pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                pa.array(items, item_type),
            ], names=names)

    return run


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **kinds) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text."""
    columns = docs.columns
    found = benchmark_leaks(docs, benchmark, text=text, keep_text=True, **kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(text).to_pylist(), batch.column("spans").to_pylist())
            clean = pa.array([cut_words(t, s) if s else t for t, s in pairs], pa.string())
            yield pa.RecordBatch.from_arrays(
                [clean if c == text else batch.column(c) for c in columns], names=columns
            )

    return found.mapInArrow(run, docs.schema)
