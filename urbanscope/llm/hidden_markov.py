"""A hidden Markov language model over all words of a corpus.

Latent states emit word classes: each frequent word is a class of its own, the
others share classes by their ending. A word within a class has its smoothed
share of the counts there, so every text has a proper probability, however
large the vocabulary. Baum-Welch counts are summed across partitions: short first
rounds over parts of the corpus leave the random start behind, and a last round
over all of it makes the model. The scaled forward recursion then gives the
exact likelihood of whole texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from urbanscope.llm.common import map_text, portions, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATES = 8
OWN_CLASSES = 4096  # frequent words that are classes of their own
ENDINGS = 512  # classes of all other words
COMMON = 200_000  # at most so many words' counts are held by every task; others are joined
PARTS = (1, 1, 2, 16)  # sixteenths of the corpus in each Baum-Welch round
END = b"\n"  # never a word
_LOWER = bytes(c + 32 if 0x41 <= c <= 0x5A else c for c in range(256))


class Words:
    """The tokens of some texts: distinct words, and their numbers text by text."""

    def __init__(self, texts: list):
        seen = {END: 0}
        codes, self.sizes = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = (text or "").encode().translate(_LOWER).split()
            codes += [seen.setdefault(w, len(seen)) for w in words]
            codes.append(0)
            self.sizes[i] = len(words) + 1
        self.codes = np.array(codes, np.int64)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, seen), np.uint64, len(seen)).view(np.int64)
        self.endings = np.fromiter((crc32(w[-3:]) % ENDINGS for w in seen), np.int64, len(seen))


@dataclass
class Lexicon:
    """Counts of the commonest words and totals of the ending classes."""

    hashes: np.ndarray  # of the common words, ascending
    counts: np.ndarray
    own: np.ndarray  # class of its own, or -1
    class_log: np.ndarray  # log10 of the smoothed total of each ending class
    tokens: int
    distinct: int

    def classes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Per distinct word its count (-1: not common) and its class."""
        at = np.minimum(np.searchsorted(self.hashes, words.hashes), max(0, len(self.hashes) - 1))
        if not len(self.hashes):
            return np.full(len(words.hashes), -1), OWN_CLASSES + words.endings
        common = self.hashes[at] == words.hashes
        own = np.where(common, self.own[at], -1)
        return np.where(common, self.counts[at], -1), np.where(own >= 0, own, OWN_CLASSES + words.endings)


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word`` (a 64-bit hash), ``ending`` and count ``n`` of every token; each text has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in portions(batch.column(0).to_pylist(), 16_000_000):
                words = Words(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.hashes), pa.array(words.endings.astype(np.int32)),
                     pa.array(np.bincount(words.codes, minlength=len(words.hashes)))],
                    names=["word", "ending", "n"],
                )

    return docs.select(text).mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(
        F.first("ending").alias("ending"), F.sum("n").alias("n")
    )


def read_lexicon(counts: DataFrame) -> Lexicon:
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    # Counts within a few percent of each other are common together or not at all.
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
    common = sizes["size"][sizes["count"].cumsum() <= COMMON]
    top = counts.where(size >= (int(common.iloc[-1]) if len(common) else 1 << 20)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    own = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), -1)
    sums = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    rows, words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    rows[sums["ending"]], words[sums["ending"]] = sums["n"], sums["v"]
    alone = top[own >= 0]
    np.subtract.at(rows, alone["ending"].to_numpy(int), alone["n"].to_numpy(float))
    np.subtract.at(words, alone["ending"].to_numpy(int), 1.0)
    order = np.argsort(top["word"].to_numpy(np.int64))
    return Lexicon(
        top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], own[order],
        np.log10(rows + 0.5 * (words + 1)), int(total["n"] or 0), int(total["v"]),
    )


@dataclass
class Chain:
    """Initial, transition and emission (state by class) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def forward(chain: Chain, symbols: np.ndarray, sizes: np.ndarray, keep: bool = False) -> tuple:
    """Natural log likelihood per sequence; with ``keep`` the scaled variables too.

    All sequences advance together, longest first, so a step costs one small
    matrix product whatever their number.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    emit = np.ascontiguousarray(chain.emit.T)
    logs, state = np.zeros(len(sizes)), None
    states = np.empty((len(symbols), len(chain.start))) if keep else None
    scales = np.empty(len(symbols)) if keep else None
    for t, n in enumerate(active):
        at = first[:n] + t
        state = (state[:n] @ chain.move if t else chain.start) * emit[symbols[at]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        logs[:n] += np.log(scale)
        if keep:
            states[at], scales[at] = state, scale
    out = np.empty(len(sizes))
    out[order] = logs
    return out, states, scales, first, active


def expected_counts(chain: Chain, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions, as rows of one array (state last)."""
    k, classes = chain.emit.shape
    out = np.zeros((1 + k + classes, k))
    _, states, scales, first, active = forward(chain, symbols, sizes, keep=True)
    emit = np.ascontiguousarray(chain.emit.T)
    behind = np.ones((len(sizes), k))
    for t in range(len(active) - 1, -1, -1):
        at = first[:active[t]] + t
        if t + 1 < len(active):
            n = active[t + 1]
            later = first[:n] + t + 1
            ahead = emit[symbols[later]] * behind[:n] / scales[later][:, None]
            out[1:1 + k] += chain.move * (states[at[:n]].T @ ahead)
            behind[:n] = ahead @ chain.move.T
        states[at] *= behind[:len(at)]  # now the posterior of each state
    out[0] = states[first].sum(axis=0)
    for state in range(k):
        out[1 + k:, state] = np.bincount(symbols, states[:, state], classes)
    return out


def fit_chain(docs: DataFrame, text: str, order: str, lexicon: Lexicon) -> Chain:
    """Baum-Welch over ``docs``; the hash of ``order`` deals rows to the first rounds.

    The counts of those rounds add up, and those of the last one, over all rows,
    replace them.
    """
    classes = OWN_CLASSES + ENDINGS
    rng = np.random.default_rng(3)
    chain = Chain(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES),
                  rng.dirichlet(np.full(classes, 5.0), STATES))
    total = np.zeros((1 + STATES + classes, STATES))
    share = F.pmod(F.xxhash64(order), F.lit(PARTS[-1]))
    known, low = docs.sparkSession.sparkContext.broadcast(vars(lexicon)), 0
    for size in PARTS:
        if size == PARTS[-1]:
            part, total = docs.select(text), np.zeros_like(total)
        else:
            part = docs.where((share >= low) & (share < low + size)).select(text)
        low += size
        rows = part.mapInArrow(_counter(known, vars(chain)), "part int, counts binary")
        summed = rows.groupBy("part").applyInPandas(_add, "part int, counts binary").collect()
        for r in summed:  # one row per state
            total[:, r["part"]] += np.frombuffer(r["counts"])
        smooth = total + 0.1
        smooth[1 + STATES:] = total[1 + STATES:] + 0.01 + 0.5 * total[1 + STATES:].mean(axis=1, keepdims=True) / (
            1 + total[1 + STATES:].sum(axis=1, keepdims=True))
        chain = Chain(smooth[0] / smooth[0].sum(),
                      smooth[1:1 + STATES] / smooth[1:1 + STATES].sum(axis=1, keepdims=True),
                      (smooth[1 + STATES:] / smooth[1 + STATES:].sum(axis=0)).T)
    return chain


def _counter(known, chain: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = Lexicon(**known.value), Chain(**chain)
        total = np.zeros((1 + STATES + model.emit.shape[1], STATES))
        for batch in batches:
            for texts in portions(batch.column(0).to_pylist()):
                words = Words(texts)
                total += expected_counts(model, lexicon.classes(words)[1][words.codes], words.sizes)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(STATES), pa.int32()),
            pa.array([np.ascontiguousarray(c).tobytes() for c in total.T], pa.binary()),
        ], names=["part", "counts"])

    return run


def _add(part: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c) for c in part["counts"])
    return pd.DataFrame({"part": part["part"].iloc[:1], "counts": [total.tobytes()]})


def likelihoods(docs: DataFrame, training: DataFrame, text: str = "text",
                order: str = "doc_id") -> DataFrame:
    """``docs`` with ``text`` replaced by its log10 probability under a model of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed single-word model)
    and ``score`` (hidden Markov model). Null texts count as empty: one end.
    Repeated rows score alike. Without training texts every token is unknown.
    """
    counts = staged(word_counts(training, text), "word-counts")
    lexicon = read_lexicon(counts)
    chain = fit_chain(training, text, order, lexicon)
    known = docs.sparkSession.sparkContext.broadcast((vars(lexicon), vars(chain)))

    def compute():
        words_of, model = Lexicon(**known.value[0]), Chain(**known.value[1])

        def run(texts):
            out = [[] for _ in range(5)]
            for part in portions(texts):
                words = Words(part)
                count, kind = words_of.classes(words)
                logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0.0)
                shared = kind >= OWN_CLASSES
                inner = np.where(shared, logs - words_of.class_log[np.maximum(kind - OWN_CLASSES, 0)], 0.0)
                chain_log = forward(model, kind[words.codes], words.sizes)[0] / np.log(10)
                starts = np.cumsum(words.sizes) - words.sizes
                rare = count[words.codes] < 0
                ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))])
                out[0].append(words.sizes)
                out[1].append(np.add.reduceat((~rare).astype(np.int64), starts))
                out[2].append(np.add.reduceat(logs[words.codes], starts))
                out[3].append(chain_log + np.add.reduceat(inner[words.codes], starts))
                out[4].append(pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(words.hashes[words.codes[rare]])))
            if not texts:
                return [[]] * 5
            return [*(np.concatenate(c) for c in out[:4]), pa.concat_arrays(out[4])]

        return run

    names = ["n_tokens", "_known", "_logs", "_chain", "_rare", "_row"]
    rows = staged(
        map_text(docs.drop(*names).withColumn("_row", F.monotonically_increasing_id()), text, compute,
                 [("n_tokens", "long"), ("_known", "long"), ("_logs", "double"), ("_chain", "double"),
                  ("_rare", "array<bigint>")]), "likelihoods",
    )
    rare = rows.select("_row", F.explode("_rare").alias("word")).join(
        counts.select("word", "n"), "word", "left"
    ).groupBy("_row").agg(
        F.count("n").alias("_found"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("_more"),
    )
    unit = float(np.log10(lexicon.tokens + 0.5 * (lexicon.distinct + 1)))
    more = F.coalesce("_more", F.lit(0.0))
    others = [c for c in rows.columns if c not in names]
    return rows.join(rare, "_row", "left").select(
        *others, "n_tokens", (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") + more - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("_chain") + more).alias("score"),
    )
