"""Spelling variants: words one edit apart, the rare form led back to the common one.

Two words differ by one inserted, deleted or replaced letter exactly when their
common prefix and suffix together reach the longer length minus one. One of the
two then covers half of the word, so only words that share such a half are laid
side by side, as dense matrices of code points, tile by tile.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanscope.llm.common import shuffle_partitions, staged

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5  # how many times as frequent a form is as its variant
TILE = 64
BLOCK = 8192  # words that share a half compared in one place
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every run of Latin letters in whole texts, as ``doc_id`` and ``word``.

    Only A to Z are lower-cased. Null and empty texts have no words.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text), _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def shared_halves(words: DataFrame) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) under the halves that a near word may share.

    ``short`` is the shorter length of the pair, ``longer`` whether the other
    word is longer by one; ``suffix`` tells the half's side.
    """
    size = F.length("word")
    pairs = F.array(*(
        F.struct(short.alias("short"), F.lit(longer).alias("longer"), F.lit(suffix).alias("suffix"))
        for short, longer in ((size, False), (size, True), (size - 1, True)) for suffix in (False, True)
    ))
    half = F.floor((F.col("short") + F.col("longer").cast("int")) / 2).cast("int")
    return words.select("word", "n", F.inline(pairs)).withColumn(
        "half", F.when(F.col("suffix"), F.right("word", half)).otherwise(F.left("word", half))
    )


def points(words: list[str], width: int, right: bool) -> np.ndarray:
    """Code points of each word, padded with zeros to ``width`` on the other side."""
    raw = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    return np.frombuffer(raw.encode("utf-32-le"), np.uint32).reshape(-1, width)


def tile_pairs(key: np.ndarray, tile: int) -> Iterator[tuple[slice, slice]]:
    """Pairs of tiles of rows, sorted by ``key``, that may hold rows of equal key."""
    for a in range(0, len(key), tile):
        last = key[min(a + tile, len(key)) - 1]
        for b in range(a, len(key), tile):
            if key[b] > last:
                break
            yield slice(a, min(a + tile, len(key))), slice(b, min(b + tile, len(key)))


def single_edits(words: list[str], key: np.ndarray, side: np.ndarray, longer: bool,
                 suffix: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, among rows of equal ``key`` that share no bit of ``side``.

    ``key`` ascends. Pairs that share half a word as prefix count there, not
    again at the suffix.
    """
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    heads, tails = points(words, width, False), points(words, width, True)[:, ::-1]
    left, right = [], []
    for a, b in tile_pairs(key, max(1, min(TILE, math.isqrt((1 << 22) // width)))):
        same = heads[a, None] == heads[None, b]
        prefix = np.where(same.all(axis=2), width, same.argmin(axis=2))
        same = tails[a, None] == tails[None, b]
        common = np.where(same.all(axis=2), width, same.argmin(axis=2))
        near = (prefix + common >= width - 1) & (key[a, None] == key[b]) & (side[a, None] & side[b] == 0)
        if a == b:
            near = np.triu(near, 1)
        if longer:
            near &= sizes[a, None] != sizes[b]
        if suffix:
            near &= prefix < width // 2
        i, j = np.nonzero(near)
        left.append(i + a.start)
        right.append(j + b.start)
    return np.concatenate(left), np.concatenate(right)


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (distinct ``word``, ``n``) with near words: their number
    ``n_near``, and the most frequent one, ``form``, with its ``form_n``.

    A half that very many words share is compared block by block, each pair of
    blocks in a place of its own.
    """
    halves = ["short", "longer", "suffix", "half"]
    filed = shared_halves(words)
    crowded = filed.groupBy(halves).count().where("count > 1").select(
        *halves, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    places = 4 * shuffle_partitions(words.sparkSession)
    dealt = (
        filed.join(crowded, halves).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
        .withColumn("place", F.pmod(F.xxhash64(*halves, "one", "two"), F.lit(places)))
        .select("place", *halves, "one", "two", "own", "word", "n")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, longer, suffix), rows in part.groupby(["short", "longer", "suffix"]):
            rows = rows.sort_values(["half", "one", "two"]).reset_index(drop=True)
            key = rows.groupby(["half", "one", "two"]).ngroup().to_numpy()
            side = np.where(rows["one"] == rows["two"], 0, np.where(rows["own"] == rows["one"], 1, 2))
            a, b = single_edits(rows["word"].tolist(), key, side, bool(longer), bool(suffix))
            best = rows.sort_values(["n", "word"], ascending=[False, True]).index.to_numpy()
            rank = np.argsort(best)
            lowest = np.full(len(rows), len(rows))
            np.minimum.at(lowest, np.append(a, b), rank[np.append(b, a)])
            near = np.bincount(np.append(a, b), minlength=len(rows))
            found = np.flatnonzero(near)
            form = rows.iloc[best[lowest[found]]]
            out.append(pd.DataFrame({
                "word": rows["word"].to_numpy()[found], "n_near": near[found],
                "form": form["word"].to_numpy(), "form_n": form["n"].to_numpy(),
            }))
        return pd.concat(out)

    found = dealt.groupBy("place").applyInPandas(compare, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")
    ).select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form`` and theirs lead to.

    Every round doubles how far a word has come. Each form is at least ``RATIO``
    times as frequent as what leads to it, so chains are short.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.toDF("root", "next")
        step = staged(reached.join(further, "root", "left").select("word", "root", "next"), "roots")
        if step.where(F.col("next").isNotNull()).isEmpty():
            return reached
        reached = step.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """One row per distinct word of ``words``, which holds one row per occurrence.

    Words of fewer than ``min_length`` (2 or more) code points or ``min_count``
    occurrences are left out, null ones too. Returns ``word``, its occurrences
    ``n``, ``n_near`` (words one edit away), ``form`` and ``form_n`` (the most
    frequent of these, ties to the first by code point, if it is at least
    ``RATIO`` times as frequent, else null) and ``root``, the end of the chain of
    forms from the word, or the word itself.
    """
    counts = staged(
        words.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts",
    )
    found = counts.join(near_words(counts), "word", "left")
    common = F.col("form_n") >= RATIO * F.col("n")
    found = staged(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"),
    ), "variants")
    ends = roots(found.where(F.col("form").isNotNull()))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
