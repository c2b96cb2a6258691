"""Quality rules from word counts and zstandard compression bands."""

from __future__ import annotations

import sys

import numpy as np
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from urbanscope.llm.common import map_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
LEVEL = 3
CHUNK = 4096
# Lowest and highest accepted ratio of raw to compressed bytes by text length.
# Short texts compress badly because a frame has fixed costs; long ones gain
# from a longer history. Prose lies well inside each band, encoded or random
# data below it, repeated words, lines or templates above it.
BANDS = (  # (up to this many bytes, lowest, highest)
    (200, 0.0, 2.6),
    (800, 1.1, 2.8),
    (3200, 1.3, 3.0),
    (12800, 1.4, 3.4),
    (float("inf"), 1.5, 4.5),
)
# The same for every chunk of CHUNK bytes of a longer text. Base64 reaches 1.33
# and base32 1.58; translated messages in 20 languages stay above 1.8.
CHUNK_BAND = (1.6, 3.4)

FIELDS = [
    ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
    ("n_repeat_words", "long"), ("base_failed", "boolean"), ("ratio", "double"),
    ("lowest_chunk_ratio", "double"), ("highest_chunk_ratio", "double"), ("kept", "boolean"),
]


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside any window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    window = codes[:n]
    for k in range(1, width):  # ranks stay below n, so the products fit 64 bits
        window = np.unique(window * len(seen) + codes[k:k + n], return_inverse=True)[1]
    found = np.flatnonzero(np.bincount(window)[window] > 1)
    hit = np.zeros(len(words), bool)
    for k in range(width):
        hit[found + k] = True
    return int(hit.sum())


def duplicate_lines(text: bytes) -> int:
    seen: set[bytes] = set()
    found = 0
    for line in text.split(b"\n"):
        if line in seen:
            found += 1
        elif line.strip(SPACES):
            seen.add(line)
    return found


def chunk_starts(size: int) -> list[int]:
    """Where the chunks of a text of ``size`` bytes start.

    Neighbours overlap by half, so a run of CHUNK bytes fills three quarters of
    some chunk wherever it lies. The last chunk ends with the text.
    """
    return [*range(0, size - CHUNK, CHUNK // 2), size - CHUNK] if size >= CHUNK else []


def judge(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    raw = (text or "").encode()
    words = raw.split()  # bytes split at the six ASCII spaces only
    repeated = repeated_words(words)
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    ratio = len(raw) / len(compressor.compress(raw))
    chunks = [
        CHUNK / len(compressor.compress(raw[i:i + CHUNK])) for i in chunk_starts(len(raw))
    ]
    low, high = next((low, high) for most, low, high in BANDS if len(raw) <= most)
    kept = not failed and low <= ratio <= high and all(
        CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in chunks
    )
    return (
        len(words), len(text or "") - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)), duplicate_lines(raw), repeated, failed,
        ratio, min(chunks, default=None), max(chunks, default=None), kept,
    )


def compression_verdicts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by word counts, compression ratios and ``kept``.

    A document fails the basic rules with under 50 words or with over half of
    its words in repeated three-word windows. Of the others, those are kept
    whose ratio of raw to compressed bytes lies in the band for their length,
    over the whole text and over every chunk of 4 KiB. Chunks overlap by half and
    the last one ends with the text, so encoded data is found anywhere in it.

    A null text counts as empty and is not kept; texts under one chunk have
    null chunk ratios. Repeated rows are judged alike.
    """

    def compute():
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        return lambda texts: list(zip(*(judge(t, compressor) for t in texts))) or [[]] * len(FIELDS)

    return map_text(docs, text, compute, FIELDS)
