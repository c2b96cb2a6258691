"""Token alignment against byte-by-byte alignment of the same tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from urbanscope.llm import token_alignment as alignment
from urbanscope.llm.token_alignment import diagonal_splits, overlaps, token_alignment
from urbanscope.llm.vocabularies import byte_vocabulary, piece_bytes, token_bytes

# Made up for the test: markers, control characters and mark characters in texts.
TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "\n\n  two  lines \t", "é漢字 ÄÖ",
    "a <|endoftext|> b <s> </s> <0x41>", "under▁score is given back as a space", "wide　space ﬁ",
    "x" * 3000, " ".join(map(str, range(3000))), "one", "The one cat",
]


def aligned_byte_by_byte(rows: list[tuple]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes, b_bytes = token_bytes(byte_vocabulary()), piece_bytes(second)
    docs, counts = [], Counter()
    for doc_id, text in rows:
        raw = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        groups, links = [], []
        if text and b"".join(a_bytes[i] for i in a) == raw == b"".join(b_bytes[i] for i in b):
            a_at = [k for k, i in enumerate(a) for _ in a_bytes[i]] + [len(a)]
            b_at = [k for k, i in enumerate(b) for _ in b_bytes[i]] + [len(b)]
            links = [(a[x], b[y]) for x, y in dict.fromkeys(zip(a_at[:-1], b_at[:-1]))]
            start = 0
            for k in range(1, len(raw) + 1):
                if a_at[k] != a_at[k - 1] and b_at[k] != b_at[k - 1]:
                    groups.append("|".join(",".join(str(ids[x]) for x in dict.fromkeys(at[start:k]))
                                           for ids, at in ((a, a_at), (b, b_at))))
                    start = k
        else:
            a = b = []
        docs.append((doc_id, len(a), len(b), groups, links))
        counts.update(set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for doc_id, n_a, n_b, groups, links in docs]


@pytest.mark.parametrize("documents", [alignment.DOCUMENTS, 3])
def test_alignment_equals_the_bytes(spark, monkeypatch, documents):
    monkeypatch.setattr(alignment, "DOCUMENTS", documents)
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (3, "The same id")]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, row int, pairs int")
    found = token_alignment(frame.repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(aligned_byte_by_byte(rows), key=str)


def test_empty_table(spark):
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pieces_of_any_size_give_the_same_overlaps():
    rng = random.Random(4)
    for _ in range(50):
        total = rng.randint(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, total + 1), rng.randint(0, total)), total})) for _ in "ab")
        pairs = list(dict.fromkeys(
            (int(np.searchsorted(a, k)), int(np.searchsorted(b, k))) for k in range(1, total + 1)
        ))
        for work in (1, 2, 5, 1000):
            assert list(zip(*(x.tolist() for x in overlaps(a, b, work)))) == pairs
            i, j = diagonal_splits(a, b, work)
            assert (np.diff(i + j)[:-1] == work).all()
