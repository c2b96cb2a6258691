"""Public tokenizer vocabularies as plain data that tasks turn into encoders."""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark import cloudpickle
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How the byte-level vocabulary splits text before merging.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The splitting pattern backtracks through white space one character at a time
# and runs out of stack on very long runs; texts with such runs take another way.
BLANK_RUN = 10_000


def byte_vocabulary(path: str | None = None) -> dict:
    """A byte-level vocabulary: the ``.tiktoken`` rank file ``path`` (base-64
    token and id per line) and the tokenizers file of the same name beside it.

    The default is ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        full = file.read()
    added = {t["content"]: t["id"] for t in json.loads(full)["added_tokens"]}
    return {"ranks": ranks, "added": added, "full": full}


def byte_encoder(vocabulary: dict, markers: bool) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    With ``markers`` the added tokens are one token wherever a text contains
    them, otherwise their strings are plain text.
    """
    fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=vocabulary["ranks"],
                             special_tokens=vocabulary["added"] if markers else {})
    blanks = re.compile(r"\s{%d}" % BLANK_RUN)
    slow = []  # built when first needed

    def encode(text: str) -> np.ndarray:
        if len(text) >= BLANK_RUN and blanks.search(text):
            if not slow:
                slow.append(Tokenizer.from_str(vocabulary["full"]))
                slow[0].encode_special_tokens = not markers
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, np.uint32)
        ids = fast.encode(text, allowed_special="all") if markers else fast.encode_ordinary(text)
        return np.array(ids, np.uint32)

    return encode


def token_bytes(vocabulary: dict) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary."""
    known = {i: t for t, i in vocabulary["ranks"].items()}
    known |= {i: t.encode() for t, i in vocabulary["added"].items()}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentencepiece model; its word mark is a space."""
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]
