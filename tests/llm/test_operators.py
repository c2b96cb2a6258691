"""Corpus operators on small invented texts, with nulls, empty, long and repeated rows."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from urbanscope.llm import hidden_markov
from urbanscope.llm.common import staged
from urbanscope.llm.compression_rules import compression_verdicts
from urbanscope.llm.decontamination import benchmark_leaks, split_words
from urbanscope.llm.hidden_markov import Chain, expected_counts, forward, likelihoods
from urbanscope.llm.line_dedup import kept_lines
from urbanscope.llm.near_duplicates import near_duplicates
from urbanscope.llm.packing import pack_lengths, pack_pieces, token_pieces
from urbanscope.llm.repeated_passages import without_repeated_passages
from urbanscope.llm.sharding import balanced_shards
from urbanscope.llm.toxicity import fit_toxicity, toxicity_scores

SCHEMA = "doc_id long, text string, score string, n_chars long"


def invented_rows() -> list[tuple]:
    """Random words made up for the tests; some rows copy or nearly copy others."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(600)]

    def line(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    texts = ["\n".join(line(rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    near = texts[5].split(" ")
    near[len(near) // 2] = "changed"
    texts += [texts[3], texts[3], " ".join(near), "\n".join([texts[7], texts[8]]), line(6000)]
    texts += [None, "", " \n ", "One", "ÄÖ é x 漢字"]
    rows = [(i, t, "clash", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[2]]


@pytest.fixture(scope="module")
def rows():
    return invented_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return staged(spark.createDataFrame(rows, SCHEMA), "test-documents")


def test_shards_are_contiguous_and_balanced(docs, rows):
    found = balanced_shards(docs, "n_chars", 4).collect()
    assert len(found) == len(rows)
    sizes = [sum(r["n_chars"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r[3] for r in rows)
    for s in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_compression_verdicts(spark):
    rng = random.Random(2)
    prose = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 8))) for _ in range(400))
    noise = " ".join("".join(chr(rng.randint(33, 126)) for _ in range(90)) for _ in range(60))
    texts = [prose, "again and again " * 200, noise, None, "few words"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in compression_verdicts(frame).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_encoded_data_inside_long_texts(spark):
    rng = random.Random(3)
    prose = " ".join("".join(rng.choices("etaoinshr", k=rng.randint(1, 8))) for _ in range(2500))
    encoded = base64.encodebytes(rng.randbytes(4096)).decode()  # made up for the test
    texts = [prose, prose[:4096] + encoded[:4096] + prose, prose[:6144] + encoded[:4096] + prose,
             prose + encoded[:3900]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in compression_verdicts(frame).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}


def test_lengths_fill_bins():
    lengths = np.array([2048, 1000, 1048, 700, 700, 648, 1, 2047])
    bins, offsets = pack_lengths(lengths, 2048)
    assert len(set(bins.tolist())) == 4
    for b in set(bins.tolist()):
        inside = sorted(zip(offsets[bins == b], lengths[bins == b]))
        assert [o for o, _ in inside] == list(np.cumsum([0] + [n for _, n in inside])[:-1])


def test_pieces_hold_the_tokens(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack_pieces(token_pieces(docs.dropDuplicates(["doc_id"]))).collect()
    for doc_id, text, *_ in rows[-12:-1]:
        pieces = sorted((r["piece"], bytes(r["ids"])) for r in found if r["doc_id"] == doc_id)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()


def test_markers_in_texts_are_one_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["end <|endoftext|> start", "a  <|endoftext|><|endoftext|>\n\n b", "<|endoftext|", "<|endoftext|>"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_pieces(frame).collect():
        ids = tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids + [0]


def test_very_long_runs_of_blanks(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_100_000, "a" + "\n" * 20_000 + "b <|endoftext|>", "a" + " " * 9_999 + "b"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_pieces(frame).collect()
    for doc_id, text in enumerate(texts):
        pieces = sorted((r["piece"], bytes(r["ids"])) for r in found if r["doc_id"] == doc_id)
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert b"".join(p for _, p in pieces) == np.array(ids, "<u4").tobytes()


def test_benchmark_words_are_found(spark, docs, rows):
    items = [(1, " ".join(rows[4][1].split()[:14])), (2, "One"), (3, None), (None, rows[9][1]), (4, "")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (16_000_000, 60):  # one pass, and several
        found = benchmark_leaks(docs, bench, block_bytes=block).collect()
        for r in found:
            words = split_words(rows[r["doc_id"]][1])
            hit = set()
            for _, text in items:
                item = split_words(text)
                for k in range(max(1, len(item) - 9)) if item else ():
                    part = item[k:k + 10]
                    hit |= {i + j for i in range(len(words) - len(part) + 1)
                            if words[i:i + len(part)] == part for j in range(len(part))}
            assert hit == {i for a, b in r["spans"] for i in range(a, b)}
            assert r["n_words"] == len(words)


def test_near_duplicates_share_a_class(docs):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert found[60]["class_id"] == found[61]["class_id"] == found[3]["class_id"] == 3
    assert found[2]["n_copies"] == 2 and found[2]["n_links"] == 0
    assert found[65]["class_id"] == found[66]["class_id"] == 65  # null and empty


def test_pairs_at_the_threshold_are_linked(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(2000):  # pairs of random words made up for the test
        words = [f"{rng.getrandbits(40):x}" for _ in range(104)]
        texts += [" ".join(words[:94]), " ".join(words[10:])]
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    assert all(5 * len(a & b) == 4 * len(a | b) for a, b in zip(runs[::2], runs[1::2]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(frame).collect()}
    missed = [i for i in found if found[i] != (i - i % 2, 1)]
    assert len(found) == len(texts) and len(missed) <= 2  # one pair


def test_repeated_lines_go(spark):
    long = " ".join(f"w{i}" for i in range(300))
    texts = ["a b c d e\nonly here", "x\na b c d e\n\nb a c d e", "a b c d e f", long,
             long + " more", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in kept_lines(frame).collect()}
    assert kept == {0: [0, 1], 1: [0], 2: [], 3: [0], 4: []}


def test_near_copies_of_lines_match_brute_force(spark):
    rng = random.Random(4)
    lines = []
    for _ in range(900):  # changed copies of earlier lines, made up for the test
        words = rng.choice(lines).split() if lines and rng.random() < 0.6 else [
            f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(rng.choice((3, 9, 25, 170)))
        ]
        changed = [w if rng.random() < 0.93 else f"w{rng.randrange(300)}" for w in words]
        lines.append(" ".join(changed))
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in kept_lines(frame).collect()}
    sets = [set(line.split()) for line in lines]
    for i, a in enumerate(sets):
        repeats = any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i])
        assert kept[i] == ([] if repeats else [0])


def test_repeated_passages_go(docs, rows):
    seen, expected = {}, {}
    for doc_id, text, *_ in rows[:-1]:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k:k + 50], doc_id) < doc_id:
                gone[k:k + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc_id] = (sum(gone), hashlib.sha256(left).hexdigest())
    found = without_repeated_passages(docs).collect()
    assert len(found) == len(rows)
    assert all(expected[r["doc_id"]] == (r["n_removed"], r["kept_sha256"]) for r in found)


def test_likelihoods_sum_word_shares(docs, rows):
    found = likelihoods(docs.select("doc_id", "text"), docs.select("doc_id", "text")).collect()
    tokens = [(t or "").encode().lower().split() + [b"\n"] for _, t, *_ in rows]
    counts: dict = {}
    for text in tokens:
        for w in text:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in found:
        text = tokens[r["doc_id"]]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert r["base_score"] == pytest.approx(base) and r["n_known"] == len(text)
        assert r["score"] < 0


def test_forward_scores_sum_over_all_state_paths():
    rng = np.random.default_rng(1)
    chain = Chain(rng.dirichlet([1, 1, 1]), rng.dirichlet([1, 1, 1], 3), rng.dirichlet([1] * 4, 3))
    sizes, symbols = np.array([1, 4, 2, 5]), rng.integers(0, 4, 12)
    logs = forward(chain, symbols, sizes)[0]
    starts = moves = 0.0
    emissions = np.zeros((4, 3))
    for log, text in zip(logs, np.split(symbols, np.cumsum(sizes)[:-1])):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = chain.start[path[0]] * np.prod([chain.move[a, b] for a, b in itertools.pairwise(path)])
            paths[path] = p * np.prod([chain.emit[state, word] for state, word in zip(path, text)])
        total = sum(paths.values())
        assert log == pytest.approx(np.log(total))
        for path, p in paths.items():
            starts += np.eye(3)[path[0]] * p / total
            moves += sum((np.outer(np.eye(3)[a], np.eye(3)[b]) for a, b in itertools.pairwise(path)), np.zeros((3, 3))) * p / total
            np.add.at(emissions, (text, list(path)), p / total)
    counts = expected_counts(chain, symbols, sizes)
    assert np.allclose(counts[0], starts) and np.allclose(counts[1:4], moves) and np.allclose(counts[4:], emissions)


def test_few_words_reach_the_driver(spark, monkeypatch):
    counts = spark.range(1, 3001).selectExpr("id AS word", "CAST(id % 7 AS INT) AS ending", "id DIV 10 + 1 AS n")
    whole = hidden_markov.read_lexicon(counts)
    monkeypatch.setattr(hidden_markov, "COMMON", 500)
    part = hidden_markov.read_lexicon(counts)
    assert len(whole.hashes) == 3000 and 250 < len(part.hashes) <= 500
    assert part.hashes.min() > 2000 and (part.tokens, part.distinct) == (whole.tokens, whole.distinct)


def test_toxicity_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = {r["doc_id"]: r["toxic"] for r in labels.collect() if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0}
    model = fit_toxicity(docs, labels.where(~labels.doc_id.isin(list(held))))
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, t in held.items()]
    assert np.mean(right) > 0.95


def test_repeated_lines_go_without_distinct_ids(spark):
    texts = [(None, "a b c d e\nonly here"), (None, "a b c d e\nand there"), (7, "x y z"), (7, "x y z\nw")]
    frame = staged(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), "test-lines")
    found = corpus_pipeline.drop_repeated_lines(spark, frame, "")
    assert sorted(r["text"] for r in found.collect()) == [
        "a b c d e\nonly here", "and there", "w", "x y z"
    ]


def test_pipeline_stages(spark, docs, tmp_path):
    spark.createDataFrame([(i, int(i == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such words")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    for name, rows in (("all", docs), ("none", docs.limit(0))):
        rows = staged(rows, "test-stage")
        for _, stage in corpus_pipeline.STAGES:
            before = rows
            rows = staged(stage(spark, rows, str(tmp_path)), "test-stage")
            if stage is not corpus_pipeline.STAGES[-1][1]:
                assert rows.columns == before.columns
        assert (rows.count() > 0) == (name == "all")
