"""Text scores against a plain model with dictionaries, and the trie against plain search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import textscores
from tallystream.llm.ngramtrie import STEPS, EliasFano, Level
from tests.llm.corpus import SCHEMA, documents, odd_texts, prose, write_documents

TWO, THREE = textscores.PRIORS


def tokens_of(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "\n"]


def expected(texts: list, learn: list[bool]) -> list[tuple]:
    grams = [Counter(), Counter(), Counter()]
    for text, used in zip(texts, learn, strict=True):
        if used:
            tokens = tokens_of(text)
            led = ["\n", *tokens]
            grams[0].update(tokens)
            grams[1].update(zip(led, tokens))
            grams[2].update(zip(led, tokens, tokens[1:]))
    total, known = sum(grams[0].values()), len(grams[0])
    rows = []
    for text in texts:
        led, base, score = ["\n", *tokens_of(text)], 0.0, 0.0
        for i in range(1, len(led)):
            p = (grams[0][led[i]] + 0.1) / (total + 0.1 * (known + 1))
            base += math.log10(p)
            context = grams[0][led[i - 1]]
            if context:
                p = (grams[1][led[i - 1], led[i]] + TWO * p) / (context + TWO)
            context = grams[1][led[i - 2], led[i - 1]] if i > 1 else 0
            if context >= 2:
                p = (grams[2][led[i - 2], led[i - 1], led[i]] + THREE * p) / (context + THREE)
            score += math.log10(p)
        rows.append((len(led) - 1, sum(t in grams[0] for t in led[1:]), total, base, score))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_scores_match_plain_counting(spark, tmp_path, monkeypatch, small):
    if small:  # many blocks and parts, and contexts dealt over several parts
        monkeypatch.setattr(textscores, "BLOCK_CHARS", 3000)
        monkeypatch.setattr(textscores, "PART_TOKENS", 2000)
        monkeypatch.setattr(textscores, "HOT_CONTEXT", 20)
    rng = random.Random(3)
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += texts[20:40] + ["the end " * 300, "\x1c a\x85b \x00 c", "A a É é"]
    rows = textscores.run_text_scores(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    learn = [crc32(str(i).encode()) % 10 != 0 for i in range(len(texts))]
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        n, known, total, base, score = expected_rows(texts, learn)[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (not learn[r["doc_id"]], n, known, total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert abs(r["score"] - score) <= n / STEPS


_KNOWN: dict = {}


def expected_rows(texts, learn):
    key = tuple(texts)
    if key not in _KNOWN:
        _KNOWN[key] = expected(texts, learn)
    return _KNOWN[key]


def test_held_out_copies_of_passages_score_above_single_words(spark):
    rng = random.Random(8)
    passage = prose(rng, 100)
    texts = [prose(rng, 50) + passage for _ in range(20)]
    scored = textscores.score_texts(documents(spark, texts), F.col("doc_id") > 0).filter("held_out").first()
    assert scored["score"] > scored["base_score"] + 30


def test_odd_rows_and_tables(spark):
    rows = [(None, "a b", None, None, None), (1, "a b", "en", "s", 1), (1, "a b", "en", "s", 1), (2, None, "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS block", "'y' AS learn", "1 AS part")
    scored = textscores.score_texts(docs, F.col("doc_id") == 1).collect()
    assert sorted((r["doc_id"] or 0, r["held_out"], r["n_tokens"], r["n_known"]) for r in scored) == [
        (0, True, 3, 3), (1, False, 3, 3), (1, False, 3, 3), (2, True, 1, 1)
    ]
    nothing = textscores.score_texts(docs, F.lit(False)).collect()
    assert len(nothing) == 4 and all(r["n_known"] == 0 and r["score"] == 0 for r in nothing)
    assert textscores.score_texts(docs.filter("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("bound,size", [(1, 5), (10, 40), (1 << 40, 3000), ((1 << 64) - 1, 500)])
def test_coded_sequences(bound, size):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, bound, size, np.uint64, endpoint=True))
    coded = EliasFano(values)
    assert (coded.get(np.arange(size)) == values).all()
    asked = np.concatenate([values, rng.integers(0, bound, size, np.uint64, endpoint=True), np.array([0, bound], np.uint64)])
    assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_words_are_found_after_their_context_only():
    rng = random.Random(2)
    pairs = sorted({(rng.randrange(200), rng.randrange(50)) for _ in range(2000)})
    contexts, words = (np.array(x, np.uint64) for x in zip(*pairs, strict=True))
    level = Level(contexts, words, np.ones(len(pairs), np.int64), np.full(len(pairs), 9), 5.0)
    asked = [(a, b) for a in range(210) for b in range(52)]
    found = level.find(*(np.array(x, np.uint64) for x in zip(*asked, strict=True)))
    place = {pair: i for i, pair in enumerate(pairs)}
    assert found.tolist() == [place.get(pair, -1) for pair in asked]


def test_ascending_numbers_are_packed_as_steps():
    rng = np.random.default_rng(4)
    hashes = np.sort(rng.integers(0, (1 << 64) - 1, 100_000, np.uint64, endpoint=True))
    packed = textscores._pack(hashes)
    assert len(packed) < 7 * len(hashes)
    assert (textscores._unpack(packed, np.uint64) == hashes).all()
    for values in ([], [5], [-3, -3, 9], [7, 2, 900]):
        assert textscores._unpack(textscores._pack(np.array(values, np.int64))).tolist() == values
