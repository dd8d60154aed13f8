"""Ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from tallystream.llm import bytepair
from tests.llm.corpus import documents, odd_texts, prose

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bytepair.RANKS)
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="needs TOKENIZER_DIR")


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(12)
    texts = odd_texts(rng) + ["ab" * 700, "é" * 150, "\x00\x01", "  \n\n x  ", "don't we'll <|endoftext|>", "7" * 500]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(30)]
    docs = documents(spark, texts).selectExpr("*", "1 AS n_tokens")
    rows = bytepair.digest_tokens(docs, RANKS).collect()
    ranks = bytepair.BytePairs(RANKS).ranks
    library = tiktoken.Encoding("own", pat_str=bytepair.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert bytepair.digest_tokens(docs.filter("false"), RANKS).count() == 0
