"""Suffix arrays and removed bytes against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tallystream.llm import suffixes
from tests.llm.corpus import SCHEMA, documents, odd_texts, prose, write_documents


def test_suffix_array_matches_sorting():
    rng = random.Random(18)
    for _ in range(300):
        s = [rng.randrange(rng.choice([1, 2, 5, 250])) for _ in range(rng.randrange(60))]
        found = suffixes.suffix_array(np.array(s, np.int64)).tolist()
        assert found == sorted(range(len(s)), key=lambda i: s[i:])


def expected(texts):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(raw), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def built(rng):
    passage, texts = prose(rng, 60), odd_texts(rng)
    texts += ["ab" * 400, "x" * 101, "x" * 99, "abc" * 60 + "ab" * 60]
    for _ in range(120):
        a = rng.randrange(len(passage) // 2)
        cut = passage[a : a + rng.randrange(90, 300)]
        texts.append(prose(rng, rng.randrange(30)) + cut + prose(rng, rng.randrange(30)) + rng.choice(["", cut]))
    return texts


def test_removed_bytes_match_brute_force(spark, tmp_path):
    texts = built(random.Random(19))
    rows = suffixes.run_repeat_removal(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    want = expected(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == want[r["doc_id"]], r["doc_id"]


def test_hot_keys_are_settled_string_by_string(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(suffixes, "ARRAY_BYTES", 3000)
    texts = built(random.Random(20))
    rows = suffixes.run_repeat_removal(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    want = expected(texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == dict(enumerate(want))


def test_repeated_rows_and_empty_tables(spark):
    text = prose(random.Random(3), 80)
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in [(2, text), (2, text), (None, text), (1, None)]], SCHEMA)
    rows = suffixes.remove_repeats(docs.selectExpr("*", "1 AS kept", "2 AS id")).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, len(text.encode())), (1, 0), (2, 0), (2, 0)]
    assert suffixes.remove_repeats(docs.filter("false")).count() == 0
