"""Fingerprints, links and groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from tallystream.llm import simhash
from tests.llm.corpus import SCHEMA, documents, odd_texts, prose, write_documents


def expected_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(values: list[int]) -> list[int]:
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = odd_texts(rng)
    for _ in range(12):
        words = prose(rng, 300).split()
        for _ in range(5):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    texts += [prose(rng, 4) for _ in range(30)]
    rows = simhash.run_simhash_groups(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    values = [expected_fingerprint(t) for t in texts]
    groups = expected_groups(values)
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["fingerprint"], r["component_id"]) == (f"{values[r['doc_id']]:016x}", groups[r["doc_id"]])


def test_chains_and_balls_of_fingerprints(spark):
    rng = random.Random(4)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    ball = [chain[0] ^ (1 << b) for b in range(64)]
    values = chain + ball + [rng.getrandbits(64) for _ in range(50)]
    rng.shuffle(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    marked = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fp long")
    found = marked.join(simhash.group(marked), "fp").select("doc_id", "component_id").collect()
    assert dict(map(tuple, found)) == dict(enumerate(expected_groups(values)))


def test_one_row_stays_for_each_group(spark):
    rng = random.Random(9)
    a, b = prose(rng, 100), prose(rng, 100)
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (8, None), (9, " "), (3, "other words here")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA).selectExpr("*", "0 AS fp", "1 AS key")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in kept.collect()) == [
        (-1, b), (3, a), (3, "other words here"), (8, "")
    ]
    assert kept.count() == 4
    assert simhash.drop_near_duplicates(docs.filter("false")).count() == 0
