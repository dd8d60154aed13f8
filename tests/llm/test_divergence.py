"""Differences between sources against sums over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallystream.llm import divergence
from tests.llm.corpus import SCHEMA, odd_texts, prose


def expected(rows: list[tuple], top: int) -> set:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    result = set()

    def chances(counts, kept):
        n = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // (n + len(kept)) for t in kept}

    def difference(p, q):
        return (p - q) ** 2 // q

    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= 3]
        sources = {s: chances(c, kept) for (g, s), c in uses.items() if g == lang}
        whole = chances(sum((c for (g, _), c in uses.items() if g == lang), Counter()), kept)
        for s, p in sources.items():
            pairs = [(-sum(difference(p[t], q[t]) for t in kept), o.encode(), o) for o, q in sources.items() if o != s]
            terms = [(-difference(p[t], whole[t]), t.encode(), t) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, found_rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(found_rows, 1)}
    return result


def tables(rng: random.Random) -> list[tuple]:
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 300)) for _ in range(80)] + ["the " * 2000] * 4
    rows = [(t, rng.choice(["en", "en", "fr", None]), rng.choice(["a", "a", "b", "ü", "c", None])) for t in texts]
    return rows + [("", "en", "silent"), (None, "xx", "one"), ("rare words", "xx", "two"), ("a", "yy", "alone")]


@pytest.mark.parametrize("small", [False, True])
def test_differences_match_sums_over_terms(spark, monkeypatch, small):
    if small:  # many groups of terms, and counts handed on early
        monkeypatch.setattr(divergence, "GROUP_TERMS", 70)
        monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    rows = tables(random.Random(6))
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, n_chars long")
    found = divergence.divergences(docs.selectExpr("*", "1 AS term", "'x' AS n", "2 AS known"), top=40).collect()
    want = expected(rows, 40)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_no_documents(spark):
    assert divergence.divergences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_counts_do_not_overflow(spark):
    count, total = 3 * 10**14, 10**15 + 7
    found = spark.range(1).select(divergence.chance(divergence.F.lit(count), divergence.F.lit(total))).first()[0]
    assert found == 1 + 10**9 * count // total
