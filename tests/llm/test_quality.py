"""Document metrics against a plain Python count, and host verdicts on built hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallystream.llm import quality
from tests.llm.corpus import SCHEMA, documents, odd_texts, prose


def expected(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
        "base_failed": len(words) < 50 or 100 * len(inside) > 50 * len(words),
    }


def test_metrics_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = odd_texts(rng) + [prose(rng, rng.randint(1, 90)) for _ in range(40)]
    rows = quality.measure(documents(spark, texts)).select("row.doc_id", *quality.METRICS, "base_failed").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert {k: row[k] for k in (*quality.METRICS, "base_failed")} == expected(texts[row["doc_id"]])


def test_a_bad_host_loses_its_good_documents_and_a_small_one_does_not(spark):
    rng = random.Random(5)
    rows = []
    for host, good, bad in (("fine", 200, 10), ("farm", 20, 180), ("small", 1, 1), (None, 3, 3)):
        for i in range(good + bad):
            rows.append((len(rows), prose(rng, 80) if i < good else "too short", "en", host, 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = Counter(r["source"] for r in quality.keep_good(docs).collect())
    assert kept == {"fine": 200, "small": 1, None: 3}


def test_columns_named_like_metrics_survive_and_empty_tables_pass(spark):
    rng = random.Random(7)
    docs = documents(spark, [prose(rng, 60), "short"]).selectExpr("*", "'mine' AS n_words", "1 AS kept", "2 AS host")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [(r["n_words"], r["kept"]) for r in kept.collect()] == [("mine", 1)]
    assert quality.keep_good(docs.filter("false")).count() == 0
