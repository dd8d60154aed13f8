"""Benchmark hits against a plain Python scan over built documents."""

from __future__ import annotations

import hashlib
import random
import re

from tallystream.llm import decontamination
from tests.llm.corpus import documents, odd_texts, prose, write_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(low)


def expected(text, items):
    w, hit, met = words(text), set(), set()
    for item, body in items:
        b = words(body)
        size = min(10, len(b))
        windows = {tuple(b[i : i + size]) for i in range(len(b) - size + 1)} if b else set()
        for i in range(len(w) - size + 1 if b else 0):
            if tuple(w[i : i + size]) in windows:
                hit.update(range(i, i + size))
                met.add(str(item))
    return len(w), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_plain_scan(spark, tmp_path):
    rng = random.Random(11)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 4, 1, 25])]
    items += [(20, items[0][1]), (21, None), (22, "...")]
    texts = odd_texts(rng)
    for _, body in items[:6]:
        cut = (body or "").split()
        texts.append(prose(rng, 40) + " " + body.upper() + " " + prose(rng, 40))
        texts.append(prose(rng, 15) + " " + " ".join(cut[: len(cut) // 2]) + " " + prose(rng, 5))
    folder = write_documents(documents(spark, texts), tmp_path)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = decontamination.run_decontamination(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == expected(texts[r["doc_id"]], items), r["doc_id"]


def test_removal_keeps_clean_rows_and_bears_empty_tables(spark):
    rng = random.Random(2)
    item = prose(rng, 14)
    docs = documents(spark, [prose(rng, 30), "start " + item, None, None]).selectExpr("*", "1 AS hits", "2 AS key")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(docs, items).collect()) == [0, 2, 3]
    assert decontamination.drop_contaminated(docs, items.filter("false")).count() == 4
    assert decontamination.drop_contaminated(docs.filter("false"), items).columns == docs.columns
