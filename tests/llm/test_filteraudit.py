"""Counts of every filter order against applying the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tallystream.llm import filteraudit
from tests.llm.corpus import SCHEMA, documents, odd_texts, prose, write_documents

LABELS = "doc_id long, quality int, toxic int"


def failures(rows: list[tuple]) -> list[set]:
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in rows),
        }
        found.append({f for f, failed in fails.items() if failed})
    return found


def expected(rows: list[tuple], good: set, toxic: set) -> dict:
    fails, result = failures(rows), {}
    orders = ["".join(o) for o in permutations("ABCDE")]
    for part in {s or "" for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, fails, strict=True) if (s or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                failing = [d for d in mine if f in d[1]]
                result[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in mine),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
        for order in orders:
            for step, f in enumerate(order, 1):
                result[part, order, step].append(shapley[f])
    return result


def check(found, rows, good, toxic):
    want = expected(rows, good, toxic)
    got = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in filteraudit.COUNTS] for r in found.collect()}
    assert got == want


def test_every_order_matches_filtering_step_by_step(spark, tmp_path):
    rng = random.Random(5)
    texts = odd_texts(rng) + [prose(rng, rng.choice([50, 199, 200, 201, 400])) for _ in range(40)]
    texts += [rng.choice(texts) for _ in range(40)] + ["a b " * 150, "Ab " * 250, "ÀÉ x" * 300]
    folder = write_documents(documents(spark, texts), tmp_path)
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)]
    spark.createDataFrame(marks, LABELS).write.parquet(f"{folder}/labels.parquet")
    good, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    check(filteraudit.run_filter_audit(spark, folder), [(i, t, "site") for i, t in enumerate(texts)], good, toxic)


def test_odd_rows_and_tables(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a", ""), (None, "b", "s"), (None, "b", "t"), (3, None, "s"), (4, "", "t"), (0, "a", "t")]
    docs = spark.createDataFrame([(i, t, "en", s, 1) for i, t, s in rows], SCHEMA).selectExpr("*", "1 AS mask", "2 AS part", "3 AS good")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1), (9, 1, 1)], LABELS).selectExpr("*", "4 AS mask")
    check(filteraudit.audit(docs, labels), rows, {1}, {1})
    assert filteraudit.audit(docs.filter("false"), labels).count() == 0
    assert filteraudit.audit(docs, labels.filter("false")).agg({"good_lost": "sum"}).first()[0] == 0
