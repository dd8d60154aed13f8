"""Spans of personal data against Python's re on built texts, and revealing words."""

from __future__ import annotations

import hashlib
import random
import re

from tallystream.llm import privacy
from tests.llm.corpus import documents, odd_texts, prose, write_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


#: Addresses and numbers made up for the test.
PARTS = [
    "a.b@c.de", "a.b@c.de.x_y@f-g.com.", "@", "x@y", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "0010.0.0.255", "1.2.3",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (578) 555-6437", "+49 30 1234567-", "+1", "7" * 12, "0" * 12, "5", "\U0001f600é",
    "9" * 900, "a" * 4000, "1.1.1.1@example.org", "+1.2.3.4444444", "--", " ", "\n",
]


def test_base_spans_match_plain_patterns(spark, tmp_path):
    rng = random.Random(8)
    texts = odd_texts(rng) + ["".join(rng.choices([*PARTS, " ", " ", "x"], k=rng.randint(1, 12))) for _ in range(300)]
    rows = privacy.run_private_data(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r["doc_id"]])
        shown = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want)
        assert [x for x in r["spans"].split(",") if x and not x.startswith("term")] == [x for x in shown.split(",") if x], texts[r["doc_id"]]
        assert r["base_sha256"] == hashlib.sha256(shown.encode()).hexdigest()
        assert r["n_card"] == sum(k == "card" for *_, k in want)


def test_a_word_seen_only_beside_an_address_is_masked_and_common_words_stay(spark):
    rng = random.Random(6)
    near = [f"{prose(rng, 6)} Quillfeather writes from qf@made-up.example {prose(rng, 6)}" for _ in range(6)]
    docs = documents(spark, near + [prose(rng, 50) + " writes from" for _ in range(300)] + [None, near[0]]).selectExpr("*", "1 AS spans")
    masked = {r["doc_id"]: r for r in privacy.mask_private(docs).collect()}
    assert len(masked) == 308 and masked[306]["text"] is None
    for i in (*range(6), 307):
        assert "[TERM] writes from [EMAIL]" in masked[i]["text"]
        assert masked[i]["n_chars"] == len(masked[i]["text"]) and masked[i]["spans"] == 1
    assert masked[10]["text"].endswith("writes from")
    assert privacy.mask_private(docs.filter("false")).columns == docs.columns


def plain_mask(text, spans):
    """Overlapping spans become one, named for the first."""
    out, at = [], 0
    for start, _, stop, kind in spans:
        if start >= at:
            out.append(text[at:start] + f"[{kind.upper()}]")
        at = max(at, stop)
    return "".join(out) + text[at:]


def test_very_long_texts_are_found_and_masked_in_linear_time(spark):
    """Texts of over a million characters, full of numbers and addresses made up for the test."""
    rng = random.Random(9)
    parts = ["12", "3456,", "4111 1111 1111 1111;", "1.2.3.4/", "a.b@c.de", "+49 30 123456 x", "é", "\U0001f600 "]
    texts = ["12, 345; " * 120_000, "4111111111111111," * 60_000, " ".join(rng.choices(parts, k=150_000)), "1.2.3.4@a.b", "", None]
    found = {r["doc_id"]: r for r in privacy.find_entities(documents(spark, texts)).select("row.doc_id", "spans").collect()}
    masked = {r["doc_id"]: r["text"] for r in privacy.mask_private(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = expected(text)
        assert [(s["start"], s["rank"], s["stop"]) for s in found[i]["spans"]] == [s[:3] for s in want]
        assert masked[i] == (None if text is None else plain_mask(text, want))


def test_copies_of_documents_change_no_disclosure(spark):
    """Made-up notices, each stored many times; one more notice has copies only."""
    rng = random.Random(7)
    notices = [f"{prose(rng, 6)} Quillfeather writes from qf@made-up.example {prose(rng, 6)}" for _ in range(5)]
    single = f"{prose(rng, 6)} Thistledown writes from td@made-up.example {prose(rng, 6)}"
    others = [prose(rng, 50) + " writes from" for _ in range(300)]
    for copies in (1, 4, 40):
        found = privacy.find_entities(documents(spark, (notices + [single]) * copies + others))
        terms = {(r["value"], r["term"]) for r in privacy.revealing_terms(found).collect()}
        assert ("qf@made-up.example", "quillfeather") in terms
        assert not {term for _, term in terms} & {"thistledown", "writes", "from"}
