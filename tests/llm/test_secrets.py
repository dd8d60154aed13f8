"""Secrets against plain expressions, and the trigrams that rules require.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from tallystream.llm import secrets
from tests.llm.corpus import documents, odd_texts, prose, write_documents

PARTS = [
    'PassWord = "abc-123"', "token:key", "secret:token:abcdefgh", "api_key=x", "APIKEY: 'longer/one=='", "AKIA" + "A1" * 8, "AKIA12",
    "AKIA" * 6, "0123456789abcdef" * 2, "abcdef", "\U0001f600", "paſſword=abcdefgh", "password", "=", " ", "\n", "x",
    "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PUBLIC KEY-----", "xoxb-1234567890-abc",
]


def expected(text):
    plain = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.I | re.A),
        "access": (r"AKIA[A-Z0-9]+", 0, 20, 0),
        "hex": (r"[0-9a-f]+", 0, 24, 0),
    }
    found = []
    for rank, (kind, (pattern, group, least, flags)) in enumerate(plain.items()):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [s for *_, s in sorted(found)]


def test_base_spans_match_plain_expressions(spark, tmp_path):
    rng = random.Random(14)
    texts = odd_texts(rng) + [prose(rng, 5) + "".join(rng.choices(PARTS, k=rng.randint(1, 9))) for _ in range(400)]
    rows = secrets.run_secrets(spark, write_documents(documents(spark, texts), tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r["doc_id"]])
        assert [s for s in r["spans"].split(",") if s.split(":")[0] in secrets.BASE] == want
        assert r["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert r["n_assign"] + r["n_access"] + r["n_hex"] == len(want)
        assert ("private_key" in r["spans"]) == ("RSA PRIVATE" in (texts[r["doc_id"]] or ""))


def test_required_trigrams():
    assert secrets.required_trigrams("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert secrets.required_trigrams("[0-9a-f]{24,}") is None
    assert secrets.required_trigrams("(abc|xyz)+q?def*") == {frozenset({"abc"}), frozenset({"xyz"})}
    assert secrets.required_trigrams("ab(c|d)e") == {frozenset({"abc", "bce"}), frozenset({"abd", "bde"})}


def test_private_keys_are_found_whole():
    body = "\n".join(["MIIEow+/" * 8] * 3 + ["c2hvcnQ="])
    scan = secrets.Scanner({"private_key": secrets.RULES["private_key"]}).scan
    for name in ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        begin, end = f"-----BEGIN {name}-----", f"-----END {name}-----"
        headers = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
        for key in (f"{begin}\n{body}\n{end}", f"{begin}{headers}{body}\n{end}", f"{begin}\n{body}", f"{begin}{headers}{body}",
                    f"{begin}\n{body}".replace("\n", "\\n"), f"{begin}\n{body}\n{end}".replace("\n", "\n> ")):
            for after in ("", "\nThe text goes on here.", "\n-----BEGIN CERTIFICATE-----\nMIIC\n"):
                assert scan([f"See: {key}{after}"]) == [[(5, 0, 5 + len(key))]], (key, after)


def test_web_tokens_are_found_after_a_hyphen_and_in_linear_time():
    scan = secrets.Scanner({"web_token": secrets.RULES["web_token"]}).scan
    token = "eyJhbGciOiJ9.eyJzdWIiOiIx.c2lnbmF0"
    texts = ["x-" + token, "eyJ-" * 300_000, "eyJ-" * 300_000 + token, f"eyJhbGciOiJ9.{token}", f"eyJ.{token} eyJhbGciOiJ9.eyJ.a"]
    assert scan(texts) == [
        [(2, 0, 2 + len(token))], [], [(0, 0, 1_200_000 + len(token))], [(0, 0, 38)],
        [(4, 0, 4 + len(token))],
    ]


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, ["token = abcdefgh", None, "token = abcdefgh"]).selectExpr("*", "1 AS spans", "2 AS kind")
    assert sorted(len(r["spans"]) for r in secrets.find_secrets(docs).collect()) == [0, 1, 1]
    assert secrets.find_secrets(docs.filter("false")).count() == 0
