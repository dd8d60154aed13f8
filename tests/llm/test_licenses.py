"""Phrases against a plain word scan, and templates against built notices."""

from __future__ import annotations

import random
import re

import pytest

from tallystream.llm import licenses
from tests.llm.corpus import documents, odd_texts, prose


def test_phrases_match_a_plain_scan(spark):
    rng = random.Random(15)
    notices = ["GNU General  Public License,", "apache-license", "CC BY-NC", "MIT", "license", "cc", "by"]
    texts = odd_texts(rng) + ["CC BY CC BY"]
    texts += [" ".join(rng.choice([prose(rng, 2), rng.choice(notices)]) for _ in range(12)) for _ in range(200)]
    rows = licenses.find_licenses(documents(spark, texts).selectExpr("*", "1 AS score")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert 0 <= r["score"] <= 1 and {*r["base_labels"].split(",")} <= {*r["labels"].split(","), ""}


@pytest.mark.parametrize(
    ("text", "stop"),
    [("a b x c d", 5), ("a x c d", 4), ("a b c d", 4), ("a b x y z c d", None), ("a b x y c d tail", 6), ("a b x c", None), ("b x c d", None)],
)
def test_optional_and_replaceable_regions(text, stop):
    assert licenses.Automaton("a [[b]] {{2}} c d").accept(licenses.words_of(text), 0) == stop


def test_notices_get_their_template():
    match = licenses.Matcher(licenses.PHRASES, licenses.TEMPLATES).match
    assert match("Licensed under the Apache License, Version 2.0.")["labels"] == "apache,apache-2.0"
    assert match("This work is licensed under CC BY-NC 4.0.")["labels"] == "cc-by,cc-by-nc-4.0"
    assert match("licensed under the GNU General Public License, version 4")["labels"] == "gpl"
    assert match("Released under the MIT License.")["score"] == 1


GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "label"),
    [
        (GPL_HEADER, "gpl-3.0"),
        (GPL_HEADER.replace("General", "Lesser General").replace("program", "library").replace("version 3", "version 2.1"), "lgpl-2.1"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by-4.0"),
        ("Licensed under the Creative Commons Attribution-ShareAlike 3.0 Unported License", "cc-by-sa-3.0"),
        ("licensed under CC BY-SA 4.0", "cc-by-sa-4.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
        ("Released under the BSD 3-Clause License", "bsd-notice"),
        ("Released under the 3-Clause BSD License", "bsd-notice"),
    ],
)
def test_standard_notices(text, label):
    match = licenses.Matcher({}, licenses.TEMPLATES).match
    assert match(f"Before. {text} After.")["labels"] == label
    assert match(text.replace("ree software", "ree hardware").replace("icense", "icence").replace("4.0", "9.0"))["labels"] == ""


@pytest.mark.parametrize("label", [t for t in licenses.TEMPLATES if t.endswith("-text")])
def test_whole_texts_lose_their_label_when_altered(label):
    """Deliberately altered licence texts: one mandatory word near the end is replaced."""
    template = re.sub(r"\{\{\d+\}\}", "Some Holder", licenses.TEMPLATES[label])
    words = re.sub(r"<<\|?(.*?)(\|.*?)?>>|[\[\]]", r"\1", template).split()
    match = licenses.Matcher({}, {label: licenses.TEMPLATES[label]}).match
    whole = match(" ".join(words))
    assert (whole["labels"], whole["score"]) == (label, 1)
    assert match(" ".join([*words[:-3], "altered", *words[-2:]]))["labels"] == ""
