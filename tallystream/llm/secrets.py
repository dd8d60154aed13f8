"""Find credentials in text with a trigram index and regular expressions.

From each rule's expression follows which trigrams a matching text must hold,
as alternatives of required sets. Each task indexes these trigrams over its
texts, intersects the postings, and runs the expression on the candidates only.
A rule whose expression requires no trigram scans every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import read_table
from tallystream.llm.texts import chunks
from tallystream.session import ship_code


class Rule(NamedTuple):
    pattern: str
    #: Least length of the group named here (0: the whole match).
    group: int = 0
    least: int = 0
    flags: int = re.ASCII


_KEY_BEGIN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
#: Up to the END line, unless another block begins first. Without an END line: header
#: lines, then long base64 runs and lines of base64 only; line ends may be written ``\\n``.
_KEY_BODY = (
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[rn])++[A-Za-z][A-Za-z-]*+:\x20[^\n\\]*+)*+"
    r"(?:(?:\s|\\[rn])*+(?:[A-Za-z0-9+/=]{20,}+|(?<=[\nn])[A-Za-z0-9+/=]++(?=\s*?(?:[\r\n]|\\[rn]|\Z))))*+)"
)
#: The first three are the base rules; the others are public token formats.
RULES = {
    "assign": Rule(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, re.ASCII | re.IGNORECASE
    ),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 20),
    "hex": Rule(r"[0-9a-f]{24,}"),
    "private_key": Rule(_KEY_BEGIN + _KEY_BODY),
    # A run that is no token's first part is matched too, with an empty group, so that it is read once.
    "web_token": Rule(r"\beyJ[A-Za-z0-9_-]{8,}+(\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++|)", 1, 1),
    "chat_token": Rule(r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
}
BASE = ("assign", "access", "hex")
_MOST = 64

#: Sets of trigrams of which a text must hold one whole set; None: any text may match.
Query = frozenset[frozenset[str]] | None


def _all(strings: set[str]) -> Query:
    """What a text must hold to contain one of ``strings``."""
    sets = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return None if frozenset() in sets else sets


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    if len(a) * len(b) > _MOST:
        return min(a, b, key=len)
    return frozenset(x | y for x, y in product(a, b))


def _node(kind, value) -> tuple[set[str] | None, Query]:
    """The node's possible strings, if few, or else what they require."""
    if kind is op.LITERAL:
        return {chr(value).lower()}, None
    if kind is op.AT:
        return {""}, None
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, None
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), None
        needs = [_all(strings) if strings is not None else need for strings, need in parts]
        return None, None if None in needs else frozenset().union(*needs)
    if kind is op.MAX_REPEAT:
        least, most, inner = value
        strings, need = _sequence(inner)
        if most == 1 and strings is not None:
            return strings | {""} if least == 0 else strings, None
        return None, None if least == 0 else _all(strings) if strings is not None else need
    return None, None


def _sequence(nodes) -> tuple[set[str] | None, Query]:
    run, need, exact = {""}, None, True
    for kind, value in nodes:
        strings, inner = _node(kind, value)
        if strings is not None and len(run) * len(strings) <= _MOST:
            run = {a + b for a, b in product(run, strings)}
            continue
        need, exact = _both(_both(need, _all(run)), inner), False
        run = strings if strings is not None else {""}
    return (run, None) if exact else (None, _both(need, _all(run)))


def required_trigrams(pattern: str, flags: int = 0) -> Query:
    """Alternatives of lower-case trigrams that every matching text holds."""
    strings, need = _sequence(parser.parse(pattern, flags))
    return _all(strings) if strings is not None else need


def index(texts: list[str], trigrams: set[str]) -> dict[str, np.ndarray]:
    """For each trigram, which of ``texts`` hold it in any case."""
    low = [t.lower() for t in texts]
    return {g: np.fromiter((g in t for t in low), bool, len(low)) for g in trigrams}


class Scanner:
    def __init__(self, rules: dict[str, Rule]) -> None:
        self.rules = [(kind, re.compile(r.pattern, r.flags), r, required_trigrams(r.pattern, r.flags)) for kind, r in rules.items()]
        self.trigrams = {g for *_, need in self.rules for part in need or () for g in part}

    def scan(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """``(start, rule number, stop)`` of each text's secrets, in order."""
        postings = index(texts, self.trigrams)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (_, pattern, rule, need) in enumerate(self.rules):
            rows = np.ones(len(texts), bool)
            if need is not None:
                rows = np.any([np.all([postings[g] for g in part], axis=0) for part in need], axis=0)
            for i in np.flatnonzero(rows):
                for m in pattern.finditer(texts[i]):
                    if len(m[rule.group]) >= rule.least:
                        found[i].append((m.start(), number, m.end()))
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, stop in code points) of every row.

    Null and empty texts have none, and repeated rows each give a row. Long texts
    are searched whole; the time grows with their length.
    """
    ship_code()
    kinds = [*rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                spans = [[{"kind": kinds[k], "start": a, "stop": b} for a, k, b in row] for row in scanner.scan(texts)]
                ids = batch.column("doc_id").slice(at, len(texts))
                yield pa.record_batch({"doc_id": ids, "spans": pa.array(spans, pa.list_(kind))})

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: int, stop: int>>")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    found = find_secrets(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
