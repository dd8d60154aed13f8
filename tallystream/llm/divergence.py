"""How far apart the word use of a language's sources is, pair by pair and word by word.

The difference between two sources depends, for each term, only on how often
both use it. So terms are kept as bitmaps, one for each source and count: the
``and`` of two bitmaps has a bit for each term with these two counts, and the
number of its bits times the difference is what all these terms add. Terms a
source never uses need no bitmap; their numbers are what the others leave over.

All arithmetic is on whole numbers, so results do not depend on the order of
the sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.common import read_table, saved
from tallystream.session import ship_code

MIN_DOCS = 3
TOP_TERMS = 200
#: Terms whose bitmaps are compared in one group, and terms a task counts before it hands them on.
GROUP_TERMS, HELD_TERMS = 100_000, 500_000
#: Lower-cases A-Z and blanks all other ASCII but a-z, so that terms stand between spaces.
_LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_GROUP = ("lang", "source")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, summed over a task's documents of a source."""
    found: dict = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in found.items():
            # A source's first row has no term, so that a source without terms is known too.
            terms = [None, *uses]
            yield pa.record_batch(
                {
                    "lang": [lang] * len(terms), "source": [source] * len(terms), "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "n": pa.array([0, *uses.values()], pa.int64()), "docs": pa.array([0, *map(docs.get, uses)], pa.int64()),
                }
            )
        found.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            uses, docs = found[lang.as_py() or "", source.as_py() or ""]
            held -= len(uses)
            terms = (text.as_py() or "").encode().translate(_LETTERS).split()
            uses.update(terms)
            docs.update(set(terms))
            held += len(uses)
            if held > HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and documents ``docs``; null: the source itself."""
    ship_code()
    columns = "lang string, source string, term string, n long, docs long"
    parts = docs.select("lang", "source", "text").mapInArrow(_count, columns)
    return parts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def chance(count: Column, total: Column) -> Column:
    """``1 + floor(1000000000 * count / total)``, three digits at a time so that nothing overflows."""
    digits, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        scaled = rest * 1000
        digits, rest = digits * 1000 + F.call_function("div", scaled, total), scaled % total
    return digits + 1


def _chances(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    digits, rest = 0, counts
    for _ in range(3):
        digits, rest = digits * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return digits + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _slices(totals: np.ndarray) -> Iterator[np.ndarray]:
    """Terms to compare at once: many rare ones, or few that have many different counts."""
    order = np.argsort(totals, kind="stable")
    size = 64 * max(1, 1024 >> int(totals.min()).bit_length())
    for start in range(0, len(order), size):
        yield order[start : start + size]


def _bitmaps(term: np.ndarray, source: np.ndarray, count: np.ndarray, terms: int) -> tuple:
    """Source and count of each bitmap, and the bitmaps: bit ``t`` stands for term ``t``."""
    order = np.lexsort((count, source))
    term, source, count = term[order], source[order], count[order]
    new = np.ones(len(order), bool)
    new[1:] = (source[1:] != source[:-1]) | (count[1:] != count[:-1])
    bits = np.zeros((int(new.sum()), -(-terms // 64)), np.uint64)
    np.bitwise_or.at(bits, (np.cumsum(new) - 1, term >> 6), np.uint64(1) << (term & 63).astype(np.uint64))
    return source[new], count[new], bits


def _pair_sums(terms: np.ndarray, sources: np.ndarray, counts: np.ndarray, size: int, totals: np.ndarray) -> np.ndarray:
    """Sum over ``size`` terms of the difference of each source (row) from each other one (column)."""
    n = len(totals)
    owner, count, bits = _bitmaps(terms, sources, counts, size)
    p, zero = _chances(count + 1, totals[owner]), _chances(np.ones(n, np.int64), totals)
    width = np.bitwise_count(bits).sum(axis=1).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(n + 1))

    def by_source(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[starts])

    used = by_source(width)
    sums = np.zeros((n, n), np.int64)
    for one in range(n):
        joint = np.zeros(len(owner), np.int64)
        for level in range(starts[one], starts[one + 1]):
            cells = np.bitwise_count(bits[level] & bits).sum(axis=1).astype(np.int64)
            joint += cells
            only_here = width[level] - by_source(cells)
            sums[one] += by_source(cells * _difference(p[level], p)) + only_here * _difference(p[level], zero)
        only_there, neither = width - joint, size - used[one] - used + by_source(joint)
        sums[one] += by_source(only_there * _difference(zero[one], p)) + neither * _difference(zero[one], zero)
    return sums


def _compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between all sources of a language, over one group of its terms."""
    names, known = sources["source"].to_pylist(), sources["known"].to_numpy()
    n, sums = len(names), np.zeros((len(names), len(names)), np.int64)
    if counts.num_rows:
        term, source = (counts[c].combine_chunks().dictionary_encode() for c in ("term", "source"))
        term = term.indices.to_numpy().astype(np.int64)
        place = {name: i for i, name in enumerate(names)}
        source = np.array([place[s] for s in source.dictionary.to_pylist()])[source.indices.to_numpy()]
        count, totals = counts["n"].to_numpy(), sources["total"].to_numpy() + known
        uses = np.bincount(term, count).astype(np.int64)
        order = np.argsort(term, kind="stable")
        edges = np.searchsorted(term[order], np.arange(len(uses) + 1))
        for chosen in _slices(uses):
            sizes = edges[chosen + 1] - edges[chosen]
            rows = order[np.repeat(edges[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            sums += _pair_sums(np.repeat(np.arange(len(chosen)), sizes), source[rows], count[rows], len(chosen), totals)
    one, other = np.nonzero(~np.eye(n, dtype=bool))
    lang = sources["lang"][0].as_py()
    return pa.table(
        {"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array([names[i] for i in one], pa.string()),
         "item": pa.array([names[i] for i in other], pa.string()), "value": sums[one, other]}
    )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    return rows.select(*_GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def divergences(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Ranked differences of each source from the others of its language (part ``pair``), and
    the ``top`` terms it uses more often than its language does (part ``term``).

    Null texts, languages and sources count as empty ones. Repeated rows count each
    time. Sources without terms are compared too; no documents give no rows.
    """
    counts = saved(term_counts(docs), "source_terms")
    kept = (
        counts.filter("term IS NOT NULL").groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= MIN_DOCS).drop("docs")
    )
    kept = saved(kept, "language_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("known"), F.sum("lang_n").alias("lang_total"))
    used = saved(counts.join(kept, ["lang", "term"]).select(*_GROUP, "term", "n", "lang_n"), "kept_terms")
    totals = used.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    sources = saved(
        counts.filter("term IS NULL").select(*_GROUP).join(totals, list(_GROUP), "left").join(langs, "lang", "left")
        .select(*_GROUP, *(F.coalesce(c, zero).alias(c) for c in ("total", "known", "lang_total"))),
        "term_sources",
    )
    # Terms of similar frequency are compared together, so that they share few counts.
    groups = F.floor(F.col("known") / GROUP_TERMS) + 1
    of = F.struct(F.floor(F.log2("lang_n")).alias("size"), F.pmod(F.xxhash64("term"), groups).alias("part"))
    dealt = saved(used.join(langs, "lang").select(*_GROUP, "term", "n", of.alias("of")), "dealt_terms")
    asked = sources.join(dealt.select("lang", F.col("of").alias("compared")).distinct(), "lang", "left")
    sums = dealt.groupBy("lang", "of").cogroup(asked.groupBy("lang", "compared")).applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    pairs = sums.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    p = chance(F.col("n") + 1, F.col("total") + F.col("known"))
    q = chance(F.col("lang_n") + 1, F.col("lang_total") + F.col("known"))
    above = used.join(sources, list(_GROUP)).select(*_GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter("p > q")
    terms = above.select(*_GROUP, "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").filter(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of each language, over all documents."""
    return divergences(read_table(spark, folder, "documents"))
