"""Judge urls by listed hosts and paths with a cascade of Bloom filters.

The rules of one verdict are encoded in a first filter. Keys of the corpus that
it wrongly accepts go into a second one, listed keys that this one wrongly
accepts into a third, and so on until none is left. For the urls it was built
over, the cascade then answers exactly, and no join is needed. Its size depends
on the number of rules: the first filter is made so tight that about as many
keys pass wrongly as are listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import ascii_lower, read_table
from tallystream.session import ship_code

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DEFAULT = "allow"


def digests(keys: list[str]) -> np.ndarray:
    """Two 64-bit hashes of each key."""
    raw = b"".join(xxhash.xxh3_128_digest(k.encode()) for k in keys)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


class Bloom(NamedTuple):
    bits: np.ndarray
    hashes: int
    level: int

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, level: int) -> Bloom:
        """A filter of ``keys`` that accepts about ``rate`` of all others."""
        size = max(64, math.ceil(len(keys) * -math.log(rate) / math.log(2) ** 2))
        new = cls(np.zeros(size, bool), max(1, round(-math.log2(rate))), level)
        new.bits[new._places(keys)] = True
        return new

    def _places(self, keys: np.ndarray) -> np.ndarray:
        step = np.arange(1, self.hashes + 1, dtype=np.uint64) + np.uint64(self.level << 8)
        mixed = (keys[:, :1] + step * (keys[:, 1:] | np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(16)) % np.uint64(len(self.bits))

    def has(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=1)


def member(cascade: list[Bloom], keys: np.ndarray) -> np.ndarray:
    """Which keys are listed: those that the first filter to refuse them is an even one for.

    Filters alternate between listed and wrongly accepted keys, so a key's first
    refusal by number 0, 2, ... means unlisted and by number 1, 3, ... listed.
    """
    inside = np.full(len(keys), len(cascade) % 2 == 1)
    open_ = np.ones(len(keys), bool)
    for number, bloom in enumerate(cascade):
        refused = open_ & ~bloom.has(keys)
        inside[refused] = number % 2 == 1
        open_ &= ~refused
    return inside


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path up to a query or fragment; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def candidate_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every rule that could fit the url, longest first: parents of the host times starts of the path."""
    depth = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    lengths = sorted({len(r) - r.index("/") for r in rules})
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    starts = F.filter(F.array(*(F.substr(path, F.lit(1), F.lit(n)) for n in lengths)), lambda s: F.length(s) > 0)
    keys = F.array_distinct(F.flatten(F.transform(parents, lambda p: F.transform(starts, lambda s: F.concat(p, s)))))
    ranked = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.transform(ranked, lambda r: r["key"])


def build(keys: DataFrame, listed: list[str]) -> list[Bloom]:
    """A cascade that is exact for ``listed`` over all values of the column ``key``."""
    if not listed:
        return []
    ship_code()
    inside = digests(listed)
    universe = keys.agg(F.approx_count_distinct("key")).first()[0]
    first = Bloom.of(inside, min(0.5, len(listed) / max(universe, 1)), 0)

    @F.pandas_udf("boolean")
    def wrongly_accepted(batch: pd.Series) -> pd.Series:
        hashed = digests(batch.tolist())
        return pd.Series(first.has(hashed) & ~np.isin(hashed[:, 0], inside[:, 0]))

    wrong = [r["key"] for r in keys.filter(wrongly_accepted("key")).distinct().collect()]  # about as many as listed
    cascade, encoded, accepted = [first], inside, digests(wrong)
    while len(accepted):
        bloom = Bloom.of(accepted, 0.5, len(cascade))
        cascade.append(bloom)
        encoded, accepted = accepted, encoded[bloom.has(encoded)]
    return cascade


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, default: str = DEFAULT) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict``.

    A rule is a host, which stands for its subdomains too, and the start of a
    path. A url that no rule fits, or without a host, gets ``default``.
    """
    ship_code()
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), [*rules]))
    every = keyed.select(F.explode("keys").alias("key"))
    cascades = {v: build(every, [r for r, verdict in rules.items() if verdict == v]) for v in sorted({*rules.values()})}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            flat, ends = keys.flatten().to_pylist(), np.cumsum([len(k) for k in keys], dtype=int)
            verdicts = np.full(len(flat), None, object)
            for verdict, cascade in cascades.items():
                if flat and cascade:
                    verdicts[member(cascade, digests(flat))] = verdict
            hits = [
                next((i for i in range(start, end) if verdicts[i]), None)
                for start, end in zip([0, *ends], ends, strict=False)
            ]
            yield pa.record_batch(
                {name: batch.column(name) for name in ("page_id", "host", "path")}
                | {
                    "rule": pa.array([None if i is None else flat[i] for i in hits], pa.string()),
                    "verdict": pa.array([default if i is None else verdicts[i] for i in hits], pa.string()),
                }
            )

    return keyed.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_urls(read_table(spark, folder, "pages"))
