"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints at most two bits apart share a probe when each enumerates,
segment by segment, the values one bit away from its own and keeps the other
segments as they are: both then reach the value halfway between them. So a
table keyed by probes finds every link, and a probe can hold 65 different
fingerprints at most. Equal fingerprints are merged first; the work grows with
the number of different fingerprints, however large a group of copies is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.common import read_table, row_key, saved
from tallystream.llm.graph import components
from tallystream.session import ship_code

SHINGLE = 3
MAX_BITS = 2
SEGMENTS = 4
_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingle hashes.

    Words are separated by ASCII white space and compared without ASCII case. A
    text of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _SEED) for s in joined), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    ship_code()

    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of_batch(text)


def probes(value: Column, segments: int = SEGMENTS) -> Column:
    """The value itself and, for each segment, its values one bit away."""
    width = 64 // segments
    balls = [
        F.transform(
            F.sequence(F.lit(s * width), F.lit((s + 1) * width - 1)),
            lambda bit: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)),
        )
        for s in range(segments)
    ]
    return F.concat(F.array(value), *balls)


def links(values: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct ``fp`` within ``MAX_BITS`` bits.

    The members of a probe are linked in a row, not pair by pair, and every
    link's complete distance is verified.
    """
    probed = values.select("fp", F.explode(probes(F.col("fp"))).alias("probe"))
    before = F.lag("fp").over(Window.partitionBy("probe").orderBy("fp"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return probed.select(before.alias("a"), F.col("fp").alias("b")).filter(F.col("a").isNotNull() & near)


def group(marked: DataFrame) -> DataFrame:
    """``fp``, its group's ``root`` and ``component_id``, the smallest ``doc_id`` of the group."""
    values = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "simhash_values")
    roots = components(links(values)).select(F.col("node").alias("fp"), F.col("low").alias("root"))
    rooted = values.join(roots, "fp", "left").select("fp", "doc_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return saved(rooted.join(smallest, "root").select("fp", "root", "component_id"), "simhash_groups")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest ``doc_id``.

    Rows repeated with the same id and text count as copies of each other. A row
    without an id stays only where no row of its group has one.
    """
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    marked = keyed.select("key", "row.doc_id", fingerprints(F.col("row.text"), shingle).alias("fp"))
    marked = saved(marked, "simhash_keys")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = marked.join(group(marked), "fp").groupBy("root").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first.key"), "key").dropDuplicates(["key"]).select("row.*")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    docs = read_table(spark, folder, "documents")
    marked = saved(docs.select("doc_id", fingerprints(F.col("text")).alias("fp")), "simhash_marks")
    shown = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return marked.join(group(marked), "fp").select("doc_id", shown, "component_id")
