"""Remove long byte strings that already occurred earlier in the corpus.

The corpus is far too large for one suffix array, so suffixes are first dealt
out by content. Every 100-byte string is keyed by the least of the hashes of its
28-byte parts; equal strings share that key. Neighbouring strings mostly do too
and travel as one region. Keys met once are dropped, regions that repeat whole
are settled by their first place, and the few regions that remain are sorted:
each task builds the suffix array of its keys with a difference cover (sort
sampled triples, recurse on their names, merge the other suffixes) and compares
the 100-byte prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import read_table, saved
from tallystream.llm.texts import chunks
from tallystream.session import ship_code

LENGTH = 100
PART = 28
_SPAN = LENGTH - PART + 1
#: Most bytes in one suffix array; triples of names then fit a 64-bit integer.
ARRAY_BYTES = 3_000_000
_LAST_ID = (1 << 63) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``s`` (integers of 0 and up) in order."""
    n = len(s)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: s[i:].tolist()), np.int64)
    t = np.append(s.astype(np.int64) + 1, [0, 0, 0, 0])
    top = int(t.max()) + 1
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = (t[sampled] * top + t[sampled + 1]) * top + t[sampled + 2]
    different, names = np.unique(triples, return_inverse=True)
    if len(different) < len(names):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled[order]] = np.arange(1, len(order) + 1)
    ranks = len(order) + 2
    by_sample = sampled[order]
    by_sample = by_sample[by_sample < n]

    rest = np.arange(0, n, 3)
    one = t[rest] * ranks + rank[rest + 1]
    by_rest = np.argsort(one)
    rest, one = rest[by_rest], one[by_rest]
    two = (t[rest] * top + t[rest + 1]) * ranks + rank[rest + 2]
    first, second = by_sample[by_sample % 3 == 1], by_sample[by_sample % 3 == 2]
    place = np.arange(len(rest))
    place += np.searchsorted(t[first] * ranks + rank[first + 1], one)
    place += np.searchsorted((t[second] * top + t[second + 1]) * ranks + rank[second + 2], two)
    merged = np.full(n, -1, np.int64)
    merged[place] = rest
    merged[merged < 0] = by_sample
    return merged


def _eights(data: bytes, count: int, offset: int) -> np.ndarray:
    """The eight bytes from each of ``count`` positions on, as integers."""
    return np.ndarray((count,), "<u8", data, offset, (1,))


def regions(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, number of 100-byte strings and key of every region."""
    sizes = np.array([len(x) for x in texts], np.int64)
    ends = np.cumsum(sizes)
    data = b"".join(texts) + bytes(8)
    count = int(ends[-1]) - LENGTH + 1 if len(texts) else 0
    if count < 1:
        none = np.empty(0, np.int64)
        return none, none, none, none
    parts = np.zeros(count + _SPAN - 1, np.uint64)
    for offset in (0, 8, 16, PART - 8):
        parts = (parts ^ _eights(data, len(parts), offset)) * _MIX
        parts ^= parts >> np.uint64(31)
    least, width = parts, 1
    while 2 * width <= _SPAN:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < _SPAN:
        least = np.minimum(least[: len(least) - (_SPAN - width)], least[_SPAN - width :])
    text = np.repeat(np.arange(len(texts)), sizes)[:count]
    inside = np.arange(count) + LENGTH <= ends[text]
    # A region ends where the key changes or where its part moves on to an equal one.
    new = np.append(True, (least[1:] != least[:-1]) | (parts[: count - 1] == least[:-1]) | (text[1:] != text[:-1]))
    starts = np.flatnonzero(new & inside)
    stops = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    of = text[starts]
    return of, starts - (ends - sizes)[of], stops - starts, least[starts].view(np.int64)


def find_regions(docs: DataFrame, with_place: bool) -> DataFrame:
    """The regions of every text: only ``key``, or also hash, place and size."""
    ship_code()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                raw = [t.encode() for t in texts]
                of, start, n, key = regions(raw)
                if not with_place:
                    yield pa.record_batch({"key": key})
                    continue
                ids = batch.column("doc_id").slice(at, len(texts)).fill_null(_LAST_ID).to_numpy()
                hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in raw], np.uint64).view(np.int64)
                views = [memoryview(r) for r in raw]
                whole = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(views[i][a : a + k + LENGTH - 1])
                        for i, a, k in zip(of.tolist(), start.tolist(), n.tolist(), strict=True)
                    ),
                    np.uint64,
                    len(of),
                )
                yield pa.record_batch(
                    {"key": key, "whole": whole.view(np.int64), "id": ids[of], "text_id": hashes[of],
                     "start": start.astype(np.int32), "n": n.astype(np.int32)}
                )

    place = ", whole long, id long, text_id long, start int, n int" if with_place else ""
    return docs.select("doc_id", "text").mapInArrow(cut, "key long" + place)


def later_strings(data: bytes, starts: np.ndarray, order_of: np.ndarray) -> np.ndarray:
    """Which of the 100-byte strings at ``starts`` equal one that comes earlier by ``order_of``."""
    place = np.full(len(data), -1, np.int64)
    place[starts] = np.arange(len(starts))
    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    order = place[suffixes]
    order = order[order >= 0]
    at, same = starts[order], np.ones(max(len(order) - 1, 0), bool)
    padded = data + bytes(8)
    for offset in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        eight = _eights(padded, len(data) - offset, offset)[at]
        same &= eight[1:] == eight[:-1]
    groups = np.flatnonzero(np.append(True, ~same))
    first = np.minimum.reduceat(order_of[order], groups)
    later = np.zeros(len(starts), bool)
    later[order] = order_of[order] > np.repeat(first, np.diff(np.append(groups, len(order))))
    return later


def _settle(rows: pa.Table) -> pa.RecordBatch:
    """Spans of repeated strings in regions that hold whole keys."""
    sizes = rows["n"].to_numpy()
    region = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(region)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.repeat(np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1), sizes) + offset
    _, ids = np.unique(rows["id"].to_numpy(), return_inverse=True)
    pos = rows["start"].to_numpy().astype(np.int64)[region] + offset
    later = later_strings(b"".join(rows["bytes"].to_pylist()), starts, (ids[region].astype(np.int64) << 32) + pos)
    joined = later[1:] & later[:-1] & (region[1:] == region[:-1])
    begin, end = np.flatnonzero(later & ~np.append(False, joined)), np.flatnonzero(later & ~np.append(joined, False))
    kept = rows.take(pa.array(region[begin])).combine_chunks()
    return pa.record_batch(
        {"id": kept["id"].combine_chunks(), "text_id": kept["text_id"].combine_chunks(),
         "start": pos[begin].astype(np.int32), "stop": (pos[end] + LENGTH).astype(np.int32)}
    )


def sort_regions(dealt: DataFrame) -> DataFrame:
    """Repeated spans among regions that are dealt and sorted by ``key``."""
    ship_code()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = table["key"].to_numpy()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            ends = np.cumsum(np.append(0, table["n"].to_numpy() + LENGTH - 1))
            open_key = held[-1]["key"][-1].as_py() if held else None
            for a, b in zip(bounds, bounds[1:], strict=False):
                more = int(ends[b] - ends[a])
                if held and keys[a] != open_key and size + more > ARRAY_BYTES // 2:
                    yield _settle(pa.concat_tables(held))
                    held, size = [], 0
                held.append(table.slice(a, b - a))
                size, open_key = size + more, keys[a]
        if held:
            yield _settle(pa.concat_tables(held))

    return dealt.mapInArrow(settle, "id long, text_id long, start int, stop int")


def window_spans(regions_: DataFrame) -> DataFrame:
    """The same for keys with too many regions for one task: string by string."""
    strings = regions_.select("id", "text_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k")).select(
        "id", "text_id", (F.col("start") + F.col("k")).alias("start"), F.substring("bytes", F.col("k") + 1, LENGTH).alias("string")
    )
    first = strings.groupBy("string").agg(F.min(F.struct("id", "start")).alias("first"))
    later = strings.join(first, "string").filter(F.struct("id", "start") > F.col("first"))
    return later.select("id", "text_id", "start", (F.col("start") + LENGTH).alias("stop"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.xxhash64(text).alias("text_id"))


def _finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose result is stored."""
    spark.sparkContext._jvm.System.gc()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``id``, ``text_id``, ``start`` and ``stop`` (bytes) of strings that occurred earlier."""
    spark = docs.sparkSession
    often = saved(find_regions(docs, False).groupBy("key").agg(F.count("*").alias("c")).filter("c > 1").select("key"), "suffix_keys")
    _finished(spark)
    shared = saved(find_regions(docs, True).join(often, "key", "left_semi"), "suffix_regions")
    _finished(spark)
    firsts = saved(shared.groupBy("key", "whole").agg(F.min(F.struct("id", "start", "text_id", "n")).alias("first")), "suffix_firsts")
    copies = (
        shared.join(firsts, ["key", "whole"])
        .filter(F.struct("id", "start") > F.struct("first.id", "first.start"))
        .select("id", "text_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))
    )
    mixed = firsts.groupBy("key").agg(F.count("*").alias("c"), F.sum(F.col("first.n") + LENGTH - 1).alias("size")).filter("c > 1")
    wanted = (
        firsts.join(mixed, "key")
        .select("key", "size", "first.*")
        .groupBy("id", "text_id")
        .agg(F.collect_list(F.struct("key", "size", "start", "n")).alias("found"))
    )
    regions_ = saved(
        _keyed(docs)
        .dropDuplicates(["id", "text_id"])
        .join(wanted, ["id", "text_id"])
        .select("id", "text_id", F.encode("text", "UTF-8").alias("raw"), F.explode("found").alias("r"))
        .select("id", "text_id", "r.*", F.substring("raw", F.col("r.start") + 1, F.col("r.n") + LENGTH - 1).alias("bytes")),
        "suffix_mixed",
    )
    _finished(spark)
    dealt = regions_.filter(F.col("size") <= ARRAY_BYTES // 2).repartition("key").sortWithinPartitions("key")
    spans = copies.unionByName(sort_regions(dealt.select("key", "id", "text_id", "start", "n", "bytes")))
    return spans.unionByName(window_spans(regions_.filter(F.col("size") > ARRAY_BYTES // 2)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Earlier means a smaller ``doc_id``, then a smaller start; rows without an id
    come last. Repeated rows are one document and no reason to remove anything.
    Null and short texts are kept whole.
    """
    ship_code()
    spans = saved(
        repeated_spans(docs).groupBy("id", "text_id").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans")),
        "suffix_spans",
    )
    _finished(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, runs = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw, left, at, n = text.as_py().encode(), [], 0, 0
                for span in found.as_py() or ():
                    if span["start"] > at or n == 0:
                        left.append(raw[at : span["start"]])
                        n += 1
                    at = max(at, span["stop"])
                kept.append(b"".join([*left, raw[at:]]))
                sizes.append(len(raw))
                runs.append(n)
            removed = [a - len(b) for a, b in zip(sizes, kept, strict=True)]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
                 "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())}
            )

    joined = _keyed(docs).join(spans, ["id", "text_id"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def run_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that occurred earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
