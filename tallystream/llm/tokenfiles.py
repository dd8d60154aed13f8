"""Store a corpus as compact files of token ids, and read them back.

Documents are ordered by ``doc_id`` over range partitions. Each task tokenizes
its documents and stores runs of them: their ids and lengths, and the coded id
stream (see ``rangecoder``). Any run can be read alone, and a lost task's file is
simply written again.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallystream.llm import rangecoder
from tallystream.llm.common import read_table
from tallystream.llm.texts import chunks
from tallystream.session import fresh_dir, ship_code

TOKENIZER = "word_bpe_49k.json"
END = 2
#: Characters of text that are encoded at once, and ids after which a stored run ends.
#: The more ids a run has, the less time each takes.
CHARS, RUN_IDS = 8_000_000, 8_000_000
#: Documents handed over at once when files are read.
DOCS = 500
#: Bytes of strings and ids that a Python process remembers, and strings that it encodes at once.
REMEMBERED, AT_ONCE = 32_000_000, 10_000
#: Words of letters that are encoded as one text.
SIDE_BY_SIDE = 1000
#: Latin letters that are letters in lower case too (U+0130 adds a dot), and punctuation after them.
LETTERS, MARKS = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]+", r"[!-/:-@\[-`{-~]*"
STORED = "part int, before long, doc_ids array<long>, sizes array<long>, words binary, blocks array<int>, checksums array<long>, shares binary"


class WordTokenizer:
    """Ids as the tokenizer gives them, with each different piece of text encoded once.

    The tokenizer drops white space, ignores case and joins nothing across white space or
    from letters to punctuation. So a word like ``Word...`` is looked up as ``word`` and
    ``...``, and any other string between white space as a whole. What is known is
    held in a few flat arrays, as Python objects for every string would take several
    times the memory.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        #: Added tokens that hold white space themselves; texts with one are encoded whole.
        self.spaced = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if len(t.content.split()) > 1]
        vocabulary, close = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        #: Whether an id ends a run of letters.
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if close and token.endswith(close)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.ends = pa.array([""], pa.string()), np.empty(0, np.uint32), np.zeros(2, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """All ids of some texts, and how many each has."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(coded), np.uint32), list(map(len, coded))

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Add strings and their ids, a few at a time, and return the strings' places."""
        letters = pc.match_substring_regex(new, f"^{LETTERS}$")
        words, others = new.filter(letters), new.filter(pc.invert(letters))
        ids, sizes = [self.ids], []
        for at in range(0, len(words), AT_ONCE):
            part = words.slice(at, AT_ONCE).to_pylist()
            # Encoding words side by side is faster; each ends with its only closing id.
            found, _ = self._ids([" ".join(part[i : i + SIDE_BY_SIDE]) for i in range(0, len(part), SIDE_BY_SIDE)])
            size = np.diff(np.flatnonzero(self.closes[found]), prepend=-1)
            if len(size) != len(part) or size.sum() != len(found):
                found, size = self._ids(part)
            ids.append(found)
            sizes.extend(size)
        for at in range(0, len(others), AT_ONCE):
            found, size = self._ids(others.slice(at, AT_ONCE).to_pylist())
            ids.append(found)
            sizes.extend(size)
        places, early = np.empty(len(new), np.int64), letters.to_numpy(zero_copy_only=False)
        places[early], places[~early] = np.split(len(self.known) + np.arange(len(new)), [len(words)])
        self.known, self.ids = pa.concat_arrays([self.known, words, others]), np.concatenate(ids)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64))
        return places

    def _find(self, strings: pa.Array) -> np.ndarray:
        """Places of strings among the known ones, which they join if they are new."""
        different = strings.dictionary_encode()
        places = pc.fill_null(pc.index_in(different.dictionary, self.known), -1).to_numpy().astype(np.int64)
        new = places < 0
        if new.any():
            places[new] = self._learn(different.dictionary.filter(pa.array(new)))
        return places[different.indices.to_numpy()]

    def _gather(self, places: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids at some places, one after the other, and where each place's begin and end."""
        start, size = ends[places], ends[places + 1] - ends[places]
        before = np.append(0, np.cumsum(size))
        at = np.repeat(start - before[:-1], size)
        at += np.arange(before[-1])
        return ids[at], before

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words, ends = pc.list_flatten(split).dictionary_encode(), split.offsets.to_numpy()
        if self.known.nbytes + self.ids.nbytes > REMEMBERED:
            self._forget()
        whole, marked = words.dictionary, pc.match_substring_regex(words.dictionary, f"^{LETTERS}{MARKS}$")
        front = pc.if_else(marked, pc.utf8_lower(pc.ascii_rtrim(whole, string.punctuation)), whole)
        back = pc.if_else(marked, pc.replace_substring_regex(whole, f"^{LETTERS}", ""), "")
        parts = self._find(pa.concat_arrays([front, back])).reshape(2, -1).T.reshape(-1)
        ids, before = self._gather(parts, self.ids, self.ends)
        ids, before = self._gather(words.indices.to_numpy(), ids, before[::2])
        out = np.split(ids, before[ends[1:-1]])
        for i, text in enumerate(texts if self.spaced else []):
            if any(s in text for s in self.spaced):
                out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return out


def runs(words: WordTokenizer, texts: pa.Array, end: int) -> Iterator[list[np.ndarray]]:
    """Ids of each text, closed by ``end``, in runs of bounded length."""
    ids, n = [], 0
    for _, part in chunks(texts, CHARS):
        new = [np.append(x, np.uint32(end)) for x in words.encode(part)]
        ids, n = ids + new, n + sum(map(len, new))
        if n >= RUN_IDS:
            yield ids
            ids, n = [], 0
    if ids:
        yield ids


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = END) -> None:
    """Write the ids of all documents, each closed by ``end``, to a new folder.

    Rows without an id come first. A null or empty text is the end id alone.
    """
    ship_code()
    # Every Python process has its own copy and keeps it from task to task, with the words it has learnt.
    kept = docs.sparkSession.sparkContext.broadcast({})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not kept.value:
            kept.value["words"] = WordTokenizer(tokenizer)
        words, before, part = kept.value["words"], 0, TaskContext.get().partitionId()
        for batch in batches:
            at = 0
            for ids in runs(words, batch.column("text"), end):
                sizes, stream = [len(x) for x in ids], np.concatenate(ids)
                ids.clear()
                coded = rangecoder.encode(stream)
                yield pa.record_batch(
                    {
                        "part": pa.array([part], pa.int32()),
                        "before": pa.array([before], pa.int64()),
                        "doc_ids": pa.array([batch.column("doc_id").slice(at, len(sizes)).to_pylist()], pa.list_(pa.int64())),
                        "sizes": pa.array([sizes], pa.list_(pa.int64())),
                        "words": pa.array([coded.words], pa.binary()),
                        "blocks": pa.array([coded.sizes], pa.list_(pa.int32())),
                        "checksums": pa.array([coded.checksums], pa.list_(pa.int64())),
                        "shares": pa.array([coded.shares], pa.binary()),
                    }
                )
                at += len(sizes)
                before += sum(sizes)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, STORED).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every stored document.

    Only the number of ids of each partition is summed in one place.
    """
    ship_code()
    stored = spark.read.schema(STORED).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                ids = rangecoder.decode(rangecoder.Coded(row["words"], row["blocks"], row["checksums"], row["shares"]), int(ends[-1]))
                offsets = pa.array(np.append(0, ends).astype(np.int32))
                found = pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["before"] + row["first"] + ends - sizes),
                        "ids": pa.ListArray.from_arrays(offsets, pa.array(ids.view(np.int32))),
                    }
                )
                yield from (found.slice(at, DOCS) for at in range(0, len(sizes), DOCS))

    total = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))
    parts = stored.groupBy("part").agg(total.alias("n"))
    first = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"))
    return stored.join(F.broadcast(first), "part").mapInArrow(decode, "doc_id long, start long, ids array<int>")


def digest_ids(tokens: DataFrame) -> DataFrame:
    """``n_tokens`` and the CRC-32 of the little-endian 32-bit ids of every document."""
    ship_code()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            raw, ends = memoryview(lists.flatten().to_numpy().astype("<u4")), np.cumsum([len(x) for x in lists]).tolist()
            sizes = np.diff([0, *ends])
            sums = [zlib.crc32(raw[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                 "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            )

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what is read back."""
    path = fresh_dir(spark, "token_files")
    write_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return digest_ids(read_tokens(spark, path))
