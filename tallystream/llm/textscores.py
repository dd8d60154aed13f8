"""Log probability of texts under a smoothed n-gram model of the corpus itself.

Texts are cut into blocks of tokens. For each n-gram length, blocks send their
different n-grams to the parts of the model, which are dealt by context. A part
adds up the counts of the texts to learn from, stores them as a level of an
n-gram trie and looks up every n-gram it was sent. What grows with the corpus is
thus spread over the parts; no task holds the whole model.

An n-gram's probability is ``(count + prior * p) / (context count + prior)``,
where ``p`` is that of the n-gram without its first word and ``prior`` comes from
``PRIORS``. Contexts of several
words count from ``MIN_CONTEXT`` occurrences on; all others leave ``p`` as it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import read_table, saved, shuffles_removed
from tallystream.llm.ngramtrie import ABSENT, Level, share
from tallystream.session import ship_code

#: Weight of the shorter n-gram, in occurrences, for two words and for three.
PRIORS = (500.0, 20.0)
MIN_CONTEXT = 2
#: Weight of a word that was never seen, in occurrences.
UNSEEN = 0.1
#: Characters a block holds, one text at least, and tokens for each part of the model.
BLOCK_CHARS, PART_TOKENS = 6_000_000, 4_000_000
#: A context that occurs more often than this is dealt over several parts.
HOT_CONTEXT = 1_000_000
#: The end of a text, which is also what stands before its first word. No word holds white space.
END = b"\n"

#: An odd number with evenly mixed bits (the golden ratio's fraction), to hash by multiplying.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MAIL = "block long, level int, part int, tokens long, known long, data array<binary>"
_NAMES = ("block", "level", "part", "tokens", "known", "data")


def _pack(values: np.ndarray) -> bytes:
    """Values in the narrowest type that holds them, compressed byte by byte of their width.

    Of ascending numbers, only the steps between them are kept.
    """
    values = np.ascontiguousarray(values)
    steps = values.dtype.kind in "iu" and bool((values[1:] >= values[:-1]).all())
    if steps:
        values = np.append(values[:1], np.diff(values))
    if values.dtype.kind in "iu" and values.itemsize > 1:
        low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
        values = values.astype(np.result_type(np.min_scalar_type(low), np.min_scalar_type(high)))
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return f"{values.dtype.str},{len(raw)},{steps:d}".encode() + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    stored, size, raw = packed.split(b",", 2)
    steps, raw = raw[:1] == b"1", raw[1:]
    stored = np.dtype(stored.decode())
    planes = np.frombuffer(pa.decompress(raw, int(size), "zstd", asbytes=True), np.uint8).reshape(stored.itemsize, -1)
    values = np.ascontiguousarray(planes.T).view(stored).ravel().astype(kind)
    return np.cumsum(values, dtype=kind) if steps else values


def _mail(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_NAMES)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread numbers evenly, for dealing them to parts."""
    mixed = values.astype(np.uint64) * _SPREAD
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of all texts in a row, hashes of the tokens, and tokens of each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(real).dictionary_encode(), text.filter(real).to_numpy()
    hashes = [xxhash.xxh64_intdigest(w.as_buffer()) for w in words.dictionary]
    sizes = np.bincount(text, minlength=len(texts)) + 1
    codes = np.zeros(sizes.sum(), np.int64)
    codes[np.arange(len(text)) + text] = words.indices.to_numpy() + 1
    return codes, np.array([xxhash.xxh64_intdigest(END), *hashes], np.uint64), sizes


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole texts, and of each the different words with their counts, by hash."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        place = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy()) // BLOCK_CHARS
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
        for start, end in zip(edges, edges[1:], strict=False):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            codes, hashes, sizes = _tokens(part.column("text"))
            learn = part.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            ids = part.column("doc_id")
            learned = np.bincount(codes, np.repeat(learn, sizes), len(hashes)).astype(np.int64)
            order = np.argsort(hashes)
            data = [codes, order, sizes, learn, pc.fill_null(ids, 0).to_numpy(), pc.is_null(ids).to_numpy(zero_copy_only=False)]
            texts = (number, 0, 0, len(codes), int(learned.sum()), [_pack(x) for x in data])
            words = (number, 1, 0, 0, 0, [_pack(x) for x in (hashes[order], learned[order])])
            yield from _mail([texts, words]).to_batches()
            number += 1


def _parcels(block: int, level: int, edges: np.ndarray, context: np.ndarray, total: np.ndarray, word: np.ndarray, learned: np.ndarray) -> Iterator[tuple]:
    """What a block asks each part of a level: contexts with totals, the words after each, counts."""
    for part in np.flatnonzero(np.diff(edges)):
        c, t, w, n = (x[edges[part] : edges[part + 1]] for x in (context, total, word, learned))
        first = np.flatnonzero(np.append(True, c[1:] != c[:-1]))
        data = (c[first], t[first], np.diff(np.append(first, len(c))), w, n)
        yield block, level, int(part), 0, 0, [_pack(x) for x in data]


def _ask_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Deal the words of each block by ranges of their hashes."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes, learned = map(_unpack, row["data"], (np.uint64, np.int64))
            part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            none = np.zeros(len(hashes), np.int64)
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            yield from _mail(list(_parcels(row["block"], 1, edges, none, none, hashes, learned))).to_batches()


class _Words:
    """What the model knows of a block's words."""

    def __init__(self, order: np.ndarray, answers: list[list[bytes]]) -> None:
        self.node, self.count = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        nodes, counts = zip(*answers, strict=True)
        self.node[order] = np.concatenate([_unpack(x) for x in nodes])
        self.count[order] = np.concatenate([_unpack(x) for x in counts])
        self.node[self.count == 0] = -1


class _Grams:
    """The different n-grams of a block, numbered, and what the model knows of them."""

    def __init__(self, context: np.ndarray, word: np.ndarray, before: _Grams | _Words, words: _Words) -> None:
        """``context`` and ``word`` number an n-gram's parts within the block; context -1: no n-gram."""
        context = np.where((context >= 0) & (before.node[context] >= 0), context, -1)
        self.at = np.flatnonzero((context >= 0) & (words.node[word] >= 0))
        #: Tokens after a known context that end in a word never learned.
        self.unknown = np.flatnonzero((context >= 0) & (words.node[word] < 0))
        self.unknown_total = before.count[context[self.unknown]]
        base = int(word.max(initial=0)) + 1
        distinct, self.of = np.unique(context[self.at] * base + word[self.at], return_inverse=True)
        context, word = distinct // base, distinct % base
        self.parent, self.total, self.child = before.node[context], before.count[context], words.node[word]

    def deal(self, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams in the order of the parts they are looked up in, and where each part's begin."""
        spread = (1 + self.total // HOT_CONTEXT).astype(np.uint64)
        part = (_mix(self.parent) + _mix(self.child) % spread) % np.uint64(parts)
        part = part.astype(np.min_scalar_type(parts))
        order = np.argsort(part, kind="stable")
        return order, np.searchsorted(part[order], np.arange(parts + 1))

    def take(self, answers: list[list[bytes]], parts: int, prior: float) -> None:
        """Note what the parts of the model answered.

        As contexts of longer n-grams, those seen often enough are named by a hash.
        Their counts follow from the quantised probabilities, exactly up to some hundreds.
        """
        order, _ = self.deal(parts)
        self.share = np.empty(len(order))
        self.share[order] = share(np.concatenate([_unpack(codes) for (codes,) in answers]))
        self.count = np.rint(self.share * (self.total + prior)).astype(np.int64)
        named = (self.parent.astype(np.uint64) * _SPREAD + self.child.astype(np.uint64)) & np.uint64((1 << 63) - 1)
        self.node = np.where(self.count >= MIN_CONTEXT, named.astype(np.int64), -1)


class _Block:
    """A block of tokens with all the answers it has so far."""

    def __init__(self, mail: pa.Table, parts: int, priors: Sequence[float]) -> None:
        rows = sorted(mail.to_pylist(), key=lambda r: (r["level"], r["part"]))
        self.number, self.parts, self.priors = rows[0]["block"], parts, priors
        kinds = (np.int64, np.int64, np.int64, bool, np.int64, bool)
        self.codes, order, self.sizes, self.learn, self.ids, self.no_id = map(_unpack, rows[0]["data"], kinds)
        answers: dict[int, list] = {}
        for r in rows[1:]:
            answers.setdefault(r["level"], []).append(r["data"])
        self.words = _Words(order, answers.pop(1))
        self.longer: list[_Grams] = []
        for level in sorted(answers):
            self.longer.append(self.grams())
            self.longer[-1].take(answers[level], parts, priors[level - 2])

    def grams(self) -> _Grams:
        """The n-grams one word longer than those answered last."""
        if not self.longer:
            return _Grams(np.append(0, self.codes[:-1]), self.codes, self.words, self.words)
        before, context = self.longer[-1], np.full(len(self.codes) + 1, -1)
        context[before.at + 1] = before.of
        context[np.flatnonzero(self.codes == 0) + 1] = -1
        return _Grams(context[:-1], self.codes, before, self.words)

    def ask(self) -> pa.Table:
        """What to look up next in each part of the model."""
        grams = self.grams()
        order, edges = grams.deal(self.parts)
        learned = np.bincount(grams.of, np.repeat(self.learn, self.sizes)[grams.at], len(order)).astype(np.int64)
        columns = (x[order] for x in (grams.parent, grams.total, grams.child, learned))
        return _mail(list(_parcels(self.number, len(self.longer) + 2, edges, *columns)))

    def scores(self, tokens: int, known: int) -> pa.Table:
        """One row for each text."""
        chance = ((self.words.count + UNSEEN) / (tokens + UNSEEN * (known + 1)))[self.codes]
        starts = np.cumsum(self.sizes) - self.sizes
        base = np.add.reduceat(np.log10(chance), starts)
        for grams, prior in zip(self.longer, self.priors, strict=False):
            chance[grams.unknown] *= prior / (grams.unknown_total + prior)
            rest = prior / (grams.total + prior)
            chance[grams.at] = grams.share[grams.of] + rest[grams.of] * chance[grams.at]
        return pa.table(
            {
                "doc_id": pa.array(self.ids, pa.int64(), mask=self.no_id),
                "held_out": ~self.learn,
                "n_tokens": self.sizes,
                "n_known": np.add.reduceat((self.words.count[self.codes] > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(starts), tokens, np.int64),
                "base_score": base,
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )


def _order(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Order by context, then word; by one number made of both where it fits in 64 bits."""
    base = int(word.max(initial=0)) + 1
    if int(context.max(initial=0)) * base + base < 1 << 64:
        return np.argsort(context * np.uint64(min(base, (1 << 64) - 1)) + word)
    return np.lexsort((word, context))


def _answer(mail: pa.Table, parts: int, priors: Sequence[float]) -> pa.Table:
    """Build one part of a level from all it was sent, and look everything up in it."""
    level, part = mail["level"][0].as_py(), mail["part"][0].as_py()
    sent = []
    for data in mail["data"].to_pylist():
        context, total, runs, word, learned = map(_unpack, data, (np.uint64, np.int64, np.int64, np.uint64, np.int64))
        sent.append((np.repeat(context, runs), np.repeat(total, runs), word, learned))
    context, total, word, learned = (np.concatenate(c) for c in zip(*sent, strict=True))
    use = np.flatnonzero(learned > 0)
    use = use[_order(context[use], word[use])]
    new = np.ones(len(use), bool)
    new[1:] = (context[use][1:] != context[use][:-1]) | (word[use][1:] != word[use][:-1])
    first = np.flatnonzero(new)
    counts = np.add.reduceat(learned[use], first) if len(first) else np.empty(0, np.int64)
    use = use[first]
    model = Level(context[use], word[use], counts, np.maximum(total[use], counts), (0.0, *priors)[level - 1])
    rows = []
    for block, (context, _, word, _) in zip(mail["block"].to_pylist(), sent, strict=True):
        place = model.find(context, word)
        if level == 1:
            # Words without a count repeat the place before them, so that places ascend.
            answer = (np.maximum.accumulate(place) * parts + part, np.append(model.counts, 0)[place])
        else:
            answer = (np.append(model.codes, ABSENT)[place],)
        rows.append((block, level, part, 0, 0, [_pack(x) for x in answer]))
    rows[0] = (*rows[0][:4], len(use), rows[0][5])
    return _mail(rows)


def score_texts(docs: DataFrame, learn: Column, priors: Sequence[float] = PRIORS) -> DataFrame:
    """Log10 probability of every ``text``, by a model of the rows for which ``learn`` is true.

    Words are maximal runs without ASCII white space, A-Z lower-cased, and told
    apart by 64-bit hashes. A null, empty or blank text is just its end. Repeated
    rows and ids each give a row. Without any text to learn from, all tokens are
    equally unknown. ``base_score`` uses single words only.
    """
    ship_code()
    cut = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(_cut, _MAIL)
    blocks = saved(cut, "text_blocks")
    size = blocks.agg(F.sum("tokens").alias("all"), F.sum("known").alias("learned")).first()
    parts, tokens = 1 + (size["all"] or 0) // PART_TOKENS, size["learned"] or 0
    mail, words = blocks.filter("level = 0"), blocks.filter("level = 1")
    for level in range(1, len(priors) + 2):
        if level == 1:
            asked = words.mapInArrow(lambda batches: _ask_words(batches, parts), _MAIL)
        else:
            asked = mail.groupBy("block").applyInArrow(lambda rows: _Block(rows, parts, priors).ask(), _MAIL)
        with shuffles_removed(docs.sparkSession):
            answers = saved(asked.groupBy("part").applyInArrow(lambda sent: _answer(sent, parts, priors), _MAIL), "text_answers")
        if level == 1:
            known = answers.agg(F.sum("known")).first()[0] or 0
        mail = mail.unionByName(answers)
    columns = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return mail.groupBy("block").applyInArrow(lambda rows: _Block(rows, parts, priors).scores(tokens, known), columns)


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of nine tenths of them, chosen by a checksum of their ids."""
    docs = read_table(spark, folder, "documents")
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    return score_texts(docs, tenth != 0)
