"""Byte-level BPE encoding and decoding with recursive SQL inside each task.

A text is cut into pieces by the tokenizer's split pattern. A task's distinct
pieces become rows of (piece, position, token). One recursive query joins them
with the merge table and contracts each piece's leftmost pair of lowest rank
until no pair is left. Decoding joins ids with the vocabulary and concatenates
the bytes in order.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.common import read_table
from tallystream.llm.texts import chunks
from tallystream.session import ship_code

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text handled at once, pieces per recursive query, and characters of
#: pieces and their ids remembered: together they bound a task's memory.
CHUNK, PIECE_CHUNK, REMEMBERED = 1_000_000, 50_000, 12_000_000
#: Longer pieces are contracted one by one: each step of the query touches all
#: tokens of a piece, which would cost time with the square of its length.
LONG_PIECE = 200

#: A pair as one number that sorts by rank, then place: its rank and the places of its two tokens.
_PAIR = "(rank::BIGINT << 40) | (pos::BIGINT << 20) | next_pos"
#: The right token of the best pair takes the left one's place, so its link to the
#: next token stays right. Only the merged token and the one before it look up a new rank.
_CONTRACT = f"""
WITH RECURSIVE state(w, pos, id, next_pos, next_id, rank, done) AS (
  SELECT s.*, m.rank, false FROM tokens s LEFT JOIN merges m ON m.l = s.id AND m.r = s.next_id
  UNION ALL (
    WITH live AS (SELECT * FROM state WHERE NOT done),
    best AS (SELECT w, min({_PAIR}) AS k FROM live GROUP BY w),
    pair AS (SELECT w, (k >> 40)::INT AS merged, ((k >> 20) & 1048575)::INT AS l, (k & 1048575)::INT AS r FROM best),
    moved AS (
      SELECT s.w, s.next_pos, s.rank, p.l IS NULL AS done,
        coalesce(s.pos = p.r OR s.next_pos = p.l, false) AS changed,
        CASE WHEN s.pos = p.r THEN p.l ELSE s.pos END AS pos,
        CASE WHEN s.pos = p.r THEN p.merged ELSE s.id END AS id,
        CASE WHEN s.next_pos = p.l THEN p.merged ELSE s.next_id END AS next_id
      FROM live s JOIN pair p ON s.w = p.w WHERE s.pos IS DISTINCT FROM p.l)
    SELECT w, pos, id, next_pos, next_id, CASE WHEN changed THEN m.rank ELSE moved.rank END, done
    FROM moved LEFT JOIN merges m ON m.l = CASE WHEN changed THEN id END AND m.r = next_id)
)
SELECT string_agg(id, ' ' ORDER BY pos) AS ids FROM state WHERE done GROUP BY w ORDER BY w
"""
_DECODE = """
SELECT string_agg(v.text, '' ORDER BY t.pos) AS text
FROM ids t JOIN vocabulary v ON v.id = t.id GROUP BY t.doc ORDER BY t.doc
"""


class BytePairs:
    """Encoder and decoder of one task, with its own in-memory tables."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        ranks = self.ranks
        merges = np.array(
            [
                (ranks[t[:i]], ranks[t[i:]], r)
                for t, r in ranks.items()
                for i in range(1, len(t))
                if t[:i] in ranks and t[i:] in ranks
            ],
            np.int32,
        )
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.known: dict[str, str] = {}
        self.remembered = 0
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "text": [t.decode("latin-1") for t in ranks]})
        self._table("merges", pa.table(dict(zip(("l", "r", "rank"), merges.T.copy(), strict=True))))
        self._table("vocabulary", vocabulary)

    def _table(self, name: str, rows: pa.Table) -> None:
        self.con.register("given", rows)
        self.con.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def _contract_one(self, piece: bytes) -> str:
        """The same contraction for one long piece, over a heap of its pairs."""
        n, token = len(piece), [bytes([b]) for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def push(i: int) -> None:
            j = after[i] if i >= 0 else n
            if j < n and (rank := self.ranks.get(token[i] + token[j])) is not None:
                heapq.heappush(heap, (rank, i, token[i], token[j]))

        for i in range(n):
            push(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if token[i] != left or j >= n or token[j] != right:
                continue
            token[i], token[j], after[i] = left + right, b"", after[j]
            if after[i] < n:
                before[after[i]] = i
            push(before[i])
            push(i)
        return " ".join(str(self.ranks[t]) for t in token if t)

    def learn(self, pieces: list[str]) -> None:
        """Encode ``pieces`` and remember them."""
        raw = [p.encode() for p in pieces]
        for piece, data in zip(pieces, raw, strict=True):
            if data in self.ranks:
                self.known[piece] = str(self.ranks[data])
            elif len(data) > LONG_PIECE:
                self.known[piece] = self._contract_one(data)
        rest = [(p, d) for p, d in zip(pieces, raw, strict=True) if p not in self.known]
        for at in range(0, len(rest), PIECE_CHUNK):
            part, data = zip(*rest[at : at + PIECE_CHUNK], strict=True)
            sizes = np.array([len(d) for d in data])
            ids = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
            piece = np.repeat(np.arange(len(data), dtype=np.int32), sizes)
            pos = (np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
            following = np.append(ids[1:], -1)
            following[np.cumsum(sizes) - 1] = -1
            self._table("tokens", pa.table({"w": piece, "pos": pos, "id": ids, "next_pos": pos + 1, "next_id": following}))
            self.known.update(zip(part, (r[0] for r in self.con.execute(_CONTRACT).fetchall()), strict=True))

    def encode(self, texts: list[str]) -> list[str]:
        """The ids of each text, in decimal and separated by spaces."""
        cut = [self.split.findall(t) for t in texts]
        if self.remembered > REMEMBERED:
            self.known.clear()
            self.remembered = 0
        new = list(set().union(*cut) - self.known.keys())
        self.learn(new)
        self.remembered += sum(len(p) + len(self.known[p]) for p in new)
        return [" ".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each id sequence."""
        sizes = np.array([len(x) for x in ids])
        pos = np.arange(sizes.sum(), dtype=np.int32)
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self._table("ids", pa.table({"doc": doc, "pos": pos, "id": np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32)}))
        texts = iter(r[0].encode("latin-1") for r in self.con.execute(_DECODE).fetchall())
        return [next(texts) if n else b"" for n in sizes]


@lru_cache(1)
def _codec(ranks_file: str) -> BytePairs:
    return BytePairs(ranks_file)


def digest_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, number of ids, and hashes of the ids and of the decoded bytes.

    A null or empty text has no ids. Works row by row, so repeated rows and
    repeated ids each give a row.
    """
    ship_code()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for at, texts in chunks(batch.column("text"), CHUNK):
                ids = codec.encode(texts)
                back = codec.decode([np.fromstring(x, np.int32, sep=" ") for x in ids])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(at, len(texts)),
                        "n_tokens": pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()),
                        "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in ids],
                        "decoded_sha256": [hashlib.sha256(x).hexdigest() for x in back],
                    }
                )

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, columns)


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the public 50k vocabulary."""
    return digest_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
