"""Round trips of the coder, and stored ids against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallystream.llm import rangecoder, tokenfiles
from tests.llm.corpus import SCHEMA, odd_texts, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenfiles.TOKENIZER)


@pytest.mark.parametrize("n", [0, 1, 5, 2048, 2049, 9000])
@pytest.mark.parametrize("top", [1, 3, 65536])
def test_ids_survive_coding(n, top):
    ids = np.random.default_rng(n).integers(0, top, n).astype(np.uint32)
    coded = rangecoder.encode(ids)
    assert (rangecoder.decode(coded, n) == ids).all()
    if n > 2048 and top == 3:
        assert len(coded.words) < n
        # Damaged on purpose: one flipped byte must be noticed.
        bad = bytearray(coded.words)
        bad[10] ^= 255
        with pytest.raises(ValueError, match="damaged"):
            rangecoder.decode(coded._replace(words=bytes(bad)), n)


def test_confident_predictions_leave_room_for_surprises():
    rng = np.random.default_rng(5)
    for period in (1, 2, 3, 7):
        ids = np.resize(rng.integers(0, 60000, period), 40000).astype(np.uint32)
        ids[rng.integers(0, len(ids), 900)] = rng.integers(0, 60000, 900)
        ids[rng.integers(0, len(ids), 900)] = ids[0]
        assert (rangecoder.decode(rangecoder.encode(ids), len(ids)) == ids).all()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_stored_ids_match_the_library(spark, tmp_path):
    rng = random.Random(22)
    texts = odd_texts(rng) + ["É́ ΑΣ ΑΣ. ﬁ İ é", "don't we'll 123", "\x00\x85\xa0x", "a <|endoftext|>b"] + [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    rows = [(i * 3, t, "", "", 0) for i, t in enumerate(texts)] + [(None, "no id", "", "", 0)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS start", "2 AS part")
    tokenfiles.write_tokens(docs, TOKENIZER, f"{tmp_path}/tokens")
    found = tokenfiles.digest_ids(tokenfiles.read_tokens(spark, f"{tmp_path}/tokens")).collect()
    library, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(sorted(found, key=lambda r: r["start"]), sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokenfiles.write_tokens(docs.filter("false"), TOKENIZER, f"{tmp_path}/none")
    assert tokenfiles.read_tokens(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_every_character_gets_the_library_s_ids():
    library, words = Tokenizer.from_file(TOKENIZER), tokenfiles.WordTokenizer(TOKENIZER)
    texts = [
        "".join(f"a{chr(c)}b {chr(c)}! 1{chr(c)}{chr(c)} " for c in range(at, at + 16) if not 0xD800 <= c < 0xE000)
        for at in range(0, 0x30000, 16)
    ]
    # Twice, as words and characters are remembered.
    for part in (texts, texts[:200]):
        for text, ids in zip(part, words.encode(part), strict=True):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_remembered_words_take_little_memory():
    """Texts with very many different words must not fill a task's memory."""
    words, n = tokenfiles.WordTokenizer(TOKENIZER), 40_000
    text = " ".join(map("".join, islice(product("abcdefghij", repeat=5), n)))
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        words.encode([text])
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 80 * n


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_learnt_words_are_kept_from_task_to_task(spark, tmp_path, monkeypatch):
    class Logged(tokenfiles.WordTokenizer):
        def __init__(self, path):
            super().__init__(path)
            (tmp_path / f"loaded-{os.getpid()}-{random.random()}").touch()

    monkeypatch.setattr(tokenfiles, "WordTokenizer", Logged)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        docs = spark.range(800).selectExpr("id AS doc_id", "concat('some words ', id) AS text")
        tokenfiles.write_tokens(docs, TOKENIZER, f"{tmp_path}/tokens")
    finally:
        spark.conf.set(coalesce, before)
    tasks = spark.read.parquet(f"{tmp_path}/tokens").select("part").distinct().count()
    assert tasks == 8
    assert 1 <= len(list(tmp_path.glob("loaded-*"))) < tasks


def test_blocks_are_long_enough_to_learn_a_passage():
    """Ids that repeat after 700 others are mostly predicted, and take far less than 16 bits each."""
    ids = np.tile(np.random.default_rng(3).permutation(700), 40).astype(np.uint32)
    assert len(rangecoder.encode(ids).words) < 0.8 * len(ids)


def test_frequent_ids_take_few_bits():
    """Sixteen ids in random order are worth four bits each."""
    ids = np.random.default_rng(8).integers(500, 516, 20_000).astype(np.uint32)
    assert len(rangecoder.encode(ids).words) < 0.7 * len(ids)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_a_word_is_encoded_once_whatever_its_case_and_punctuation():
    library, words = Tokenizer.from_file(TOKENIZER), tokenfiles.WordTokenizer(TOKENIZER)
    letters, marks = ["plum", "Plum", "PLUM", "\u00c9t\u00e9", "\u00e9t\u00e9", "don"], ["", ".", "...", "'", "?!", "|>"]
    text = " ".join(map("".join, product(letters, marks)))
    assert words.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(words.known) == 3 + len(marks)
