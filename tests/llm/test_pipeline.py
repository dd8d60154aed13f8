"""The pipeline on built documents with planted junk, copies, leaks and personal data."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, prose, write_documents


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_decisions_take_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(21)
    item = prose(rng, 20)
    clean = [prose(rng, 150) for _ in range(20)]
    planted = ["short junk", None, clean[0], prose(rng, 60) + item + prose(rng, 60), prose(rng, 80) + " made-up@mail.example"]
    folder = write_documents(documents(spark, clean + planted), tmp_path)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(left) == [*range(20), 24]
    assert all(left[i] == clean[i] for i in range(20)) and left[24].endswith(" [EMAIL]")
    tokens = corpus_pipeline.run(spark, folder)
    assert sorted(r["doc_id"] for r in tokens.collect()) == sorted(left)
