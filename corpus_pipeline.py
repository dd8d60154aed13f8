"""Prepare a document corpus for training: filter, deduplicate, clean and tokenize.

Each stage takes (session, documents, folder of input tables) and returns a
DataFrame, which is stored as Parquet before the next stage reads it. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm import bytepair, decontamination, privacy, quality, simhash
from tallystream.llm.common import read_table, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and whose host does too."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return privacy.mask_private(docs)


def token_digests(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of every document that is left."""
    return bytepair.digest_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], bytepair.RANKS))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("personal data", masked_documents),
    ("tokens", token_digests),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
