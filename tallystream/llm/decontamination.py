"""Find and remove training text that repeats benchmark items.

Every run of ``WINDOW`` consecutive benchmark words is normalised and hashed
into one small table. Documents are scanned window by window against it; hits
are verified word by word. An item shorter than a window counts as one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import (
    LETTER_WORD,
    ascii_lower,
    covered_length,
    let,
    matches,
    read_table,
    row_key,
    saved,
)

WINDOW = 10


def words_of(text: Column) -> Column:
    return matches(ascii_lower(text), LETTER_WORD)


def _hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words, by position."""
    return let(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *(F.get(w, i + k) for k in range(1, length))),
        ),
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window: ``length``, ``words``, its hash and its items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    size = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(size - (window - 1), F.lit(1)))
    cut = items.filter(size > 0).select(
        "item", F.explode(let(F.col("w"), lambda w: F.transform(starts, lambda i: F.slice(w, i, window)))).alias("words")
    )
    return (
        cut.groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select(F.size("words").alias("length"), "words", "items")
    )


def find_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``key`` and the candidate windows of each document that has any.

    The small side is a saved table, so Spark broadcasts it when its measured
    size allows and otherwise joins by shuffle; nothing here depends on it.
    """
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # 1 to WINDOW
    text_words = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), words_of(F.col("text")).alias("w"))
    hits = None
    for length in sorted(lengths):
        side = saved(
            windows.filter(F.col("length") == length).select(
                F.xxhash64(*(F.get("words", F.lit(k)) for k in range(length))).alias("h"), "words", "items"
            ),
            "benchmark_windows",
        )
        found = (
            text_words.select("key", F.posexplode(_hashes(F.col("w"), length)).alias("start", "h"))
            .join(side, "h")
            .select("key", "start", (F.col("start") + length).alias("stop"), "words", "items")
        )
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return None
    return hits.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "stop", "words", "items"))).alias("hits"))


def mark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the input row), ``n_words``, verified ``hits`` and ``n_hit``.

    Null and blank texts have no words and so no hits. Repeated rows are marked
    alike. An empty benchmark marks nothing.
    """
    windows = saved(benchmark_windows(benchmark, window), "benchmark_items")
    keyed = docs.select(
        F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"), F.col("text").alias("body")
    )
    hits = find_hits(docs, windows)
    if hits is None:
        joined = keyed.withColumn("hits", F.expr("CAST(NULL AS ARRAY<STRUCT<start: INT, stop: INT, words: ARRAY<STRING>, items: ARRAY<STRING>>>)"))
    else:
        joined = keyed.join(hits, "key", "left")
    verified = F.when(
        F.col("hits").isNotNull(),
        let(
            words_of(F.col("body")),
            lambda w: F.filter("hits", lambda x: F.slice(w, x["start"] + 1, F.size(x["words"])) == x["words"]),
        ),
    )
    n_words = F.regexp_count(F.coalesce("body", F.lit("")), F.lit(LETTER_WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")))
    return joined.select("row", n_words.cast("long").alias("n_words"), verified.alias("hits")).withColumn(
        "n_hit", F.coalesce(covered_length(F.col("hits")), F.lit(0).cast("long"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    return mark(docs, benchmark).filter("n_hit = 0").select("row.*")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words, words inside benchmark windows and the items met, per document."""
    marked = mark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    found = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda x: x["items"])))), F.array().cast("array<string>"))
    return marked.select("row.doc_id", "n_words", "n_hit", found.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
