"""Quality rules judged per document and per host.

Each document is measured by simple text rules. Rule failures are then summed
per host, and each host's failure rate is shrunk towards the corpus with a beta
prior fitted to all hosts, so that a host with few documents is not condemned by
a few bad ones. A document stays if it passes the rules itself and its host's
shrunk failure rate stays within ``MAX_HOST_FAILURE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import SPACED_WORD, let, matches, read_table, saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that occurs at least twice."""

    def covered(sorted_windows: Column) -> Column:
        def repeated(window: Column, i: Column) -> Column:
            near = [F.get(sorted_windows, i + step)["h"] == window["h"] for step in (-1, 1)]
            return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(sorted_windows, repeated), lambda w: w["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - p, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    windows = let(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    return let(
        windows,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), covered)
        ),
    )


def measure(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``row`` (the whole input row), ``host``, the metrics and ``base_failed``.

    A null or blank text has no words and fails the rules. Input columns sit
    inside ``row``, so none can clash with a metric's name.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(host).alias("host"),
        body.alias("body"),
        let(
            matches(body, SPACED_WORD),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(words).alias("n_repeat_words"),
            ),
        ).alias("of_words"),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(SPACED_WORD))
    measured = rows.select(
        "row",
        "host",
        "of_words.n_words",
        "of_words.word_chars",
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        "of_words.n_repeat_words",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed)


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each non-null host.

    The prior's mean is the corpus failure rate. Its weight follows from how much
    the hosts' rates vary beyond what their document counts alone explain.
    """
    hosts = saved(
        measured.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "host_failures",
    )
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.var_pop(rate).alias("variance"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    mean = prior["mean"] or 0.0
    spread = mean * (1 - mean)
    excess = max((prior["variance"] or 0.0) - spread * (prior["noise"] or 0.0), spread * 1e-4, 1e-12)
    weight = max(spread / excess - 1, 0.0)
    shrunk = (F.col("failed") + F.lit(weight * mean)) / (F.col("n") + F.lit(weight))
    return hosts.withColumn("rate", shrunk)


def judge(measured: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Add ``host_rate`` and ``kept``; documents without a host are judged alone."""
    rates = saved(host_rates(measured).select("host", F.col("rate").alias("host_rate")), "host_rates")
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_failure)
    return measured.join(rates, "host", "left").withColumn("kept", kept)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass both the rules and their host's verdict."""
    return judge(saved(measure(docs), "quality_documents")).filter("kept").select("row.*")


def run_host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics and verdict of every document."""
    measured = measure(read_table(spark, folder, "documents"))
    slim = saved(measured.select("row.doc_id", "host", *METRICS, "base_failed"), "quality_metrics")
    return judge(slim).select("doc_id", *METRICS, "base_failed", "kept", "host_rate")
