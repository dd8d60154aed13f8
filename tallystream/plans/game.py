"""The typing game: words drop into a session and live 8.4 s; players type.

A typed word consumes the live word of the same text in the same session.
These jobs match attempts to words, label the words nobody typed (expired,
or replaced by a new drop of the same word), score sessions and words,
estimate typing-time percentiles, find near misses, and learn how likely a
dropped word is to be typed in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.time import MICROS_PER_MILLI, epoch_micros, floor_div, utc_date
from tallystream.operators.matching import match_live, next_entry_gap
from tallystream.session import work_root
from tallystream.sources.tables import read_table

# A dropped word lives 28 steps of 300 ms.
TTL_MS = 8400


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "spawns"), read_table(spark, root, "attempts")


def matches(spawns: DataFrame, attempts: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """``spawn_id, attempt_id, session_id, word, latency_ms`` per consumed word."""
    entries = spawns.select(
        "session_id", F.col("word").alias("text"), F.col("spawn_id").alias("entry_id"),
        F.col("spawned_at").alias("entry_ts"),
    )
    probes = attempts.select(
        "session_id", F.col("typed").alias("text"), F.col("attempt_id").alias("probe_id"),
        F.col("typed_at").alias("probe_ts"),
    )
    found = match_live(entries, probes, ["session_id", "text"], ttl_ms * MICROS_PER_MILLI)
    return found.select(
        F.col("entry_id").alias("spawn_id"),
        F.col("probe_id").alias("attempt_id"),
        "session_id",
        F.col("text").alias("word"),
        floor_div(F.col("probe_us") - F.col("entry_us"), MICROS_PER_MILLI).alias("latency_ms"),
    )


def run_match_typed_words(spark: SparkSession, root: str) -> DataFrame:
    """Consumed words with their attempt and typing time."""
    return matches(*_inputs(spark, root))


def spawn_outcomes(spawns: DataFrame, found: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Every drop with its outcome: matched (with attempt and latency), replaced or expired.

    One left join of the drops with the matches, plus the gap to the key's
    next drop, labels every drop in a single pass.
    """
    entries = spawns.select(
        "spawn_id", "session_id", "word", F.col("spawn_id").alias("entry_id"),
        F.col("spawned_at").alias("entry_ts"),
    )
    gaps = next_entry_gap(entries, ["session_id", "word"], ttl_ms * MICROS_PER_MILLI)
    hits = found.select("spawn_id", "attempt_id", "latency_ms")
    labelled = gaps.join(hits, "spawn_id", "left")
    replaced = F.col("next_gap_us").isNotNull() & (F.col("next_gap_us") < ttl_ms * MICROS_PER_MILLI)
    outcome = (
        F.when(F.col("attempt_id").isNotNull(), F.lit("matched"))
        .when(replaced, F.lit("replaced"))
        .otherwise(F.lit("expired"))
    )
    return labelled.select("spawn_id", "session_id", "word", outcome.alias("outcome"), "attempt_id", "latency_ms")


def unmatched(spawns: DataFrame, found: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Words nobody consumed: 'replaced' if dropped again while live, else 'expired'."""
    return spawn_outcomes(spawns, found, ttl_ms).where(F.col("outcome") != "matched").select(
        "spawn_id", "session_id", "word", "outcome"
    )


def run_unmatched_spawns(spark: SparkSession, root: str) -> DataFrame:
    """Words nobody typed: expired or replaced."""
    spawns, attempts = _inputs(spark, root)
    return unmatched(spawns, matches(spawns, attempts))


def session_scores(spawns: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per session: spawns by outcome, attempts, wasted attempts, accuracy, speed."""
    outcomes = spawn_outcomes(spawns, matches(spawns, attempts))
    per_spawn = outcomes.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("spawns"),
        F.count(F.when(F.col("outcome") == "matched", 1)).alias("matched"),
        F.count(F.when(F.col("outcome") == "expired", 1)).alias("expired"),
        F.count(F.when(F.col("outcome") == "replaced", 1)).alias("replaced"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    per_attempt = attempts.groupBy("session_id").agg(F.count(F.lit(1)).alias("attempts"))
    joined = per_spawn.join(per_attempt, "session_id", "full_outer")
    zero = F.lit(0).cast("long")
    matched = F.coalesce("matched", zero)
    tries = F.coalesce("attempts", zero)
    return joined.select(
        "session_id",
        F.coalesce("spawns", zero).alias("spawns"),
        matched.alias("matched"),
        F.coalesce("expired", zero).alias("expired"),
        F.coalesce("replaced", zero).alias("replaced"),
        tries.alias("attempts"),
        (tries - matched).alias("wasted"),
        F.when(tries > 0, matched / tries).alias("accuracy"),
        F.col("mean_latency_ms").cast("double"),
    )


def run_session_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per session: outcomes, attempts, wasted attempts, accuracy, mean typing
    time.
    """
    return session_scores(*_inputs(spark, root))


def word_difficulty(spawns: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per word: drops, hits, hit rate and exact median typing time.

    The exact median keeps one count per distinct latency, and latencies are
    whole milliseconds under the time to live, so its state is bounded.
    """
    found = matches(spawns, attempts)
    hits = found.groupBy("word").agg(
        F.count(F.lit(1)).alias("matched"), F.median("latency_ms").alias("median_latency_ms")
    )
    drops = spawns.groupBy("word").agg(F.count(F.lit(1)).alias("spawns"))
    joined = drops.join(hits, "word", "left")
    matched = F.coalesce("matched", F.lit(0).cast("long"))
    return joined.select(
        "word", "spawns", matched.alias("matched"), (matched / F.col("spawns")).alias("hit_rate"),
        F.col("median_latency_ms").cast("double"),
    )


def run_word_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Per word: drops, hits, hit rate, median typing time."""
    return word_difficulty(*_inputs(spark, root))


def latency_quantiles(spawns: DataFrame, attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the drop: hits and estimated typing-time percentiles."""
    found = matches(spawns, attempts).join(spawns.select("spawn_id", "spawned_at"), "spawn_id")
    q = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return found.groupBy(utc_date("spawned_at").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), q.alias("_q")
    ).select(
        "day", "matches",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])],
    )


def run_typing_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily typing-time percentiles of hits."""
    return latency_quantiles(*_inputs(spark, root))


def _strip_lower(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def near_misses(spawns: DataFrame, attempts: DataFrame, ttl_ms: int = TTL_MS) -> DataFrame:
    """Unmatched attempts naming a live word up to case and surrounding spaces.

    Candidate words are joined on session, normalized text and a time bucket
    one lifetime wide (each word is offered to its own and the next bucket),
    so a pair is formed only for words live at the attempt.
    """
    ttl_us = ttl_ms * MICROS_PER_MILLI
    missed = attempts.where(F.col("typed").isNotNull()).join(
        matches(spawns, attempts).select("attempt_id"), "attempt_id", "left_anti"
    )
    probes = missed.select(
        "attempt_id", "session_id", "typed", _strip_lower("typed").alias("_norm"),
        epoch_micros("typed_at").alias("_t"),
    ).withColumn("_b", floor_div("_t", ttl_us))
    words = spawns.select(
        "spawn_id", F.col("session_id").alias("_s"), "word", F.lower("word").alias("_wnorm"),
        epoch_micros("spawned_at").alias("_w"),
    ).withColumn("_wb", F.explode(F.array(floor_div("_w", ttl_us), floor_div("_w", ttl_us) + 1)))
    pairs = probes.join(
        words,
        (probes["session_id"] == words["_s"]) & (probes["_norm"] == words["_wnorm"]) & (probes["_b"] == words["_wb"]),
    ).where((F.col("_t") - F.col("_w") >= 0) & (F.col("_t") - F.col("_w") < F.lit(ttl_us)))
    best = pairs.groupBy("attempt_id", "session_id", "typed").agg(
        F.max_by(F.struct("spawn_id", "word"), F.struct("_w", "spawn_id")).alias("_s")
    )
    return best.select(
        "attempt_id", "session_id", "typed", F.col("_s.spawn_id").alias("spawn_id"),
        F.col("_s.word").alias("word"),
        F.when(F.col("typed") == F.col("_s.word"), F.lit("repeat")).otherwise(F.lit("case_or_space")).alias("reason"),
    )


def run_near_miss_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched attempts that named a live word up to case and spaces, or
    repeated a hit.
    """
    return near_misses(*_inputs(spark, root))


def spawn_features(spawns: DataFrame, attempts: DataFrame, word_list: DataFrame) -> DataFrame:
    """One row per drop with its features and whether it was typed in time.

    Features: word length, the word's current happiness score (0 when the
    list lacks it), screen lane, and the session's pace in drops per minute.
    """
    found = matches(spawns, attempts).select("spawn_id", F.lit(1.0).alias("_hit"))
    pace = spawns.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_n"),
        ((F.max(epoch_micros("spawned_at")) - F.min(epoch_micros("spawned_at"))) / 6e7).alias("_minutes"),
    ).select("session_id", (F.col("_n") / F.greatest(F.col("_minutes"), F.lit(1.0))).alias("pace"))
    scores = word_list.select("word", F.col("happs").alias("score"))
    return (
        spawns.join(found, "spawn_id", "left")
        .join(pace, "session_id")
        .join(scores, "word", "left")
        .select(
            "spawn_id", "session_id", "word",
            F.length("word").cast("double").alias("length"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.col("lane").cast("double").alias("lane"),
            "pace",
            F.coalesce("_hit", F.lit(0.0)).alias("label"),
        )
    )


FEATURES = ("length", "score", "lane", "pace")


def hit_model(features: DataFrame, holdout_share: float = 0.2, seed: int = 99) -> DataFrame:
    """Fit a logistic regression on most sessions and score held-out sessions.

    Sessions, not drops, are split (by a seeded hash of the session id), so a
    session's pace never leaks from training into evaluation. Returns the
    held-out drops with their label and predicted chance of a hit.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # The features come from the whole matching job; materialize them once in
    # the checkpoint folder so fitting, scaling and scoring all read them.
    work_root(features.sparkSession)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "session_id"), F.lit(1000))
    split = features.withColumn("_holdout", bucket < int(holdout_share * 1000)).checkpoint()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_raw").transform(split)
    train = assembled.where(~F.col("_holdout"))
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15).fit(
        scaler.transform(train)
    )
    held = model.transform(scaler.transform(assembled.where(F.col("_holdout"))))
    return held.select(
        "spawn_id", "session_id", "word", *FEATURES, "label",
        vector_to_array("probability")[1].alias("p_hit"),
    )


def run_miss_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out drops with the fitted chance of being typed in time."""
    from tallystream.plans.lexicon import current_word_list

    spawns, attempts = _inputs(spark, root)
    word_list = current_word_list(read_table(spark, root, "lexicon_pages"))
    return hit_model(spawn_features(spawns, attempts, word_list))
