"""SMS polls: tally keyword votes from the message log and decide contests.

A message is a vote when its lower-cased text contains the keyword; its
choice is the lower-cased text with the keyword and every plain space
removed. Every vote row counts: there is no one-vote-per-phone rule unless a
job says so. Contests pit two choices against each other; ties go to the
second choice, and the winner's link comes from the route table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import is_vote, normalize_choice
from tallystream.functions.time import MICROS_PER_SECOND, epoch_micros, floor_div, floor_to
from tallystream.operators.lookup import require_unique
from tallystream.operators.scans import with_place, with_running_total
from tallystream.plans.requests import ingest
from tallystream.session import fresh_dir, fresh_table
from tallystream.sources.sinks import append_rows
from tallystream.sources.tables import SCHEMAS, in_stored_order, read_table

# The poll's keyword, as sent in each vote message.
KEYWORD = "bdxio"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sms_log")


def votes(log: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Vote rows of the log with their normalized ``choice``."""
    return log.where(is_vote("message", keyword)).withColumn(
        "choice", normalize_choice("message", keyword)
    )


def tally(log: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """``message, nb``: votes per normalized choice over the whole log."""
    return (
        votes(log, keyword)
        .groupBy(F.col("choice").alias("message"))
        .agg(F.count(F.lit(1)).alias("nb"))
    )


def run_tally_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes per normalized choice."""
    return tally(_log(spark, root))


def contest_counts(contests: DataFrame, counts: DataFrame) -> DataFrame:
    """Both choices' vote counts per contest; a missing choice scores 0.

    Each contest is unpivoted into its two choices so that the tally, whose
    size grows with free text, is joined once rather than twice.
    """
    sides = contests.select(
        "contest_id",
        "choice1",
        "choice2",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("choice1").alias("choice")),
                F.struct(F.lit(2).alias("side"), F.col("choice2").alias("choice")),
            )
        ),
    )
    scored = sides.join(counts, sides["choice"] == counts["message"], "left")
    nb = F.coalesce(counts["nb"], F.lit(0))
    return scored.groupBy("contest_id", "choice1", "choice2").agg(
        F.max(F.when(F.col("side") == 1, nb)).cast("long").alias("nb1"),
        F.max(F.when(F.col("side") == 2, nb)).cast("long").alias("nb2"),
    )


def pick_winner(df: DataFrame) -> DataFrame:
    """``winner``: choice1 only if it has strictly more votes, else choice2."""
    return df.withColumn(
        "winner", F.when(F.col("nb1") > F.col("nb2"), F.col("choice1")).otherwise(F.col("choice2"))
    )


def route_winner(df: DataFrame, routes: DataFrame) -> DataFrame:
    """``url`` of the winner from the route table, or '' when it has none."""
    require_unique(routes, "choice", "the route table")
    r = routes.select(F.col("choice").alias("_choice"), F.col("url").alias("_url"))
    joined = df.join(r, df["winner"] == r["_choice"], "left")
    return joined.withColumn("url", F.coalesce("_url", F.lit(""))).drop("_choice", "_url")


def decide(contests: DataFrame, counts: DataFrame, routes: DataFrame) -> DataFrame:
    """Winner and link for every contest, given a vote tally."""
    decided = route_winner(pick_winner(contest_counts(contests, counts)), routes)
    return decided.select("contest_id", "choice1", "choice2", "nb1", "nb2", "winner", "url")


def run_decide_contests(spark: SparkSession, root: str) -> DataFrame:
    """Both choices' counts, winner (ties to the second) and its link, per
    contest.
    """
    counts = tally(_log(spark, root))
    return decide(read_table(spark, root, "contests"), counts, read_table(spark, root, "routes"))


def heavy_voters(log: DataFrame, min_votes: int = 10, keyword: str = KEYWORD) -> DataFrame:
    """Phone numbers that sent at least ``min_votes`` votes."""
    return (
        votes(log, keyword)
        .where(F.col("telnumber").isNotNull())
        .groupBy("telnumber")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count_distinct("choice").alias("choices"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("votes") >= min_votes)
    )


def run_heavy_voters(spark: SparkSession, root: str) -> DataFrame:
    """Numbers with 10+ votes, their distinct choices and first and last dates."""
    return heavy_voters(_log(spark, root))


def latest_vote_tally(log: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Tally counting only each phone number's latest vote.

    The latest vote is the maximum of (date, choice) per number, found by a
    partial-then-final aggregation rather than a window over each number.
    """
    latest = (
        votes(log, keyword)
        .where(F.col("telnumber").isNotNull() & (F.col("telnumber") != ""))
        .groupBy("telnumber")
        .agg(F.max(F.struct("date", "choice")).alias("_last"))
    )
    return latest.groupBy(F.col("_last.choice").alias("message")).agg(
        F.count(F.lit(1)).alias("nb")
    )


def run_latest_vote_tally(spark: SparkSession, root: str) -> DataFrame:
    """Tally of each number's latest vote."""
    return latest_vote_tally(_log(spark, root))


def _seconds_bucket(date_col: str, seconds: int):
    return F.timestamp_seconds(floor_to(date_col, seconds))


def hourly_tally(log: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Votes per choice per UTC hour of the message date."""
    return (
        votes(log, keyword)
        .groupBy(_seconds_bucket("date", 3600).alias("hour_start"), F.col("choice").alias("message"))
        .agg(F.count(F.lit(1)).alias("nb"))
    )


def run_hourly_vote_tally(spark: SparkSession, root: str) -> DataFrame:
    """Votes per choice per UTC hour."""
    return hourly_tally(_log(spark, root))


def top_choices(log: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Per UTC hour, the choice with the most votes and its share; ties go to the last code."""
    best = F.max(F.struct("nb", "message")).alias("best")
    return (
        hourly_tally(log, keyword)
        .groupBy("hour_start")
        .agg(best, F.sum("nb").alias("total"))
        .select("hour_start", "best.message", "best.nb", (F.col("best.nb") / F.col("total")).alias("share"))
    )


def run_surge_top_choices(spark: SparkSession, root: str) -> DataFrame:
    """The leading choice of every hour."""
    return top_choices(_log(spark, root))


def distinct_voters(log: DataFrame, rsd: float | None = None, keyword: str = KEYWORD) -> DataFrame:
    """Distinct phone numbers per choice.

    Exact by default (a two-phase distinct aggregation); pass ``rsd`` for a
    HyperLogLog++ estimate when the (choice, number) pairs are too many to
    shuffle.
    """
    distinct = F.count_distinct("telnumber") if rsd is None else F.approx_count_distinct("telnumber", rsd)
    return (
        votes(log, keyword)
        .where(F.col("telnumber").isNotNull())
        .groupBy(F.col("choice").alias("message"))
        .agg(distinct.alias("voters_estimate"))
    )


def run_approx_distinct_voters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct numbers per choice."""
    return distinct_voters(_log(spark, root))


def unknown_choices(log: DataFrame, routes: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Tally rows whose choice has no route: unknown codes, '' or punctuation."""
    known = routes.select(F.col("choice").alias("message"))
    return tally(log, keyword).join(known, "message", "left_anti")


def run_unknown_choice_votes(spark: SparkSession, root: str) -> DataFrame:
    """Tally rows whose choice has no route."""
    return unknown_choices(_log(spark, root), read_table(spark, root, "routes"))


def duplicates(log: DataFrame) -> DataFrame:
    """Log rows stored more than once, with their number of copies."""
    return (
        log.groupBy("date", "telnumber", "message")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def run_sms_log_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Log rows stored more than once, with copies."""
    return duplicates(_log(spark, root))


def vote_surges(log: DataFrame, threshold: int = 20, keyword: str = KEYWORD) -> DataFrame:
    """Minutes in which one choice received at least ``threshold`` votes."""
    return (
        votes(log, keyword)
        .groupBy(F.col("choice").alias("message"), _seconds_bucket("date", 60).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .where(F.col("votes") >= threshold)
    )


def run_vote_surges(spark: SparkSession, root: str) -> DataFrame:
    """Minutes in which a choice got 20+ votes."""
    return vote_surges(_log(spark, root))


def late_votes(log: DataFrame, delay_s: int = 4 * 3600, keyword: str = KEYWORD,
               bucket: int = 1_000_000) -> DataFrame:
    """Votes a stream with a ``delay_s`` watermark on ``date`` would drop.

    The log is taken in the order of its long column ``position``. A row's
    watermark is the largest ``date`` among rows stored before it, minus the
    delay; a vote is late when the end of its minute is at or before that
    watermark. Rows are scanned in buckets of ``bucket`` positions.
    """
    from tallystream.operators.scans import with_max_before

    scanned = with_max_before(log, "position", "date", bucket, "_before")
    watermark = F.col("_before") - F.lit(delay_s)
    minute_end = floor_to("date", 60) + F.lit(60)
    late = scanned.where(
        is_vote("message", keyword) & F.col("_before").isNotNull() & (minute_end <= watermark)
    )
    return late.select(
        "position", "date", "telnumber", "message",
        normalize_choice("message", keyword).alias("choice"),
        watermark.alias("watermark_date"),
        (watermark - F.col("date")).alias("behind_s"),
    )


def run_late_vote_audit(spark: SparkSession, root: str) -> DataFrame:
    """Votes a 4 h watermark on the log's stored order would drop, with that
    watermark.
    """
    return late_votes(in_stored_order(_log(spark, root)))


def decide_when_asked(contests: DataFrame, log: DataFrame, routes: DataFrame, keyword: str = KEYWORD,
                      bucket_s: int = 3600) -> DataFrame:
    """Winner and link of every contest on the votes dated at or before its ``asked_at``.

    Votes are counted per choice and second, and lined up by time with the
    contests' choices; a running total per choice then answers every contest, so
    no contest meets the votes one by one.
    """
    require_unique(routes, "choice", "the route table")
    cast = votes(log, keyword).groupBy("choice", F.col("date").alias("second")).agg(F.count(F.lit(1)).alias("n"))
    side = lambda i: F.struct(F.lit(i).alias("side"), F.col(f"choice{i}").alias("choice"))
    second = floor_div(epoch_micros("asked_at"), MICROS_PER_SECOND).alias("second")
    asked = contests.select("contest_id", second, F.inline(F.array(side(1), side(2)))).where(F.col("choice").isNotNull())
    line = cast.unionByName(asked.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)
    seen = with_running_total(line, "choice", "second", "n", bucket_s, "nb").where(F.col("contest_id").isNotNull())
    of = lambda i: F.coalesce(F.max(F.when(F.col("side") == i, F.col("nb"))), F.lit(0)).cast("long").alias(f"nb{i}")
    counted = contests.join(seen.groupBy("contest_id").agg(of(1), of(2)), "contest_id", "left").fillna(0, ["nb1", "nb2"])
    return route_winner(pick_winner(counted), routes).select(
        "contest_id", "asked_at", "choice1", "choice2", "nb1", "nb2", "winner", "url"
    )


def run_replay_poll(spark: SparkSession, root: str) -> DataFrame:
    """Log every gateway request behind the stored messages, then decide each
    contest on the votes that had arrived when it was asked.
    """
    out, log = fresh_dir(spark, "replay_poll"), fresh_table("replayed_log")
    append_rows(_log(spark, root), log, SCHEMAS["sms_log"], f"{out}/log")
    ingest(read_table(spark, root, "sms_requests"), log, fresh_table("replayed_rejects"), f"{out}/log", f"{out}/rejects")
    return decide_when_asked(read_table(spark, root, "contests"), spark.table(log), read_table(spark, root, "routes"))


def stuffing(log: DataFrame, threshold: int = 20, keyword: str = KEYWORD) -> DataFrame:
    """What each choice keeps, and where it places, if a phone counts once per surge.

    A surge is a minute in which a choice got ``threshold`` votes. Votes without a
    number are never surplus. Votes are first counted per choice, minute and phone.
    """
    phones = votes(log, keyword).groupBy(F.col("choice").alias("message"), _seconds_bucket("date", 60).alias("minute"), "telnumber")
    counted = phones.agg(F.count(F.lit(1)).alias("n"))
    extra = F.when(F.col("telnumber") != "", F.col("n") - 1).otherwise(0)
    minutes = counted.groupBy("message", "minute").agg(F.sum("n").alias("votes"), F.sum(extra).alias("extra"))
    surplus = F.sum(F.when(F.col("votes") >= threshold, F.col("extra")).otherwise(0))
    choices = minutes.groupBy("message").agg(F.sum("votes").alias("nb"), surplus.alias("surplus"))
    placed = with_place(with_place(choices.withColumn("kept", F.col("nb") - F.col("surplus")), "nb", "place"), "kept", "kept_place")
    return placed.select("message", "nb", "surplus", "kept", "place", "kept_place")


def run_stuffing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Votes that phones repeated within surges of the live finals, and the places without them."""
    return stuffing(read_table(spark, root, "finale_log"))
