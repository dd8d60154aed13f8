"""Ratings of players and words, fitted together from who typed which word in time.

A player's skill and a word's difficulty explain each other: a player who drew
hard words hits fewer, and so does a word that met weak players. Both follow
from one model, in which the log odds of a hit are the skill minus the
difficulty, and every rating is drawn towards 0.

The fit is Newton's method. Each step solves its linear system by conjugate
gradients, as joins and sums over the table of players and the words they met.
Only a few totals reach the driver; ratings and directions stay in tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.plans.game import matches
from tallystream.session import fresh_dir
from tallystream.sources.tables import read_table

#: Largest error of a rating.
TOLERANCE = 0.005


def _stored(df: DataFrame, job: str = "ratings") -> DataFrame:
    """Write a step's table to the work folder and read it back, which ends its lineage."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _total(*values: Column) -> list[Column]:
    return [F.coalesce(F.sum(v), F.lit(0.0)).alias(f"s{i}") for i, v in enumerate(values)]


def meetings(spawns: DataFrame, attempts: DataFrame) -> DataFrame:
    """``session_id, word, trials, hits``: how often a player met a word and typed it in time."""
    hits = matches(spawns, attempts).select("spawn_id", F.lit(1).alias("hit"))
    return (
        spawns.join(hits, "spawn_id", "left")
        .groupBy("session_id", "word")
        .agg(F.count(F.lit(1)).alias("trials"), F.count("hit").alias("hits"))
    )


def _both_ways(met: DataFrame) -> DataFrame:
    """Every meeting seen from the player and from the word."""
    player = F.struct(F.lit("session").alias("kind"), F.col("session_id").cast("string").alias("id"))
    word = F.struct(F.lit("word").alias("kind"), F.col("word").alias("id"))
    ends = F.explode(F.array(F.struct(player.alias("node"), word.alias("other")), F.struct(word.alias("node"), player.alias("other"))))
    return met.select(ends.alias("end"), "trials", "hits").select("end.*", "trials", "hits")


def _slopes(links: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links with their weight in the linear system, and each node's slope ``r`` and own weight ``d``.

    ``value`` is a skill, or a difficulty with its sign turned, so that the log
    odds of a link are the sum of its two ends' values.
    """
    own = values.select("node", F.col("value").alias("own"))
    other = values.select(F.col("node").alias("other"), F.col("value").alias("others"))
    chance = 1 / (1 + F.exp(-(F.col("own") + F.col("others"))))
    weighed = _stored(
        links.join(own, "node").join(other, "other").select(
            "node", "other", "own", (F.col("trials") * chance * (1 - chance)).alias("w"),
            (F.col("hits") - F.col("trials") * chance).alias("left"),
        )
    )
    slopes = weighed.groupBy("node").agg(
        F.first("own").alias("value"), (F.sum("left") - F.first("own")).alias("r"), (F.sum("w") + 1).alias("d")
    )
    return weighed.select("node", "other", "w"), _stored(slopes)


def _direction(weighed: DataFrame, slopes: DataFrame, accuracy: float) -> DataFrame:
    """``node, value, step``: the Newton step, by conjugate gradients scaled with each node's own weight."""
    state = slopes.select("node", "value", "d", "r", (F.col("r") / F.col("d")).alias("p"), F.lit(0.0).alias("step"))
    first = None
    while True:
        sent = state.select(F.col("node").alias("other"), "p")
        pulled = weighed.join(sent, "other").groupBy("node").agg(F.sum(F.col("w") * F.col("p")).alias("pull"))
        now = _stored(state.join(pulled, "node").withColumn("q", F.col("d") * F.col("p") + F.col("pull")).drop("pull"))
        r, q, d = F.col("r"), F.col("q"), F.col("d")
        rr, pq, rq, qq = now.agg(*_total(r * r / d, F.col("p") * q, r * q / d, q * q / d)).first()
        if pq == 0:
            return now.select("node", "value", "step")
        first = first or rr
        along = rr / pq
        following = max(rr - 2 * along * rq + along * along * qq, 0.0)
        step = F.col("step") + along * F.col("p")
        if following <= accuracy**2 * first:
            return now.select("node", "value", step.alias("step"))
        left = r - along * q
        state = now.select(
            "node", "value", "d", left.alias("r"), (left / d + following / rr * F.col("p")).alias("p"), step.alias("step")
        )


def fit(met: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind, id, trials, hits, rating`` of every player (``session``) and ``word`` in ``met``.

    The ratings are those of highest likelihood less half their squares' sum.
    That sum bends by at least 1 in every direction, so the slope's length left
    over bounds the error of every rating: the fit ends once it is below
    ``tolerance``. No meetings give no ratings.
    """
    links = _stored(_both_ways(met))
    nodes = _stored(links.groupBy("node").agg(F.sum("trials").alias("trials"), F.sum("hits").alias("hits")))
    values, before, share = nodes.select("node", F.lit(0.0).alias("value")), None, 1.0
    while True:
        weighed, slopes = _slopes(links, values)
        length = slopes.agg(*_total(F.col("r") * F.col("r"))).first()[0] ** 0.5
        if length <= tolerance:
            break
        if before is not None and length >= before:
            share /= 2  # The step went too far: take half of it from where it began.
        else:
            base, before, share = _stored(_direction(weighed, slopes, min(0.1, length / 10))), length, 1.0
        values = base.select("node", (F.col("value") + share * F.col("step")).alias("value"))
    rating = F.when(F.col("node.kind") == "word", -F.col("value")).otherwise(F.col("value"))
    return nodes.join(slopes, "node").select("node.kind", "node.id", "trials", "hits", rating.alias("rating"))


def run_game_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Skill of every league session and difficulty of every word dropped in them."""
    return fit(meetings(read_table(spark, root, "league_spawns"), read_table(spark, root, "league_attempts")))
