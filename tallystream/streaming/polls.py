"""Vote tallies, contest decisions and surges over the message log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.lookup import require_unique
from tallystream.plans.polls import KEYWORD, decide, tally, votes
from tallystream.session import work_root
from tallystream.streaming import publish_version


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None, batch_fn=None, out=None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", out).start()


def tally_stream(log: DataFrame, out: str, checkpoint: str, keyword: str = KEYWORD,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish the whole current tally to ``out`` after every micro-batch.

    The running counts live in the state store; complete mode hands the
    full tally to each batch, which publishes it as a new version; readers
    take ``latest_version``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(batch, out, batch_id)

    return _start(tally(log, keyword), "complete", checkpoint, trigger, publish)


def decisions_stream(log: DataFrame, contests: DataFrame, routes: DataFrame, out: str,
                     checkpoint: str, keyword: str = KEYWORD,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish every contest's decision after every micro-batch of votes.

    A join may skip counts that no contest asks for, but running counts are only
    saved where they are read to the end, so the tally is stored before it is joined.
    """
    require_unique(routes, "choice", "the route table")
    work_root(log.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(decide(contests, batch.checkpoint(), routes), out, batch_id)

    return _start(tally(log, keyword), "complete", checkpoint, trigger, publish)


def surges(log: DataFrame, threshold: int = 20, delay: str = "4 hours", keyword: str = KEYWORD) -> DataFrame:
    """Closed minutes in which one choice received at least ``threshold`` votes."""
    timed = votes(log, keyword).withColumn("ts", F.timestamp_seconds("date"))
    counted = (
        timed.withWatermark("ts", delay)
        .groupBy(F.col("choice").alias("message"), F.window("ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .where(F.col("votes") >= threshold)
    )
    return counted.select("message", F.col("w.start").alias("minute_start"), "votes")


def surges_stream(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return _start(surges(log), "append", checkpoint, trigger, out=out)
