"""Click bursts and deduplication over a click stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.text import click_line
from tallystream.functions.time import iso_instant

WATERMARK = "1 second"


def closed_bursts(ticks: DataFrame, size_ms: int = 250, n: int = 2, delay: str = WATERMARK) -> DataFrame:
    """``Id, Count, TimeStamp`` per burst window, emitted once it closes.

    In append mode a window is emitted when the watermark (largest event time
    seen minus ``delay``) passes its end; rows arriving later than that are
    dropped by the state store.
    """
    counted = (
        ticks.where(F.col("event_time").isNotNull())
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", f"{size_ms} milliseconds").alias("w"), F.col("key"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= n)
    )
    return counted.select(
        F.col("key").alias("Id"),
        F.col("count").cast("long").alias("Count"),
        iso_instant(F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("TimeStamp"),
    )


def bursts_stream(ticks: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append closed burst windows to a Parquet folder (exactly once)."""
    return (
        closed_bursts(ticks)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def burst_export_stream(
    ticks: DataFrame, table_dir: str, text_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Closed bursts into a result table and a folder of click lines.

    Each micro-batch is written once to the table under its batch id and
    its lines are then written from that stored copy, so both outputs agree
    and a replayed batch overwrites only its own folders.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table_part = f"{table_dir}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(table_part)
        stored = spark.read.parquet(table_part)
        stored.select(click_line("Id", "Count", "TimeStamp")).write.mode("overwrite").text(
            f"{text_dir}/batch_id={batch_id}"
        )

    return (
        closed_bursts(ticks)
        .writeStream.outputMode("append")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def unique_ticks_stream(
    ticks: DataFrame, out: str, checkpoint: str, horizon: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Append the first delivery of each click id to ``out``.

    Each micro-batch keeps its earliest delivery of every id and drops ids that
    earlier batches stored within ``horizon`` before it, so only that much of
    the result is read again. A batch replayed after a restart replaces its own
    folder.
    """
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ticks.schema)}, batch_id long"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = F.min(F.struct("arrival_time", "key", "event_time")).alias("first")
        unique = batch.groupBy("tick_id").agg(first).select("tick_id", "first.*")
        if batch_id > 0:
            since = batch.agg(F.min("arrival_time") - F.expr(f"INTERVAL {horizon}")).first()[0]
            known = spark.read.schema(schema).parquet(out)
            if since is not None:
                known = known.where(F.col("arrival_time") >= F.lit(since))
            unique = unique.join(known.where(F.col("batch_id") < batch_id).select("tick_id"), "tick_id", "left_anti")
        unique.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return (
        ticks.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
