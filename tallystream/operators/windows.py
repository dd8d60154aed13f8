"""Event-time windows over keyed events: tumbling, sliding and multi-size.

All windows are epoch aligned, ``[start, start+size)``, computed from epoch
microseconds. Counting uses partial aggregation before the shuffle, and the
grouping key includes the window, so a key that holds much of the data is
spread over its windows rather than landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.time import (
    MICROS_PER_MILLI,
    epoch_micros,
    floor_to,
    tumble_start_us,
)


def timed(events: DataFrame, ts: str = "event_time") -> DataFrame:
    """Events that have an event time; rows without one cannot be windowed."""
    return events.where(F.col(ts).isNotNull())


def windowed_counts(
    events: DataFrame, size_ms: int, key: str = "key", ts: str = "event_time"
) -> DataFrame:
    """``key, start_us, count``: rows per key and tumbling window.

    A null key is its own group; empty windows give no row.
    """
    return (
        timed(events, ts)
        .select(F.col(key).alias("key"), tumble_start_us(ts, size_ms).alias("start_us"))
        .groupBy("key", "start_us")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def distinct_windowed_counts(
    events: DataFrame,
    size_ms: int,
    distinct_col: str,
    key: str = "key",
    ts: str = "event_time",
) -> DataFrame:
    """``key, start_us, count`` counting distinct ``distinct_col`` values."""
    return (
        timed(events, ts)
        .select(
            F.col(key).alias("key"),
            tumble_start_us(ts, size_ms).alias("start_us"),
            F.col(distinct_col).alias("_id"),
        )
        .groupBy("key", "start_us")
        .agg(F.count_distinct("_id").alias("count"))
    )


def sliding_starts_us(ts: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window that holds ``ts``."""
    us = epoch_micros(ts)
    size, slide = size_ms * MICROS_PER_MILLI, slide_ms * MICROS_PER_MILLI
    per_event = -(-size // slide)
    base = floor_to(us, slide)
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(per_event - 1)), lambda k: base - k.cast("long") * slide
    )
    return F.filter(starts, lambda s: s + F.lit(size) > us)


def sliding_counts(
    events: DataFrame, size_ms: int, slide_ms: int, key: str = "key", ts: str = "event_time"
) -> DataFrame:
    """``key, start_us, count`` over windows of ``size_ms`` every ``slide_ms``."""
    return (
        timed(events, ts)
        .select(
            F.col(key).alias("key"),
            F.explode(sliding_starts_us(ts, size_ms, slide_ms)).alias("start_us"),
        )
        .groupBy("key", "start_us")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def multi_size_counts(
    events: DataFrame, sizes_ms: Sequence[int], key: str = "key", ts: str = "event_time"
) -> DataFrame:
    """``size_ms, key, start_us, count`` for several window sizes in one scan.

    Each row is expanded to one (size, start) pair per size before the single
    shuffle, so the input is read once whatever the number of sizes.
    """
    us = epoch_micros(ts)
    pairs = F.array(
        *[
            F.struct(
                F.lit(size).cast("long").alias("size_ms"),
                floor_to(us, size * MICROS_PER_MILLI).alias("start_us"),
            )
            for size in sizes_ms
        ]
    )
    return (
        timed(events, ts)
        .select(F.col(key).alias("key"), F.inline(pairs))
        .groupBy("size_ms", "key", "start_us")
        .agg(F.count(F.lit(1)).alias("count"))
    )
