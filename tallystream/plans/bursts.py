"""Click bursts: keys that repeat inside short event-time windows.

The core job reads clicks, counts them per key in 250 ms epoch-aligned
windows, keeps windows with at least two clicks and stamps each with the last
millisecond of its window. The other jobs here vary the window (sliding,
sessions, several sizes), clean the input (redeliveries), audit lateness, or
rank and summarize the bursts.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallystream.functions.text import click_line, element_line, tag_millis
from tallystream.functions.time import (
    MICROS_PER_MILLI,
    epoch_micros,
    floor_div,
    floor_to,
    iso_instant,
    micros_to_ts,
    result_time_us,
    tumble_start_us,
    utc_date,
)
from tallystream.operators.scans import time_runs, with_max_before
from tallystream.operators.udf import flat_map
from tallystream.operators.windows import (
    distinct_windowed_counts,
    multi_size_counts,
    sliding_counts,
    timed,
    windowed_counts,
)
from tallystream.session import fresh_dir, fresh_table, scalar
from tallystream.sources.events import as_events
from tallystream.sources.sinks import read_lines, replace_rows, write_lines
from tallystream.sources.tables import columns, read_table, table_path

SIZE_MS = 250
MIN_COUNT = 2

RESULT_SCHEMA = StructType(
    [
        StructField("Id", StringType()),
        StructField("Count", LongType()),
        StructField("TimeStamp", StringType()),
    ]
)


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def burst_windows(
    ticks: DataFrame, size_ms: int = SIZE_MS, n: int = MIN_COUNT, key: str = "key",
    ts: str = "event_time",
) -> DataFrame:
    """``key, start_us, count`` for windows where a key has at least ``n`` rows."""
    return windowed_counts(ticks, size_ms, key, ts).where(F.col("count") >= n)


def to_result_rows(windows: DataFrame, size_ms: int = SIZE_MS) -> DataFrame:
    """Project window counts to ``Id, Count, TimeStamp``."""
    return windows.select(
        F.col("key").alias("Id"),
        F.col("count").cast("long").alias("Count"),
        iso_instant(micros_to_ts(result_time_us("start_us", size_ms))).alias("TimeStamp"),
    )


def detect_bursts(
    ticks: DataFrame, size_ms: int = SIZE_MS, n: int = MIN_COUNT, key: str = "key",
    ts: str = "event_time",
) -> DataFrame:
    """Every (key, window) with at least ``n`` clicks, as ``Id, Count, TimeStamp``."""
    return to_result_rows(burst_windows(ticks, size_ms, n, key, ts), size_ms)


def run_hourly_event_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least two events in one UTC hour, in any session time zone."""
    events = as_events(spark.read.parquet(table_path(root, "events")), "user_id", "ts")
    return detect_bursts(events.where(F.col("event_time").isNotNull()), size_ms=3_600_000)


def run_detect_bursts(spark: SparkSession, root: str) -> DataFrame:
    """``Id, Count, TimeStamp`` per key and 250 ms window with at least 2
    clicks; TimeStamp is the window's last millisecond, ISO 8601 UTC.
    """
    return detect_bursts(_ticks(spark, root))


def export_bursts(bursts: DataFrame, text_path: str, table: str, location: str | None = None) -> DataFrame:
    """Write bursts to a result table and to a folder of click lines.

    The bursts are computed once: they replace the table's rows, and the
    lines are then written from the table, so both outputs hold the same rows
    and nothing is cached in executor memory. Returns the table's rows with
    their lines.
    """
    spark = bursts.sparkSession
    replace_rows(bursts, table, RESULT_SCHEMA, location)
    stored = spark.table(table)
    write_lines(stored.select(click_line("Id", "Count", "TimeStamp")), text_path)
    return stored.withColumn("line", click_line("Id", "Count", "TimeStamp"))


def run_burst_click_export(spark: SparkSession, root: str) -> DataFrame:
    """The bursts, after replacing a result table's rows and a folder of ``Id:
    … / NbClicks: … / Timestamp: …`` lines.
    """
    out = fresh_dir(spark, "burst_click_export")
    return export_bursts(
        detect_bursts(_ticks(spark, root)),
        f"{out}/lines",
        fresh_table("burst_clicks"),
        f"{out}/table",
    )


def element_lines(ticks: DataFrame, size_ms: int = SIZE_MS, n: int = MIN_COUNT) -> DataFrame:
    """``Element: {key} Value: {count} Timestamp: {time}`` per burst."""
    rows = detect_bursts(ticks, size_ms, n)
    return rows.select(element_line("Id", "Count", "TimeStamp").alias("line"))


def run_burst_element_lines(spark: SparkSession, root: str) -> DataFrame:
    """``Element: … Value: … Timestamp: …`` lines, read back from the folder
    they were written to.
    """
    path = f"{fresh_dir(spark, 'burst_element_lines')}/lines"
    write_lines(element_lines(_ticks(spark, root)), path)
    return read_lines(spark, path)


def tick_tags(ticks: DataFrame) -> DataFrame:
    """``tick_id, tag`` with tag ``{key}:{epoch ms}`` for every row."""
    return ticks.select("tick_id", tag_millis("key", "event_time").alias("tag"))


def run_tick_tags(spark: SparkSession, root: str) -> DataFrame:
    """``key:epoch-ms`` per click (rounded down, null without a time)."""
    return tick_tags(_ticks(spark, root))


def window_table(windows: DataFrame, size_ms: int) -> DataFrame:
    return windows.select(
        "key",
        micros_to_ts("start_us").alias("window_start"),
        micros_to_ts(F.col("start_us") + size_ms * MICROS_PER_MILLI).alias("window_end"),
        F.col("count").alias("ticks"),
    )


def windowed_tick_counts(ticks: DataFrame, size_ms: int = SIZE_MS) -> DataFrame:
    """Clicks per key and window, with no threshold."""
    return window_table(windowed_counts(ticks, size_ms), size_ms)


def run_windowed_tick_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per key and 250 ms window, no threshold."""
    return windowed_tick_counts(_ticks(spark, root))


def dedup_ticks(ticks: DataFrame) -> DataFrame:
    """One row per click id: its earliest delivery and its number of deliveries.

    The earliest row is the minimum of (arrival_time, key, event_time), nulls
    first, taken in one partial-then-final aggregation per id.
    """
    first = F.min(F.struct("arrival_time", "key", "event_time"))
    return (
        ticks.groupBy("tick_id")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            "tick_id",
            F.col("_first.key").alias("key"),
            F.col("_first.event_time").alias("event_time"),
            F.col("_first.arrival_time").alias("first_arrival"),
            "deliveries",
        )
    )


DEDUP_SCHEMA = columns(
    "tick_id bigint, key string, event_time timestamp, first_arrival timestamp, deliveries bigint"
)


def run_dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One row per click id: earliest delivery, its key and time, number of
    deliveries (also written as a table).
    """
    out = fresh_dir(spark, "dedup_ticks")
    table = fresh_table("unique_ticks")
    replace_rows(dedup_ticks(_ticks(spark, root)), table, DEDUP_SCHEMA, f"{out}/table")
    return spark.table(table)


def detect_bursts_deduplicated(
    ticks: DataFrame, size_ms: int = SIZE_MS, n: int = MIN_COUNT
) -> DataFrame:
    """Bursts counting each click id once, so redeliveries cannot make one."""
    counts = distinct_windowed_counts(ticks, size_ms, "tick_id")
    return to_result_rows(counts.where(F.col("count") >= n), size_ms)


def run_detect_bursts_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Bursts counting each click id once."""
    return detect_bursts_deduplicated(_ticks(spark, root))


def late_ticks(
    ticks: DataFrame, delay_ms: int = 1000, size_ms: int = SIZE_MS, bucket_ms: int = 600_000
) -> DataFrame:
    """Clicks a stream with a ``delay_ms`` watermark would drop as too late.

    A row's watermark is the largest event time among rows that arrived
    strictly earlier, minus the delay. Rows are scanned in buckets of
    ``bucket_ms`` of arrival time.
    """
    size_us, delay_us = size_ms * MICROS_PER_MILLI, delay_ms * MICROS_PER_MILLI
    ev_us = epoch_micros("event_time")
    scanned = with_max_before(
        ticks.withColumn("_arrival_us", epoch_micros("arrival_time")).withColumn("_ev_us", ev_us),
        "_arrival_us", "_ev_us", bucket_ms * MICROS_PER_MILLI, "_before_us",
    )
    wm_us = F.col("_before_us") - F.lit(delay_us)
    late = scanned.where(
        F.col("_ev_us").isNotNull()
        & F.col("_before_us").isNotNull()
        & (floor_to("_ev_us", size_us) + F.lit(size_us) <= wm_us)
    )
    return late.select(
        "tick_id",
        "key",
        "event_time",
        "arrival_time",
        micros_to_ts(wm_us).alias("watermark"),
        floor_div(wm_us - F.col("_ev_us"), MICROS_PER_MILLI).alias("behind_ms"),
    ).orderBy("arrival_time", "tick_id")


def run_late_tick_audit(spark: SparkSession, root: str) -> DataFrame:
    """Clicks a 1 s watermark over 250 ms windows would drop, with the
    watermark and how far behind they were.
    """
    return late_ticks(_ticks(spark, root))


def sliding_bursts(
    ticks: DataFrame, size_ms: int = 1000, slide_ms: int = SIZE_MS, n: int = MIN_COUNT
) -> DataFrame:
    """Keys with at least ``n`` clicks in a window of ``size_ms`` sliding by ``slide_ms``."""
    counts = sliding_counts(ticks, size_ms, slide_ms).where(F.col("count") >= n)
    return window_table(counts, size_ms)


def run_sliding_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Keys with 2+ clicks in 1 s windows sliding by 250 ms."""
    return sliding_bursts(_ticks(spark, root))


def session_bursts(ticks: DataFrame, gap_ms: int = SIZE_MS, n: int = MIN_COUNT) -> DataFrame:
    """Runs of a key's clicks under ``gap_ms`` apart, holding at least ``n`` clicks."""
    points = timed(ticks).select("key", epoch_micros("event_time").alias("t"))
    runs = time_runs(points, ["key"], "t", gap_ms * MICROS_PER_MILLI)
    return runs.where(F.col("weight") >= n).select(
        "key",
        micros_to_ts("first").alias("first_tick"),
        micros_to_ts("last").alias("last_tick"),
        F.col("weight").alias("ticks"),
    )


def run_session_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of a key's clicks under 250 ms apart, with 2+ clicks."""
    return session_bursts(_ticks(spark, root))


def burst_episodes(ticks: DataFrame, size_ms: int = SIZE_MS, n: int = MIN_COUNT) -> DataFrame:
    """Back-to-back burst windows of one key joined into episodes.

    Burst windows start on multiples of the size, so two of them touch exactly
    when their starts are one size apart; runs with a gap of two sizes join
    touching windows and split all others.
    """
    size_us = size_ms * MICROS_PER_MILLI
    runs = time_runs(burst_windows(ticks, size_ms, n), ["key"], "start_us", 2 * size_us, "count")
    return runs.select(
        "key",
        micros_to_ts("first").alias("episode_start"),
        micros_to_ts(F.col("last") + size_us).alias("episode_end"),
        F.col("points").alias("windows"),
        F.col("weight").alias("ticks"),
    )


def run_burst_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Back-to-back burst windows joined into episodes."""
    return burst_episodes(_ticks(spark, root))


def burst_top_keys(ticks: DataFrame, k: int = 100, size_ms: int = SIZE_MS, n: int = MIN_COUNT) -> DataFrame:
    """The ``k`` keys with the most burst windows, then the most burst clicks.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k and a
    merge of ``k`` rows per partition, never a full sort.
    """
    per_key = (
        burst_windows(ticks, size_ms, n)
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("burst_windows"), F.sum("count").alias("burst_ticks"))
    )
    top = per_key.orderBy(F.desc("burst_windows"), F.desc("burst_ticks"), F.asc("key")).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.desc("burst_windows"), F.desc("burst_ticks"), F.asc("key"))
    )
    return top.select(rank.cast("int").alias("rank"), "key", "burst_windows", "burst_ticks")


def run_burst_top_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 keys by burst windows, then burst clicks."""
    return burst_top_keys(_ticks(spark, root))


ROLLUP_SIZES_MS = (250, 1000, 60_000, 3_600_000)


def burst_rollup(ticks: DataFrame, sizes_ms: Sequence[int] = ROLLUP_SIZES_MS, n: int = MIN_COUNT) -> DataFrame:
    """Bursts at several window sizes from one scan and one shuffle."""
    counts = multi_size_counts(ticks, sizes_ms).where(F.col("count") >= n)
    return counts.select(
        "size_ms", "key", micros_to_ts("start_us").alias("window_start"), F.col("count").alias("ticks")
    )


def run_burst_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Bursts at 250 ms, 1 s, 1 min and 1 h from one scan."""
    return burst_rollup(_ticks(spark, root))


def key_cardinality(ticks: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct keys per UTC hour.

    By default the count is exact: Spark dedups (hour, key) pairs map-side,
    shuffles the distinct pairs once and counts them, with no per-group
    state. Pass ``rsd`` to use a HyperLogLog++ sketch instead when the
    distinct pairs would dwarf the sketches; small groups then carry the
    sketch's error too.
    """
    hour_us = 3600 * 1_000_000
    distinct = F.count_distinct("key") if rsd is None else F.approx_count_distinct("key", rsd)
    return (
        timed(ticks)
        .where(F.col("key").isNotNull())
        .groupBy(micros_to_ts(tumble_start_us("event_time", hour_us // 1000)).alias("hour_start"))
        .agg(distinct.alias("keys_estimate"))
    )


def run_approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per UTC hour."""
    return key_cardinality(_ticks(spark, root))


def heavy_keys(ticks: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a key, with their counts.

    Counts are aggregated map-side before the shuffle, so a hot key sends one
    partial count per partition; the total is a scalar subquery.
    """
    keyed = ticks.where(F.col("key").isNotNull())
    total = scalar(keyed.select(F.count(F.lit(1))))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("clicks_estimate"))
    return counts.where(F.col("clicks_estimate") >= total * F.lit(share))


def run_approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding at least 1% of keyed clicks, with counts."""
    return heavy_keys(_ticks(spark, root))


DELAY_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def delay_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival, percentiles of arrival minus event time (ms)."""
    delay = (epoch_micros("arrival_time") - epoch_micros("event_time")) / F.lit(1000.0)
    q = F.percentile_approx(delay, list(DELAY_QUANTILES), accuracy)
    return (
        timed(ticks)
        .groupBy(utc_date("arrival_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "day",
            "rows",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50_ms", "p90_ms", "p99_ms", "p999_ms"])],
        )
    )


def run_tick_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Daily delivery-delay percentiles (50, 90, 99, 99.9)."""
    return delay_quantiles(_ticks(spark, root))


TIMED_ELEMENT_SCHEMA = columns("tick_id bigint, element string, event_ms bigint")


def timestamp_elements(batch: pd.DataFrame) -> pd.DataFrame:
    """Example element function: emit each timed click with its epoch millis.

    It sees the element (the key) together with its event time, given as
    epoch microseconds so no time zone is involved, and chooses what to
    emit: clicks without an event time produce nothing.
    """
    timed_rows = batch[batch["event_us"].notna()]
    return pd.DataFrame(
        {
            "tick_id": timed_rows["tick_id"].astype("int64"),
            "element": timed_rows["key"],
            "event_ms": timed_rows["event_us"].astype("int64") // 1000,
        }
    )


def run_custom_tick_function(spark: SparkSession, root: str) -> DataFrame:
    """Rows emitted by user code run over clicks and their event times."""
    ticks = _ticks(spark, root).select(
        "tick_id", "key", "event_time", epoch_micros("event_time").alias("event_us")
    )
    return flat_map(ticks, timestamp_elements, TIMED_ELEMENT_SCHEMA)


def rate_anomalies(
    ticks: DataFrame, min_clicks: int = 20, z: float = 4.0
) -> DataFrame:
    """Hours in which a key clicked far above its usual rate for that hour of day.

    A key's usual rate for an hour of day is learnt from its other days in the
    data (leave-one-out mean and deviation, counting days without clicks as
    zero). An hour is flagged when it has at least ``min_clicks`` clicks and
    lies more than ``z`` deviations above that mean. The per-key statistics
    are windows over (key, hour of day), whose size is bounded by the number
    of days.
    """
    hour_us = 3600 * 1_000_000
    hourly = (
        timed(ticks)
        .where(F.col("key").isNotNull())
        .groupBy("key", tumble_start_us("event_time", hour_us // 1000).alias("start_us"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .withColumn("hour_of_day", F.pmod(floor_div("start_us", hour_us), F.lit(24)))
    )
    days = scalar(
        timed(ticks).select(F.count_distinct(floor_div(epoch_micros("event_time"), 24 * hour_us)))
    )
    per_slot = Window.partitionBy("key", "hour_of_day")
    others = F.greatest(days - 1, F.lit(1))
    s = F.sum("clicks").over(per_slot) - F.col("clicks")
    q = F.sum(F.col("clicks") * F.col("clicks")).over(per_slot) - F.col("clicks") * F.col("clicks")
    scored = hourly.select(
        "key", "start_us", "clicks", (s / others).alias("usual"), (q / others).alias("_m2")
    ).withColumn("spread", F.sqrt(F.greatest(F.col("_m2") - F.col("usual") * F.col("usual"), F.lit(0.0))))
    flagged = scored.where(
        (F.col("clicks") >= min_clicks)
        & (F.col("clicks") > F.col("usual") + F.lit(z) * F.col("spread"))
    )
    return flagged.select(
        "key",
        micros_to_ts("start_us").alias("hour_start"),
        "clicks",
        F.col("usual").alias("usual_clicks"),
        "spread",
        F.when(F.col("spread") > 0, (F.col("clicks") - F.col("usual")) / F.col("spread")).alias("z_score"),
    )


def run_key_rate_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Hours where a key clicked far above its usual rate for that hour of day."""
    return rate_anomalies(_ticks(spark, root))
