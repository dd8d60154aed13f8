"""Ordered scans that stay distributed when a key or the whole table is hot.

``time_runs`` splits each key's timeline into buckets of many gaps, finds the
runs of each bucket, and joins only those at the edges of buckets key by key.

``chain_steps`` splits each key's timeline into buckets one gap wide, so that
no window partition holds more than one gap's worth of rows; the per-key steps
then run on per-bucket summaries, whose number is bounded by the time span
rather than by the row count.

``with_max_before`` is a two-level parallel scan: fixed buckets of the order
column are scanned locally, and only the buckets' maxima are scanned in one
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.time import floor_div


#: Width of a bucket of ``time_runs``, in gaps.
GAPS_PER_BUCKET = 1024


def _joined(pieces: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Join a key's pieces ``first, last, points, weight`` that are under ``gap`` apart."""
    order = Window.partitionBy(*keys).orderBy("first")
    apart = F.col("first") - F.lag("last").over(order) >= F.lit(gap)
    numbered = pieces.withColumn("_apart", F.coalesce(apart.cast("long"), F.lit(0)))
    numbered = numbered.withColumn("_run", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("points").alias("points"), F.sum("weight").alias("weight"),
    ).drop("_run")


def time_runs(
    points: DataFrame,
    keys: Sequence[str],
    t: str,
    gap: int,
    weight: str | None = None,
) -> DataFrame:
    """Split each key's points into runs and summarize every run.

    Points of one key are taken in order of ``t`` (a long); a new run starts
    where ``t`` minus the previous distinct ``t`` is at least ``gap``. Equal
    times stay in one run. Returns ``keys..., first, last, points, weight``:
    the run's first and last time, its number of distinct times, and the sum
    of ``weight`` (rows when ``weight`` is None). Null keys form groups.
    """
    keys = list(keys)
    w = F.col(weight) if weight else F.lit(1)
    width = gap * GAPS_PER_BUCKET
    # Equal times are combined map-side before any shuffle, so a bucket sends
    # at most its distinct times onward however many rows share them.
    pts = points.groupBy(*keys, F.col(t).alias("first")).agg(F.sum(w).cast("long").alias("weight")).select(
        *keys, floor_div("first", width).alias("_b"), "first", F.col("first").alias("last"),
        F.lit(1).cast("long").alias("points"), "weight",
    )
    runs = _joined(pts, [*keys, "_b"], gap)
    # Only a run within a gap of its bucket's edge can go on in the next bucket.
    # These few meet per key; the others stay among those of their bucket.
    start = F.col("_b") * F.lit(width)
    inside = (F.col("first") - start >= F.lit(gap)) & (start + F.lit(width) - F.col("last") >= F.lit(gap))
    return _joined(runs.withColumn("_b", F.when(inside, F.col("_b"))), [*keys, "_b"], gap).drop("_b")


def with_max_before(df: DataFrame, order: str, value: str, width: int, out: str = "before") -> DataFrame:
    """Add ``out``: the max of ``value`` over rows with a smaller ``order``.

    ``order`` must be a long. Rows with equal ``order`` do not see each
    other; ``out`` is null when no earlier row has a non-null value, and for
    rows without an ``order``. Rows are cut into buckets of ``order``, each
    ``width`` wide. A bucket is scanned with a ``RANGE`` frame ending just
    before the current value, and offset by the running maximum of the
    buckets below it, which has one row per bucket.
    """
    cut = df.withColumn("_part", floor_div(order, width))
    below = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lower = (
        cut.where(F.col("_part").isNotNull())
        .groupBy("_part")
        .agg(F.max(value).alias("_pm"))
        .select("_part", F.max("_pm").over(below).alias("_pb"))
    )
    earlier = Window.partitionBy("_part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    scanned = cut.withColumn("_lb", F.max(value).over(earlier)).join(lower, "_part", "left")
    before = F.when(F.col(order).isNotNull(), F.greatest("_lb", "_pb"))
    return scanned.withColumn(out, before).drop("_part", "_lb", "_pb")


def chain_steps(
    df: DataFrame,
    keys: Sequence[str],
    t: str,
    row_id: str,
    max_gap: int,
) -> DataFrame:
    """Link each row to the one before it and to the first row of its chain.

    Rows of a key are taken in (``t``, ``row_id``) order; ``t`` is a long. A
    row continues a chain when the row before it is at most ``max_gap``
    earlier. Adds ``_gap`` (``t`` minus the previous row's ``t``; null for a
    key's first row) and ``_chain_first`` (``row_id`` of the chain's first
    row). Window partitions are (key, bucket ``max_gap`` wide); the per-key
    steps run on one summary row per bucket, so a key's row count never
    lands in one partition.
    """
    keys = list(keys)
    width = max_gap + 1
    rows = df.withColumn("_b", floor_div(t, width))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(t, row_id)
    rows = rows.withColumn("_prev_in", F.lag(t).over(in_bucket))
    summary = rows.groupBy(*keys, "_b").agg(F.max(t).alias("_bmax"))
    by_key = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b", F.lag("_bmax").over(by_key).alias("_prev_b"))
    renamed = {c: f"_s{i}" for i, c in enumerate([*keys, "_b"])}
    right = summary.select(*[F.col(c).alias(renamed[c]) for c in [*keys, "_b"]], "_prev_b")
    cond = None
    for c in [*keys, "_b"]:
        part = F.col(c).eqNullSafe(F.col(renamed[c]))
        cond = part if cond is None else cond & part
    linked = rows.join(right, cond).drop(*renamed.values())
    linked = linked.withColumn("_gap", F.col(t) - F.coalesce("_prev_in", "_prev_b")).drop("_prev_in", "_prev_b")
    starts_chain = F.col("_gap").isNull() | (F.col("_gap") > F.lit(max_gap))
    linked = linked.withColumn("_start_id", F.when(starts_chain, F.col(row_id)))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    linked = linked.withColumn("_first_in", F.last("_start_id", ignorenulls=True).over(running))
    last_start = linked.groupBy(*keys, "_b").agg(
        F.max_by("_start_id", F.when(F.col("_start_id").isNotNull(), F.struct(t, row_id))).alias("_bstart")
    )
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    last_start = last_start.select(
        *keys, "_b", F.last("_bstart", ignorenulls=True).over(before).alias("_start_before")
    )
    right2 = last_start.select(*[F.col(c).alias(renamed[c]) for c in [*keys, "_b"]], "_start_before")
    cond2 = None
    for c in [*keys, "_b"]:
        part = F.col(c).eqNullSafe(F.col(renamed[c]))
        cond2 = part if cond2 is None else cond2 & part
    out = linked.join(right2, cond2).drop(*renamed.values())
    return out.withColumn("_chain_first", F.coalesce("_first_in", "_start_before")).drop(
        "_b", "_start_id", "_first_in", "_start_before"
    )


def with_running_total(df: DataFrame, key: str, order: str, value: str, width: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and at each ``order``.

    ``order`` is a long. A key's rows are cut into buckets of ``order``, each
    ``width`` wide, so that a frequent key is summed in many tasks; only the
    buckets' totals are summed key by key.
    """
    cut = df.withColumn("_part", floor_div(order, width))
    totals = cut.groupBy(key, "_part").agg(F.sum(value).alias("_sum"))
    below = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    lower = totals.select(key, "_part", F.coalesce(F.sum("_sum").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(key, "_part").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    summed = cut.withColumn("_within", F.sum(value).over(within)).join(lower, [key, "_part"])
    return summed.withColumn(out, F.col("_below") + F.col("_within")).drop("_part", "_below", "_within")


def with_place(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the number of rows with a larger ``value``; equal values share a place.

    Only the different values, with their numbers of rows, are put in order together.
    """
    larger = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    places = df.groupBy(value).agg(F.count("*").alias("_n")).select(value, (1 + F.coalesce(F.sum("_n").over(larger), F.lit(0))).alias(out))
    return df.join(places, value)
