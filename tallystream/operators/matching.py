"""As-of matching of probes to live entries that a match consumes.

Entries and probes share a key. Per key, events are ordered by time, entries
before probes at equal times, then by id. A probe looks only at the latest
entry ordered before it and consumes it when the entry is younger than the
time to live and no earlier probe consumed it. Because later probes are
older relative to the entry, the entry goes to the first probe that sees it,
if that probe is in time: one running ``last`` and one aggregation per
entry, with no pairwise join.

Window partitions are (key, time bucket one lifetime wide), never a whole
key: a probe can only match an entry from its own or the previous bucket,
so each entry is also offered to the next bucket, and a probe that finds no
entry in those two buckets could only have seen an expired one. A key that
holds much of the data is thus spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.time import epoch_micros, floor_div


def _all_set(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def match_live(
    entries: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    ttl_us: int,
) -> DataFrame:
    """``entry_id, probe_id, keys..., entry_us, probe_us`` per consumed entry.

    ``entries`` has ``keys, entry_id, entry_ts``; ``probes`` has ``keys,
    probe_id, probe_ts``. Rows with a null key part never match.
    """
    keys = list(keys)
    entry_us = epoch_micros("entry_ts")
    offered = entries.where(_all_set(keys)).select(
        *keys, F.lit(0).alias("_kind"), F.col("entry_id").alias("_id"), entry_us.alias("_us"),
        F.explode(F.array(floor_div(entry_us, ttl_us), floor_div(entry_us, ttl_us) + 1)).alias("_b"),
    )
    probe_us = epoch_micros("probe_ts")
    asking = probes.where(_all_set(keys)).select(
        *keys, F.lit(1).alias("_kind"), F.col("probe_id").alias("_id"), probe_us.alias("_us"),
        floor_div(probe_us, ttl_us).alias("_b"),
    )
    order = Window.partitionBy(*keys, "_b").orderBy("_us", "_kind", "_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest_entry = F.last(
        F.when(F.col("_kind") == 0, F.struct(F.col("_id").alias("id"), F.col("_us").alias("us"))),
        ignorenulls=True,
    ).over(order)
    seen = offered.unionByName(asking).select(
        *keys, "_kind", "_id", "_us", latest_entry.alias("_entry")
    ).where((F.col("_kind") == 1) & F.col("_entry").isNotNull())
    first_probe = seen.groupBy(
        *keys, F.col("_entry.id").alias("entry_id"), F.col("_entry.us").alias("entry_us")
    ).agg(F.min(F.struct(F.col("_us").alias("us"), F.col("_id").alias("id"))).alias("_p"))
    age = F.col("_p.us") - F.col("entry_us")
    return first_probe.where((age >= 0) & (age < F.lit(ttl_us))).select(
        "entry_id", F.col("_p.id").alias("probe_id"), *keys, "entry_us", F.col("_p.us").alias("probe_us")
    )


def next_entry_gap(entries: DataFrame, keys: Sequence[str], horizon_us: int) -> DataFrame:
    """Entries with ``next_gap_us``: time to the key's next entry if under ``horizon_us``.

    Null when the next entry is at least ``horizon_us`` later or absent.
    Partitions are (key, bucket ``horizon_us`` wide); each entry is also
    copied into the previous bucket so the next entry is always found when
    it is close enough to matter.
    """
    keys = list(keys)
    us = epoch_micros("entry_ts")
    bucket = floor_div(us, horizon_us)
    placed = entries.select(
        "*", us.alias("_us"),
        F.explode(F.array(
            F.struct(bucket.alias("b"), F.lit(True).alias("own")),
            F.struct((bucket - 1).alias("b"), F.lit(False).alias("own")),
        )).alias("_at"),
    )
    order = Window.partitionBy(*keys, F.col("_at.b")).orderBy("_us", "entry_id")
    gap = F.lead("_us").over(order) - F.col("_us")
    with_gap = placed.withColumn("next_gap_us", gap).where(F.col("_at.own"))
    within = F.when(F.col("next_gap_us") < F.lit(horizon_us), F.col("next_gap_us"))
    return with_gap.withColumn("next_gap_us", within).drop("_us", "_at")
