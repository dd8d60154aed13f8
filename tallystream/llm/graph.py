"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.common import saved


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free fingerprint of the edge set."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``low``, the smallest node it reaches, for every non-smallest node.

    ``edges`` holds two long columns ``a`` and ``b``. Every round links each
    node's neighbours to the smallest of them, which keeps the number of edges
    bounded and ends after about log(nodes) rounds. Each round's edges are
    stored, so a lost executor repeats one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = saved(edges.filter("a != b").select(high.alias("node"), low.alias("low")).distinct(), "components")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        up = now.select(F.col("low").alias("node"), F.col("node").alias("above"))
        large = up.join(least, "node").select(F.col("above").alias("node"), F.col("least").alias("low")).distinct()
        parent = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(parent, "node").filter("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        now = saved(small.unionByName(parent.select("node", F.col("least").alias("low"))).distinct(), "components")
        before, state = state, _state(now)
        if state == before:
            return now
