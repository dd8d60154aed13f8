"""Walk a linked list stored as a table of (node, successor) rows.

Pointer doubling builds, for k = 0 … K, the node reached after 2^k steps
with one self-join per level; the positions 0 … 2^(K+1)-1 of the walk are
then produced by doubling the set of known positions with one join per
level. That is O(log n) joins instead of one join per step. The walk stops
at a missing successor or at the first node seen twice. Each level is
checkpointed so that the plan stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import scalar, work_root


def walk(links: DataFrame, start) -> DataFrame:
    """``step, node`` of the walk from ``start`` along ``links(node, succ)``.

    ``links`` holds one row per node; ``succ`` is null at the end of a list
    or names another node. Nodes are visited until a null or unknown
    successor, or until a node would be visited a second time.
    """
    spark = links.sparkSession
    work_root(spark)
    nodes = links.select("node").distinct()
    targets = nodes.select(F.col("node").alias("to"))
    jump = links.join(targets, links["succ"] == targets["to"], "left").select("node", "to").checkpoint()
    count = jump.count()
    levels = [jump]
    for _ in range(max(1, math.ceil(math.log2(count + 1)))):
        prev = levels[-1]
        nxt = prev.alias("a").join(prev.alias("b"), F.col("a.to") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.col("b.to").alias("to")
        )
        levels.append(nxt.checkpoint())
    path = nodes.where(F.col("node") == F.lit(start)).select(F.lit(0).cast("long").alias("step"), "node")
    for k, level in enumerate(levels):
        ahead = path.join(level, "node").where(F.col("to").isNotNull()).select(
            (F.col("step") + F.lit(2**k)).alias("step"), F.col("to").alias("node")
        )
        path = path.unionByName(ahead).checkpoint()
    first_seen = path.groupBy("node").agg(F.min("step").alias("_first"))
    revisits = path.join(first_seen, "node").where(F.col("step") > F.col("_first"))
    cut = scalar(revisits.select(F.min("step")))
    return path.where(F.col("step") < F.coalesce(cut, F.lit(2**62)))
