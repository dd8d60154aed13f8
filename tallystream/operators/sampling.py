"""Seeded, repeatable draws with replacement from a distributed set of rows.

Rows get dense indexes without a global sort: each row falls in a hash
bucket, is numbered inside its bucket, and is offset by the sizes of the
buckets before it (a table with one row per bucket). Draw ``i`` then takes
the row whose index is a seeded hash of ``i`` modulo the row count, through
an equi-join. The result depends only on the rows, ``n`` and the seed, never
on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.session import scalar

INDEX_BUCKETS = 64


def dense_index(df: DataFrame, order_by: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``df`` with ``_idx``: 0 … count-1, stable for the same set of rows.

    ``order_by`` must be unique; the order is by (bucket, order_by).
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(order_by), F.lit(buckets)))
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_by))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # At most ``buckets`` rows: safe to copy to every executor.
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, (F.col("_offset") + F.col("_rn") - 1).alias("_idx")
    )


def draw_rows(df: DataFrame, n: int, order_by: str, seed: int = 99) -> DataFrame:
    """``draw`` 0 … n-1 with one uniformly drawn row of ``df`` each.

    Raises ``ValueError`` when ``df`` is empty, as nothing can be drawn.
    """
    if not df.limit(1).count():
        raise ValueError("cannot draw from an empty set of rows")
    spark = df.sparkSession
    indexed = dense_index(df, order_by)
    total = scalar(df.select(F.count(F.lit(1))))
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), total).alias("_idx"),
    )
    return draws.join(indexed, "_idx").drop("_idx")
