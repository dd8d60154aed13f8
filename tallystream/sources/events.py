"""Timestamped events: pair elements with their event time, or generate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType


def as_events(df: DataFrame, key: str, ts: str) -> DataFrame:
    """``key string, event_time timestamp`` from any element and time columns.

    Integer times are epoch milliseconds; zone-less timestamps are read as
    UTC instants, which stream watermarks and ``unix_millis`` require.
    """
    kind = df.schema[ts].dataType
    if isinstance(kind, NumericType):
        time = F.timestamp_millis(F.col(ts).cast("long"))
    elif isinstance(kind, TimestampNTZType):
        # Built from its parts with the zone spelled out: a cast would read
        # the clock time in the session's zone.
        t = F.col(ts)
        parts = (F.year(t), F.month(t), F.day(t), F.hour(t), F.minute(t), F.extract(F.lit("SECOND"), t))
        time = F.make_timestamp_ltz(*parts, F.lit("UTC"))
    else:
        time = F.col(ts).cast("timestamp")
    return df.select(F.col(key).cast("string").alias("key"), time.alias("event_time"))


def generate_ticks(spark: SparkSession, n: int, start_ms: int, step_ms: int = 1, key: str = "b") -> DataFrame:
    """``n`` events of one key, ``step_ms`` apart from ``start_ms`` (epoch ms).

    Built from ``spark.range``, so the rows are produced in parallel.
    """
    return spark.range(n).select(
        F.lit(key).alias("key"),
        F.timestamp_millis(F.lit(start_ms) + F.col("id") * F.lit(step_ms)).alias("event_time"),
    )
